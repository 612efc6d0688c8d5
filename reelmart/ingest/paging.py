"""Detect crawl requests with incomplete pagination."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    lit,
    max_by,
    struct,
    try_add,
    when,
)

from reelmart.sources.pages import STATUS_FIELDS, page_error, parse_body

REQUEST_KEY = ("endpoint", "request_id")
CONTINUES = "continues"
ENDS = "ends"
MISSING = "missing"


def incomplete_requests(pages: DataFrame) -> DataFrame:
    """Return requests with incomplete pagination, with the page to resume from and the reason.

    Pagination stops at the lowest page number whose state is not `CONTINUES`, so no token chain
    is traversed: each fetched page emits its own state and placeholders for expected pages.
    """
    page = col("page")
    state = coalesce(
        page_error(page), when(page["nextPageToken"] != "", CONTINUES).otherwise(ENDS)
    )
    page_states = (
        pages.withColumn("page", parse_body(STATUS_FIELDS))
        .withColumn("state", state)
        .groupBy(*REQUEST_KEY, "page_no")
        .agg(max_by("state", "page_id").alias("state"), count("*").alias("n_attempts"))
    )
    next_page_no = when(col("state") == CONTINUES, try_add("page_no", lit(1)))
    fetched_and_expected = array(
        struct("page_no", "state", "n_attempts"),
        _expected_page_struct(lit(1)),
        _expected_page_struct(next_page_no),
    )
    return (
        page_states.select(*REQUEST_KEY, inline(fetched_and_expected))
        .filter(col("page_no") >= 1)
        .groupBy(*REQUEST_KEY, col("page_no").alias("resume_page_no"))
        .agg(
            coalesce(F.max("state"), lit(MISSING)).alias("reason"),
            F.sum("n_attempts").alias("n_attempts"),
        )
        .filter(col("reason") != CONTINUES)
        .groupBy(*REQUEST_KEY)
        .agg(F.min(struct("resume_page_no", "reason", "n_attempts")).alias("stop"))
        .select(*REQUEST_KEY, "stop.*")
        .filter(col("reason") != ENDS)
    )


def _expected_page_struct(page_no: Column) -> Column:
    return struct(
        page_no.alias("page_no"),
        lit(None).cast("string").alias("state"),
        lit(0).cast("long").alias("n_attempts"),
    )
