"""Reassemble multiline CSV records across input splits.

A task cannot know whether its split starts inside a quoted field, so it evaluates its lines for
both initial quote states and summarizes the split by its final state and the number of records
it starts. Only these summaries are combined in file order to resolve each split's initial state.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    last,
    lit,
    max_by,
    regexp_replace,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from reelmart.operators.joins import lookup_join
from reelmart.operators.lineage import materialize

# Match a line that ends inside quotes. A quote opens a field only at the start of that field.
QUOTED = r'"(?:[^"]++|"")*+'
UNCLOSED_QUOTE = rf'\A(?:(?:{QUOTED}"|(?!"))[^,]*+,)*+{QUOTED}\z'
# Only an odd-length run of quotes can close a field. An unclosed field is treated as plain text.
ODD_QUOTES = r'(?<!")"(?:"")*+(?!")'

INITIAL_QUOTE_STATES = {"from_outside": False, "from_inside": True}


def join_lines(
    lines_df: DataFrame, file_keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the headers and data records, each with a zero-based `record_no` and `record` text.

    Input rows need the `file_keys` columns, `line`, `split` and `place` (order within the split).
    """
    line_states_df = materialize(_with_quote_states(lines_df, file_keys))
    split_states_df = materialize(_resolve_split_states(line_states_df, file_keys))
    state = when(col("begins_inside"), col("from_inside")).otherwise(
        col("from_outside")
    )
    # After a file's last odd-length run of quotes, each non-blank line is a separate record.
    extra_records = col("lines_before") + col("text_lines") - col("last_odd_line")
    is_unclosed = state["inside"] & (extra_records > 0)
    record_no = col("records_before") + state["records"] - 1
    numbered_df = (
        lookup_join(line_states_df, split_states_df, [*file_keys, "split"])
        .filter(~col("blank") | (state["inside"] & (extra_records < 0)))
        .select(
            *file_keys,
            (record_no + when(is_unclosed, extra_records).otherwise(0)).alias(
                "record_no"
            ),
            "split",
            "place",
            "line",
            (is_unclosed | ~(state["inside"] | state["open"])).alias("whole"),
        )
    )
    is_header = col("record_no") == 0
    return _assemble_records(
        numbered_df.filter(is_header), file_keys
    ), _assemble_records(numbered_df.filter(~is_header), file_keys)


def _with_quote_states(lines_df: DataFrame, file_keys: Sequence[str]) -> DataFrame:
    """Add each line's parser state for both possible initial quote states of its split.

    `inside` and `open` flag a line that starts or ends in quotes; `records` is a running count.
    """
    split_window = Window.partitionBy(*file_keys, "split").orderBy("place")
    line = col("line")
    transitions_df = lines_df.withColumns(
        {
            "opens": line.rlike(UNCLOSED_QUOTE),
            "stays": concat(lit('"'), line).rlike(UNCLOSED_QUOTE),
            "odd": line.rlike(ODD_QUOTES),
            "blank": line.isin("", "\r"),
        }
    )

    def build_line_state(begins_inside: bool) -> Column:
        in_quotes = _is_inside_quotes(begins_inside)
        return struct(
            in_quotes.alias("inside"),
            when(in_quotes, col("stays")).otherwise(col("opens")).alias("open"),
            count_if(~in_quotes & ~col("blank")).over(split_window).alias("records"),
        )

    return _with_prefix_state(transitions_df, split_window).select(
        *lines_df.columns,
        "odd",
        "blank",
        count_if(~col("blank")).over(split_window).alias("text_lines"),
        *[
            build_line_state(begins_inside).alias(name)
            for name, begins_inside in INITIAL_QUOTE_STATES.items()
        ],
    )


def _resolve_split_states(
    line_states_df: DataFrame, file_keys: Sequence[str]
) -> DataFrame:
    """Return each split's initial quote state (`begins_inside`) and its record and line offsets."""
    file_window = Window.partitionBy(*file_keys)
    running_window = file_window.orderBy("split")
    summaries_df = (
        line_states_df.groupBy(*file_keys, "split")
        .agg(
            *[max_by(name, "place").alias(name) for name in INITIAL_QUOTE_STATES],
            F.max("text_lines").alias("lines"),
            F.max(when(col("odd"), col("text_lines"))).alias("odd_line"),
        )
        .withColumns(
            {"opens": col("from_outside.open"), "stays": col("from_inside.open")}
        )
    )
    in_quotes = _is_inside_quotes(False)
    record_count = when(in_quotes, col("from_inside")).otherwise(col("from_outside"))[
        "records"
    ]
    split_states_df = _with_prefix_state(summaries_df, running_window).select(
        *file_keys,
        "split",
        "odd_line",
        in_quotes.alias("begins_inside"),
        (F.sum(record_count).over(running_window) - record_count).alias(
            "records_before"
        ),
        (F.sum("lines").over(running_window) - col("lines")).alias("lines_before"),
    )
    last_odd_line = F.max(col("lines_before") + col("odd_line")).over(file_window)
    return split_states_df.withColumn("last_odd_line", zeroifnull(last_odd_line)).drop(
        "odd_line"
    )


def _with_prefix_state(transitions_df: DataFrame, window: WindowSpec) -> DataFrame:
    """Compose the quote state transitions of all preceding rows (an exclusive prefix scan).

    `opens` and `stays` indicate whether a row ends inside quotes when it starts outside or inside,
    respectively. Each transition thus preserves, toggles or resets the state. The current state is
    the last reset (`settled`), or the initial state if there is none, with later toggles applied.
    """
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    opens_quote = col("opens")
    stays_quoted = col("stays")
    parity_df = transitions_df.withColumn(
        "flipped", count_if(opens_quote & ~stays_quoted).over(preceding_window) % 2 == 1
    )
    reset_state = when(opens_quote == stays_quoted, opens_quote != col("flipped"))
    return parity_df.withColumn(
        "settled", last(reset_state, ignorenulls=True).over(preceding_window)
    )


def _is_inside_quotes(begins_inside: bool) -> Column:
    return coalesce("settled", lit(begins_inside)) != col("flipped")


def _assemble_records(numbered_df: DataFrame, file_keys: Sequence[str]) -> DataFrame:
    """Concatenate lines into records, shuffling only the lines of multiline records."""
    sorted_lines = sort_array(collect_list(struct("split", "place", "line")))["line"]
    fragments_df = numbered_df.filter(~col("whole"))
    multiline_df = fragments_df.groupBy(*file_keys, "record_no").agg(
        array_join(sorted_lines, "\n")
    )
    records_df = (
        numbered_df.filter("whole")
        .select(*file_keys, "record_no", "line")
        .union(multiline_df)
    )
    return records_df.withColumn("record", regexp_replace("line", r"\r\z", "")).drop(
        "line"
    )
