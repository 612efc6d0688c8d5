"""Test that distributed rankings match a global sort regardless of range partitioning."""

from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, desc_nulls_first, desc_nulls_last, row_number

from reelmart.operators.ranking import number_rows, rank_by_each, running_totals
from tests.comparison import assert_rows
from tests.inputs import create_dataframe

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame with many ties and nulls, and about half its rows in one group."""
    choice = Random(0).choice
    groups = ["hot"] * 20 + [None, *"abcdefghijklmnopqrs"]
    points = [None, 0, 0, 0, 1, -(2**63)]
    rates = [None, 0.5, -1.0]
    values = [
        (f"k{n}", choice(groups), choice(points), choice(rates), n) for n in range(2000)
    ]
    return create_dataframe(
        spark, "key string, team string, points long, rate double, weight long", values
    )


def test_number_rows(rows):
    order_by = [desc("points"), "key"]
    expected_df = rows.withColumn("place", row_number().over(Window.orderBy(*order_by)))
    assert_rows(number_rows(rows, order_by, "place"), expected_df.collect())


@pytest.mark.parametrize("nulls_first", [True, False])
def test_rank_by_each(rows, nulls_first):
    measures = {"by_points": "points", "by_rate": "rate"}
    descending = desc_nulls_first if nulls_first else desc_nulls_last
    ranks = {
        name: row_number().over(Window.orderBy(descending(column), "key"))
        for name, column in measures.items()
    }
    assert_rows(
        rank_by_each(rows, "key", measures, nulls_first),
        rows.withColumns(ranks).collect(),
    )


def test_running_totals(rows):
    window = Window.partitionBy("team")
    expected_df = rows.select(
        "*",
        F.sum("weight").over(window.orderBy("points", "key")),
        F.sum("weight").over(window),
    )
    assert_rows(
        running_totals(rows, ["team"], ["points", "key"], ["weight"]),
        expected_df.collect(),
    )
