from __future__ import annotations

import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, count_if, lit, spark_partition_id, when

from tests.support import assert_same_rows, get_executed_plan, table, collect_tuples
from watchweir.operators.joins import as_of_join, lookup_join
from watchweir.operators.quantiles import median, nearest_rank, with_ranks
from watchweir.operators.ranking import most_frequent, top_k_per_group
from watchweir.operators.running import (
    KeyTotal,
    LastValue,
    PreviousValue,
    RunningSum,
    with_running,
    with_running_by_number,
)
from watchweir.schemas import LONG, STRING, build_schema

pytestmark = pytest.mark.usefixtures("as_if_large")

ROW_SCHEMA = build_schema(key=STRING, at=LONG, value=LONG)
KEYS = ["hot"] * 12 + [None, None, "", "a", "b"]


def generate_skewed_rows(count: int, seed: int) -> list[dict]:
    """Generate rows with one hot key and long runs of null values."""
    rng = random.Random(seed)
    return [
        {
            "key": rng.choice(KEYS),
            "at": at,
            "value": None if 0 < at < 300_000 else rng.choice([None, -2, 1, 5]),
        }
        for at in rng.sample(range(-400_000, 400_000), count)
    ]


@pytest.mark.parametrize(
    ("operator", "order"), [(with_running, ["at"]), (with_running_by_number, "at")]
)
def test_running_aggregates_match_python_reference(spark, operator, order):
    rows = generate_skewed_rows(600, seed=1)
    aggregate_types = {
        "sum": RunningSum,
        "total": KeyTotal,
        "last": LastValue,
        "before": PreviousValue,
    }
    aggregates = {
        name: aggregate_type("value")
        for name, aggregate_type in aggregate_types.items()
    }
    df = table(spark, ROW_SCHEMA, rows)
    result = operator(df, ["key"], order, **aggregates)

    expected = []
    for row in rows:
        group_rows = [other for other in rows if other["key"] == row["key"]]
        series = sorted(
            (other["at"], other["value"])
            for other in group_rows
            if other["value"] is not None
        )
        window_values = [value for at, value in series if at <= row["at"]]
        preceding = [value for at, value in series if at < row["at"]]
        total = sum(value for _, value in series)
        expected.append(
            (
                *row.values(),
                sum(window_values),
                total,
                ([None] + window_values)[-1],
                ([None] + preceding)[-1],
            )
        )
    assert_same_rows(result, expected)


def test_with_running_distributes_hot_key_across_tasks(spark):
    df = spark.range(20_000).select(
        lit("hot").alias("key"), lit(0).alias("at"), "id", lit(1).alias("one")
    )
    ranked = with_running(df, ["key"], ["at", "id"], rank=RunningSum("one"))
    assert ranked.filter(col("rank") != col("id") + 1).isEmpty()
    rows_per_task = (
        ranked.withColumn("task", spark_partition_id())
        .groupBy("task")
        .agg(count_if(col("rank") > 0))
    )
    assert max(size for _, size in collect_tuples(rows_per_task)) < 12_000


def test_as_of_join_matches_latest_row_within_tolerance(spark):
    rng = random.Random(2)
    times = [None, *range(0, 400, 5)]
    history = [
        {"key": rng.choice(KEYS), "at": rng.choice(times), "value": rng.randrange(3)}
        for _ in range(60)
    ]
    rows = [
        {"key": rng.choice(KEYS), "at": rng.choice(times), "value": i}
        for i in range(200)
    ]
    joined = as_of_join(
        table(spark, ROW_SCHEMA, rows),
        table(spark, ROW_SCHEMA, history),
        "key",
        "at",
        tolerance=10,
    )

    def find_latest_match(row: dict) -> tuple:
        non_null_rows = [
            other
            for other in history
            if None not in (other["key"], other["at"], row["at"])
        ]
        group_rows = [other for other in non_null_rows if other["key"] == row["key"]]
        candidates = [
            (other["at"], other["value"])
            for other in group_rows
            if 0 <= row["at"] - other["at"] <= 10
        ]
        return max(candidates, default=(None, None))

    result = joined.select(
        "value",
        col("match.at").alias("matched_at"),
        col("match.value").alias("matched"),
    )
    assert_same_rows(result, [(row["value"], *find_latest_match(row)) for row in rows])


def test_order_statistics_are_exact_across_blocks(spark):
    rng = random.Random(3)
    rows = [
        {
            "key": rng.choice(KEYS),
            "value": rng.choice([None, 7, rng.randrange(-(10**6), 10**6)]),
        }
        for _ in range(500)
    ]
    rows.append({"key": "only nulls", "value": None})
    histogram = table(spark, ROW_SCHEMA, rows).groupBy("key", "value").count()
    ranked = with_ranks(histogram, ["key"], "value", "count")
    result = ranked.groupBy("key").agg(median("value"), nearest_rank("value", 95))

    values_by_key = defaultdict(list)
    for row in rows:
        if row["value"] is not None:
            values_by_key[row["key"]].append(row["value"])
    expected = [
        (
            key,
            float(statistics.median(values)),
            sorted(values)[-(-len(values) * 95 // 100) - 1],
        )
        for key, values in values_by_key.items()
    ]
    assert_same_rows(result, [*expected, ("only nulls", None, None)])


def test_lookup_join_uses_skew_join_against_aggregate(spark, configure):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(100_000, numPartitions=8).withColumn(
        "key", when(col("id") % 2 == 0, col("id") % 1000)
    )
    joined = lookup_join(df, df.groupBy("key").count(), ["key"])
    assert "skew=true" in get_executed_plan(joined)
    assert (
        joined.filter(col("key").isNull() & (col("count") == 50_000)).count() == 50_000
    )


def test_most_frequent_breaks_ties_by_ascending_key_nulls_first(spark):
    df = table(
        spark, ROW_SCHEMA, [{"key": key} for key in ("b", "z", "z", "", None, "a")]
    )
    assert collect_tuples(most_frequent(df, ["key"], 3)) == [
        ("z", 2),
        (None, 1),
        ("", 1),
    ]
    assert most_frequent(df, ["key"], None).count() == 5


def test_top_k_per_group_limits_before_shuffle(spark):
    df = spark.range(1000).withColumn("group", col("id") % 2)
    result = top_k_per_group(df, ["group"], "id", [], 2)
    assert_same_rows(result, [(998, 0, 1), (996, 0, 2), (999, 1, 1), (997, 1, 2)])
    assert "row_number(), 2, Partial" in get_executed_plan(result)
