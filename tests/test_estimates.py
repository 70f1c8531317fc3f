"""Tests that sketch estimates stay within their stated error bounds of exact results computed in Python."""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit, to_date

from tests.support import read_stored_rows, table, collect_tuples
from watchweir.analytics import estimates
from watchweir.generators.events import generate_security_events
from watchweir.plans import threats
from watchweir.schemas import EVENT_SCHEMA


@pytest.fixture(params=["large_data_dir", "odd_dir"])
def events_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_daily_and_weekly_distinct_sources_are_within_error_bounds(spark, events_dir):
    daily_sources = defaultdict(set)
    for event in read_stored_rows(events_dir, "eventos_seguridad"):
        if event["timestamp"] and event["ip_origen"]:
            daily_sources[event["tipo_ataque"], event["timestamp"].date()].add(
                event["ip_origen"]
            )
    result = collect_tuples(threats.approx_distinct_sources(spark, events_dir))
    assert Counter(row[:2] for row in result) == Counter(list(daily_sources))
    for attack_type, day, *actual in result:
        weekly_sources = set().union(
            *[
                daily_sources[attack_type, day - timedelta(days=offset)]
                for offset in range(7)
            ]
        )
        assert actual == pytest.approx(
            [len(daily_sources[attack_type, day]), len(weekly_sources)], rel=0.05, abs=2
        )


def test_sketches_have_bounded_size_and_merge_over_date_range(spark):
    events_df = generate_security_events(spark, 600_000).withColumn(
        "tipo_ataque", lit("XSS")
    )
    sketches_df = estimates.build_daily_source_sketches(events_df)
    start_date = date(2025, 6, 3)
    end_date = date(2025, 6, 20)
    exact_count = (
        events_df.filter(to_date("timestamp").between(start_date, end_date))
        .select("ip_origen")
        .distinct()
        .count()
    )
    assert estimates.estimate_distinct_sources(
        sketches_df, start_date, end_date
    ).first().sources == pytest.approx(exact_count, rel=0.05)
    assert sketches_df.agg(F.max(length("sketch"))).first()[0] < 17_000


def test_transfer_percentiles(spark, events_dir):
    sizes_by_protocol = defaultdict(list)
    for event in read_stored_rows(events_dir, "eventos_seguridad"):
        if event["bytes_transferidos"] is not None:
            sizes_by_protocol[event["protocolo"]].append(event["bytes_transferidos"])
    result = collect_tuples(threats.approx_bytes_percentiles(spark, events_dir))
    assert {row[0]: row[1] for row in result} == {
        protocol: len(values) for protocol, values in sizes_by_protocol.items()
    }
    for protocol, count, *actual in result:
        values, rank_tolerance = sorted(sizes_by_protocol[protocol]), 0.001 * count + 1
        for quantile, value in zip((0.5, 0.95, 0.99), actual):
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            assert (
                min_rank <= max_rank
                and min_rank - rank_tolerance
                <= quantile * count
                <= max_rank + rank_tolerance
            )


def test_percentiles_preserve_integers_beyond_double_precision(spark):
    events_df = table(spark, EVENT_SCHEMA, [{"bytes_transferidos": 2**62 + 1}])
    assert collect_tuples(estimates.estimate_transfer_percentiles(events_df)) == [
        (None, 1, *[2**62 + 1] * 3)
    ]


def test_percentiles_stay_accurate_beyond_sketch_capacity(spark):
    count = 3_000_000
    events_df = (
        spark.range(count, numPartitions=20)
        .toDF("bytes_transferidos")
        .withColumn("protocolo", lit("TCP"))
    )
    [(_, _, *actual)] = collect_tuples(
        estimates.estimate_transfer_percentiles(events_df)
    )
    assert actual == pytest.approx(
        [0.5 * count, 0.95 * count, 0.99 * count], abs=0.001 * count
    )


def test_heavy_hitters(spark, events_dir):
    counts = {"ip_origen": Counter(), "usuario": Counter(), "palabra": Counter()}
    for event in read_stored_rows(events_dir, "eventos_seguridad"):
        counts["palabra"].update(
            re.findall("[a-z0-9]+", (event["payload"] or "").lower())
        )
        for name in ("ip_origen", "usuario"):
            counts[name].update([] if event[name] is None else [event[name]])
    totals = {name: counter.total() for name, counter in counts.items()}
    result = collect_tuples(threats.approx_heavy_hitters(spark, events_dir))
    for name, item, estimate, total in result:
        assert total == totals[name]
        assert counts[name][item] >= 0.001 * total >= abs(estimate - counts[name][item])
    required_heavy_hitters = {
        (name, item)
        for name in counts
        for item, count in counts[name].items()
        if count >= 0.002 * totals[name]
    }
    assert required_heavy_hitters <= {row[:2] for row in result}
