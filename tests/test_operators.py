"""Tests for the general-purpose operators on skewed input."""

import random
import statistics
from collections import defaultdict
from datetime import date, datetime
from unittest import mock

import pytest
from pyspark.sql.functions import desc, least, lit, spark_partition_id

from slipwatch.operators import calendar
from slipwatch.operators.dedup import keep_first, keep_last, keep_unique
from slipwatch.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    fits_broadcast,
    skew_safe_join,
)
from slipwatch.operators.ranking import exact_median, add_row_numbers
from slipwatch.session import create_local_df
from tests.support.checks import assert_same_rows, settings
from tests.support.tables import march

SCHEMA = "id bigint, team string, score double"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    teams = rng.choices(["hot", None, "b", "c"], [70, 20, 9, 1], k=4_000) + [
        "one",
        "two",
        "two",
    ]
    return [
        (row_id, team, rng.choice([0.5, rng.random()]))
        for row_id, team in enumerate(teams)
    ]


@pytest.fixture
def frame(spark, rows):
    return create_local_df(spark, rows, SCHEMA)


@pytest.fixture(params=["small", "large"])
def either_size(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")


def group_by_team(rows):
    rows_by_team = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[2], row[0])):
        rows_by_team[row[1]].append(row)
    return rows_by_team


def largest_task_share(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_deduplication_keeps_first_last_or_unique_rows(frame, rows):
    groups = group_by_team(rows).values()
    assert_same_rows(
        keep_first(frame, ["team"], ["score", "id"]), [group[0] for group in groups]
    )
    assert_same_rows(
        keep_last(frame, ["team"], ["score", "id"]), [group[-1] for group in groups]
    )
    assert_same_rows(
        keep_unique(frame, ["team"]), [group[0] for group in groups if len(group) == 1]
    )


def test_row_numbers_are_consecutive(frame, rows, either_size):
    sorted_rows = sorted(rows, key=lambda row: (-row[2], row[0]))
    expected = [(row_no, *row) for row_no, row in enumerate(sorted_rows, start=1)]
    assert_same_rows(add_row_numbers(frame, [desc("score"), "id"]), expected)


def test_row_numbers_restart_in_each_group(frame, rows, either_size):
    expected = [
        (row_no, *row)
        for group in group_by_team(rows).values()
        for row_no, row in enumerate(group, start=1)
    ]
    assert_same_rows(add_row_numbers(frame, ["score", "id"], by=["team"]), expected)


def test_row_numbers_are_stable_after_shuffle_output_loss(spark, frame, as_if_large):
    numbered_df = add_row_numbers(frame, ["score", "id"], by=["team"])
    expected = numbered_df.collect()
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows(numbered_df, expected)


def test_medians_are_exact(spark, rows, either_size):
    input_rows = [(row_id, team, score + row_id % 2) for row_id, team, score in rows]
    expected = [
        (team, statistics.median(row[2] for row in group))
        for team, group in group_by_team(input_rows).items()
    ]
    df = create_local_df(
        spark, [*input_rows, (-1, "one", None), (-2, "none", None)], SCHEMA
    )
    assert_same_rows(exact_median(df, "score", ["team"], "median"), expected)


def test_left_and_inner_skew_safe_joins_match_null_keys(
    spark, frame, rows, either_size
):
    lookup = {"hot": 1, None: 2, "absent": 3}
    lookup_df = create_local_df(spark, lookup.items(), "team string, fact bigint")
    expected = [(*row, lookup.get(row[1])) for row in rows]
    assert_same_rows(
        skew_safe_join(frame, lookup_df, ["team"], ["id"], "left"), expected
    )
    assert_same_rows(
        skew_safe_join(frame, lookup_df, ["team"], ["id"]),
        [row for row in expected if row[3]],
    )


def test_hot_key_is_distributed_across_partitions(spark, as_if_large):
    df = spark.range(300_000).withColumn("team", lit("hot"))
    lookup_df = create_local_df(spark, [("hot", 1)], "team string, fact bigint")
    assert largest_task_share(skew_safe_join(df, lookup_df, ["team"], ["id"])) < 0.25
    assert largest_task_share(add_row_numbers(df, ["team", "id"])) < 0.25


def test_all_hot_key_rows_match_when_join_key_types_differ(spark, as_if_large):
    df = spark.range(20_000).withColumn("team", least("id", lit(3)))
    lookup_df = create_local_df(
        spark, [(1, "cold"), (3, "hot")], "team int, fact string"
    )
    counts = (
        skew_safe_join(df, lookup_df, ["team"], ["id"], "left").groupBy("fact").count()
    )
    assert_same_rows(counts, [("cold", 1), ("hot", 19_997), (None, 2)])


def test_broadcast_limit_measures_bytes_not_rows(spark):
    def can_broadcast(text):
        return fits_broadcast(
            create_local_df(spark, [([text],), (None,)], "texts array<string>")
        )

    with settings(spark, {BROADCAST_LIMIT_SETTING: "1000"}):
        assert can_broadcast("急" * 200) and not can_broadcast("急" * 400)


def test_comparisons_respect_min_gap_days():
    days = [march(1), march(4), march(8), march(9), march(20)]
    assert calendar.build_comparisons(days) == list(zip(days[1:], days))
    weekly_pairs = [(march(8), march(1)), (march(9), march(1)), (march(20), march(9))]
    assert calendar.build_comparisons(days, min_gap_days=7) == weekly_pairs


def test_export_is_on_time_unless_newer_export_arrived_first():
    arrival_hours = {march(1): 1, march(2): 3, march(3): 2, march(5): 4, march(4): 4}
    arrivals = {day: datetime(2024, 4, 1, hour) for day, hour in arrival_hours.items()}
    assert calendar.get_on_time_exports(arrivals) == [
        march(1),
        march(3),
        march(4),
        march(5),
    ]
    assert calendar.get_on_time_exports(arrivals, baseline=march(4)) == [march(5)]


def test_exceeding_max_days_raises_instead_of_truncating(spark):
    days_df = create_local_df(
        spark, [(date(2024, 1, day),) for day in (1, 2, 3)], "snapshot_date date"
    )
    with mock.patch.object(calendar, "MAX_DAYS", 2), pytest.raises(ValueError):
        calendar.export_days(days_df)
