"""Tests for shard balancing, group co-location and per-shard row numbering."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit, size, split

from slipwatch.llm import queries, sharding
from tests.llm.made_up import documents, edge_case_documents
from tests.support.checks import assert_same_rows


def assert_valid_sharding(sharded_rows, get_text):
    slots_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    for row in sharded_rows:
        assert row.size == len((get_text(row) or "").encode()) + 16
        slots_by_shard[row.shard].append(row.slot)
        shards_by_text[get_text(row) or ""].add(row.shard)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_text.values())


def make_duplicate_texts(spark, *group_specs):
    """Build groups of duplicate fixed-length texts from ``(n_groups, group_size)`` pairs."""
    docs_df = spark.range(0).selectExpr("id AS doc_id", "'' AS text")
    start = 0
    for n_groups, group_size in group_specs:
        text_expr = f"lpad({start} + id % {n_groups}, 8, '0') AS text"
        end = start + n_groups * group_size
        docs_df = docs_df.union(
            spark.range(start, end).selectExpr("id AS doc_id", text_expr)
        )
        start = end
    return docs_df


def test_sample_is_balanced_by_bytes_across_forty_shards(
    spark, sample_dir, sample_rows
):
    texts = dict(sample_rows("documents", "doc_id", "text"))
    sharded_rows = queries.balanced_shards(spark, sample_dir).collect()
    assert_valid_sharding(sharded_rows, lambda row: texts[row.doc_id])
    expected = [
        (doc_id, zlib.crc32(text.encode()), "bytes", None)
        for doc_id, text in texts.items()
    ]
    assert_same_rows(
        [(r.doc_id, r.text_crc32, r.law, r.grown_shard) for r in sharded_rows], expected
    )
    sizes = Counter()
    for row in sharded_rows:
        sizes[row.shard] += row.size
    assert set(sizes) == set(range(40)) and max(sizes.values()) < 1.02 * min(
        sizes.values()
    )


def test_assigns_all_edge_case_rows_and_preserves_columns(spark, rows):
    docs_df = documents(spark, rows).withColumn("shard", lit("old"))
    sharded_df = sharding.assign_shards(docs_df, 5)
    assert sharded_df.columns == [*docs_df.columns, "size", "slot"]
    assert_valid_sharding(sharded_df.collect(), lambda row: row.text)
    assert_same_rows(sharded_df.drop("shard", "size", "slot"), docs_df.drop("shard"))


def test_empty_input_produces_no_shards(spark):
    assert sharding.assign_shards(make_duplicate_texts(spark), 5).collect() == []


def test_partitioned_assignment_balances_all_dimensions_despite_hot_key(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(sharding, "LANE_GROUPS", 1000)
    unique_text_expr = (
        "concat(id, repeat(if(id % 2 = 0, ' a', ' abcdefghijk'), pmod(hash(id), 40)))"
    )
    docs_df = spark.range(9000).selectExpr(
        "id AS doc_id",
        f"if(id % 3 = 0, repeat('copy ', 30), {unique_text_expr}) AS text",
    )
    shard_stats_df = (
        sharding.assign_shards(docs_df, 8, weights=(1, 1, 1))
        .groupBy("shard")
        .agg(count("*"), F.sum("size"), F.sum(size(split("text", " "))))
    )
    *other_shards, skewed_shard = sorted(row[1:] for row in shard_stats_df.collect())
    assert skewed_shard[0] == 3000 and len(other_shards) == 7
    assert (np.max(other_shards, axis=0) < 1.03 * np.min(other_shards, axis=0)).all()


@pytest.mark.parametrize(
    "kinds",
    [
        pytest.param(
            [(45, 1500), (300, 450), (400_000, 1)], id="groups beyond a lane's room"
        ),
        pytest.param(
            [(45, 1500), (5000, 40), (60_000, 1)], id="more large groups than one lane"
        ),
        pytest.param([(45, 130), (100_000, 1)], id="lanes that round alike"),
        pytest.param(
            [(1, 400_000), (100, 300), (60_000, 1)], id="beside a giant group"
        ),
    ],
)
def test_shards_stay_balanced_with_many_bounded_partitions(spark, monkeypatch, kinds):
    original_place = sharding.place_by_dot_product

    def place_with_size_check(demands, remaining_capacity, weights):
        if len(demands) > 2300:
            raise ValueError(f"A lane holds {len(demands)} groups")
        return original_place(demands, remaining_capacity, weights)

    monkeypatch.setattr(sharding, "LANE_GROUPS", 2000)
    monkeypatch.setattr(sharding, "place_by_dot_product", place_with_size_check)
    sharded_df = sharding.assign_shards(make_duplicate_texts(spark, *kinds), 40)
    shard_stats_df = sharded_df.groupBy("shard").agg(
        F.sum("size"), count("*"), count_distinct("text")
    )
    _, sizes, n_rows, n_texts = np.array(shard_stats_df.collect()).T
    assert len(sizes) == 40
    assert n_rows.sum() == sum(n_groups * group_size for n_groups, group_size in kinds)
    assert n_texts.sum() == sum(n_groups for n_groups, _ in kinds)
    multi_group_sizes = sizes[n_texts > 1]
    assert (
        len(multi_group_sizes) >= 39
        and multi_group_sizes.max() / multi_group_sizes.min() < 1.001
    )


def test_assigns_group_to_shard_with_capacity_in_required_dimension():
    remaining_capacity = np.array([[9.0, 1, 1], [1, 9, 1], [1, 1, 9]])
    demands = np.array([[0.0, 0, 2], [2, 0, 0], [0, 2, 0]])
    assert sharding.place_by_dot_product(
        demands, remaining_capacity, np.ones(3)
    ).tolist() == [2, 0, 1]


def test_shards_round_trip_through_parquet(spark, tmp_path):
    sharded_df = sharding.assign_shards(
        documents(spark, edge_case_documents()), 3, group_by="doc_id"
    )
    sharding.write_shards(sharded_df, str(tmp_path / "shards"))
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "shards")).select(sharded_df.columns),
        sharded_df,
    )
