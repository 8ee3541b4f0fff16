"""Tests for SimHash fingerprints, Golay code anchors and connected components."""

import random
from itertools import combinations, pairwise

import numpy as np
import pytest

from slipwatch.llm import queries, simhash
from slipwatch.llm.components import EDGE_SCHEMA, connected_components
from slipwatch.llm.covering import GolayAnchors, choose_block_count
from slipwatch.session import create_local_df
from tests.llm import brute_force
from tests.llm.made_up import documents, edge_case_documents, rows_with_edge_case_ids
from tests.support.checks import assert_same_rows


def expected_groups(rows, shingle_size=3, max_distance=3):
    fingerprints = {
        index: brute_force.simhash(text, shingle_size)
        for index, (_, text) in enumerate(rows)
    }
    roots = brute_force.hamming_components(fingerprints, max_distance)
    for index, (doc_id, _) in enumerate(rows):
        member_ids = {
            rows[other][0] for other, root in roots.items() if root == roots[index]
        }
        yield doc_id, fingerprints[index], min(member_ids - {None}, default=None)


def to_int64(values):
    return np.array(list(values), np.uint64).view(np.int64)


def test_sample_matches_brute_force(spark, sample_dir, sample_rows):
    expected = expected_groups(sample_rows("documents", "doc_id", "text"))
    expected_hex = [
        (doc_id, f"{value:016x}", component) for doc_id, value, component in expected
    ]
    assert_same_rows(queries.simhash_components(spark, sample_dir), expected_hex)


def test_edge_case_rows_match_brute_force(spark, rows):
    groups = simhash.find_near_duplicates(documents(spark, rows)).collect()
    unsigned_rows = [
        (doc_id, value % 2**64, component) for doc_id, value, component in groups
    ]
    assert_same_rows(unsigned_rows, expected_groups(rows))


def test_dedup_keeps_min_id_per_group_and_preserves_columns(spark):
    docs_df = documents(spark, edge_case_documents())
    min_ids = {component for _, _, component in expected_groups(edge_case_documents())}
    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns and len(min_ids) < docs_df.count()
    assert_same_rows(deduped_df, docs_df.filter(docs_df.doc_id.isin(min_ids)))


def test_dedup_drops_duplicate_rows_and_keeps_distinct_texts_with_same_id(spark):
    deduped_df = simhash.drop_near_duplicates(
        documents(spark, rows_with_edge_case_ids())
    )
    assert_same_rows(
        deduped_df.select("doc_id", "text"), set(rows_with_edge_case_ids())
    )


@pytest.mark.parametrize("blocks", [1, 2, 3])
def test_every_neighbor_pair_shares_the_higher_primary_anchor(blocks):
    anchors = GolayAnchors(3, blocks)
    rng = random.Random(blocks)
    single_bits = [1 << bit for bit in range(64)]
    masks = [sum(bits) for n in (1, 2, 3) for bits in combinations(single_bits, n)]
    for center in (0, 2**64 - 1, rng.getrandbits(64), rng.getrandbits(64)):
        (center_anchor,), _, center_probes = anchors.visits(to_int64([center]))
        neighbor_anchors, indices, neighbor_probes = anchors.visits(
            to_int64(center ^ m for m in rng.sample(masks, 3000))
        )
        is_candidate = np.isin(neighbor_anchors, center_probes)
        is_candidate[indices[neighbor_probes == center_anchor]] = True
        assert is_candidate.all()


def test_block_count_grows_with_corpus_size():
    assert [choose_block_count(n) for n in (0, 10**6, 10**8, 10**11)] == [1, 1, 2, 3]


@pytest.mark.parametrize("blocks, max_distance", [(1, 3), (2, 4), (3, 1)])
def test_tiling_skewed_anchor_preserves_connectivity(
    spark, monkeypatch, blocks, max_distance
):
    monkeypatch.setattr(simhash, "TILE_RESIDENTS", 10)
    monkeypatch.setattr(simhash, "TILE_VISITORS", 25)
    rng = random.Random(7)
    center = rng.getrandbits(64)
    bit_flips = [rng.sample(range(64), rng.randint(1, 5)) for _ in range(400)]
    fingerprints = to_int64(
        {center ^ sum(1 << bit for bit in bits) for bits in bit_flips}
    ).tolist()
    fingerprints_df = create_local_df(spark, zip(fingerprints), "fingerprint bigint")
    edges = simhash.find_hamming_edges(fingerprints_df, max_distance, blocks).collect()
    expected = brute_force.hamming_components(
        dict(zip(fingerprints, fingerprints)), max_distance
    )
    assert brute_force.smallest_reachable(fingerprints, edges) == expected


def test_connected_components_handles_chain_star_and_degenerate_edges(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr("slipwatch.llm.components.LINKS_PER_BLOCK", 40)
    chain = random.Random(1).sample(range(-30, 30), 60)
    edges = [
        *pairwise(chain),
        *((150, node) for node in range(100, 300) if node != 150),
    ]
    edges_df = create_local_df(
        spark, [*edges, *edges[:5], (999, 999), (None, 1)], EDGE_SCHEMA
    )
    expected = brute_force.smallest_reachable([*chain, *range(100, 300)], edges)
    assert_same_rows(connected_components(edges_df), expected.items())
