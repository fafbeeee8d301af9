"""Tests for SimHash fingerprints and connected components against brute force."""

import random

import pytest
import xxhash

from saldoflow.llm import plans, simhash
from tests.llm.corpus import (
    make_documents,
    random_text,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows


def reference_fingerprint(text, shingle_size=4):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - shingle_size + 1, bool(words)))
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle_size]), 42)
        for i in starts
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns),
        2,
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(
                components[a] | components[b], components[a] | components[b]
            )
    return components


def find_pairs_within_distance(fingerprints, max_distance):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def test_plan_matches_brute_force(spark, sample_dir, sample_sql):
    fingerprints = {
        id_: reference_fingerprint(text)
        for id_, text in sample_sql("SELECT doc_id, text FROM documents")
    }
    components = find_connected_components(
        fingerprints.values(), find_pairs_within_distance(set(fingerprints.values()), 4)
    )
    expected = [
        (
            id_,
            f"{value:016x}",
            min(
                other_id
                for other_id in fingerprints
                if fingerprints[other_id] in components[value]
            ),
        )
        for id_, value in fingerprints.items()
    ]
    assert_same_rows(plans.find_near_duplicates(spark, sample_dir), expected)


def test_edge_case_rows(spark):
    long_text = random_text(1, 70_000)
    rows = [
        (1, None, 1),
        (2, " \t\r\n\x0b\x0c", 1),
        (3, "Two  WORDS ", 3),
        (3, "Two  WORDS ", 3),
        (None, "two\nwords", 3),
        (None, "É\xa0x \x1c y \0 z w", None),
        (4, long_text, -4),
        (-4, long_text + " and a little more", -4),
    ]
    docs = with_conflicting_columns(make_documents(spark, [row[:2] for row in rows]))
    actual = [
        (id_, fingerprint % 2**64, component_id)
        for id_, fingerprint, component_id in simhash.find_near_duplicates(
            docs
        ).collect()
    ]
    expected = [
        (id_, reference_fingerprint(text), component_id)
        for id_, text, component_id in rows
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert simhash.find_near_duplicates(docs.limit(0)).collect() == []


@pytest.mark.parametrize(
    ("distance", "tile_rows", "cell_rows"), [(4, 4096, 16384), (4, 7, 10), (2, 20, 50)]
)
def test_components_match_brute_force_regardless_of_partitioning(
    spark, distance, tile_rows, cell_rows
):
    rng = random.Random(2)
    fingerprints = [0, -1, *(rng.getrandbits(64) - 2**63 for _ in range(20))]
    while len(fingerprints) < 800:
        flip_mask = sum(
            1 << bit
            for bit in rng.sample(range(64), rng.randint(distance - 1, distance + 1))
        )
        fingerprints.append(((rng.choice(fingerprints) + 2**63) ^ flip_mask) - 2**63)
    distinct_df = table(
        spark, "fingerprint long", [(value,) for value in set(fingerprints)]
    )
    edges = collect_rows(
        simhash.build_similarity_edges(distinct_df, distance, tile_rows, cell_rows)
    )
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, distance)
    )


@pytest.mark.parametrize("cells", [1, 16, 5000, 2**21, 2**30])
def test_similar_fingerprints_match_under_at_least_one_mask(cells):
    rng = random.Random(3)
    masks = simhash.build_bucket_masks(4, cells)
    assert len(masks) <= max(1, cells // 3)
    for _ in range(2000):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(flip_mask & mask == 0 for mask in masks)
