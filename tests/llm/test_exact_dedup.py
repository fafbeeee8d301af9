"""Tests for exact deduplication and its underlying radix trie."""

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from saldoflow.llm import equivalent_sql, plans
from saldoflow.llm.exact_dedup import find_exact_duplicates
from saldoflow.llm.radix_trie import RadixTrie
from tests.llm.corpus import make_documents, with_conflicting_columns
from tests.support import assert_same_rows


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("ab\0", min_size=2, max_size=7).map(str.encode), min_size=1))
def test_trie_spills_all_but_active_subtree_without_losing_keys(keys):
    def summarize(terminals):
        return sorted(
            (key, terminal.smallest_id, terminal.rows) for key, terminal in terminals
        )

    trie, prefix = RadixTrie(), keys[-1][:2]
    for doc_id, key in enumerate(keys):
        trie.insert(key).add(doc_id, 1, origin=0)
    expected = sorted((key, keys.index(key), keys.count(key)) for key in set(keys))
    assert summarize(trie.spill(prefix)) == [
        row for row in expected if row[0][:2] != prefix
    ]
    assert summarize(trie.drain()) == [row for row in expected if row[0][:2] == prefix]
    assert summarize(trie.drain()) == []


def test_plan_matches_equivalent_sql(spark, sample_dir, sample_sql):
    expected = sample_sql(equivalent_sql.EXACT_DUPLICATES_SQL)
    assert_same_rows(plans.find_exact_duplicates(spark, sample_dir), expected)


def test_handles_edge_case_rows(spark):
    long_text, min_id = "x" * 3_000_000, -(2**63)
    cases = [
        (1, None, 2, 2),
        (2, "", 2, 2),
        (min_id, "Same", 4, 4),
        (4, "sAME", 4, 4),
        (4, "sAME", 4, 4),
        (None, "same", 4, 4),
        (None, "nobody's", None, 1),
        (5, "É", 5, 1),
        (6, "é", 6, 1),
        (7, long_text + "a", 9, 2),
        (8, long_text + "b", 8, 1),
        (9, long_text + "A", 9, 2),
    ]
    docs = with_conflicting_columns(make_documents(spark, [row[:2] for row in cases]))
    expected = [
        (
            doc_id,
            keep_id,
            group_size,
            doc_id == keep_id,
            hashlib.sha256((text or "").encode().lower()).digest(),
        )
        for doc_id, text, keep_id, group_size in cases
    ]
    assert_same_rows(
        find_exact_duplicates(docs, fold_case=True, keep_largest=True), expected
    )
    assert find_exact_duplicates(docs.limit(0)).collect() == []


@pytest.mark.parametrize("trie_bytes", [0, 5000])
def test_spills_and_hash_collisions_do_not_change_result(spark, trie_bytes):
    texts = ["hot" if n % 3 == 0 else f"Text {n % 211}" for n in range(3000)]
    docs = make_documents(spark, enumerate(texts)).repartition(5)
    result = find_exact_duplicates(
        docs, trie_bytes=trie_bytes, content_hash=lambda text: text[-1] % 3
    )
    expected = [
        (n, texts.index(text), texts.count(text)) for n, text in enumerate(texts)
    ]
    assert_same_rows(result.select("doc_id", "keep_id", "group_size"), expected)
