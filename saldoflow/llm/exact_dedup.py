"""Exact deduplication by inserting full texts into Patricia tries.

A text's key is its length, then its hash, then all its bytes. Potential duplicates therefore share
a subtree, and a hash collision only makes that subtree branch.

1. Each map task deduplicates its own partition in a trie, so even a text that makes up a third of
   the table is shuffled only about once per task.
2. The distinct texts are partitioned and sorted by subtree. Spark's external sort keeps pending
   subtrees on disk, and the reduce task spills completed ones to its output when its trie is full.
3. Each document is joined to its group's result on its source partition and its text's SHA-256.
   This join key splits skewed groups and is stable if a task is retried with a different row order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import islice

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from saldoflow.llm.batches import sanitize_utf8
from saldoflow.llm.radix_trie import RadixTrie, Terminal
from saldoflow.scaling.scratch import materialize

_SUBTREE_PREFIX_BYTES = 12
_ROWS_PER_BATCH = 1024

# Document records and distinct-text records share one schema. Only text records set `rows`.
_RECORD_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "origin": pa.int32(),
        "sha256": pa.binary(),
        "rows": pa.int64(),
        "subtree": pa.binary(),
        "key": pa.binary(),
    }
)


def find_exact_duplicates(
    docs: DataFrame,
    fold_case: bool = False,
    keep_largest: bool = False,
    trie_bytes: int = 32 << 20,
    content_hash: Callable[[bytes], int] = xxhash.xxh3_64_intdigest,
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `sha256` for each (`doc_id`, `text`) row.

    `keep_id` is the smallest id among identical texts, or the largest with `keep_largest`.
    `fold_case` lowercases ASCII letters first. `sha256` is the binary digest of the text as
    compared. `trie_bytes` limits each task's trie size and `content_hash` must return a 64-bit
    hash; neither affects the result.

    Null text is treated as empty. Every row is returned and counted, including duplicate rows.
    Null ids rank last, so `keep_id` is null only if all ids in the group are null. Other columns
    are ignored, and empty input produces an empty result.
    """
    # Terminals keep the smallest id. Bitwise NOT reverses the order and cannot overflow.
    flip_if_needed = F.bitwise_not if keep_largest else lambda column: column
    texts = docs.select(
        flip_if_needed(F.col("doc_id").cast("long")).alias("id"),
        sanitize_utf8(F.col("text")).alias("text"),
    )
    schema = from_arrow_schema(_RECORD_SCHEMA)
    dedup_fn = partial(
        _deduplicate_partition,
        fold_case=fold_case,
        limit=trie_bytes,
        content_hash=content_hash,
    )
    salt = F.when(F.col("subtree").isNull(), F.xxhash64("id", "origin"))
    records = materialize(
        texts.mapInArrow(dedup_fn, schema)
        .repartition("subtree", salt)
        .sortWithinPartitions("subtree")
        .mapInArrow(partial(_merge_partial_groups, limit=trie_bytes), schema)
        .drop("subtree", "key"),
        "owners",
    )

    groups = records.where("rows IS NOT NULL").select(
        "origin",
        "sha256",
        flip_if_needed(F.col("id")).alias("keep_id"),
        F.col("rows").alias("group_size"),
    )
    doc_records = records.where("rows IS NULL").withColumn(
        "doc_id", flip_if_needed(F.col("id"))
    )
    return doc_records.join(groups, ["sha256", "origin"]).selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id <=> keep_id AS kept", "sha256"
    )


def _deduplicate_partition(
    batches: Iterator[pa.RecordBatch],
    fold_case: bool,
    limit: int,
    content_hash: Callable[[bytes], int],
) -> Iterator[pa.RecordBatch]:
    """Yield a narrow record for each document and a full-text record for each distinct text."""
    partition_id = TaskContext.get().partitionId()
    trie = RadixTrie()
    for batch in batches:
        doc_records = []
        for doc_id, value in zip(
            batch["id"].to_pylist(), batch["text"].cast(pa.large_binary())
        ):
            text = value.as_py().lower() if fold_case else value.as_py()
            subtree = (len(text) << 64 | content_hash(text)).to_bytes(
                _SUBTREE_PREFIX_BYTES, "big"
            )
            trie.insert(subtree + text).add(doc_id, 1, partition_id)
            doc_records.append(
                {"id": doc_id, "origin": partition_id, "sha256": _sha256(text)}
            )
            if trie.added_bytes > limit:
                yield from _to_record_batches(
                    _iter_text_records(trie.spill(subtree), partition_id)
                )
        yield from _to_record_batches(doc_records)
    yield from _to_record_batches(_iter_text_records(trie.drain(), partition_id))


def _merge_partial_groups(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Merge text records from all map tasks, sorted by subtree. Document records pass through."""
    trie = RadixTrie()
    for batch in batches:
        # Document records have a null subtree, so they sort first.
        num_docs = pc.count(batch["subtree"], "only_null").as_py()
        if num_docs:
            yield batch[:num_docs].cast(_RECORD_SCHEMA)
        for start in range(num_docs, len(batch), _ROWS_PER_BATCH):
            for record in batch.slice(start, _ROWS_PER_BATCH).to_pylist():
                trie.insert(record["key"]).add(
                    record["id"], record["rows"], record["origin"]
                )
                if trie.added_bytes > limit:
                    yield from _to_record_batches(
                        _iter_result_records(trie.spill(record["subtree"]))
                    )
    yield from _to_record_batches(_iter_result_records(trie.drain()))


def _iter_text_records(
    terminals: Iterable[tuple[bytes, Terminal]], partition_id: int
) -> Iterator[dict]:
    for key, terminal in terminals:
        yield _record(
            terminal, partition_id, subtree=key[:_SUBTREE_PREFIX_BYTES], key=key
        )


def _iter_result_records(terminals: Iterable[tuple[bytes, Terminal]]) -> Iterator[dict]:
    for key, terminal in terminals:
        sha256 = _sha256(key[_SUBTREE_PREFIX_BYTES:])
        yield from (
            _record(terminal, partition_id, sha256=sha256)
            for partition_id in terminal.origins
        )


def _record(terminal: Terminal, partition_id: int, **extra_fields: bytes) -> dict:
    return {
        "id": terminal.smallest_id,
        "rows": terminal.rows,
        "origin": partition_id,
        **extra_fields,
    }


def _sha256(text: bytes) -> bytes:
    return hashlib.sha256(text).digest()


def _to_record_batches(records: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    records = iter(records)
    while chunk := list(islice(records, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, _RECORD_SCHEMA)
