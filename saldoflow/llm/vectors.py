"""Vector validation and exact Euclidean nearest-neighbour search over blocks of vectors."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saldoflow.scaling.scratch import materialize

MATCH_SCHEMA = "query_id long, vec_id long, score double"
_VALUES_PER_STEP = 1 << 20


def filter_valid_vectors(rows: DataFrame) -> DataFrame:
    """Return finite, non-zero vectors, deduplicated by id.

    Reads `vec_id` and `embedding` and returns them as `id` and `vector`. Duplicate ids are
    detected from the id column alone, so only their vectors are shuffled.
    """
    rows = rows.selectExpr("bigint(vec_id) AS id", "embedding AS vector").filter(
        "id IS NOT NULL"
    )
    duplicate_ids = materialize(
        rows.groupBy("id").count().filter("count > 1"), "repeated-ids"
    )
    is_finite = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    valid = rows.filter(f"{is_finite} AND exists(vector, x -> x != 0)")
    if duplicate_ids.isEmpty():
        return valid
    deduplicated = (
        valid.join(duplicate_ids, "id", "left_semi").groupBy("id").agg(F.min("vector"))
    )
    deduplicated = materialize(deduplicated.toDF(*valid.columns), "first-vectors")
    return valid.join(duplicate_ids, "id", "left_anti").union(deduplicated)


@dataclass(frozen=True)
class VectorBlock:
    """A batch of ids and their vectors, stored as the rows of a float64 matrix."""

    ids: np.ndarray
    matrix: np.ndarray

    @classmethod
    def of(cls, rows: pa.RecordBatch | pa.Table) -> VectorBlock:
        """Build a block from non-empty `id`, `vector` rows whose vectors share one dimension."""
        values = np.asarray(
            pa.table(rows)["vector"].combine_chunks().flatten(), np.float64
        )
        return cls(np.asarray(rows["id"]), values.reshape(len(rows), -1))

    def nearest_to(self, queries: VectorBlock, k: int) -> Iterator[pa.RecordBatch]:
        """Yield the `k` nearest neighbours of each query in this block.

        Self-matches are excluded, and ties are broken by the smaller id.
        """
        batch_size = max(1, _VALUES_PER_STEP // len(self.ids))
        for start in range(0, len(queries.ids), batch_size):
            batch = VectorBlock(
                queries.ids[start : start + batch_size],
                queries.matrix[start : start + batch_size],
            )
            query_idx, item_idx = self._shortlist(batch, k)
            num_chunks = 1 + len(query_idx) * self.matrix.shape[1] // _VALUES_PER_STEP
            diffs = (
                batch.matrix[left] - self.matrix[right]
                for left, right in zip(
                    np.array_split(query_idx, num_chunks),
                    np.array_split(item_idx, num_chunks),
                )
            )
            distances = np.sqrt(
                np.concatenate([np.square(diff).sum(axis=1) for diff in diffs])
            )
            order = np.lexsort((self.ids[item_idx], distances, query_idx))
            top_k = order[
                np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
            ]
            columns = [
                batch.ids[query_idx[top_k]],
                self.ids[item_idx[top_k]],
                distances[top_k],
            ]
            yield pa.record_batch(columns, ["query_id", "vec_id", "score"])

    def _shortlist(self, queries: VectorBlock, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate (query, item) indices from a matrix product, allowing for rounding."""
        sq_norm_sums = np.add.outer(
            *(np.square(block.matrix).sum(axis=1) for block in (queries, self))
        )
        sq_distances = sq_norm_sums - 2 * queries.matrix @ self.matrix.T
        tolerance = sq_norm_sums * (
            4 * (self.matrix.shape[1] + 2) * np.finfo(float).eps
        )
        # Keep k + 1 candidates, since the query itself may be one of them.
        kth = min(k, len(self.ids) - 1)
        upper_bound = np.partition(sq_distances + tolerance, kth, axis=1)[:, kth, None]
        return np.nonzero(
            ~(sq_distances - tolerance > upper_bound)
            & (queries.ids[:, None] != self.ids)
        )


def select_top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    """Return each query's `k` nearest distinct matches as `query_id`, `rank`, `vec_id`, `score`."""
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    ranked = matches.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= k).distinct()


def find_exact_neighbours(items: DataFrame, queries: VectorBlock, k: int) -> DataFrame:
    """Run a brute-force k-NN search in one pass over `items`. `queries` must fit in one task."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield from VectorBlock.of(batch).nearest_to(queries, k)

    return select_top_k_matches(items.mapInArrow(search_partition, MATCH_SCHEMA), k)
