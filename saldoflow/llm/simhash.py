"""Near-duplicate detection with SimHash, using an exact, tiled comparison of fingerprints.

Distinct fingerprints are grouped into tiles by popcount. The Hamming distance between two
fingerprints is at least the difference of their popcounts, so only tiles whose popcounts are within
the maximum distance are compared. Each task compares pairs of tiles with XOR and popcount, and
emits a spanning forest of the matches instead of every edge.

That alone is quadratic, so large tables are first split into buckets (the `cell` column) of roughly
constant size. This is repeated with several bit masks, such that any two close fingerprints share
a bucket (see `build_bucket_masks`). Bucket and tile sizes only affect how work is distributed:
every match is found at any size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldoflow.llm.batches import (
    map_texts,
    sizes_to_offsets,
    expand_counts,
    texts_to_buffers,
)
from saldoflow.scaling.combine import skew_safe_join
from saldoflow.scaling.graph import connected_components, merge_nodes
from saldoflow.scaling.scratch import materialize

_HASH_SEED = 42
_SHINGLES_PER_STEP = 1 << 16
_PAIRS_PER_STEP = 1 << 16
_MAX_BUFFERED_EDGES = 1 << 19


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    tile_rows: int = 4096,
    bucket_rows: int = 16384,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for each (`doc_id`, `text`) row.

    Fingerprints within Hamming distance `max_distance` are connected, and `component_id` is the
    smallest id in the row's connected component, including its own.

    Null and empty texts have fingerprint 0 and are matched like any other. Duplicate rows are all
    returned. A row with a null id can connect other rows but never supplies the component id.
    Other columns are ignored, and empty input gives an empty result.
    """
    fingerprints = materialize(
        docs.select(
            "doc_id", compute_simhash(F.col("text"), shingle_words).alias("fingerprint")
        ),
        "fingerprints",
    )
    distinct_df = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")),
        "distinct",
    )
    edges = build_similarity_edges(distinct_df, max_distance, tile_rows, bucket_rows)
    components = connected_components(materialize(edges, "links"))
    membership = materialize(
        distinct_df.join(components, F.expr("fingerprint = node"), "left").selectExpr(
            "fingerprint", "first_id", "coalesce(component, fingerprint) AS component"
        ),
        "classes",
    )
    component_ids = membership.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    id_lookup = skew_safe_join(membership, component_ids, ["component"])
    return skew_safe_join(fingerprints, id_lookup, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def compute_simhash(text: Column, shingle_words: int = 4) -> Column:
    """Return the 64-bit SimHash of each text as a signed long.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Text is
    ASCII-lowercased and split on ASCII whitespace. A text with fewer than `shingle_words` words
    forms a single shingle, and a text with no words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    return map_texts(
        partial(_compute_simhash_batch, shingle_words=shingle_words), text, "long"
    )


def _compute_simhash_batch(texts: pa.Array, shingle_words: int) -> pa.Array:
    buffer, text_idx, starts, ends = _build_shingles(texts, shingle_words)
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], 1, bitorder="little"
    )
    bit_counts = np.zeros((len(texts), 8, 8))
    for offset in range(0, len(text_idx), _SHINGLES_PER_STEP):
        chunk = slice(offset, offset + _SHINGLES_PER_STEP)
        shingles = map(
            buffer.__getitem__, map(slice, starts[chunk].tolist(), ends[chunk].tolist())
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8"
        )
        # Counting each text's byte values takes 8 passes over the hashes; counting bits takes 64.
        first, last = text_idx[chunk][[0, -1]]
        bin_offsets = (text_idx[chunk] - first) * 256
        for byte_idx, values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
            counts = np.bincount(
                bin_offsets + values, minlength=bin_offsets[-1] + 256
            ).reshape(-1, 256)
            bit_counts[first : last + 1, byte_idx] += (
                counts.astype(float) @ byte_to_bits
            )
    majority = (
        2 * bit_counts.reshape(-1, 64)
        > np.bincount(text_idx, minlength=len(texts))[:, None]
    )
    return pa.array(np.packbits(majority, bitorder="little").view("<i8"))


def _build_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """Return a buffer of space-terminated words, and each shingle's text index, start and end."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts.cast(pa.string())))
    is_word = pc.not_equal(tokens.flatten(), "")
    word_counts = np.bincount(
        tokens.value_parent_indices().filter(is_word), minlength=len(texts)
    )
    padded_words = pc.binary_join_element_wise(
        tokens.flatten().filter(is_word), "", " "
    )
    buffer, word_starts = texts_to_buffers(padded_words)

    text_idx, shingle_idx = expand_counts(
        np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    )
    first_word = sizes_to_offsets(word_counts)[text_idx] + shingle_idx
    next_word = first_word + np.minimum(word_counts, shingle_words)[text_idx]
    return (
        buffer.tobytes(),
        text_idx,
        word_starts[first_word],
        word_starts[next_word] - 1,
    )


def build_similarity_edges(
    distinct_df: DataFrame, max_distance: int, tile_rows: int, bucket_rows: int
) -> DataFrame:
    """Return `src`, `dst` edges with the same connectivity as all close `fingerprint` pairs."""
    masks = build_bucket_masks(
        max_distance, math.ceil(distinct_df.count() / bucket_rows)
    )
    bucketed = distinct_df.select(
        "fingerprint",
        F.posexplode(F.lit(masks).cast("array<long>")).alias("deal", "mask"),
    ).selectExpr(
        "fingerprint",
        "xxhash64(deal, fingerprint & mask) AS cell",
        "bit_count(fingerprint) AS population",
    )
    group_keys = ["cell", "population"]
    tile_counts = bucketed.groupBy(*group_keys).agg(
        F.ceil(F.count("*") / tile_rows).alias("tiles")
    )
    tiles = materialize(
        skew_safe_join(bucketed, tile_counts.where("tiles > 1"), group_keys, "left")
        .groupBy(
            *group_keys,
            F.expr("pmod(xxhash64(fingerprint), coalesce(tiles, 1)) AS tile"),
        )
        .agg(F.collect_list("fingerprint").alias("prints")),
        "tiles",
    )

    # Pair tiles by key before joining their contents, so a skewed bucket spreads over many tasks.
    candidate_popcounts = F.explode(
        F.sequence("population", F.col("population") + max_distance)
    )
    pairs = (
        tiles.selectExpr(
            *group_keys, "population AS own_population", "tile AS own_tile"
        )
        .withColumn("population", candidate_popcounts)
        .join(tiles.drop("prints"), group_keys)
        .where("own_population < population OR own_tile <= tile")
    )
    left_tiles = tiles.selectExpr(
        "cell", *(f"{c} AS own_{c}" for c in ("population", "tile", "prints"))
    )
    joined = skew_safe_join(
        skew_safe_join(pairs, left_tiles, left_tiles.columns[:-1]),
        tiles,
        [*group_keys, "tile"],
    )
    num_partitions = int(
        distinct_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        joined.repartition(num_partitions, *pairs.columns)
        .select("own_prints", "prints")
        .mapInArrow(
            partial(_compare_tiles, max_distance=max_distance), "src long, dst long"
        )
    )


def build_bucket_masks(max_distance: int, num_buckets: int) -> list[int]:
    """Return bit masks such that any two close fingerprints are equal under at least one.

    Each mask yields about `num_buckets` buckets. The bits are split into blocks, and each mask
    excludes a different combination of `max_distance` blocks, so one of them excludes every block
    in which two close fingerprints differ. If bucketing would save no work, the single mask 0
    puts everything in one bucket.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must lie between 0 and 63")
    num_bits = (max(num_buckets, 1) - 1).bit_length()
    for num_blocks in range(max_distance + 1, 65):
        if math.comb(num_blocks, max_distance) >= 2**num_bits:
            break
        candidate_bits = [
            [bit for bit in range(64) if bit % num_blocks not in excluded_blocks]
            for excluded_blocks in combinations(range(num_blocks), max_distance)
        ]
        if min(map(len, candidate_bits)) >= num_bits:
            masks = [
                sum(1 << bit for bit in positions[:num_bits])
                for positions in candidate_bits
            ]
            return np.array(masks, np.uint64).view(np.int64).tolist()
    return [0]


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    edge_buffer, num_edges = [], 0
    for batch in batches:
        for tile_pair in zip(*batch.columns):
            for edges in _find_close_pairs(
                *(tile.values.to_numpy() for tile in tile_pair), max_distance
            ):
                edge_buffer.append(edges)
                num_edges += len(edges)
                if num_edges >= _MAX_BUFFERED_EDGES:
                    yield _build_spanning_forest(edge_buffer)
                    edge_buffer, num_edges = [], 0
    if num_edges:
        yield _build_spanning_forest(edge_buffer)


def _find_close_pairs(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield pairs within `max_distance`, comparing two tiles in chunks that fit the CPU cache."""
    chunk_size = max(1, _PAIRS_PER_STEP // len(right))
    for offset in range(0, len(left), chunk_size):
        chunk = left[offset : offset + chunk_size]
        distances = np.bitwise_count((chunk[:, None] ^ right).view(np.uint64))
        matches = np.flatnonzero(distances <= max_distance)
        if len(matches):
            pairs = np.column_stack(
                [chunk[matches // len(right)], right[matches % len(right)]]
            )
            yield pairs[pairs[:, 0] != pairs[:, 1]]


def _build_spanning_forest(edge_batches: list[np.ndarray]) -> pa.RecordBatch:
    roots = merge_nodes(
        pd.DataFrame(np.concatenate(edge_batches), columns=["src", "dst"])
    )
    edges = roots[roots["node"] != roots["root"]]
    return pa.record_batch(
        {"src": edges["node"].to_numpy(), "dst": edges["root"].to_numpy()}
    )
