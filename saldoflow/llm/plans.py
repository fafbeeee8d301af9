"""Entry points that run each corpus operator on its full table, given `(spark, data_dir)`.

See each operator's docstring for how it handles nulls, duplicate rows and empty tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saldoflow.llm import (
    html_extraction,
    language,
    mixing,
    neighbours,
    pieces,
    recipe,
    sharding,
    toxicity,
)
from saldoflow.llm.batches import sanitize_utf8
from saldoflow.llm.tables import in_fold, read_table

NUM_SHARDS = 16
QUERY_STRIDE = 100


def extract_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's article text and its length in characters."""
    articles = html_extraction.extract_main_text(read_table(spark, data_dir, "pages"))
    return articles.withColumn("n_chars", F.length("text").cast("long"))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being high quality. A third of the labels is held out."""
    docs = read_table(spark, data_dir, "documents")
    classifier = recipe.fit_quality_classifier(
        docs, read_table(spark, data_dir, "labels")
    )
    return _score_documents(
        docs, classifier.score(F.col("text")), recipe.is_quality_holdout()
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's most likely language. A fifth of the documents is held out."""
    docs = read_table(spark, data_dir, "documents")
    is_holdout = in_fold(5, 0)
    prediction = language.train_language_classifier(docs.filter(~is_holdout)).identify(
        F.col("text")
    )
    return docs.select(
        "doc_id", is_holdout.alias("held_out"), prediction.alias("found")
    ).selectExpr("doc_id", "held_out", "found.language AS lang_pred", "found.score")


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being toxic. A fifth of the documents is held out."""
    docs = read_table(spark, data_dir, "documents")
    is_holdout = in_fold(5, 0)
    labels = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "toxic AS label"
    )
    classifier = toxicity.train_toxicity_classifier(
        docs.filter(~is_holdout), labels.filter(~is_holdout)
    )
    return _score_documents(docs, classifier.score(F.col("text")), is_holdout)


def encode_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    round_trip = pieces.load_tokenizer().round_trip(F.col("text"))
    return (
        read_table(spark, data_dir, "documents")
        .select("doc_id", "text", round_trip.alias("trip"))
        .select(
            "doc_id",
            F.col("trip.ids").alias("piece_ids"),
            F.size("trip.ids").cast("long").alias("n_pieces"),
            (F.col("trip.decoded") == sanitize_utf8(F.col("text"))).alias("round_trip"),
        )
    )


def find_nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of every hundredth embedding, searching all embeddings."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0)
    return neighbours.nearest_neighbours(vectors, queries, k=10).neighbours


def find_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its canonical copy, the number of copies and its text's SHA-256."""
    dedup_results = recipe.exact_duplicates(read_table(spark, data_dir, "documents"))
    return dedup_results.withColumn("text_sha256", F.lower(F.hex("sha256"))).drop(
        "sha256"
    )


def assign_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, and its shard after scaling out by one shard.

    `law` is always `key`: the assignment depends only on the id and the number of shards. `size`
    is the text's length in bytes plus one for a separator.
    """
    content = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(content).cast("long") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    rebalanced_shard = sharding.rendezvous_shard(
        F.col("doc_id"), sharding.equal_weights(NUM_SHARDS + 1)
    )
    assigned = sharding.assign_shards(docs, sharding.equal_weights(NUM_SHARDS))
    return assigned.withColumn("grown_shard", rebalanced_shard)


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its source's target and the word count it contributes to the mix."""
    return mixing.build_mix_report(
        recipe.plan_source_mix(read_table(spark, data_dir, "documents"))
    )


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its SimHash, as 16 hex digits, and the smallest id in its cluster."""
    clusters = recipe.near_duplicates(read_table(spark, data_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def _score_documents(docs: DataFrame, score: Column, is_holdout: Column) -> DataFrame:
    scores = docs.select("doc_id", is_holdout.alias("held_out"), score.alias("score"))
    return scores.withColumn(
        "predicted", (F.col("score") >= recipe.THRESHOLD).cast("int")
    )
