"""Five-stage pipeline that turns raw documents into a tokenised training mix.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory, and processes
the full output of the previous stage. All stages except the last preserve the columns of `docs`,
regardless of their names. Empty input produces empty output, and null text is treated as empty.

    spark-submit corpus_pipeline.py --tables data --save tokens
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldoflow.llm import recipe
from saldoflow.llm.mixing import build_mixed_stream
from saldoflow.llm.pieces import load_tokenizer
from saldoflow.llm.tables import filter_documents_by_id, read_table
from saldoflow.scaling.scratch import materialize
from saldoflow.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by the quality classifier. Keep all rows if no document is labelled."""
    classifier = recipe.fit_quality_classifier(
        docs, read_table(spark, sf_dir, "labels")
    )
    return docs.filter(classifier.score(F.col("text")) >= recipe.THRESHOLD)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the largest id and one row per id. Null-id rows are kept."""
    return filter_documents_by_id(docs, recipe.exact_duplicates(docs).filter("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per SimHash cluster, choosing the smallest id. Null-id rows are kept."""
    return filter_documents_by_id(
        docs, recipe.near_duplicates(docs).filter("doc_id = component_id")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the ordered training stream, including each row up to twice according to the mix plan.

    Null sources and ids are treated as regular values. Documents with no words are excluded.
    """
    return build_mixed_stream(docs, recipe.plan_source_mix(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `piece_ids` and `n_pieces`, overwriting those columns if they exist."""
    encoded = docs.withColumn("piece_ids", load_tokenizer().encode(F.col("text"))).drop(
        "text"
    )
    return encoded.withColumn("n_pieces", F.size("piece_ids").cast("long"))


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing intermediate results as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, last_stage) = STAGES
    for name, stage in upstream_stages:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return last_stage(spark, docs, sf_dir)


if __name__ == "__main__":
    parser = ArgumentParser(
        description="From raw documents to a tokenised training mix."
    )
    parser.add_argument(
        "--tables", required=True, help="folder with documents and labels"
    )
    parser.add_argument(
        "--save", required=True, help="new folder for the result as Parquet"
    )
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.save)
