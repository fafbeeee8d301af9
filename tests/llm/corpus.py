"""Helpers for building small synthetic text corpora in tests."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
LABELS_SCHEMA = "doc_id long, label int"
SYLLABLES = {
    "north": "ka ri to mu sen la vi ko nen ta".split(),
    "south": "ba do gú ez mi ño ra te lo an".split(),
    "east": "ка ри то му сен ла ви ко да ну".split(),
}
# Column names that collide with the operators' internal columns or that need quoting.
CONFLICTING_COLUMNS = (
    "row id key draw copy entry queue size position score label host a.b `c".split()
)


def random_words(rng, num_words, lang="north"):
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def random_text(seed, num_words=80, lang="north"):
    return (
        " ".join(random_words(random.Random(seed), num_words, lang)).capitalize() + "."
    )


def junk(seed):
    """Return low-quality text: symbol spam, uppercase with exclamations, or one repeated word."""
    words = random_words(random.Random(seed), 80)
    return ["$$$ ".join(words), "!! ".join(words).upper(), " ".join(words[:1] * 80)][
        seed % 3
    ]


def table(spark, schema, rows):
    """Create a DataFrame from tuples. Omitted trailing columns are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def make_documents(spark, rows):
    return table(spark, DOCUMENTS_SCHEMA, rows)


def with_conflicting_columns(df):
    return df.select("*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def write_tables(output_dir, **tables):
    for name, df in tables.items():
        pq.write_table(df.toArrow(), output_dir / f"{name}.parquet")
    return str(output_dir)


def uses_python_udf(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("Python", "Pandas", "Arrow"))
