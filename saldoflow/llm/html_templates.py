"""Infer page templates from equivalence classes (Arasu and Garcia-Molina, 2003).

A token's occurrence vector holds its count on each page of a host. Tokens generated by the same
part of a template have equal vectors and form a class. A class is valid if its tokens always
appear in the same order and its spans nest with those of the other classes. The valid classes make
up the template, and the content between their tokens is data.

Vectors are never materialised. Each occurrence adds its page's 64-bit hash to a sum, and equal sums
are treated as equal vectors. This needs no sampling and allows partial aggregation for any host size.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import fields

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from saldoflow.llm.batches import iter_text_chunks
from saldoflow.llm.html_article import extract_article_blocks
from saldoflow.llm.html_classes import TemplateToken, Template
from saldoflow.llm.html_page import ROOT_ROLE, PageParser
from saldoflow.scaling.combine import skew_safe_join
from saldoflow.scaling.scratch import materialize

_TEMPLATE_CACHE_SIZE = 64
_OCCURRENCE_TYPE = pa.struct(
    {"token": pa.int64(), "role": pa.int64(), "chars": pa.int32(), "nth": pa.int32()}
)
_OUTLINE_SCHEMA = pa.schema(
    {
        "host": pa.int64(),
        "page": pa.int64(),
        "story": pa.int32(),
        "tokens": pa.list_(_OCCURRENCE_TYPE),
    }
)


def infer_templates(pages_df: DataFrame, min_support: float) -> DataFrame:
    """Return `host` and `template` from pages with `html` and the hash columns `host` and `page`.

    A class must occur on at least two pages and on `min_support` of its host's pages. This bounds a
    template at `1 / min_support` times the token count of an average page, regardless of host size.
    """
    pages_df = pages_df.select("host", "page", "html")
    outlines_df = materialize(
        pages_df.mapInArrow(_build_outlines, from_arrow_schema(_OUTLINE_SCHEMA)),
        "outlines",
    )
    tokens_df = materialize(_find_frequent_tokens(outlines_df, min_support), "classes")

    token_streams_df = outlines_df.select("host", F.col("tokens.token").alias("tokens"))
    violations_df = (
        skew_safe_join(token_streams_df, _group_by_host(tokens_df), ["host"])
        .mapInArrow(_find_invalid_classes, "host long, class_id long")
        .groupBy("host", "class_id")
        .agg(F.count("*").alias("faults"))
    )
    # Tolerate a few outlier pages. Split each invalid class into one class per role.
    resolved_class_id = F.expr(
        "if(faults > pages / 10, xxhash64(class_id, role), class_id)"
    )
    return _group_by_host(
        skew_safe_join(
            tokens_df, violations_df, ["host", "class_id"], "left"
        ).withColumn("class_id", resolved_class_id)
    )


def iter_templates(batch: pa.RecordBatch) -> Iterator[Template]:
    """Yield the template for each row of a batch joined to the output of `infer_templates`."""
    cache: dict[int, Template] = {}
    for host, members in zip(batch["host"].to_pylist(), batch["template"]):
        if host not in cache:
            if len(cache) == _TEMPLATE_CACHE_SIZE:
                cache.clear()
            cache[host] = Template(
                TemplateToken(**member) for member in members.as_py() or ()
            )
        yield cache[host]


def _build_outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce each page to its token occurrences, dropping the text.

    `story` hashes each page into one of 64 buckets by the longest block of its candidate article,
    so that duplicates of an article are counted only once.
    """
    parser = PageParser()
    for batch in batches:
        for chunk in iter_text_chunks(batch["html"]):
            rows = batch[chunk].to_pylist()
            for row in rows:
                page = parser.parse(row["html"])
                token_counts = Counter()
                candidate_blocks = extract_article_blocks(page, Template())
                longest_block = max(
                    candidate_blocks, key=lambda block: block.own_chars, default=None
                )
                row["story"], row["tokens"] = (
                    longest_block.tokens[0] % 64 if longest_block else 0
                ), []
                for token, role, chars in page.tokens:
                    token_counts[token] += 1
                    row["tokens"].append((token, role, chars, token_counts[token]))
            yield pa.RecordBatch.from_pylist(rows, _OUTLINE_SCHEMA)


def _find_frequent_tokens(outlines_df: DataFrame, min_support: float) -> DataFrame:
    """Return `host`, `pages` and the `TemplateToken` fields. `class_id` hashes the occurrence vector."""
    occurrences_df = outlines_df.selectExpr(
        "host", "page", "story", "posexplode(tokens) AS (place, at)"
    )
    token_stats_df = occurrences_df.groupBy("host", "at.role", "at.token").agg(
        F.expr("xxhash64(sum(CAST(page AS decimal(28, 0)))) AS class_id"),
        F.expr("count_if(at.nth = 1) AS pages"),
        F.expr("sum(if(at.nth = 1, place, 0)) AS place"),
        F.expr("bit_count(bit_or(shiftleft(1L, story))) AS stories"),
        F.expr("count(*) < count_if(at.nth = 1) * max(at.nth) AS repeats"),
        F.expr("sum(at.chars) AS chars"),
    )
    # Only the length matters for text that occurs on a single page, so aggregate it by role.
    stats_expr = "struct(token, class_id, pages, place, stories, repeats)"
    aggregated_df = materialize(
        token_stats_df.groupBy(
            "host", "role", F.expr(f"if(pages > 1, {stats_expr}, NULL) AS recurring")
        ).agg(
            F.expr("sum(chars) AS chars"),
            F.expr("sum(if(stories = 1, chars, 0)) AS fresh_chars"),
        ),
        "tokens",
    )
    recurring_df = aggregated_df.where("recurring IS NOT NULL").select(
        "host", "role", "recurring.*"
    )
    hosts_df = recurring_df.where(F.col("token") == ROOT_ROLE).selectExpr(
        "host", "pages AS host_pages"
    )
    frequent_df = skew_safe_join(recurring_df, hosts_df, ["host"]).where(
        F.expr("pages / host_pages") >= min_support
    )
    length_cols = ("chars", "fresh_chars")
    role_totals_df = aggregated_df.groupBy("host", "role").agg(
        *(F.sum(name).alias(name) for name in length_cols)
    )
    return skew_safe_join(frequent_df, role_totals_df, ["host", "role"]).withColumns(
        {name: F.col(name) / F.col("pages") for name in length_cols}
    )


def _group_by_host(tokens_df: DataFrame) -> DataFrame:
    """Collect tokens per host, materialised so Spark knows the size and broadcasts only if small."""
    token_struct = F.struct(*(field.name for field in fields(TemplateToken)))
    templates_df = tokens_df.groupBy("host").agg(
        F.collect_list(token_struct).alias("template")
    )
    return materialize(templates_df, "templates")


def _find_invalid_classes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema({"host": pa.int64(), "class_id": pa.int64()})
    for batch in batches:
        pages = zip(batch["host"].to_pylist(), batch["tokens"], iter_templates(batch))
        violations = [
            {"host": host, "class_id": class_id}
            for host, tokens, template in pages
            for class_id in template.misnested_classes(
                tokens.values.to_numpy().tolist()
            )
        ]
        yield pa.RecordBatch.from_pylist(violations, schema)
