"""Extract the main text of web pages using templates inferred per host."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldoflow.llm.batches import sanitize_utf8
from saldoflow.llm.html_article import article_text
from saldoflow.llm.html_page import PageParser
from saldoflow.llm.html_templates import infer_templates, iter_templates
from saldoflow.scaling.combine import skew_safe_join

_HOST_PATTERN = r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*)"


def extract_main_text(pages_df: DataFrame, min_support: float = 0.1) -> DataFrame:
    """Return `page_id`, `url` and the article `text` for each row of `page_id`, `url`, `html`.

    The text has one line per block, with character references decoded and whitespace collapsed.
    Content on at least `min_support` of a host's pages is a candidate for its template. Pages are
    scanned twice, and are shuffled only if the templates are too large for Spark to broadcast.

    Null or empty HTML and pages without an article produce empty text. Malformed or truncated markup
    is parsed on a best-effort basis. A page with no host, or the only page of its host, is scored on
    its own structure. Duplicate rows and null IDs are preserved, and ties between containers go to
    the first. Other columns are ignored, and empty input produces an empty result.
    """
    host = F.regexp_extract(F.lower(F.col("url").cast("string")), _HOST_PATTERN, 1)
    keyed_df = pages_df.select(
        "page_id",
        F.col("url").cast("string"),
        F.when(host != "", F.xxhash64(host)).alias("host"),
        F.xxhash64("page_id", "url", "html").alias("page"),
        sanitize_utf8(F.col("html")).alias("html"),
    )
    templates_df = infer_templates(
        keyed_df.filter(F.col("host").isNotNull()), min_support
    )
    schema = keyed_df.select("page_id", "url").schema.add("text", "string")
    return skew_safe_join(
        keyed_df.drop("page"), templates_df, ["host"], "left"
    ).mapInArrow(_extract_articles, schema)


def _extract_articles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parser = PageParser()
    for batch in batches:
        pages = (parser.parse(html.as_py()) for html in batch["html"])
        texts = pa.array(map(article_text, pages, iter_templates(batch)), pa.string())
        yield batch.select(["page_id", "url"]).append_column("text", texts)
