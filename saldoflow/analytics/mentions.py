"""Extract all names, accounts, tax ids, documents and periods mentioned in line descriptions."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldoflow.functions.keys import normalize_key_columns, null_to_empty

_STARTS = "(?i)(?<![a-z0-9])"
_ENDS = "(?![a-z0-9])"


class MentionPattern(NamedTuple):
    """A regex whose first group captures the raw mention, and a function to normalize it."""

    pattern: str
    normalize: Callable[[Column], Column]


MENTION_PATTERNS = {
    "name": MentionPattern(
        r"(?:odbiorca:|na rzecz |dla |kart[ąĄ] )([^;\n]*)", lambda text: F.trim(text)
    ),
    "account": MentionPattern(
        r"(?:PL)?(\d{26}|\d\d(?: \d{4}){6})" + _ENDS,
        lambda text: F.concat(F.lit("PL"), F.replace(text, F.lit(" "))),
    ),
    "tax_id": MentionPattern(
        r"NIP[: ]*(?:PL)?(\d(?:-?\d){9})" + _ENDS,
        lambda text: F.replace(text, F.lit("-")),
    ),
    "document": MentionPattern(r"(F[ZSV](?:/\d+)++|K\d+)", F.upper),
    "period": MentionPattern(
        r"(?<!/)((?:0[1-9]|1[0-2])/20\d\d)(?!/)" + _ENDS,
        lambda text: F.regexp_replace(text, "(..)/(....)", "$2-$1-01"),
    ),
}


def extract_mentions(descriptions: DataFrame) -> DataFrame:
    """Return one row per mention, with its `kind`, `mention_no` within that kind, and `value`.

    Each pattern is matched independently against the full text, so additional accounts or tax ids
    on the same line, which matter for audits, are also returned.
    """
    matches_by_kind = [
        F.struct(
            F.lit(kind).alias("kind"),
            F.transform(
                F.regexp_extract_all("description", F.lit(_STARTS + mention.pattern)),
                mention.normalize,
            ).alias("found"),
        )
        for kind, mention in MENTION_PATTERNS.items()
    ]
    key_cols = [
        "delivery_id",
        *normalize_key_columns("statement_no"),
        null_to_empty("line_no").alias("line_no"),
    ]
    return (
        descriptions.select(*key_cols, F.inline(F.array(*matches_by_kind)))
        .select("*", F.posexplode("found").alias("index", "value"))
        .selectExpr(
            "* EXCEPT (found, index, value)", "index + 1 AS mention_no", "value"
        )
    )
