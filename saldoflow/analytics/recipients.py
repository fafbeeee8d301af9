"""Parse structured recipient details from free-text line descriptions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldoflow.functions.keys import normalize_key_columns, null_to_empty

# Maps each payment kind to a regex for the Polish keywords that start its description.
PAYMENT_KIND_PATTERNS = {
    "card_payment": "transakcja kart|p[łl]atno[śs][ćc] kart",
    "sales_invoice": "nale[żz]no[śs][ćc]",
    "purchase": "faktura|zap[łl]ata|zakup|us[łl]uga",
    "incoming_payment": "wp[łl]yw|wp[łl]ata",
    "payout": "wyp[łl]ata",
    "transfer": "przelew",
    "salary": "pobory|wynagrodzenie|pensja",
    "tax": "zaliczka podatkowa|podatek|sk[łl]adka",
    "rent": "czynsz|najem",
    "utilities": r"(?:energia|gaz|woda)\b",
    "fee": "prowizja|op[łl]ata|abonament",
    "interest": "odsetki",
    "refund": "zwrot",
    "settlement": "rozliczenie|rozrachunek",
    "balance_confirmation": "potwierdzenie salda",
}

# Abbreviated Polish legal forms used as company name suffixes.
_LEGAL_FORM_PATTERN = r"(?:sp\. ?z ?o\. ?o\.?|sp\. ?[jkp]\.?|s\. ?[ac]\.?)(?!\p{L})"
# A name is the sequence of capitalised words that follows one of these prefixes.
_NAME_PREFIX_PATTERN = r"(?iu:\b(?:kart[ąa]|dla|na rzecz|od|odbiorca:?)) "
_NAME_WORD_PATTERN = r"(?!(?:NIP|PL\d|[A-Z]+/|\p{L}+:))\p{Lu}[\p{L}\p{M}\d'-]*"
_NAME_PATTERN = rf"{_NAME_WORD_PATTERN}(?: (?!(?i:{_LEGAL_FORM_PATTERN}))(?:[i&] )?{_NAME_WORD_PATTERN})*+(?: (?i:{_LEGAL_FORM_PATTERN}))?"

# Optional fields to extract from a description; the first capture group is the value. The patterns
# avoid a leading word boundary, which is slow to evaluate at every character.
DETAIL_PATTERNS = {
    "recipient_account": r"((?:[A-Z]{2}\d|\d(?<!\w\d))\d(?: ?\d{4}){6})\b",
    "recipient_tax_id": r"NIP:? ?(\d(?:-?\d){9})\b",
    "invoice_no": r"(F(?<!\wF)[A-Z]{0,2}(?:/\d+)++)",
    "agreement_no": r"(?i)umow[ay] (?:nr )?([A-Z]*\d[\w/]*)",
    "order_no": r"(?i)(?:zam[óÓo]wieni[ae]|wg) (?:nr )?(\d+)",
    "meter_no": r"(?i)licznik (?:nr )?(\d+)",
    "billing_period": r" ((?:0[1-9]|1[0-2])/\d{4})(?![\w/])",
}


def derive_recipient_details(raw_lines: DataFrame) -> DataFrame:
    """Return one row per staged line with the payment kind, recipient and recipient identifiers.

    `recipient_name` is parsed from the description, falling back to the counterparty field, and
    `name_source` records which was used. Fields not found in the text are null.
    """
    text = F.col("text")
    kind_exprs = [
        F.when(text.rlike(rf"(?iu)\A(?:{keywords})"), kind)
        for kind, keywords in PAYMENT_KIND_PATTERNS.items()
    ]
    extracted = raw_lines.withColumn(
        "text", _normalize_whitespace("description")
    ).select(
        "delivery_id",
        *normalize_key_columns("statement_no"),
        *(null_to_empty(column).alias(column) for column in ("line_no", "description")),
        F.coalesce(*kind_exprs, F.lit("other")).alias("payment_kind"),
        _extract_or_null(text, f"{_NAME_PREFIX_PATTERN}({_NAME_PATTERN})").alias(
            "described_name"
        ),
        F.nullif(_normalize_whitespace("counterparty"), F.lit("")).alias("given_name"),
        *(
            _extract_or_null(text, pattern).alias(name)
            for name, pattern in DETAIL_PATTERNS.items()
        ),
    )

    recipient_name = F.coalesce("described_name", "given_name")
    name_source = F.when(F.isnotnull("described_name"), "description").when(
        F.isnotnull("given_name"), "counterparty"
    )
    return extracted.withColumns(
        {
            "recipient_name": recipient_name,
            "name_source": name_source,
            "legal_form": F.lower(
                _extract_or_null(recipient_name, rf"(?i) ({_LEGAL_FORM_PATTERN})\z")
            ),
            "recipient_account": F.replace("recipient_account", F.lit(" ")),
            "recipient_tax_id": F.replace("recipient_tax_id", F.lit("-")),
            "billing_period": F.regexp_replace(
                "billing_period", r"(\d+)/(\d+)", "$2-$1"
            ),
        }
    ).drop("described_name", "given_name")


def _normalize_whitespace(column: str) -> Column:
    return F.trim(F.regexp_replace(column, r"[\s\p{Cntrl}\xA0]+", " "))


def _extract_or_null(text: Column, pattern: str) -> Column:
    return F.nullif(F.regexp_extract(text, pattern, 1), F.lit(""))
