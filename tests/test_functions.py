"""Example-based and property-based tests for column expressions."""

import re
from datetime import date
from decimal import Decimal
from itertools import product
from xml.etree import ElementTree

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from saldoflow.functions.check_digits import account_status
from saldoflow.functions.formatting import date_text, money_text
from saldoflow.functions.keys import fold_key, name_key
from saldoflow.functions.parsing import parse_amount, parse_date, parse_line_no
from saldoflow.functions.xml import Element, LeafElement

large_batch_settings = settings(
    max_examples=5, deadline=None, database=None, derandomize=True
)


def batches_of(strategy):
    return st.lists(strategy, min_size=40, max_size=80)


def apply(spark, function, values, arrow_type=pa.string()):
    df = spark.createDataFrame(pa.table({"value": pa.array(list(values), arrow_type)}))
    return [row[0] for row in df.select(function(F.col("value"))).collect()]


def assert_function_outputs(spark, function, expected, arrow_type=pa.string()):
    assert dict(zip(expected, apply(spark, function, expected, arrow_type))) == expected


def test_parse_amount_accepts_supported_formats(spark):
    values = {
        "1234.56": "1234.56",
        "1 234,56": "1234.56",
        "1,234,567.89": "1234567.89",
        "-1.234.567,89": "-1234567.89",
        "1,234": "1.234",
        "+ .5": "0.5",
        "5,": "5",
        "0.00005": "0.0001",
        "-0.00005": "-0.0001",
        "999999999999999.9999": "999999999999999.9999",
    }
    assert_function_outputs(
        spark, parse_amount, {text: Decimal(value) for text, value in values.items()}
    )


def test_parse_amount_returns_null_for_invalid_input(spark):
    texts = [
        None,
        "",
        ".",
        "-",
        "abc",
        "1e3",
        "1,234,567",
        "1.2,3.4",
        "(5)",
        "5-",
        "1\xa0000",
    ]
    assert_function_outputs(
        spark,
        parse_amount,
        dict.fromkeys([*texts, "12\n", "٣", "999999999999999.99995"]),
    )


def test_parse_amount_matches_reference_on_short_strings(spark):
    def reference_parse_amount(text):
        without_spaces = text.replace(" ", "")
        thousands_sep = (
            ","
            if re.search(r",.*\.", without_spaces)
            else "." if re.search(r"\..*,", without_spaces) else ""
        )
        normalized = without_spaces.replace(thousands_sep, "").replace(",", ".")
        return (
            Decimal(normalized)
            if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)", normalized)
            else None
        )

    texts = [
        "".join(chars)
        for length in range(6)
        for chars in product("07+-., ", repeat=length)
    ]
    assert_function_outputs(
        spark, parse_amount, {text: reference_parse_amount(text) for text in texts}
    )


def test_parse_date_accepts_supported_formats(spark):
    texts = [
        "20240401",
        "2024-04-01",
        "2024/04_01",
        "2024 04 01",
        "01.04.2024",
        "1-4-2024",
    ]
    assert_function_outputs(spark, parse_date, dict.fromkeys(texts, date(2024, 4, 1)))
    assert_function_outputs(
        spark,
        parse_date,
        {"17530101": date(1753, 1, 1), "31/12/9999": date(9999, 12, 31)},
    )


def test_parse_date_returns_null_for_invalid_input(spark):
    texts = [
        None,
        "",
        "31.02.2024",
        "20241301",
        "2024.4.1",
        "01.04.24",
        " 1.4.2024",
        "2024-04",
    ]
    out_of_range = ["17521231", "1.1.1752", "40000101", "0.1.2024"]
    assert_function_outputs(spark, parse_date, dict.fromkeys(texts + out_of_range))


def test_parse_line_no(spark):
    valid_cases = {
        " 007 ": 7,
        "+1": 1,
        "-2147483648": -(2**31),
        "2147483647": 2**31 - 1,
    }
    invalid_cases = dict.fromkeys([None, "", "1.0", "1 2", "\t1", "2147483648"])
    assert_function_outputs(spark, parse_line_no, valid_cases | invalid_cases)


def test_money_is_rounded_half_away_from_zero(spark):
    values = {"1000": "1000.00", "-0.5": "-0.50", "1.005": "1.01", "-1.005": "-1.01"}
    expected = {
        Decimal(value): text for value, text in {**values, "-0.004": "0.00"}.items()
    }
    assert_function_outputs(
        spark, money_text, {**expected, None: ""}, pa.decimal128(19, 4)
    )


def test_key_normalization(spark):
    assert_function_outputs(spark, fold_key, {None: "", " pl1  ": " PL1", "ł\t": "Ł\t"})
    assert_function_outputs(
        spark, name_key, {None: None, "   ": None, " Żuk   i  SYN ": "żuk i syn"}
    )


def test_account_check_digits(spark):
    expected = {
        "PL61109010140000071219812874": "valid",
        "PL61109010140000071219812875": "bad_check",
        "pl61109010140000071219812874": "bad_format",
        "": "bad_format",
    }
    assert_function_outputs(spark, account_status, expected)


@large_batch_settings
@given(
    batches_of(st.decimals(-(10**14), 10**14, places=2)),
    batches_of(st.dates(date(1753, 1, 1), date(3999, 12, 31))),
)
def test_formatting_and_parsing_round_trip(spark, amounts, dates):
    money_type = pa.decimal128(19, 4)
    assert (
        apply(spark, lambda value: parse_amount(money_text(value)), amounts, money_type)
        == amounts
    )
    assert (
        apply(spark, lambda value: parse_date(date_text(value)), dates, pa.date32())
        == dates
    )


@large_batch_settings
@given(batches_of(st.text("aż📦 \t\r\n&<>\"']\x00\x0b\x85" + chr(0xFFFE), max_size=10)))
def test_xml_round_trip_preserves_valid_characters(spark, texts):
    element = Element("outer", LeafElement("inner", "value"))
    rendered = apply(spark, lambda _: element.render(), texts)
    sanitized = [text.translate(dict.fromkeys([0, 0x0B, 0xFFFE])) for text in texts]
    assert [
        ElementTree.fromstring(xml).findtext("inner") for xml in rendered
    ] == sanitized
