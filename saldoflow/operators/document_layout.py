"""The layout of the XML audit file for one bank statement.

Element names, their order, the form codes and the namespace URIs are fixed by the format.
"""

from __future__ import annotations

from pyspark.sql import Column

from saldoflow.functions.formatting import date_text, midnight_text, money_text
from saldoflow.functions.xml import Element, LeafElement

ROOT_TAG = "tns:JPK"
NAMESPACES = {
    "tns": "http://jpk.mf.gov.pl/wzor/2016/03/09/03092//",
    "etd": "http://crd.gov.pl/xml/schematy/dziedzinowe/mf/2016/01/25/eD/DefinicjeTypy/",
    "kck": "http://crd.gov.pl/xml/schematy/dziedzinowe/mf/2013/05/23/eD/KodyCECHKRAJOW/",
    "xsd": "http://www.w3.org/2001/XMLSchema",
}
FORM_CODE = "JPK_WB"
SYSTEM_CODE = "JPK_WB (1)"
SCHEMA_VERSION = "1-0"
FORM_VARIANT = "1"
COUNTRY_CODE = "PL"
FIRST_FILING = 1
CORRECTION = 2


def _as_text(value: Column) -> Column:
    return value.cast("string")


FILING_HEADER = Element(
    "tns:Naglowek",
    LeafElement(
        "tns:KodFormularza",
        "form_code",
        _as_text,
        attributes={"wersjaSchemy": SCHEMA_VERSION, "kodSystemowy": SYSTEM_CODE},
    ),
    LeafElement("tns:WariantFormularza", "form_variant", _as_text),
    LeafElement("tns:CelZlozenia", "filing_purpose", _as_text),
    LeafElement("tns:DataWytworzeniaJPK", "generated_at", _as_text),
    LeafElement("tns:DataOd", "date_from", midnight_text),
    LeafElement("tns:DataDo", "date_to", midnight_text),
    LeafElement("tns:DomyslnyKodWaluty", "currency"),
    LeafElement("tns:KodUrzedu", "tax_office"),
)
IDENTITY = Element(
    "tns:IdentyfikatorPodmiotu",
    LeafElement("etd:NIP", "tax_id"),
    LeafElement("etd:PelnaNazwa", "entity_name"),
    LeafElement("etd:REGON", "registry_id"),
)
ADDRESS = Element(
    "tns:AdresPodmiotu",
    LeafElement("etd:KodKraju", "country_code", _as_text),
    LeafElement("etd:Wojewodztwo", "province"),
    LeafElement("etd:Powiat", "county"),
    LeafElement("etd:Gmina", "municipality"),
    LeafElement("etd:Ulica", "street"),
    LeafElement("etd:NrDomu", "house_no"),
    LeafElement("etd:NrLokalu", "unit_no"),
    LeafElement("etd:Miejscowosc", "city"),
    LeafElement("etd:KodPocztowy", "postcode"),
    LeafElement("etd:Poczta", "post_office"),
)
OWNER = Element("tns:Podmiot1", IDENTITY, ADDRESS)
ACCOUNT = Element("tns:NumerRachunku", LeafElement("tns:NumerRachunku", "account_no"))
BALANCES = Element(
    "tns:Salda",
    LeafElement("tns:SaldoPoczatkowe", "opening_balance", money_text),
    LeafElement("tns:SaldoKoncowe", "closing_balance", money_text),
)
STATEMENT_LINE = Element(
    "tns:WyciagWiersz",
    LeafElement("tns:NumerWiersza", "line_no", _as_text),
    LeafElement("tns:DataOperacji", "op_date", date_text),
    LeafElement("tns:NazwaPodmiotu", "counterparty", optional=True),
    LeafElement("tns:OpisOperacji", "description"),
    LeafElement("tns:KwotaOperacji", "amount", money_text),
    LeafElement("tns:SaldoOperacji", "balance_after", money_text),
)
CONTROL_TOTALS = Element(
    "tns:WyciagCtrl",
    LeafElement("tns:LiczbaWierszy", "line_count", _as_text),
    LeafElement("tns:SumaObciazen", "debit_total", money_text),
    LeafElement("tns:SumaUznan", "credit_total", money_text),
)

# The sections between the root's start tag and the first line, in order.
LEADING_SECTIONS = {
    "filing": FILING_HEADER,
    "owner": OWNER,
    "account": ACCOUNT,
    "balances": BALANCES,
}
