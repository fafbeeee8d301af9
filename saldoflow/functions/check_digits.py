"""Check digit validation for account numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ACCOUNT_PATTERN = r"\A[A-Z]{2}\d{26}\z"


def account_status(account_no: Column) -> Column:
    """Classify a 28-character IBAN (ISO 13616) as `valid`, `bad_check` or `bad_format`.

    The mod-97 check moves the first four characters to the end and maps A-Z to 10-35. The result
    has 30 digits, so it fits in a single decimal.
    """
    country_digits = [
        F.conv(account_no.substr(position, 1), 36, 10) for position in (1, 2)
    ]
    rotated = F.concat(
        account_no.substr(5, 24), *country_digits, account_no.substr(3, 2)
    )
    return (
        F.when(~account_no.rlike(_ACCOUNT_PATTERN), "bad_format")
        .when(rotated.try_cast("decimal(30,0)") % 97 == 1, "valid")
        .otherwise("bad_check")
    )
