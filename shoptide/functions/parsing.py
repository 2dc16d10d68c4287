"""Strict parsers for text fields. Each returns null for invalid input.

Spark's casts tolerate whitespace, fractions and partial dates. Those indicate a broken feed,
so every cast is guarded by an exact format check.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_EPOCH_SECONDS = 2**32 - 1

_YEARS_1970_TO_2105 = "(?:19[7-9][0-9]|20[0-9][0-9]|210[0-5])"
_TIME_FIELDS = {
    "yyyy": _YEARS_1970_TO_2105,
    "MM": "[01][0-9]",
    "dd": "[0-3][0-9]",
    "HH": "(?:[01][0-9]|2[0-3])",
    "mm": "[0-5][0-9]",
    "ss": "[0-5][0-9]",
}


def _is_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse an optional sign followed by ASCII digits. The value must fit ``data_type``."""
    return F.when(_is_full_match(text, "[+-]?[0-9]+"), text.try_cast(data_type))


def parse_epoch_seconds(text: Column) -> Column:
    """Parse epoch seconds within the unsigned 32-bit range."""
    return F.when(
        text.try_cast("bigint").between(0, MAX_EPOCH_SECONDS), parse_integer(text)
    )


def amount(text: Column) -> Column:
    """Parse a monetary amount (up to 12 digits and 2 decimals) as an exact decimal, so sums are order-independent."""
    return F.when(
        _is_full_match(text, r"[+-]?[0-9]{1,12}(?:\.[0-9]{1,2})?"),
        text.try_cast("decimal(14, 2)"),
    )


def parse_datetime_to_epoch(text: Column, fmt: str, utc_offset: int = 0) -> Column:
    """Parse a datetime from 1970 to 2105 at a fixed UTC offset into epoch seconds. It must match ``fmt`` exactly."""
    pattern = re.sub("[A-Za-z]+", lambda match: _TIME_FIELDS[match.group()], fmt)
    as_utc = F.try_to_timestamp(
        F.concat(F.when(_is_full_match(text, pattern), text), F.lit("Z")),
        F.lit(fmt + "X"),
    )
    return F.unix_seconds(as_utc) - utc_offset
