"""Strict parsers for numeric strings. Invalid input returns null regardless of ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def regexp_full_match(text: Column, pattern: str) -> Column:
    """Check whether all of ``text`` matches a regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_int(text: Column) -> Column:
    """Parse a 32-bit integer. Unlike a cast, this rejects whitespace and fractional parts."""
    return F.when(regexp_full_match(text, "[+-]?[0-9]+"), text.try_cast("int"))


def parse_decimal(text: Column) -> Column:
    """Parse a plain decimal as a double. Exponents, ``NaN`` and ``Infinity`` return null."""
    return F.when(
        regexp_full_match(text, r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)"),
        text.try_cast("double"),
    )
