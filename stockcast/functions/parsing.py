"""Strict parsers for ledger cells and item ids. Invalid input returns null; whitespace is not trimmed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ITEM_PREFIX = "S-"

# Anchor with \z because $ also matches before a trailing newline.
_ISO_DATE = r"\A(?!0000)\d{4}-\d\d-\d\d(?: \d\d:\d\d:\d\d)?\z"
_MONTH_FIRST_DATE = r"\A(\d\d?)/(\d\d?)/((?!0000)\d{4})\z"
_NUMBER = r"\A-?\d{1,12}(?:\.\d+)?\z"
_FIRST_DIGITS = r"\A\D*+(\d{1,9})(?!\d)"
_BEYOND_THIRD_DECIMAL = r"(?<=\.\d{3})0*+[1-9]\d*"


def parse_sale_date(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd``, ``yyyy-MM-dd HH:mm:ss`` or ``M/d/yyyy`` date as ``timestamp_ntz``."""
    normalized = F.when(text.rlike(_ISO_DATE), text).when(
        text.rlike(_MONTH_FIRST_DATE),
        F.regexp_replace(text, _MONTH_FIRST_DATE, "$3-$1-$2"),
    )
    return normalized.try_cast("timestamp_ntz")


def parse_pack_size(text: Column) -> Column:
    """Extract the first number if it has at most nine digits: ``24X6`` gives 24 and ``BOX/8`` gives 8."""
    return F.regexp_extract(text, _FIRST_DIGITS, 1).try_cast("int")


def parse_quantity(text: Column) -> Column:
    """Parse a double from an optional minus sign, 1 to 12 digits and an optional fractional part."""
    return F.when(text.rlike(_NUMBER), text.try_cast("double"))


def parse_amount(text: Column) -> Column:
    """Parse an amount in the same format as a quantity and round it to cents, half to even."""
    # Beyond the third decimal place, only the presence of a nonzero digit matters, so collapse the rest
    # into one sticky digit. This keeps rounding exact for inputs that exceed the decimal type's scale.
    truncated = F.regexp_replace(text, _BEYOND_THIRD_DECIMAL, "1").try_cast(
        "decimal(18,4)"
    )
    return F.when(text.rlike(_NUMBER), F.bround(truncated, 2).cast("decimal(18,2)"))


def format_item_id(number: Column) -> Column:
    """Format a number as an unpadded item id, such as ``S-17``."""
    return F.concat(F.lit(ITEM_PREFIX), number.cast("string"))


def parse_item_number(item_id: Column | str) -> Column:
    """Extract the numeric part of an item id, or return null if the format does not match."""
    return F.regexp_extract(item_id, rf"\A{ITEM_PREFIX}(\d{{1,18}})\z", 1).try_cast(
        "long"
    )
