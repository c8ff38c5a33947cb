"""Text helpers for Unicode whitespace and digits, and strict base64 validation."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode assigns whitespace and decimal digits in its first two planes only.
_CODE_POINTS = range(0x20000)
_WHITE_SPACE = "".join(filter(str.isspace, map(chr, _CODE_POINTS)))
_DIGITS = "".join(filter(str.isdecimal, map(chr, _CODE_POINTS)))
_ASCII_DIGITS = "".join(str(unicodedata.decimal(digit)) for digit in _DIGITS)


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace."""
    return F.btrim(text, F.lit(_WHITE_SPACE))


def strip_line_end(line: Column) -> Column:
    """Remove trailing carriage returns and line feeds."""
    has_line_ending = line.endswith("\r") | line.endswith("\n")
    return F.when(has_line_ending, F.rtrim(line, F.lit("\r\n"))).otherwise(line)


def whole_number(digits: Column) -> Column:
    """Parse Unicode decimal digits as a bigint; null if there are none or the value overflows."""
    ascii_digits = F.translate(digits, _DIGITS, _ASCII_DIGITS)
    return F.coalesce(digits.try_cast("bigint"), ascii_digits.try_cast("bigint"))


def decode_base64_lenient(text: Column) -> Column:
    """Decode base64, tolerating whitespace and missing padding; null if otherwise invalid."""
    return F.try_to_binary(text, F.lit("base64"))


def is_padded_base64(text: Column, decoded: Column) -> Column:
    """Return whether `text`, which leniently decodes to `decoded`, is standard padded base64.

    The exact expected length and padding rule out extra characters, so no per-character
    validation is needed.
    """
    num_bytes = F.octet_length(decoded).cast("bigint")
    padding = F.pmod(-num_bytes, F.lit(3))
    has_expected_length = (
        F.octet_length(text).cast("bigint") * 3 == (num_bytes + padding) * 4
    )
    return has_expected_length & text.endswith(
        F.repeat(F.lit("="), padding.cast("int"))
    )
