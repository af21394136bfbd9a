"""Text expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_text(column: str) -> Column:
    """Decode bytes as UTF-8, replacing each maximal ill-formed sequence with one U+FFFD."""
    return F.make_valid_utf8(F.col(column).cast("string"))


def upper_case(text: Column | str) -> Column:
    """Apply full Unicode uppercasing (U+00DF becomes ``SS``), regardless of executor locale.

    The root collation pins the locale. The result is reset to binary collation.
    """
    return F.collate(F.upper(F.collate(text, "UNICODE")), "UTF8_BINARY").cast("string")


def anagram_key(text: Column | str) -> Column:
    """Remove spaces (U+0020 only) and sort the remaining code points in ascending order."""
    chars = F.split(F.replace(text, F.lit(" ")), "")
    return F.array_join(F.sort_array(chars), "")
