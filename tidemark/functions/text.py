"""Text helpers for values that arrive as raw bytes."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf8_text(value: Column) -> Column:
    """Decode UTF-8 bytes to text; each invalid sequence becomes U+FFFD, null stays null."""
    return F.make_valid_utf8(value.cast("string"))


def utf8_is_valid(value: Column) -> Column:
    """True when the bytes are well-formed UTF-8 (null for a null value)."""
    return F.is_valid_utf8(value.cast("string"))


def utf16_length(text: Column) -> Column:
    """Length in UTF-16 code units: characters outside the BMP count twice."""
    return (F.octet_length(F.encode(text, "UTF-16BE")) / F.lit(2)).cast("int")
