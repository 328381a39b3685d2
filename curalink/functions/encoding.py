"""Byte-level decoding of registry feeds.

Spark has no windows-1252 decoder, so a feed is decoded as ISO-8859-1 (one
character per byte, never failing) and the 27 characters that windows-1252
defines differently in 0x80-0x9F are then translated. A file holding one of
the five bytes windows-1252 leaves undefined is kept as ISO-8859-1 as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from curalink.functions.text import col_of

# Bytes that windows-1252 leaves undefined.
CP1252_UNDEFINED = [0x81, 0x8D, 0x8F, 0x90, 0x9D]


def _cp1252_upper_range() -> tuple[str, str]:
    """(ISO-8859-1 characters, windows-1252 characters) for 0x80-0x9F, taken
    from Python's codec so the table follows the published code page."""
    src, dst = [], []
    for byte in range(0x80, 0xA0):
        if byte in CP1252_UNDEFINED:
            continue
        src.append(chr(byte))
        dst.append(bytes([byte]).decode("cp1252"))
    return "".join(src), "".join(dst)


CP1252_FROM, CP1252_TO = _cp1252_upper_range()

UNDEFINED_CLASS = "[" + "".join(f"\\x{b:02X}" for b in CP1252_UNDEFINED) + "]"


def latin1_text(raw: Column | str) -> Column:
    """Binary to text, one character per byte."""
    return F.decode(col_of(raw), "ISO-8859-1")


def has_cp1252_undefined(raw: Column | str) -> Column:
    """True when the bytes hold a byte undefined in windows-1252."""
    return latin1_text(raw).rlike(UNDEFINED_CLASS)


def reads_differently(raw: Column | str) -> Column:
    """True when windows-1252 and ISO-8859-1 give different texts for the bytes."""
    return latin1_text(raw).rlike("[\\x80-\\x9F]")


def has_non_ascii(raw: Column | str) -> Column:
    """True when the bytes hold a byte of 0x80 or more."""
    return latin1_text(raw).rlike("[\\x80-\\xFF]")


def is_valid_utf8(raw: Column | str) -> Column:
    """True when the bytes are valid UTF-8."""
    return F.is_valid_utf8(col_of(raw).cast("string"))


def decode_feed(raw: Column | str, latin1_fallback: Column | str) -> Column:
    """Decodes bytes as windows-1252, or as ISO-8859-1 where the fallback flag
    (computed for the whole file) is set."""
    text = latin1_text(raw)
    return F.when(col_of(latin1_fallback), text).otherwise(F.translate(text, CP1252_FROM, CP1252_TO))


def utf8_hex(c: Column | str) -> Column:
    """Upper-case hexadecimal of the UTF-8 encoding of a text value."""
    return F.hex(F.encode(col_of(c), "UTF-8"))
