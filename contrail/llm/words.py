"""Words as runs of ASCII letters and non-ASCII characters, with A-Z in lower case."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

PATTERN = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
_TABLE = bytes(b if b > 127 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


def ascii_lower(text: Column) -> Column:
    """The text with A-Z in lower case and every other character as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words_of(text: Column) -> Column:
    """The words of a short text, in order."""
    return F.regexp_extract_all(ascii_lower(text), F.lit(f"({PATTERN})"), F.lit(1))


def split_words(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text, in order; quick on long texts."""
    return text.translate(_TABLE).split()
