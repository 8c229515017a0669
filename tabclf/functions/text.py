"""Character statistics of text columns.

Lengths are counted in Unicode code points (Spark's ``char_length``). A character class is
counted by deleting every run of characters outside it with one regular expression and
measuring what is left; deleting runs rather than single characters keeps the number of
replacements small on long texts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Character classes of the document statistics (regular-expression class bodies):
# ASCII letters [A-Za-z], ASCII capitals [A-Z], ASCII digits [0-9] and the plain space U+0020.
ASCII_LETTERS = "A-Za-z"
ASCII_CAPITALS = "A-Z"
ASCII_DIGITS = "0-9"
PLAIN_SPACE = " "


def class_count(text: Column, char_class: str) -> Column:
    """Number of code points of ``text`` inside the character class."""
    return F.char_length(F.regexp_replace(text, f"[^{char_class}]+", ""))


def class_share(text: Column, char_class: str) -> Column:
    """Share of the code points of ``text`` inside ``char_class``; null for null or empty text."""
    total = F.char_length(text)
    return F.when(total > 0, class_count(text, char_class) / total)


def log_length(n_chars: Column) -> Column:
    """Natural log of ``n_chars + 1``."""
    return F.log(n_chars.cast("double") + F.lit(1.0))
