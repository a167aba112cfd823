"""Word rules shared by the corpus operators.

A word is a longest run of characters other than the space and the control
characters U+0009 to U+000D.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = "\t\n\x0b\f\r"


def word_array(text: Column) -> Column:
    """The words of ``text`` in order; an empty array for null, empty or blank text."""
    flat = F.trim(F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, " " * len(WHITE_SPACE)))
    return F.when(flat == "", F.array().cast("array<string>")).otherwise(F.split(flat, " +"))


def word_count(text: Column) -> Column:
    """Number of words of ``text``, 0 for null."""
    return F.size(word_array(text)).cast("long")
