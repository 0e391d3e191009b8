"""Text helpers for search keywords."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of white space, by Unicode rules (so U+3000 counts too).
WHITE_SPACE_RUN = r"(?U)\s+"


def keyword_words(item: Column) -> Column:
    """The words of a search keyword: lower-cased by Unicode rules (full-width
    letters stay full-width), split on runs of white space, empty words
    dropped.  Chinese text is not segmented."""
    words = F.split(F.lower(item), WHITE_SPACE_RUN)
    return F.filter(F.coalesce(words, F.array().cast("array<string>")), lambda w: w != F.lit(""))
