"""Column expressions over the words of a text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space, which separates words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = " \t\n\x0b\f\r"
SPACES = r"[ \t-\r]+"


def split_words(text: Column) -> Column:
    """The words of a text; none for a null, empty or blank one."""
    trimmed = F.btrim(text, F.lit(SPACE))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, SPACES)).otherwise(F.array().cast("array<string>"))


def count_words(text: Column) -> Column:
    """The number of words of a text as a long."""
    return F.size(split_words(text)).cast("long")
