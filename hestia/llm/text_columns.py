"""Column expressions on texts shared by several operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = "\\x20\\x09-\\x0D"


def split_words(text: Column) -> Column:
    """The words of a text: its runs of characters other than ASCII white space."""
    return F.array_remove(F.split(text, f"[{SPACE}]+"), "")


def word_count(text: Column) -> Column:
    """Number of words in a text; null has none."""
    return F.coalesce(F.size(split_words(F.coalesce(text, F.lit("")))), F.lit(0)).cast("long")
