"""Parsing of the ';'-separated category, property and prediction strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Filler for list positions that do not exist, so every position has a value to encode.
PAD = " "


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_list(c: str | Column, sep: str = ";") -> Column:
    """Split on a literal separator; a null string stays null."""
    return F.split(_col(c), sep)


def leading_category(c: str | Column) -> Column:
    """Text before the first ':' (the whole string when there is none)."""
    return F.substring_index(_col(c), ":", 1)


def category_at(c: str | Column, index: int, default: str = "-1") -> Column:
    """Element `index` (zero-based) of the ';' list, or `default` when absent or null."""
    return F.coalesce(F.get(split_list(c), F.lit(index)), F.lit(default))


def second_category(c: str | Column) -> Column:
    """The item's second-level category: second element of its category path, else '-1'."""
    return category_at(c, 1, "-1")


def list_element_or_pad(c: str | Column, index: int) -> Column:
    """Element `index` of the ';' list, or a single space when absent or null."""
    return F.coalesce(F.get(split_list(c), F.lit(index)), F.lit(PAD))


def predicted_category_or_pad(c: str | Column, index: int) -> Column:
    """Category of prediction entry `index`, or a single space when absent or null."""
    entry = F.get(split_list(c), F.lit(index))
    return F.coalesce(F.substring_index(entry, ":", 1), F.lit(PAD))
