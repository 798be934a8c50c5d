"""How well a query's predicted categories and properties match the shown item.

The prediction string holds entries `cate:p,p` separated by ';'. The item has an ordered
category path C and a property set P. All matching runs as array higher-order functions
inside the JVM, so one pass over the row parses each string once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from convlens.functions.categories import second_category, split_list

_ENTRY_TYPE = "array<struct<cate:string,has_colon:boolean,props:array<string>>>"


def predicted_entries(prediction: str | Column) -> Column:
    """Array of structs (cate, has_colon, props) parsed from a prediction string."""
    col = F.col(prediction) if isinstance(prediction, str) else prediction

    def parse(e: Column) -> Column:
        pos = F.instr(e, ":")
        return F.struct(
            F.substring_index(e, ":", 1).alias("cate"),
            (pos > 0).alias("has_colon"),
            F.split(F.substring(e, pos + 1, 1 << 30), ",").alias("props"),
        )

    return F.coalesce(F.transform(split_list(col), parse), F.array().cast(_ENTRY_TYPE))


def _lists(categories: str, properties: str, prediction: str) -> tuple[Column, Column, Column]:
    """The item's categories and properties, and the predicted entries; without properties no entry counts."""
    entries = F.when(F.col(properties).isNotNull(), predicted_entries(prediction)).otherwise(F.array().cast(_ENTRY_TYPE))
    return split_list(categories), split_list(properties), entries


def category_rank(categories: str, prediction: str) -> Column:
    """Zero-based index of the last entry whose category is the item's second category."""
    second = second_category(categories)
    entries = predicted_entries(prediction)
    return F.array_max(F.transform(entries, lambda e, i: F.when(e["cate"] == second, i))).cast("int")


def property_match(categories: str, properties: str, prediction: str) -> tuple[Column, Column]:
    """(prop_match_num, prop_match_rate).

    L is the concatenated properties of the entries whose category is in the path. The count
    is the number of distinct values in both L and P, the rate that over the length of L.
    With no matching entry, or no property list, the count is 0 and the rate null; a matching entry without a ':'
    makes both null.
    """
    cats, props, entries = _lists(categories, properties, prediction)
    matching = F.filter(entries, lambda e: F.array_contains(cats, e["cate"]))
    flat = F.flatten(F.transform(matching, lambda e: e["props"]))
    malformed = F.exists(matching, lambda e: ~e["has_colon"])
    num = F.size(F.array_intersect(flat, props))
    num_col = F.when(malformed, F.lit(None)).when(F.size(matching) == 0, F.lit(0)).otherwise(num).cast("int")
    rate_col = F.when(malformed | (F.size(matching) == 0), F.lit(None)).otherwise(
        F.try_divide(num.cast("double"), F.size(flat).cast("double"))
    )
    return num_col, rate_col.cast("double")


def match_level(categories: str, properties: str, prediction: str) -> Column:
    """Best depth-weighted match over entries with a ':' whose category is in the path.

    Each entry scores 10 * (1-based first position of its category in the path) plus
    10 * (distinct entry properties found in P / properties in the entry). 0 when none,
    or without a property list.
    """
    cats, props, entries = _lists(categories, properties, prediction)
    scored = F.transform(
        F.filter(entries, lambda e: e["has_colon"] & F.array_contains(cats, e["cate"])),
        lambda e: F.lit(10.0) * F.array_position(cats, e["cate"]).cast("double")
        + F.lit(10.0) * (F.size(F.array_intersect(e["props"], props)).cast("double") / F.size(e["props"]).cast("double")),
    )
    return F.coalesce(F.array_max(scored), F.lit(0.0)).cast("double")
