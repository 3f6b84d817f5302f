"""Ordered text lists built by aggregation.

The source system builds lists by appending inside cursor loops; here a list
is one aggregate whose order comes from explicit sort keys, so the text is the
same under any partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ordered_items(sort_keys: list[Column], item: Column, suffix: str, descending: bool = False) -> Column:
    """Aggregate: every item followed by ``suffix``, in ``sort_keys`` order, as one text.

    NULL items count as empty text. Returns NULL for a group without rows only
    through an outer join; inside ``agg`` a group always has a row.
    """
    keyed = F.struct(*[k.alias(f"k{i}") for i, k in enumerate(sort_keys)],
                     F.coalesce(item, F.lit("")).alias("v"))
    arr = F.sort_array(F.collect_list(keyed), asc=not descending)
    return F.array_join(F.transform(arr, lambda x: F.concat(x["v"], F.lit(suffix))), "")


def ordered_join(sort_keys: list[Column], item: Column, sep: str, descending: bool = False) -> Column:
    """Aggregate: items joined by ``sep`` in ``sort_keys`` order."""
    keyed = F.struct(*[k.alias(f"k{i}") for i, k in enumerate(sort_keys)], item.alias("v"))
    arr = F.sort_array(F.collect_list(keyed), asc=not descending)
    return F.array_join(F.transform(arr, lambda x: x["v"]), sep)
