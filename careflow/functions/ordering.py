"""Latest-earlier and earliest-later row lookups that stay parallel when one key is huge.

A plain ``Window.partitionBy(key).orderBy(t)`` sends every row of a key to
one task. These helpers split each key by a time bucket: a window runs inside
(key, bucket), and a small per-(key, bucket) summary carries the state across
buckets. A key holding a third of all rows is then spread over as many tasks
as it has buckets, and the result is exactly that of the plain window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _lookup(df: DataFrame, keys: list[str], bucket: Column, order: list[Column], values: dict[str, Column],
            inclusive: bool, later: bool) -> DataFrame:
    rank = F.struct(*[o.alias(f"o{i}") for i, o in enumerate(order)])
    tagged = df.withColumn("_lb_bucket", bucket).withColumn("_lb_rank", rank)
    items = {}
    for i, (name, value) in enumerate(values.items()):
        items[name] = f"_lb_item{i}"
        tagged = tagged.withColumn(items[name], F.when(value.isNotNull(), F.struct(F.col("_lb_rank").alias("r"),
                                                                                    value.alias("v"))))
    pick = F.min if later else F.max
    step = 0 if inclusive else -1
    inner_order = F.col("_lb_rank").desc() if later else F.col("_lb_rank").asc()
    inner = Window.partitionBy(*keys, "_lb_bucket").orderBy(inner_order).rowsBetween(Window.unboundedPreceding, step)
    for name, item in items.items():
        tagged = tagged.withColumn(item + "_local", pick(item).over(inner))
    across_order = F.col("_lb_bucket").desc() if later else F.col("_lb_bucket").asc()
    across = Window.partitionBy(*keys).orderBy(across_order).rowsBetween(Window.unboundedPreceding, -1)
    summary = tagged.groupBy(*keys, "_lb_bucket").agg(*[pick(item).alias(item + "_b") for item in items.values()])
    summary = summary.select(*keys, "_lb_bucket", *[pick(item + "_b").over(across).alias(item + "_prev")
                                                    for item in items.values()])
    out = tagged.join(summary, [*keys, "_lb_bucket"], "left")
    combine = F.least if later else F.greatest
    for name, item in items.items():
        out = out.withColumn(name, combine(item + "_local", item + "_prev")["v"])
    drop = ["_lb_bucket", "_lb_rank"] + [c for item in items.values() for c in (item, item + "_local", item + "_prev")]
    return out.drop(*drop)


def latest_before(df: DataFrame, keys: list[str], bucket: Column, order: list[Column],
                  value: Column | dict[str, Column], name: str | None = None, inclusive: bool = False) -> DataFrame:
    """Add, per value, the value of the latest row (by ``order``) of the same ``keys``
    strictly before this one (or at it, when ``inclusive``), skipping rows where
    that value is NULL. ``value`` is one column (named ``name``) or a dict of
    name -> column, all looked up in one pass. ``order`` must be unique within a
    key and ``bucket`` must not decrease along ``order``.
    """
    values = value if isinstance(value, dict) else {name: value}
    return _lookup(df, keys, bucket, order, values, inclusive, later=False)


def earliest_after(df: DataFrame, keys: list[str], bucket: Column, order: list[Column],
                   value: Column | dict[str, Column], name: str | None = None, inclusive: bool = False) -> DataFrame:
    """Mirror of ``latest_before``: the value of the earliest row strictly after this one."""
    values = value if isinstance(value, dict) else {name: value}
    return _lookup(df, keys, bucket, order, values, inclusive, later=True)


def day_bucket(c: Column | str) -> Column:
    """Days since 1970 of a timestamp: the default bucket for event feeds."""
    c = F.col(c) if isinstance(c, str) else c
    return F.unix_date(F.to_date(c))
