"""Order-dependent building blocks that stay parallel when one key is huge.

``previous_values`` gives each row the previous row's values within a key in a
given order. Rows are scanned in (key, bucket) partitions, and the first row of
a bucket takes its previous values from the last row of the key's previous
non-empty bucket (a small per-bucket table), so one hot key never lands in a
single task.

``interval_join`` attaches to each point the interval of its key that holds it
(``start <= t < end``). Intervals are spread over fixed time buckets so the join
is an equi-join on (key, bucket) plus a range filter, not a per-key cross product.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def previous_values(df: DataFrame, keys: list[str], order: list[str], cols: list[str], bucket: Column,
                    prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + col`` holding the previous row's value of each col (null for a key's first row)."""
    d = df.withColumn("_bkt", bucket)
    w = Window.partitionBy(*keys, "_bkt").orderBy(*order)
    d = d.withColumn("_rn", F.row_number().over(w))
    for c in cols:
        d = d.withColumn(f"_lag_{c}", F.lag(c).over(w))
    last = d.groupBy(*keys, "_bkt").agg(F.max_by(F.struct(*cols), F.struct(*order)).alias("_last"))
    wb = Window.partitionBy(*keys).orderBy("_bkt")
    carry = last.select(*keys, "_bkt", F.lag("_last").over(wb).alias("_carry"))
    d = d.join(carry, [*keys, "_bkt"], "left")
    for c in cols:
        d = d.withColumn(prefix + c, F.when(F.col("_rn") == 1, F.col("_carry")[c]).otherwise(F.col(f"_lag_{c}")))
    return d.drop("_bkt", "_rn", "_carry", *[f"_lag_{c}" for c in cols])


def interval_join(points: DataFrame, intervals: DataFrame, keys: list[str], time_col: str,
                  start_col: str, end_col: str, bucket_ms: int) -> DataFrame:
    """Join each point to the intervals of its key with ``start <= time < end``.

    ``end`` may be null for an open interval; it is then closed at the key's
    last point time. Times are epoch milliseconds.
    """
    last_point = points.groupBy(*keys).agg(F.max(time_col).alias("_key_end"))
    iv = intervals.join(last_point, keys).where(F.col(start_col) <= F.col("_key_end"))
    hi = F.least(F.coalesce(F.col(end_col) - 1, F.col("_key_end")), F.col("_key_end"))
    iv = iv.withColumn("_bucket", F.explode(F.sequence(
        F.floor(F.col(start_col) / bucket_ms), F.floor(F.greatest(hi, F.col(start_col)) / bucket_ms))))
    pts = points.withColumn("_bucket", F.floor(F.col(time_col) / bucket_ms))
    joined = pts.join(iv.drop("_key_end"), [*keys, "_bucket"])
    cond = (F.col(start_col) <= F.col(time_col)) & (F.col(end_col).isNull() | (F.col(time_col) < F.col(end_col)))
    return joined.where(cond).drop("_bucket")


def small_dimension(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Broadcast a dimension table only after checking it is small; otherwise join normally."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def last_known(df: DataFrame, keys: list[str], order: list[str], value: Column, name: str, bucket: Column) -> DataFrame:
    """Add ``name``: the latest non-null ``value`` up to each row, its own included, within the keys.

    As in ``previous_values``, rows are scanned per bucket, and a bucket starts
    from the last value of the key's buckets before it. Buckets follow the order.
    """
    d = df.withColumns({"_bkt": bucket, "_value": value})
    so_far = Window.partitionBy(*keys, "_bkt").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    last = d.where(F.col("_value").isNotNull()).groupBy(*keys, "_bkt").agg(F.max_by("_value", F.struct(*order)).alias("_last"))
    every = d.select(*keys, "_bkt").distinct().join(last, [*keys, "_bkt"], "left")
    before = Window.partitionBy(*keys).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    carry = every.select(*keys, "_bkt", F.last("_last", ignorenulls=True).over(before).alias("_carry"))
    return (d.withColumn("_own", F.last("_value", ignorenulls=True).over(so_far)).join(carry, [*keys, "_bkt"], "left")
            .withColumn(name, F.coalesce("_own", "_carry")).drop("_bkt", "_value", "_own", "_carry"))
