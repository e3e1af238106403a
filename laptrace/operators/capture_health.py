"""How complete and orderly each rig run's captures are.

Page bytes are read once, as digests. Stretches of ``seq`` are summed up side by
side, and only their borders are compared along a run, so a long run is many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STRETCH = 50_000


def capture_gaps(captures: DataFrame, stretch: int = STRETCH) -> DataFrame:
    """Per run: lost captures, steps back of the rig clock and polls whose page did not change.

    A run counts from 0, so numbers before its first capture are lost too. Rows equal
    in run_id and seq count once; a null page equals no other.
    """
    rows = captures.select("run_id", F.floor(F.col("seq") / stretch).alias("stretch"), "seq", "kind", "capture_ms",
                           F.sha2("page", 256).alias("digest"))
    # one shuffle: everything up to the sums per stretch keeps this partitioning
    rows = rows.repartition("run_id", "stretch").dropDuplicates(["run_id", "stretch", "seq"])
    in_run = Window.partitionBy("run_id", "stretch").orderBy("seq")
    in_kind = Window.partitionBy("run_id", "stretch", "kind").orderBy("seq")
    rows = (rows.withColumn("lost", F.col("seq") - F.lag("seq").over(in_run) - 1)
            .withColumn("step", F.lag("capture_ms").over(in_run) - F.col("capture_ms"))
            .withColumn("same", F.col("digest") == F.lag("digest").over(in_kind)))
    border = F.struct("seq", "capture_ms", "digest")
    kinds = rows.groupBy("run_id", "stretch", "kind").agg(
        F.count(F.lit(1)).alias("captures"), F.count_if(F.col("lost") > 0).alias("gaps"), F.max("lost").alias("longest"),
        F.count_if(F.col("step") > 0).alias("steps"), F.max("step").alias("largest"), F.count_if("same").alias("same"),
        F.min(border).alias("first"), F.max(border).alias("last"))

    along_kind = Window.partitionBy("run_id", "kind").orderBy("stretch")
    same_page = F.col("first.digest") == F.lag("last.digest").over(along_kind)
    kinds = kinds.withColumn("same", F.col("same") + F.coalesce(same_page.cast("int"), F.lit(0)))
    parts = kinds.groupBy("run_id", "stretch").agg(
        *[F.sum(c).alias(c) for c in ("captures", "gaps", "steps", "same")], F.max("longest").alias("longest"),
        F.max("largest").alias("largest"), F.min("first").alias("first"), F.max("last").alias("last"))
    along_run = Window.partitionBy("run_id").orderBy("stretch")
    parts = (parts.withColumn("lost", F.col("first.seq") - F.coalesce(F.lag("last.seq").over(along_run), F.lit(-1)) - 1)
             .withColumn("step", F.lag("last.capture_ms").over(along_run) - F.col("first.capture_ms")))
    runs = parts.groupBy("run_id").agg(
        F.sum("captures").alias("captures"), F.max("last.seq").alias("last_seq"),
        (F.sum("gaps") + F.count_if(F.col("lost") > 0)).alias("gaps"),
        F.greatest(F.max("longest"), F.max("lost"), F.lit(0)).alias("longest_gap"),
        (F.sum("steps") + F.count_if(F.col("step") > 0)).alias("clock_steps_back"),
        F.greatest(F.max("largest"), F.max("step"), F.lit(0)).alias("largest_step_ms"),
        F.sum("same").alias("unchanged_polls"))
    return runs.select("run_id", "captures", "last_seq", (F.col("last_seq") + 1 - F.col("captures")).alias("missing"),
                       "gaps", "longest_gap", "clock_steps_back", "largest_step_ms", "unchanged_polls")
