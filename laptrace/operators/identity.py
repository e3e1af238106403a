"""Who drives each rig: cached user lists, active-user changes, as-of identity.

A rig's watcher reads its local user cache every few seconds. These jobs turn
the reads into per-snapshot user rows, the stream of active-user changes per
run, a merged user directory, and finally the user of every capture.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Time buckets for the as-of join: a change interval is spread over the buckets
# it covers so the join is an equi-join on (run_id, bucket), never a per-run
# cross product.
DEFAULT_BUCKET_MS = 60_000


def _distinct_snapshots(snapshots: DataFrame) -> DataFrame:
    return snapshots.dropDuplicates(["run_id", "observed_ms"])


def snapshot_error() -> F.Column:
    """Why a cached user list names no active user; null where it does."""
    active = F.col("active_user_id")
    known = F.exists("users", lambda u: u["id"] == active)
    return (F.when(F.col("users").isNull(), F.lit("unreadable"))
            .when(active.isNull() | (active == ""), F.lit("no_active_user"))
            .when(~known, F.lit("unknown_active_user")))


def active_name() -> F.Column:
    """Display name of the active user of a cached list; null where the list does not have them."""
    active = F.col("active_user_id")
    return F.get(F.filter("users", lambda u: u["id"] == active), F.lit(0))["display_name"]


def resolve_active_user(snapshots: DataFrame) -> DataFrame:
    """One row per snapshot and listed user, the active one marked, bad snapshots flagged."""
    snaps = _distinct_snapshots(snapshots).withColumn("error", snapshot_error())
    rows = snaps.select("run_id", "observed_ms", "active_user_id", "error", F.explode_outer("users").alias("u"))
    return rows.select(
        "run_id", "observed_ms",
        F.col("u.id").alias("user_id"), F.col("u.email").alias("email"),
        F.col("u.display_name").alias("display_name"),
        F.coalesce(F.col("u.id") == F.col("active_user_id"), F.lit(False)).alias("is_active"),
        "error",
    )


def active_user_changes(snapshots: DataFrame) -> DataFrame:
    """Per run: the first usable active user, then each change of the active id.

    Unreadable reads are skipped. An empty or unknown id emits nothing but still
    becomes the previous id, so A, '', A emits A twice. Renames emit nothing.
    """
    snaps = (_distinct_snapshots(snapshots)
             .where(F.col("users").isNotNull())
             .withColumn("error", snapshot_error()))
    w = Window.partitionBy("run_id").orderBy("observed_ms")
    prev = F.lag("active_user_id").over(w)
    first = F.row_number().over(w) == 1
    changed = first | ~F.col("active_user_id").eqNullSafe(prev)
    return (snaps.withColumn("_changed", changed)
            .where(F.col("_changed") & F.col("error").isNull())
            .select("run_id", "observed_ms", F.col("active_user_id").alias("usuario_id"), active_name().alias("username")))


def attach_identity(captures: DataFrame, changes: DataFrame, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """As-of join: each capture takes the run's latest change at or before capture_ms.

    Captures before the run's first change are dropped. ``captures`` needs
    run_id, seq and capture_ms. Captures and changes meet in time buckets: a
    bucket that holds captures gets the change in effect at its start and those
    within it, so a rig clock years ahead costs one bucket.
    """
    keyed = captures.select("run_id", "seq", "capture_ms", F.floor(F.col("capture_ms") / bucket_ms).alias("bucket"))
    by_time = Window.partitionBy("run_id").orderBy("observed_ms")
    changes = changes.withColumn("_to", F.lead("observed_ms").over(by_time))
    change = F.struct("observed_ms", "_to", "usuario_id", "username")
    starts = keyed.select("run_id", "bucket").distinct()
    marks = changes.select("run_id", F.col("observed_ms").alias("ms"), F.lit(None).cast("long").alias("bucket"), change.alias("change"))
    marks = marks.unionByName(starts.withColumn("ms", F.col("bucket") * bucket_ms), allowMissingColumns=True)
    so_far = Window.partitionBy("run_id").orderBy("ms", F.col("bucket").asc_nulls_first())
    carried = marks.select("run_id", "bucket", F.last("change", ignorenulls=True).over(so_far).alias("change")).where("bucket is not null and change is not null")
    within = changes.where(F.col("observed_ms") % bucket_ms != 0).select("run_id", F.floor(F.col("observed_ms") / bucket_ms).alias("bucket"), change.alias("change"))
    joined = keyed.join(carried.union(within).select("run_id", "bucket", "change.*"), ["run_id", "bucket"])
    return (joined.where((F.col("observed_ms") <= F.col("capture_ms"))
                         & (F.col("_to").isNull() | (F.col("capture_ms") < F.col("_to"))))
            .select("run_id", "seq", "usuario_id", "username"))


def upsert_users(snapshots: DataFrame) -> DataFrame:
    """Merged directory: per user id, the whole row from its latest listing wins."""
    rows = (snapshots.where(F.col("users").isNotNull())
            .select("run_id", "observed_ms", F.explode("users").alias("u"))
            .where(F.col("u").isNotNull()))
    latest = F.max_by(F.struct(F.col("u.email").alias("email"), F.col("u.display_name").alias("display_name"),
                               F.col("u.created_at").alias("created_at"), F.col("observed_ms").alias("seen_ms")),
                      F.struct("observed_ms", "run_id"))
    return (rows.groupBy(F.col("u.id").alias("id")).agg(latest.alias("r"))
            .select("id", "r.email", "r.display_name", "r.created_at", "r.seen_ms"))
