"""Pace ratings of drivers who may never have met: lap times with track and car taken out.

The logarithm of a lap time is a track effect plus a car effect plus a driver
effect. Drivers are many, tracks and cars few: for given track and car effects a
driver's best effect is a mean, so it drops out of the equations. What is left has
one unknown per track and car; Spark sums these equations, and NumPy solves them once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_EFFECTS = 2_000  # tracks and cars together; a game has some dozens of each
DRIVERS_AT_ONCE = 1_000


def rated_laps(laps: DataFrame, summary: DataFrame) -> DataFrame:
    """Valid laps of known drivers on known tracks, as sums per driver, track and car."""
    where = summary.where(F.col("track") != "").select("session_id", "track", "car_model")
    # a car without a name and one with an empty name are cars of their own
    car = F.coalesce(F.concat(F.lit("car:"), "car_model"), F.lit("unnamed"))
    return (laps.where(F.col("valid") & (F.col("usuario_id") != "unknown")).join(where, "session_id")
            .groupBy("usuario_id", F.concat(F.lit("track:"), "track").alias("track"), car.alias("car"))
            .agg(F.count("*").alias("laps"), F.sum(F.ln("lap_ms")).alias("log_ms")))


def _driver_terms(drivers: DataFrame, names: list[str], weight: float) -> DataFrame:
    """What the drivers' own effects take from the equations of tracks and cars: (row, column, value)."""
    place, size = {name: i for i, name in enumerate(names)}, len(names)

    def add(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size + 1))
        for frame in frames:
            for at in range(0, len(frame), DRIVERS_AT_ONCE):
                own = frame[at:at + DRIVERS_AT_ONCE]
                driven = np.zeros((len(own), size))
                for i, cells in enumerate(own["cells"]):
                    for cell in cells:
                        driven[i, place[cell["track"]]] += cell["laps"]
                        driven[i, place[cell["car"]]] += cell["laps"]
                share = driven / (own["laps"].to_numpy() + weight)[:, None]
                total += share.T @ np.column_stack([driven, own["log_ms"]])
        rows, columns = np.nonzero(total)
        yield pd.DataFrame({"row": rows, "column": columns, "value": total[rows, columns]})

    return drivers.mapInPandas(add, "row int, column int, value double").groupBy("row", "column").agg(F.sum("value").alias("value"))


def driver_ratings(laps: DataFrame, summary: DataFrame, weight: float = 1.0) -> DataFrame:
    """Laps and pace factor of every driver; 0.98 is 2 % faster than a driver rated 1.

    The effects minimise the squared errors over all laps plus ``weight`` times the
    squares of all car and driver effects, so a driver of few laps stays near 1.
    """
    if not weight > 0:
        raise ValueError("the weight must be positive, or drivers who never met cannot be compared")
    cells = rated_laps(laps, summary).checkpoint(eager=True)
    pairs = cells.groupBy("track", "car").agg(F.sum("laps").alias("laps"), F.sum("log_ms").alias("log_ms"))
    names = [r.name for r in cells.select(F.explode(F.array("track", "car")).alias("name")).distinct().limit(MAX_EFFECTS + 1).collect()]
    if len(names) > MAX_EFFECTS:
        raise ValueError(f"more than {MAX_EFFECTS} tracks and cars")
    place, size = {name: i for i, name in enumerate(names)}, len(names)
    equations = np.zeros((size, size + 1))
    for r in pairs.collect():  # at most one row per track and car
        t, c = place[r.track], place[r.car]
        for i, j in ((t, t), (t, c), (c, t), (c, c)):
            equations[i, j] += r.laps
        equations[[t, c], size] += r.log_ms
    for name, i in place.items():
        if not name.startswith("track:"):
            equations[i, i] += weight
    drivers = cells.groupBy("usuario_id").agg(F.collect_list(F.struct("track", "car", "laps")).alias("cells"),
                                              F.sum("laps").alias("laps"), F.sum("log_ms").alias("log_ms"))
    for r in _driver_terms(drivers, names, weight).collect():
        equations[r.row, r.column] -= r.value
    solved = np.linalg.solve(equations[:, :size], equations[:, size]) if names else []
    effects = F.broadcast(cells.sparkSession.createDataFrame(list(zip(names, map(float, solved))), "name string, effect double"))
    expected = (cells.join(effects.select(F.col("name").alias("track"), F.col("effect").alias("of_track")), "track")
                .join(effects.select(F.col("name").alias("car"), F.col("effect").alias("of_car")), "car"))
    error = F.col("log_ms") - F.col("laps") * (F.col("of_track") + F.col("of_car"))
    return expected.groupBy("usuario_id").agg(
        F.sum("laps").alias("laps"), F.exp(F.sum(error) / (F.sum("laps") + F.lit(float(weight)))).alias("pace_factor"))
