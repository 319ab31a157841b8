"""Heat-map points, inverse-distance-weighted grids and colour ramps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRID_LENGTH = 133
GRID_WIDTH = 33
MIN_DISTANCE = 0.5
#: Points whose distances to all cells are held at once.
POINTS_TOGETHER = 256
# Colour ramp end points (RGB): dark slate at ratio 0, pale yellow at ratio 1.
RAMP_FROM = (31, 41, 55)
RAMP_TO = (254, 240, 138)


def heatmap_points(frames: DataFrame, sensors: DataFrame, local_series: DataFrame) -> DataFrame:
    """Every registered sensor of the site at every frame; plan axes swap (x = y_ft, y = x_ft)."""
    reg = sensors.where(F.col("sensor_set_id").isNotNull()).select(
        "sensor_set_id", "sensor_id", F.col("position_y_ft").alias("x"), F.col("position_x_ft").alias("y")
    )
    values = local_series.select("sensor_set_id", "observation_minute", "sensor_id", F.col("smoothed_light_intensity").alias("value"))
    grid = frames.select("sensor_set_id", "observation_minute").join(reg, "sensor_set_id")
    return grid.join(values, ["sensor_set_id", "observation_minute", "sensor_id"], "left").select(
        "sensor_set_id", "observation_minute", "sensor_id", "x", "y", "value"
    )


MICROSECONDS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
FRAME = ["sensor_set_id", "observation_minute"]
FRAME_CELLS = "sensor_set_id string, observation_minute timestamp, cells array<double>"


def _idw_site_days(length: int, width: int, power: float, min_dist: float):
    """Interpolates all frames of a site and day together.

    The weights of the cells depend on the sensors' places only, so they are
    computed once and multiplied with the values of every frame.  Places are taken
    in slices, so a site may have any number of them.
    """

    def run(key, pdf):
        import numpy as np
        import pandas as pd

        gx, gy = np.meshgrid(np.arange(length), np.arange(width), indexing="ij")
        cx, cy = gx.ravel() + 0.5, gy.ravel() + 0.5
        places, place = np.unique(pdf[["x", "y"]].to_numpy(float), axis=0, return_inverse=True)
        frame, minutes = pd.factorize(pdf["observation_minute"], sort=True)
        values = pdf["v"].to_numpy(float)
        sums, counts = np.zeros((len(places), len(minutes))), np.zeros((len(places), len(minutes)))
        np.add.at(sums, (place, frame), values)
        np.add.at(counts, (place, frame), 1.0)
        weighted, weights = np.zeros((cx.size, len(minutes))), np.zeros((cx.size, len(minutes)))
        for at in range(0, len(places), POINTS_TOGETHER):
            some = slice(at, at + POINTS_TOGETHER)
            px, py = places[some].T
            d2 = (cx[:, None] - px[None, :]) ** 2 + (cy[:, None] - py[None, :]) ** 2
            w = 1.0 / np.maximum(d2, float(min_dist) ** 2) ** (power / 2.0)
            weighted += w @ sums[some]
            weights += w @ counts[some]
        by_frame = pdf.groupby(frame)["v"]
        cells = np.clip(weighted / weights, by_frame.min().to_numpy(), by_frame.max().to_numpy())  # rounding must not leave the values' range
        out = pd.DataFrame({"sensor_set_id": pdf["sensor_set_id"].iloc[0], "observation_minute": minutes, "cells": list(cells.T)})
        if "about" in pdf:
            out["about"] = pdf["about"].iloc[np.unique(frame, return_index=True)[1]].to_list()
        return out

    return run


def _points(points: DataFrame) -> DataFrame:
    """Points with a value; an unknown position counts as 0."""
    return points.where(F.col("value").isNotNull()).select(
        "sensor_set_id",
        "observation_minute",
        F.coalesce(F.col("x"), F.lit(0.0)).cast("double").alias("x"),
        F.coalesce(F.col("y"), F.lit(0.0)).cast("double").alias("y"),
        F.col("value").cast("double").alias("v"),
        (F.col("sensor_id") if "sensor_id" in points.columns else F.lit(None).cast("string")).alias("id"),
    )


def _gathered(points: DataFrame) -> DataFrame:
    """Each frame's points as arrays xs, ys, vs and ids."""
    frames = _points(points).groupBy("sensor_set_id", "observation_minute").agg(F.collect_list(F.struct("x", "y", "v", "id")).alias("_p"))
    return frames.select("sensor_set_id", "observation_minute", *[F.col(f"_p.{c}").alias(f"{c}s") for c in ("x", "y", "v", "id")])


def interpolated_frames(
    points: DataFrame, length: int = GRID_LENGTH, width: int = GRID_WIDTH, power: int = 2, min_dist: float = MIN_DISTANCE, about: DataFrame | None = None
) -> DataFrame:
    """Inverse-distance weighting of each frame's points at every cell centre, as one array ``cells`` per frame.

    The frames of a site and day are worked on together as matrix products with
    numpy.  What belongs to a frame is best given as ``about`` (its site, time and
    other columns): the result is as if joined to it, but the small points meet
    these columns and not the thousands of cells, which are never shuffled.
    """
    points, schema = _points(points), FRAME_CELLS
    if about is not None:
        rows = about.groupBy(*FRAME).agg(F.collect_list(F.struct(*[c for c in about.columns if c not in FRAME])).alias("about"))
        # as text, since pandas would turn whole numbers beside a null into floats
        points = points.join(rows.withColumn("about", F.to_json("about", MICROSECONDS)), FRAME)
        schema += ", about string"
    # small as they are, the points give thousands of cells each frame: a fixed number of partitions is never merged into a few
    spread = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    days = points.withColumn("_day", F.to_date("observation_minute")).repartition(spread, "sensor_set_id", "_day")
    cells = days.groupBy("sensor_set_id", "_day").applyInPandas(_idw_site_days(length, width, float(power), min_dist), schema)
    return cells if about is None else cells.select(*FRAME, "cells", F.inline(F.from_json("about", rows.schema["about"].dataType, MICROSECONDS)))


def expand_cells(frames: DataFrame, width: int = GRID_WIDTH) -> DataFrame:
    """One row per cell: the frame's other columns with x, y and value."""
    cells = frames.select(*[c for c in frames.columns if c != "cells"], F.posexplode("cells").alias("_at", "value"))
    return cells.withColumn("x", F.floor(F.col("_at") / width).cast("int")).withColumn("y", F.col("_at") % width).drop("_at")


def idw_grid(points: DataFrame, length: int = GRID_LENGTH, width: int = GRID_WIDTH, power: int = 2, min_dist: float = MIN_DISTANCE) -> DataFrame:
    """The interpolated value of every cell of every frame that has a point with a value."""
    frames = interpolated_frames(points, length, width, power, min_dist)
    return expand_cells(frames, width).select("sensor_set_id", "observation_minute", "x", "y", "value")


def light_map(cells: DataFrame, frames: DataFrame | None = None) -> DataFrame:
    """Lux-hours of every cell over a site-day, from :func:`interpolated_frames`; a frame stands for a quarter hour.

    ``frames`` tells the local day of cells that come without it.  The frames of a
    day, a hundred at most, are added up as arrays before the cells are expanded.
    """

    def total(keys, pdf):
        import numpy as np
        import pandas as pd

        light = np.sum(np.stack(pdf.sort_values("observation_minute")["cells"].to_list()), axis=0) * 0.25
        return pd.DataFrame({"sensor_set_id": [keys[0]], "local_day": [keys[1]], "frames": [len(pdf)], "cells": [light]})

    days = cells if frames is None else cells.join(frames.select(*FRAME, "local_day"), FRAME)
    summed = days.groupBy("sensor_set_id", "local_day").applyInPandas(total, "sensor_set_id string, local_day date, frames long, cells array<double>")
    return expand_cells(summed).select("sensor_set_id", "local_day", "x", "y", "frames", F.col("value").alias("lux_hours"))


def heatmap_accuracy(points: DataFrame, power: int = 2, min_dist: float = MIN_DISTANCE) -> DataFrame:
    """How far each sensor's light is from what its neighbours suggest, over all frames with at least two points.

    The estimate is the heat map's weighted mean at the sensor's own place, without the sensor itself.
    """

    def estimate(batches):
        import numpy as np
        import pandas as pd

        for pdf in batches:
            for site, ids, xs, ys, vs in zip(pdf["sensor_set_id"], pdf["ids"], pdf["xs"], pdf["ys"], pdf["vs"]):
                x, y, v = (np.asarray(a, float) for a in (xs, ys, vs))
                for at in range(0, len(v), POINTS_TOGETHER):
                    here = slice(at, at + POINTS_TOGETHER)
                    d2 = (x[here, None] - x[None, :]) ** 2 + (y[here, None] - y[None, :]) ** 2
                    w = 1.0 / np.maximum(d2, min_dist**2) ** (power / 2.0)
                    own = np.arange(len(w))
                    w[own, at + own] = 0.0
                    yield pd.DataFrame({"sensor_set_id": site, "sensor_id": ids[here], "value": v[here], "error": w @ v / w.sum(axis=1) - v[here]})

    frames = _gathered(points).where(F.size("vs") > 1)
    errors = frames.mapInPandas(estimate, "sensor_set_id string, sensor_id string, value double, error double")
    return errors.groupBy("sensor_set_id", "sensor_id").agg(
        F.count(F.lit(1)).alias("frames"), F.avg("value").alias("mean_value"), F.avg("error").alias("mean_error"), F.avg(F.abs("error")).alias("mean_abs_error")
    )


def _channel(ratio: Column, lo: int, hi: int) -> Column:
    v = F.floor(F.lit(float(lo)) + F.lit(float(hi - lo)) * ratio + 0.5)
    return F.least(F.greatest(v, F.lit(0)), F.lit(255)).cast("int")


def color_cells(grid: DataFrame) -> DataFrame:
    """Adds r, g and b: a linear ramp by ``min(value / peak, 1)``, rounded half up and clamped to 0..255; drops ``peak``."""
    peak = F.when(F.col("peak") > 0, F.col("peak")).otherwise(F.lit(1)).cast("double")
    ratio = F.least(F.col("value") / peak, F.lit(1.0))
    return grid.select(
        "*",
        _channel(ratio, RAMP_FROM[0], RAMP_TO[0]).alias("r"),
        _channel(ratio, RAMP_FROM[1], RAMP_TO[1]).alias("g"),
        _channel(ratio, RAMP_FROM[2], RAMP_TO[2]).alias("b"),
    ).drop("peak")
