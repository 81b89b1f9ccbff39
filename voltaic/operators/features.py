"""Feature table: lags, rolling means, anomaly flag, weekday cycle and derived
labels, per building in date order.

Frames count rows, not days: a missing date shifts them.  Every window shares
one specification (partition by building, order by date), so Spark sorts each
building once for all of them.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltaic.operators.daily import DAILY_COLUMNS

FEATURE_COLUMNS = [
    "power_lag1",
    "power_lag7",
    "power_rolling_3d",
    "power_rolling_7d",
    "temp_lag1",
    "temp_rolling_3d",
    "occ_lag1",
    "day_sin",
    "day_cos",
    "synthetic_co2",
    "synthetic_lighting",
    "synthetic_comfort_index",
    "synthetic_anomaly",
    "synthetic_hvac_setpoint",
    "synthetic_air_quality",
]
FEATURE_TABLE_COLUMNS = [*DAILY_COLUMNS, *FEATURE_COLUMNS]

# Standard deviations of the optional label noise.
NOISE_SIGMA = {"synthetic_co2": 50.0, "synthetic_lighting": 0.1, "synthetic_hvac_setpoint": 0.5}


def clip(c: Column, lo: float, hi: float) -> Column:
    """Clamp to [lo, hi]; NULL stays NULL (``least``/``greatest`` skip NULLs)."""
    return F.when(c.isNotNull(), F.least(F.greatest(c, F.lit(lo)), F.lit(hi)))


def rolling_mean(c: str, w: Window, n: int) -> Column:
    """Mean of the row and the ``n - 1`` before, NULL unless all ``n`` are present."""
    f = w.rowsBetween(1 - n, 0)
    return F.when(F.count(c).over(f) == n, F.avg(c).over(f))


def feature_table(daily: DataFrame, noise_seed: int | None = None) -> DataFrame:
    """Add the fifteen feature and label columns to a daily table.

    ``noise_seed`` adds seeded Gaussian noise to the co2, lighting and HVAC
    labels (before clipping); by default the labels are exact.
    """
    w = Window.partitionBy("building_id").orderBy("date")
    f7 = w.rowsBetween(-6, 0)
    x = F.col("total_power")
    m7, s7 = F.avg(x).over(f7), F.stddev_samp(x).over(f7)
    complete7 = F.count(x).over(f7) == 7
    anomaly = F.when(
        complete7 & x.isNotNull() & (F.abs(x - m7) / (s7 + 1) > 0.5), F.lit(1.0)
    ).otherwise(F.lit(0.0))
    dow_angle = 2 * math.pi * F.col("day_of_week") / 7

    def noise(name: str, salt: int) -> Column:
        if noise_seed is None:
            return F.lit(0.0)
        return F.randn(noise_seed + salt) * NOISE_SIGMA[name]

    t, h, o = F.col("Kitchen_temperature"), F.col("avg_humidity"), F.col("avg_occupancy")
    tq = 1 - F.abs(t - 22) / 10
    hq = 1 - F.abs(h - 45) / 30
    co2 = 400 + 600 * o + noise("synthetic_co2", 1)
    comfort = clip(0.6 * tq + 0.4 * hq, 0, 1)
    out = daily.withColumns(
        {
            "power_lag1": F.lag(x, 1).over(w),
            "power_lag7": F.lag(x, 7).over(w),
            "power_rolling_3d": rolling_mean("total_power", w, 3),
            "power_rolling_7d": rolling_mean("total_power", w, 7),
            "temp_lag1": F.lag("Kitchen_temperature", 1).over(w),
            "temp_rolling_3d": rolling_mean("Kitchen_temperature", w, 3),
            "occ_lag1": F.lag("avg_occupancy", 1).over(w),
            "day_sin": F.sin(dow_angle),
            "day_cos": F.cos(dow_angle),
            "synthetic_anomaly": anomaly,
        }
    )
    out = out.withColumns(
        {
            "synthetic_co2": co2,
            "synthetic_lighting": clip(0.8 * o + noise("synthetic_lighting", 2), 0, 1),
            "synthetic_comfort_index": comfort,
        }
    )
    out = out.withColumns(
        {
            "synthetic_hvac_setpoint": clip(
                22 - 4 * (F.col("synthetic_comfort_index") - 0.5)
                + noise("synthetic_hvac_setpoint", 3),
                18,
                26,
            ),
            "synthetic_air_quality": clip(
                0.5 * (1 - (F.col("synthetic_co2") - 400) / 600) + 0.3 * tq + 0.2 * hq, 0, 1
            ),
        }
    )
    return out.select(*FEATURE_TABLE_COLUMNS)
