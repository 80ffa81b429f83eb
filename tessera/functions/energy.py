"""Column expressions for hourly energy data: tariffs and the daily load pattern."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.draws import normal


def tariff(
    ts: Column, peak: float = 0.20, offpeak: float = 0.10, first_peak_hour: int = 17,
    last_peak_hour: int = 20,
) -> Column:
    """Time-of-use price: ``peak`` for hours first..last inclusive, else ``offpeak``."""
    h = F.hour(ts)
    return F.when(h.between(first_peak_hour, last_peak_hour), F.lit(peak)).otherwise(F.lit(offpeak))


def daily_sine_load(
    ts: Column, noise: Column | None = None, base: float = 200.0, amplitude: float = 100.0
) -> Column:
    """max(0, base + amplitude * sin(2 pi h / 23) + noise), h the hour of day.

    The divisor 23 spreads hours 0..23 over one full period end to end, the way an
    evenly spaced grid that includes both end points does.
    """
    h = F.hour(ts).cast("double")
    level = F.lit(base) + F.lit(amplitude) * F.sin(F.lit(2 * math.pi) * h / F.lit(23.0))
    if noise is not None:
        level = level + noise
    return F.greatest(F.lit(0.0), level)


def keyed_noise(seed: int, std: float, *keys: Column) -> Column:
    """Normal noise with mean 0 and deviation ``std`` drawn per row key."""
    return normal(seed, *keys, mean=0.0, std=std)
