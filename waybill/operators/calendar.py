"""Daily time series. Rows are aggregated by day first, so later steps scale with the date range, not data volume."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def daily_running_totals(
    deltas: DataFrame,
    start_date: date | None,
    end_date: date | None,
    measures: Sequence[str],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Accumulate deltas by ``day`` into end-of-day totals for every day from ``start_date`` through ``end_date``.

    Earlier deltas are included in the first day's total. A key has no rows before its first delta.
    """
    start = F.lit(start_date).cast("date")
    end = F.lit(end_date).cast("date")
    daily = (
        deltas.where(F.col("day") <= end)
        .groupBy(*keys, F.greatest("day", start).alias("day"))
        .agg(*(F.sum(name).alias(name) for name in measures))
    )
    window = Window.partitionBy(*keys).orderBy("day")
    running_totals = daily.select(
        *keys,
        "day",
        F.coalesce(F.date_sub(F.lead("day").over(window), 1), end).alias("until"),
        *(F.sum(name).over(window).alias(name) for name in measures),
    )
    return running_totals.select(
        *keys, F.explode(F.sequence("day", "until")).alias("day"), *measures
    )


def explode_trailing_periods(
    daily: DataFrame, day_col: str, window_days: int
) -> DataFrame:
    """Explode each daily row into one row per ``period_end`` whose trailing ``window_days`` days include it."""
    return daily.withColumn(
        "period_end",
        F.expr(f"explode(sequence({day_col}, {day_col} + {window_days - 1}))"),
    )
