"""Flux tables: crossings, capacity and laden energy aggregated per gate and day.

All aggregates are single-pass conditional aggregates, so Spark runs them as a partial
aggregate before the shuffle and a final one after: a gate-day with many events sends
one partial row per task, not its events.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_QUERY_DATE = dt.date(2026, 3, 15)


def as_date(value: dt.date | str | None) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def _laden() -> Column:
    return F.col("laden")


def flux_measures() -> list[Column]:
    """The seven daily-flux measures over a group of events."""
    return [
        F.count(F.lit(1)).alias("observed_crossings"),
        F.count_if(F.col("direction") == "inbound").alias("inbound_crossings"),
        F.count_if(F.col("direction") == "outbound").alias("outbound_crossings"),
        F.sum("capacity_dwt").alias("observed_capacity_dwt"),
        F.count_if(_laden()).alias("laden_crossings"),
        F.sum(F.when(_laden(), F.col("capacity_dwt"))).alias("laden_capacity_dwt"),
        laden_energy_measure().alias("observed_energy_gj"),
    ]


def laden_energy_measure() -> Column:
    """Laden energy summed, then rounded half away from zero once.

    Sums are decimal, so a total that ends in .5 rounds the same way in any order of rows.
    """
    return rounded_energy(F.when(_laden(), F.col("energy_gj")))


def rounded_energy(energy: Column) -> Column:
    return F.round(F.sum(energy.cast("decimal(28,6)"))).cast("long")


def daily_flux(events: DataFrame) -> DataFrame:
    """One row per gate and day with events, seven measures."""
    return events.groupBy("gate", "event_date").agg(*flux_measures())


def daily_flux_for_day(events: DataFrame, query_date: dt.date | str) -> DataFrame:
    """One day's flux per gate, in ascending gate order."""
    day = as_date(query_date)
    return daily_flux(events.where(F.col("event_date") == F.lit(day))).orderBy("gate")


def laden_energy_by_gate(events: DataFrame, query_date: dt.date | str) -> DataFrame:
    """For one day, rounded laden energy and laden crossings of each gate with events."""
    day = as_date(query_date)
    return (
        events.where(F.col("event_date") == F.lit(day))
        .groupBy("gate")
        .agg(laden_energy_measure().alias("energy_gj"),
             F.count_if(_laden()).alias("laden_crossings"))
    )


def flux_by_vessel_class(events: DataFrame) -> DataFrame:
    """Daily flux per gate split by vessel class as given (null class is its own group)."""
    return events.groupBy("gate", "event_date", "vessel_class").agg(*flux_measures())


def flux_rollup(events: DataFrame) -> DataFrame:
    """Totals per gate-day, per day across gates and overall, each rounded once."""
    agg = events.rollup("event_date", "gate").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("observed_crossings"),
        F.count_if(_laden()).alias("laden_crossings"),
        F.sum(F.when(_laden(), F.col("capacity_dwt"))).alias("laden_capacity_dwt"),
        laden_energy_measure().alias("observed_energy_gj"),
    )
    level = (F.when(F.col("_gid") == 0, F.lit("gate_day"))
             .when(F.col("_gid") == 1, F.lit("day")).otherwise(F.lit("all")))
    return agg.select(
        level.alias("level"), "gate", "event_date", "observed_crossings",
        "laden_crossings", "laden_capacity_dwt", "observed_energy_gj",
    )


def flux_moving_baseline(events: DataFrame, days: int = 7) -> DataFrame:
    """Daily outbound capacity per gate against the mean of the ``days`` days before.

    Every calendar date between a gate's first and last event date gets a row (0 when
    no outbound capacity). The baseline is null unless all ``days`` days lie in range.
    """
    daily = events.groupBy("gate", "event_date").agg(
        F.coalesce(
            F.sum(F.when(F.col("direction") == "outbound", F.col("capacity_dwt"))),
            F.lit(0).cast("long"),
        ).alias("outbound_capacity_dwt")
    )
    spans = events.groupBy("gate").agg(
        F.min("event_date").alias("_first"), F.max("event_date").alias("_last")
    )
    calendar = spans.select(
        "gate", F.explode(F.sequence("_first", "_last", F.expr("interval 1 day"))).alias("event_date")
    )
    dense = calendar.join(daily, ["gate", "event_date"], "left").select(
        "gate", "event_date",
        F.coalesce("outbound_capacity_dwt", F.lit(0).cast("long")).alias("outbound_capacity_dwt"),
    )
    w = Window.partitionBy("gate").orderBy("event_date").rowsBetween(-days, -1)
    baseline = F.when(F.count(F.lit(1)).over(w) == days,
                      F.avg("outbound_capacity_dwt").over(w))
    out = dense.withColumn("baseline_dwt", baseline)
    return out.withColumn(
        "ratio",
        F.when(F.col("baseline_dwt") != 0,
               F.col("outbound_capacity_dwt") / F.col("baseline_dwt")),
    )


def capacity_quantiles(events: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of crossing capacity per gate.

    ``percentile_approx`` keeps a bounded sketch per gate, so a gate with a huge number
    of events costs no more memory than a small one; rank error is at most
    ``events / accuracy``.
    """
    known = events.where(F.col("capacity_dwt").isNotNull())
    q = F.percentile_approx("capacity_dwt", [0.5, 0.9], accuracy)
    return known.groupBy("gate").agg(
        F.count(F.lit(1)).alias("events"), q.alias("_q")
    ).select(
        "gate", "events",
        F.col("_q")[0].cast("long").alias("p50_dwt"),
        F.col("_q")[1].cast("long").alias("p90_dwt"),
    )
