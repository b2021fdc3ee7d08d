"""Telling a change in flow from a change in coverage, and methods from each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def flux_change_diagnosis(baseline: DataFrame, coverage: DataFrame, low: float = 0.7,
                          high: float = 1.3, days: int = 7) -> DataFrame:
    """What changed at each gate and day against the ``days`` calendar days before.

    ``baseline`` is the moving baseline of outbound capacity, ``coverage`` the daily coverage
    table. Coverage is the number of reports per vessel, 0 on days without reports. A flux
    ratio between ``low`` and ``high`` is ``steady``; outside, it is ``coverage`` if reports
    per vessel changed the same way, else ``flow``.
    """
    reports = coverage.select("gate", F.col("observed_date").alias("event_date"),
                              (F.col("observations") / F.col("vessels")).alias("reports"))
    before = Window.partitionBy("gate").orderBy("event_date").rowsBetween(-days, -1)
    ratio = F.col("reports") / F.nullif(F.avg("reports").over(before), F.lit(0.0))
    found = (baseline.join(reports, ["gate", "event_date"], "left").fillna(0.0, ["reports"])
             .withColumn("coverage_ratio", ratio).where("ratio is not null"))
    flux, covered = F.col("ratio"), F.col("coverage_ratio")
    same_way = ((flux < low) & (covered < low)) | ((flux > high) & (covered > high))
    return found.select(
        "gate", "event_date", flux.alias("flux_ratio"), "coverage_ratio",
        F.when(flux.between(low, high), "steady").when(same_way, "coverage")
        .otherwise("flow").alias("finding"))


def flux_confidence_range(events: DataFrame, buffered: DataFrame) -> DataFrame:
    """Laden energy per gate and day by three methods, and the range they span.

    ``events`` are crossings with ``laden_by_draught``, ``buffered`` those found with a
    tolerance band around the gate. Where draught says nothing, direction decides.
    """
    energy, laden = F.col("energy_gj"), F.col("laden")
    by_draught = F.coalesce("laden_by_draught", laden)
    columns = ["direction_energy_gj", "buffered_energy_gj", "draught_energy_gj"]
    nothing = F.lit(None).cast("double")
    rows = events.select(
        "gate", "event_date", F.when(laden, energy), nothing, F.when(by_draught, energy),
        F.col("laden_by_draught").isNull().cast("long")
    ).union(buffered.select("gate", "event_date", nothing, F.when(laden, energy), nothing,
                            F.lit(0).cast("long"))).toDF("gate", "event_date", *columns, "unknown")
    totals = rows.groupBy("gate", "event_date").agg(
        *(F.coalesce(F.round(F.sum(c)), F.lit(0.0)).cast("long").alias(c) for c in columns),
        F.sum("unknown").alias("unknown_draught"))
    return totals.withColumns({"low_gj": F.least(*columns), "high_gj": F.greatest(*columns)})
