"""Energy of live crossings, whose messages carry neither vessel class nor capacity.

Deadweight and commodity are learned from vessels that both telemetry and static reports
know: deadweight from hull size within a ship-type group, commodity from the ship type. A
vessel without usable dimensions gets its group's mean, one without a known group the mean
of all. One vessel in five is left out of learning and shows how good the estimates are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gateflow.operators import energy as E
from gateflow.operators.vessels import fit_capacity_model, ship_type_group, vessel_capacity

#: An estimate this close to the reported deadweight, relative to it, counts as good.
GOOD_ERROR = 0.25


def held_out() -> Column:
    """Whether a vessel is left out of learning."""
    return F.pmod(F.xxhash64("mmsi"), F.lit(5)) == 0


def hulls(reports: DataFrame) -> DataFrame:
    """Per vessel its last known type and dimensions, and the hull size built from them."""
    def last(column: str) -> Column:
        known = F.col(column) > 0
        return F.max(F.when(known, F.struct("reported_at", column)))[column].alias(column)

    size = F.col("length_m") * F.col("beam_m") * F.col("draught_m")
    return reports.groupBy("mmsi").agg(
        last("ship_type"), last("length_m"), last("beam_m"), F.max("draught_m").alias("draught_m")
    ).select("mmsi", "ship_type", ship_type_group().alias("type_group"),
             F.when(size > 0, F.log(size)).alias("log_size"))


def known_vessels(telemetry: DataFrame, reports: DataFrame, class_commodities: DataFrame,
                  commodity_factors: DataFrame) -> DataFrame:
    """Hulls with the deadweight and energy factor that telemetry mostly reports for them.

    It is read several times, so store it first.
    """
    classes = (telemetry.where("vessel_class is not null").groupBy("mmsi", "vessel_class").count()
               .groupBy("mmsi").agg(F.max(F.struct("count", "vessel_class"))["vessel_class"]
                                    .alias("vessel_class")))
    factors = E.with_energy(classes.withColumn("capacity_dwt", F.lit(1).cast("long")),
                            E.energy_lookup(class_commodities, commodity_factors))
    return (hulls(reports).join(vessel_capacity(telemetry.where("capacity_dwt > 0")), "mmsi")
            .join(factors.select("mmsi", F.col("energy_gj").alias("factor")), "mmsi", "left"))


def estimate_vessels(reports: DataFrame, known: DataFrame) -> DataFrame:
    """``mmsi``, ``deadweight`` and energy ``factor`` for every vessel with a static report.

    Deadweights lie between 1 and the largest that is known. Without any known vessel they
    are 1 and 0.
    """
    learning = known.where(~held_out())
    usual = F.avg(F.log("capacity_dwt"))
    model = fit_capacity_model(learning.where("log_size is not null"))
    groups = learning.groupBy("type_group").agg(usual.alias("group_mean"))
    factors = (learning.groupBy("ship_type", "factor").count().groupBy("ship_type")
               .agg(F.max(F.struct("count", "factor"))["factor"].alias("type_factor")))
    overall = known.agg(F.max("capacity_dwt").alias("largest"), usual.alias("mean"),
                        F.mode("factor").alias("factor")).first()
    found = (
        hulls(reports).join(F.broadcast(model), "type_group", "left")  # three groups at most
        .join(F.broadcast(groups), "type_group", "left").join(factors, "ship_type", "left"))
    size = F.exp(F.coalesce(F.col("intercept") + F.col("slope") * F.col("log_size"), "group_mean",
                            F.lit(overall["mean"])))
    return found.select(
        "mmsi", F.greatest(F.lit(1.0), F.least(size, F.lit(overall["largest"]))).alias("deadweight"),
        F.coalesce("type_factor", F.lit(overall["factor"]), F.lit(0.0)).alias("factor"))


def deadweight_error(estimates: DataFrame, known: DataFrame) -> DataFrame:
    """One row on the vessels left out of learning: how many, and how far off they are."""
    error = F.abs(F.col("deadweight") - F.col("capacity_dwt")) / F.col("capacity_dwt")
    return known.where(held_out()).join(estimates.select("mmsi", "deadweight"), "mmsi").agg(
        F.count("*").alias("vessels"), F.median(error).alias("median_error"),
        F.avg((error <= GOOD_ERROR).cast("int")).alias("good_share"))


def live_energy_flux(events: DataFrame, estimates: DataFrame) -> DataFrame:
    """Daily flux of live crossings with estimated deadweight and energy of the laden ones.

    Laden crossings of vessels without a static report are counted as unknown and add
    nothing to the sums.
    """
    laden = F.col("laden")
    met = events.join(estimates, "mmsi", "left")
    return met.groupBy("gate", "event_date").agg(
        F.count("*").alias("observed_crossings"),
        *(F.count_if(F.col("direction") == way).alias(f"{way}_crossings")
          for way in ("inbound", "outbound")),
        F.count_if(laden).alias("laden_crossings"),
        F.count_if(laden & F.col("deadweight").isNull()).alias("unknown_crossings"),
        F.coalesce(F.sum(F.when(laden, F.col("deadweight"))), F.lit(0.0))
        .alias("estimated_capacity_dwt"),
        F.coalesce(F.sum(F.when(laden, F.col("deadweight") * F.col("factor"))), F.lit(0.0))
        .alias("estimated_energy_gj"))
