"""Stays of vessels behind a gate, from an inbound crossing to the next outbound one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gateflow.functions.timecols import seconds_between
from gateflow.operators import crossings as X
from gateflow.operators.sequences import scan_sequences


def ordered_crossings(telemetry: DataFrame, gates: DataFrame) -> DataFrame:
    """Crossings with the columns that order a vessel's reports, and their direction."""
    history = X.with_previous_distance(X.bound_observations(telemetry, gates))
    return history.where(X.is_sign_change("distance_nm", "previous_distance_nm")).select(
        *X.HISTORY_KEYS, *X.HISTORY_ORDER, X.direction_of("distance_nm").alias("direction"))


def gate_stays(crossings: DataFrame) -> DataFrame:
    """One row per stay: ``gate``, ``mmsi``, ``entered_at``, ``left_at``, ``dwell_seconds``.

    ``crossings`` comes from :func:`ordered_crossings`; it is read more than once, so store it
    first. An inbound crossing that another one follows starts no stay, as the exit between
    them went unseen. Stays of one vessel at one gate never overlap.
    """
    pairs = scan_sequences(crossings, X.HISTORY_KEYS, X.HISTORY_ORDER, previous={
        "entered_at": F.col("observed_at"), "came": F.col("direction")})
    return pairs.where("came = 'inbound' and direction = 'outbound'").select(
        "gate", "mmsi", "entered_at", F.col("observed_at").alias("left_at"),
        seconds_between("entered_at", "observed_at").cast("long").alias("dwell_seconds"))
