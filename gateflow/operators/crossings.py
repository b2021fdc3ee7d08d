"""Crossing detection: signed distance, previous distance, sign changes, events.

The whole chain is one lazy plan over all gates at once:

    bind to own gate (broadcast) → signed distance → previous distance in the
    vessel's ordered history at that gate → sign change → event row → laden tag
    → commodity and energy (broadcast lookups)

Rows shuffle once, on ``(gate, mmsi, time bucket)``, for the ordered history; see
:mod:`gateflow.operators.sequences` for how hot ids stay balanced.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gateflow import schemas
from gateflow.functions import geometry as G
from gateflow.functions.timecols import utc_date
from gateflow.operators import energy as E
from gateflow.operators.gates import bind_to_gates, gate_geometry
from gateflow.operators.sequences import (
    DEFAULT_BUCKET_SECONDS,
    DEFAULT_MAX_BUCKET_ROWS,
    scan_sequences,
)

# Order of a vessel's reports at a gate: time first, then position, class and
# capacity, nulls first, so that reports in the same second have a fixed order.
HISTORY_ORDER = ("observed_at", "latitude", "longitude", "vessel_class", "capacity_dwt")
HISTORY_KEYS = ("gate", "mmsi")

TELEMETRY_COLUMNS = schemas.TELEMETRY_COLUMNS


def distance_column() -> Column:
    """Signed distance of a bound row (requires the gate constants from binding)."""
    return G.signed_distance_nm(
        "latitude", "longitude", "start_lat", "start_lon", "_k", "_gx", "_gy", "_len"
    )


def bound_observations(telemetry: DataFrame, gates: DataFrame,
                       keep: tuple[str, ...] = ()) -> DataFrame:
    """Telemetry of registered gates with ``distance_nm`` and the gate's attributes.

    ``keep`` names extra input columns to carry along (for example a tie-break key).
    """
    bound = bind_to_gates(telemetry.select(*TELEMETRY_COLUMNS, *keep), gate_geometry(gates))
    return bound.withColumn("distance_nm", distance_column())


def signed_gate_distance(telemetry: DataFrame, gates: DataFrame) -> DataFrame:
    """Bound rows with the supplied side label replaced by the computed distance."""
    bound = bound_observations(telemetry, gates)
    return bound.select(*[
        F.col("distance_nm").alias(c) if c == "signed_gate_distance_nm" else F.col(c)
        for c in TELEMETRY_COLUMNS
    ])


def with_previous_distance(bound: DataFrame,
                           bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                           order: tuple[str, ...] = HISTORY_ORDER,
                           max_bucket_rows: int | None = DEFAULT_MAX_BUCKET_ROWS) -> DataFrame:
    """Add ``previous_distance_nm``: distance of the vessel's report before, at this gate.

    The whole history counts, across days, so a crossing over midnight is found.
    ``order`` must start with ``observed_at`` and determine each row's position.
    """
    return scan_sequences(
        bound, HISTORY_KEYS, order,
        previous={"previous_distance_nm": F.col("distance_nm")},
        bucket_seconds=bucket_seconds, max_bucket_rows=max_bucket_rows,
    )


def previous_distance(telemetry: DataFrame, gates: DataFrame) -> DataFrame:
    """Rows as in :func:`signed_gate_distance` plus ``previous_gate_distance_nm``."""
    seq = with_previous_distance(bound_observations(telemetry, gates))
    return seq.select(*[
        F.col("distance_nm").alias(c) if c == "signed_gate_distance_nm" else F.col(c)
        for c in TELEMETRY_COLUMNS
    ], F.col("previous_distance_nm").alias("previous_gate_distance_nm"))


def is_sign_change(d: Column | str, prev: Column | str) -> Column:
    """Both distances known, non-zero and of opposite sign; a zero or null hides it."""
    d = F.col(d) if isinstance(d, str) else d
    prev = F.col(prev) if isinstance(prev, str) else prev
    return ((d > 0) & (prev < 0)) | ((d < 0) & (prev > 0))


def sign_change_filter(previous: DataFrame) -> DataFrame:
    """Keep rows of :func:`previous_distance` whose distance changed sign."""
    return previous.where(
        is_sign_change("signed_gate_distance_nm", "previous_gate_distance_nm")
    )


def direction_of(d: Column | str) -> Column:
    d = F.col(d) if isinstance(d, str) else d
    return F.when(d > 0, F.lit("outbound")).otherwise(F.lit("inbound"))


def _event_rows(seq: DataFrame) -> DataFrame:
    """Sign-change rows shaped as events; the later report supplies every value."""
    return seq.where(is_sign_change("distance_nm", "previous_distance_nm")).select(
        "gate",
        F.col("observed_at").alias("timestamp"),
        utc_date("observed_at").alias("event_date"),
        "mmsi",
        direction_of("distance_nm").alias("direction"),
        "vessel_class",
        "capacity_dwt",
        "laden_direction",
    )


def crossing_events(telemetry: DataFrame, gates: DataFrame) -> DataFrame:
    """One row per crossing: gate, time, UTC date, vessel, direction, class, capacity."""
    seq = with_previous_distance(bound_observations(telemetry, gates))
    return _event_rows(seq).drop("laden_direction")


def tag_laden(events: DataFrame) -> DataFrame:
    """Laden when the direction equals the gate's laden direction (needs that column)."""
    return (
        events.withColumn("laden", F.col("direction") == F.col("laden_direction"))
        .withColumn("laden_method", F.lit("direction"))
    )


def laden_tagging(telemetry: DataFrame, gates: DataFrame) -> DataFrame:
    seq = with_previous_distance(bound_observations(telemetry, gates))
    return tag_laden(_event_rows(seq)).drop("laden_direction")


def events_from_history(seq: DataFrame, lookup: DataFrame) -> DataFrame:
    """Full event rows from a scanned history and a class → commodity/NCV lookup."""
    tagged = tag_laden(_event_rows(seq))
    return E.with_energy(tagged, lookup).select(*schemas.EVENT_COLUMNS)


def gate_crossings(
    telemetry: DataFrame,
    gates: DataFrame,
    class_commodities: DataFrame,
    commodity_factors: DataFrame,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    order: tuple[str, ...] = HISTORY_ORDER,
    max_bucket_rows: int | None = DEFAULT_MAX_BUCKET_ROWS,
) -> DataFrame:
    """Every crossing event of registered gates, with laden tag, commodity and energy.

    ``order`` is the order of each vessel's reports at a gate; columns beyond the
    telemetry columns are carried through binding for it.
    """
    keep = tuple(c for c in order if c not in TELEMETRY_COLUMNS)
    seq = with_previous_distance(bound_observations(telemetry, gates, keep), bucket_seconds, order,
                                 max_bucket_rows)
    lookup = E.energy_lookup(class_commodities, commodity_factors)
    return events_from_history(seq, lookup)


def gate_crossings_on_day(
    telemetry: DataFrame,
    gates: DataFrame,
    class_commodities: DataFrame,
    commodity_factors: DataFrame,
    day: dt.date,
    order: tuple[str, ...] = HISTORY_ORDER,
) -> DataFrame:
    """Crossing events dated ``day`` (UTC), exactly as :func:`gate_crossings` gives them.

    An event on ``day`` needs the day's reports and, per vessel and gate, only the last
    report before the day, however long ago. That report comes from a grouped
    aggregate combined map-side, so only the day's rows (and one row per history) are
    shuffled and sorted, not the whole history. The day bounds are pushed to the scan.
    These rows are checkpointed, as the ordered scan reads its input several times.
    """
    start = dt.datetime.combine(day, dt.time(), tzinfo=dt.timezone.utc)
    end = start + dt.timedelta(days=1)
    keep = tuple(c for c in order if c not in TELEMETRY_COLUMNS)
    t = F.col("observed_at")
    on_day = telemetry.where((t >= F.lit(start)) & (t < F.lit(end)))
    before = telemetry.where(t < F.lit(start))
    cols = [*TELEMETRY_COLUMNS, *keep]
    last = (
        before.groupBy(*HISTORY_KEYS)
        .agg(F.max_by(F.struct(*[F.col(c) for c in cols]),
                      F.struct(*[F.col(c) for c in order])).alias("_last"))
        .select("_last.*")
    )
    rows = on_day.select(*cols).unionByName(last).checkpoint()
    seq = with_previous_distance(bound_observations(rows, gates, keep), order=order)
    lookup = E.energy_lookup(class_commodities, commodity_factors)
    return events_from_history(seq, lookup).where(F.col("event_date") == F.lit(day))
