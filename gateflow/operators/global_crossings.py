"""Gate crossings in a feed whose reports name no gate.

A vessel's move from one report to the next is a short straight line, and so is a gate. Both
are indexed by the cells of a grid that their bounding boxes touch, and only moves and gates
that share a cell are compared. No move meets all gates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gateflow.functions import geometry as G
from gateflow.operators import energy as E
from gateflow.operators.crossings import (
    HISTORY_ORDER, distance_column, events_from_history, is_sign_change)
from gateflow.operators.gates import gate_geometry, small_dimension
from gateflow.operators.sequences import scan_sequences

#: Width of a grid cell in degrees; most moves and gates touch one to four cells.
CELL_DEGREES = 1.0


def vessel_moves(telemetry: DataFrame, max_move_nm: float) -> DataFrame:
    """Each report with a usable position next to the one before it, at most so far away.

    A report without a position breaks the track. Longer moves are left out, since the
    vessel's path between their ends is unknown.
    """
    positions = telemetry.select(
        "observed_at", "mmsi", *(F.nanvl(c, F.lit(None)).alias(c) for c in ("latitude", "longitude")),
        "vessel_class", "capacity_dwt")
    moves = scan_sequences(positions, ["mmsi"], HISTORY_ORDER, previous={
        "from_latitude": F.col("latitude"), "from_longitude": F.col("longitude")})
    step = F.hypot(*G.planar_step_nm("from_latitude", "from_longitude", "latitude", "longitude"))
    return moves.where(step <= max_move_nm)


def with_cells(rows: DataFrame, **ranges: tuple[Column, Column]) -> DataFrame:
    """A row for each cell that its box touches, with the box's first cell per axis.

    ``ranges`` gives the two ends of the box for each axis. The cells are in ``cell_<axis>``,
    the first ones in ``first_<axis>``.
    """
    for axis, ends in ranges.items():
        low, high = (F.floor(end / CELL_DEGREES) for end in (F.least(*ends), F.greatest(*ends)))
        rows = rows.withColumn(f"first_{axis}", low).withColumn(
            f"cell_{axis}", F.explode(F.sequence(low, high)))
    return rows


def between_endpoints() -> Column:
    """Whether the line of the move passes between the gate's endpoints, ends included.

    Both endpoints lie on one side of that line if the gate is passed outside them.
    """
    def side(lat: str, lon: str) -> Column:
        return ((F.col("longitude") - F.col("from_longitude")) * (F.col(lat) - F.col("from_latitude"))
                - (F.col("latitude") - F.col("from_latitude")) * (F.col(lon) - F.col("from_longitude")))

    return F.signum(side("start_lat", "start_lon")) * F.signum(side("end_lat", "end_lon")) <= 0


def global_gate_crossings(telemetry: DataFrame, gates: DataFrame, class_commodities: DataFrame,
                          commodity_factors: DataFrame, max_move_nm: float = 100.0) -> DataFrame:
    """Every crossing of every gate, whatever gate the reports were collected for.

    A crossing is a move whose ends lie on both sides of a gate and which passes between the
    gate's endpoints. One move may cross several gates. Events are shaped like those of
    :func:`gateflow.operators.crossings.gate_crossings`.
    """
    lines = gate_geometry(gates).withColumnRenamed("name", "gate")
    axes = {"lat": "latitude", "lon": "longitude"}
    extent = lines.agg(*(
        F.coalesce(pick(ends(f"start_{axis}", f"end_{axis}")), F.lit(0.0)).alias(f"{name}_{axis}")
        for axis in axes for name, pick, ends in (("low", F.min, F.least), ("high", F.max, F.greatest)))
    ).first()
    moves, boxes = vessel_moves(telemetry, max_move_nm), {}
    for axis, column in axes.items():
        # outside the gates' extent there is nothing to meet, so no cells are made there
        low, high = F.lit(extent[f"low_{axis}"]), F.lit(extent[f"high_{axis}"])
        ends = F.col(column), F.col(f"from_{column}")
        moves = moves.where((F.greatest(*ends) >= low) & (F.least(*ends) <= high))
        boxes[axis] = tuple(F.greatest(low, F.least(high, end)) for end in ends)
    moves = with_cells(moves, **boxes)
    lines = with_cells(lines, lat=(F.col("start_lat"), F.col("end_lat")),
                       lon=(F.col("start_lon"), F.col("end_lon"))).withColumnsRenamed(
        {"first_lat": "gate_lat", "first_lon": "gate_lon"})
    # two boxes may share several cells, but only one that is the first of their overlap
    once = ((F.col("cell_lat") == F.greatest("first_lat", "gate_lat"))
            & (F.col("cell_lon") == F.greatest("first_lon", "gate_lon")))
    met = moves.join(small_dimension(lines), ["cell_lat", "cell_lon"]).where(once).withColumns({
        "distance_nm": distance_column(),
        "previous_distance_nm": G.signed_distance_nm(
            "from_latitude", "from_longitude", "start_lat", "start_lon", "_k", "_gx", "_gy", "_len")})
    crossed = met.where(is_sign_change("distance_nm", "previous_distance_nm") & between_endpoints())
    return events_from_history(crossed, E.energy_lookup(class_commodities, commodity_factors))
