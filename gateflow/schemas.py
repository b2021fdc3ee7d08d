"""Declared schemas of every input and output table.

Jobs never infer a schema: inputs are read with these types and outputs are projected
onto them, so a change in a source shows up as an error instead of a silent retype.
"""

from __future__ import annotations

from pyspark.sql import types as T

GATES = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("start_lat", T.DoubleType()),
    T.StructField("start_lon", T.DoubleType()),
    T.StructField("end_lat", T.DoubleType()),
    T.StructField("end_lon", T.DoubleType()),
    T.StructField("laden_direction", T.StringType()),
])

CLASS_COMMODITIES = T.StructType([
    T.StructField("vessel_class", T.StringType()),
    T.StructField("commodity", T.StringType()),
])

COMMODITY_FACTORS = T.StructType([
    T.StructField("commodity", T.StringType()),
    T.StructField("ncv_gj_per_t", T.DoubleType()),
])

TELEMETRY = T.StructType([
    T.StructField("observed_at", T.TimestampType()),
    T.StructField("mmsi", T.LongType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("signed_gate_distance_nm", T.DoubleType()),
    T.StructField("vessel_class", T.StringType()),
    T.StructField("capacity_dwt", T.LongType()),
    T.StructField("gate", T.StringType()),
])

TELEMETRY_COLUMNS = [f.name for f in TELEMETRY.fields]

TELEMETRY_CSV_LINES = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("line_number", T.LongType()),
    T.StructField("line", T.StringType()),
])

POSITION_MESSAGES = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

VESSEL_REPORTS = T.StructType([
    T.StructField("mmsi", T.LongType()),
    T.StructField("reported_at", T.TimestampType()),
    T.StructField("name", T.StringType()),
    T.StructField("ship_type", T.IntegerType()),
    T.StructField("length_m", T.DoubleType()),
    T.StructField("beam_m", T.DoubleType()),
    T.StructField("draught_m", T.DoubleType()),
    T.StructField("destination", T.StringType()),
])

EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("props", T.StringType()),
])

CROSSING_EVENTS = T.StructType([
    T.StructField("gate", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("event_date", T.DateType()),
    T.StructField("mmsi", T.LongType()),
    T.StructField("direction", T.StringType()),
    T.StructField("vessel_class", T.StringType()),
    T.StructField("capacity_dwt", T.LongType()),
    T.StructField("laden", T.BooleanType()),
    T.StructField("laden_method", T.StringType()),
    T.StructField("commodity", T.StringType()),
    T.StructField("energy_gj", T.DoubleType()),
])

EVENT_COLUMNS = [f.name for f in CROSSING_EVENTS.fields]

LIVE_POSITIONS = T.StructType([
    T.StructField("observed_at", T.TimestampType()),
    T.StructField("mmsi", T.LongType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("sog", T.DoubleType()),
    T.StructField("cog", T.DoubleType()),
])

POSITION_COLUMNS = [f.name for f in LIVE_POSITIONS.fields]

LIVE_POSITIONS_RECEIVED = T.StructType(
    LIVE_POSITIONS.fields + [T.StructField("received_at", T.TimestampType())]
)

DEDUP_POSITIONS = T.StructType(
    LIVE_POSITIONS_RECEIVED.fields + [T.StructField("observed_date", T.DateType())]
)

FLUX_MEASURES = [
    "observed_crossings",
    "inbound_crossings",
    "outbound_crossings",
    "observed_capacity_dwt",
    "laden_crossings",
    "laden_capacity_dwt",
    "observed_energy_gj",
]

GATE_METADATA = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("laden_direction", T.StringType()),
    T.StructField("outbound_bearing_deg", T.DoubleType()),
])

TABLE_SCHEMAS = {
    "gates": GATES,
    "class_commodities": CLASS_COMMODITIES,
    "commodity_factors": COMMODITY_FACTORS,
    "telemetry": TELEMETRY,
    "telemetry_csv_lines": TELEMETRY_CSV_LINES,
    "position_messages": POSITION_MESSAGES,
    "vessel_reports": VESSEL_REPORTS,
    "events": EVENTS,
}
