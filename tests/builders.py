"""Small input tables built inside the tests."""

from __future__ import annotations

import datetime as dt

from gateflow import schemas

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    """``2026-07-17 01:00`` or ``...:ss`` as a UTC datetime."""
    fmt = "%Y-%m-%d %H:%M:%S" if text.count(":") == 2 else "%Y-%m-%d %H:%M"
    return dt.datetime.strptime(text, fmt).replace(tzinfo=UTC)


def telemetry(spark, rows):
    """Rows of (observed_at, mmsi, lat, lon, label, class, capacity, gate)."""
    return spark.createDataFrame(rows, schemas.TELEMETRY)


def gates(spark, rows):
    return spark.createDataFrame(rows, schemas.GATES)


def class_commodities(spark, rows=None):
    rows = rows or [("crude_tanker", "crude_oil"), ("product_tanker", "refined_products"),
                    ("lng_carrier", "lng")]
    return spark.createDataFrame(rows, schemas.CLASS_COMMODITIES)


def commodity_factors(spark, rows=None):
    # Net calorific values in GJ per tonne for the three commodities of the scenario.
    rows = rows or [("crude_oil", 42.3), ("refined_products", 44.3), ("lng", 48.0)]
    return spark.createDataFrame(rows, schemas.COMMODITY_FACTORS)


def messages(spark, rows):
    return spark.createDataFrame(rows, schemas.POSITION_MESSAGES)
