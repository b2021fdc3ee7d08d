"""Publishing and dashboard jobs: metadata document, flat snapshot and map tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from gateflow.operators import dashboard as V
from gateflow.operators import flux as flux_ops
from gateflow.operators import gates as gate_ops
from gateflow.operators import reports
from gateflow.plans.crossing_jobs import (
    DEFAULT_QUERY_DATE,
    build_event_dataset,
    events_on_day,
)
from gateflow.session import checkpoint_root, run_folder
from gateflow.sources import event_dataset as ds
from gateflow.sources import tables as T


def gate_midpoint_bearing(spark: SparkSession, data_dir: str) -> DataFrame:
    return gate_ops.gate_midpoint_bearing(T.gates(spark, data_dir))


def gate_metadata_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write gate metadata as one JSON array document and read it back."""
    path = run_folder(spark, "gate-metadata")
    reports.write_gate_metadata_document(gate_midpoint_bearing(spark, data_dir), path)
    return reports.read_gate_metadata_document(spark, path)


def publish_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the event dataset into flat Parquet and read it back."""
    root = build_event_dataset(spark, data_dir)
    path = run_folder(spark, "snapshot")
    reports.write_snapshot(ds.read_event_dataset(spark, root), path)
    return reports.read_snapshot(spark, path)


def publish_site(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """Publish the flat snapshot and the gate metadata document; return both paths."""
    root = build_event_dataset(spark, data_dir)
    folder = run_folder(spark, "site")
    reports.write_snapshot(ds.read_event_dataset(spark, root), f"{folder}/crossings.parquet")
    reports.write_gate_metadata_document(gate_midpoint_bearing(spark, data_dir),
                                         f"{folder}/gates.json")
    return f"{folder}/crossings.parquet", f"{folder}/gates.json"


def publish_site_data(spark: SparkSession, data_dir: str) -> DataFrame:
    snapshot, metadata = publish_site(spark, data_dir)
    reports.read_gate_metadata_document(spark, metadata).count()
    return reports.read_snapshot(spark, snapshot)


def _overlay(spark: SparkSession, data_dir: str, query_date) -> DataFrame:
    energy = flux_ops.laden_energy_by_gate(events_on_day(spark, data_dir, query_date), query_date)
    return V.gate_flux_overlay(gate_midpoint_bearing(spark, data_dir), energy)


def gate_flux_overlay(spark: SparkSession, data_dir: str,
                      query_date: dt.date | str = DEFAULT_QUERY_DATE) -> DataFrame:
    return _overlay(spark, data_dir, query_date)


def active_gates(spark: SparkSession, data_dir: str,
                 query_date: dt.date | str = DEFAULT_QUERY_DATE) -> DataFrame:
    return V.active_gates(_overlay(spark, data_dir, query_date))


def _stored_active_gates(spark: SparkSession, data_dir: str, query_date) -> DataFrame:
    """The day's active gates, computed once for jobs that read them twice."""
    checkpoint_root(spark)
    return active_gates(spark, data_dir, query_date).checkpoint()


def network_total(spark: SparkSession, data_dir: str,
                  query_date: dt.date | str = DEFAULT_QUERY_DATE) -> DataFrame:
    return V.network_total(active_gates(spark, data_dir, query_date))


def relative_intensity(spark: SparkSession, data_dir: str,
                       query_date: dt.date | str = DEFAULT_QUERY_DATE,
                       floor_pj: float = V.DEFAULT_FLOOR_PJ) -> DataFrame:
    return V.relative_intensity(_stored_active_gates(spark, data_dir, query_date), floor_pj)


def flow_arc_endpoints(spark: SparkSession, data_dir: str,
                       query_date: dt.date | str = DEFAULT_QUERY_DATE) -> DataFrame:
    return V.flow_arc_endpoints(active_gates(spark, data_dir, query_date))


def flux_labels(spark: SparkSession, data_dir: str,
                query_date: dt.date | str = DEFAULT_QUERY_DATE) -> DataFrame:
    return V.flux_labels(active_gates(spark, data_dir, query_date))


def dashboard_gate_view(spark: SparkSession, data_dir: str,
                        query_date: dt.date | str = DEFAULT_QUERY_DATE,
                        floor_pj: float = V.DEFAULT_FLOOR_PJ) -> DataFrame:
    return V.dashboard_gate_view(_stored_active_gates(spark, data_dir, query_date), floor_pj)


def snapshot_reconciliation(spark: SparkSession, data_dir: str,
                            query_date: dt.date | str = DEFAULT_QUERY_DATE) -> DataFrame:
    """Re-aggregate the published snapshot and compare it with figures from telemetry."""
    day = flux_ops.as_date(query_date)
    snapshot_path, metadata_path = publish_site(spark, data_dir)
    published = reports.read_gate_metadata_document(spark, metadata_path)
    metadata_ok = reports.same_rows(published, gate_midpoint_bearing(spark, data_dir))
    return reports.snapshot_reconciliation(
        reports.read_snapshot(spark, snapshot_path), events_on_day(spark, data_dir, day), day,
        metadata_ok
    )
