"""Batch jobs against DuckDB SQL over the same tables, on the clean and the dirty sample."""

from __future__ import annotations

import pytest

from gateflow.plans import crossing_jobs as C
from gateflow.plans import dashboard_jobs as V
from gateflow.plans import duckdb_sql as Q
from gateflow.plans import track_jobs as K
from gateflow.plans import vessel_jobs as W

from oracle import assert_same_rows, connect

CASES = [
    (C.gate_binding, Q.GATE_BINDING_SQL),
    (C.signed_gate_distance, Q.SIGNED_GATE_DISTANCE_SQL),
    (C.previous_distance, Q.PREVIOUS_DISTANCE_SQL),
    (C.sign_change_filter, Q.SIGN_CHANGE_FILTER_SQL),
    (C.laden_tagging, Q.LADEN_TAGGING_SQL),
    (C.commodity_lookup, Q.COMMODITY_LOOKUP_SQL),
    (C.energy_content, Q.ENERGY_CONTENT_SQL),
    (C.gate_crossings_build, Q.GATE_CROSSINGS_SQL),
    (C.crossings_day_scan, Q.CROSSINGS_DAY_SQL),
    (C.daily_flux, Q.DAILY_FLUX_SQL),
    (C.laden_energy_by_gate, Q.LADEN_ENERGY_BY_GATE_SQL),
    (C.flux_by_vessel_class, Q.FLUX_BY_VESSEL_CLASS_SQL),
    (C.flux_rollup, Q.FLUX_ROLLUP_SQL),
    (V.gate_midpoint_bearing, Q.GATE_MIDPOINT_BEARING_SQL),
    (V.gate_metadata_json, Q.GATE_MIDPOINT_BEARING_SQL),
    (V.gate_flux_overlay, Q.GATE_FLUX_OVERLAY_SQL),
    (V.network_total, Q.NETWORK_TOTAL_SQL),
    (V.flux_labels, Q.FLUX_LABELS_SQL),
    (V.publish_snapshot, Q.GATE_CROSSINGS_SQL),
    (K.side_label_audit, Q.SIDE_LABEL_AUDIT_SQL),
    (K.telemetry_dedup, Q.TELEMETRY_DEDUP_SQL),
    (K.shared_mmsi_screen, Q.SHARED_MMSI_SCREEN_SQL),
    (K.observation_gaps, Q.OBSERVATION_GAPS_SQL),
    (K.daily_coverage_quality, Q.DAILY_COVERAGE_QUALITY_SQL),
    (K.crossings_with_buffer, Q.CROSSINGS_WITH_BUFFER_SQL),
    (K.lingering_vessels, Q.LINGERING_VESSELS_SQL),
    (K.telemetry_compaction, Q.TELEMETRY_COMPACTION_SQL),
    (C.flux_moving_baseline, Q.FLUX_MOVING_BASELINE_SQL),
    (W.vessel_metadata_latest, Q.VESSEL_METADATA_LATEST_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(job(spark, data_dir).collect(), connect(data_dir).execute(sql).fetchall())


def test_ordered_day_is_in_gate_order(spark, small_dir):
    rows = C.daily_flux_ordered(spark, small_dir).collect()
    gates = [r.gate for r in rows]
    assert gates == sorted(gates)
    assert_same_rows(rows, connect(small_dir).execute(Q.DAILY_FLUX_ORDERED_SQL).fetchall())
