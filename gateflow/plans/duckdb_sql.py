"""DuckDB SQL computing the same tables as the batch jobs, for cross-engine checks.

Each constant is a complete query over the landed tables registered as views under their
own names (``telemetry``, ``gates``, ``class_commodities``, ``commodity_factors``). The
statements restate the jobs' rules in plain SQL, with one window over each vessel's
whole history, so they are an independent statement of the results, not the Spark plan.
"""

from __future__ import annotations

# Default day of the one-day reports.
QUERY_DATE = "2026-03-15"

_HISTORY_ORDER = (
    "observed_at ASC NULLS FIRST, latitude ASC NULLS FIRST, longitude ASC NULLS FIRST, "
    "vessel_class ASC NULLS FIRST, capacity_dwt ASC NULLS FIRST"
)

_CROSSINGS_CTE = f"""
WITH g AS (
    SELECT name, start_lat, start_lon, end_lat, end_lon, laden_direction,
           60 * cos(radians((start_lat + end_lat) / 2)) AS k
    FROM gates
), gk AS (
    SELECT *, (end_lon - start_lon) * k AS gx, (end_lat - start_lat) * 60 AS gy FROM g
), b AS (
    SELECT t.observed_at, t.mmsi, t.latitude, t.longitude, t.signed_gate_distance_nm,
           t.vessel_class, t.capacity_dwt, t.gate,
           gk.start_lat, gk.start_lon, gk.end_lat, gk.end_lon, gk.laden_direction,
           CASE WHEN t.latitude IS NULL OR t.longitude IS NULL
                     OR isnan(t.latitude) OR isnan(t.longitude) THEN NULL
                ELSE (gk.gx * (t.latitude - gk.start_lat) * 60
                      - gk.gy * (t.longitude - gk.start_lon) * gk.k)
                     / sqrt(gk.gx * gk.gx + gk.gy * gk.gy)
           END AS d
    FROM telemetry t JOIN gk ON t.gate = gk.name
), p AS (
    SELECT *, lag(d) OVER (PARTITION BY gate, mmsi ORDER BY {_HISTORY_ORDER}) AS prev_d
    FROM b
), e AS (
    SELECT gate, observed_at AS "timestamp",
           CAST(timezone('UTC', observed_at) AS DATE) AS event_date, mmsi,
           CASE WHEN d > 0 THEN 'outbound' ELSE 'inbound' END AS direction,
           vessel_class, capacity_dwt, laden_direction
    FROM p
    WHERE (d > 0 AND prev_d < 0) OR (d < 0 AND prev_d > 0)
), lk AS (
    SELECT c.vessel_class, c.commodity, coalesce(f.ncv_gj_per_t, 0.0) AS ncv
    FROM class_commodities c LEFT JOIN commodity_factors f ON c.commodity = f.commodity
), ev AS (
    SELECT e.gate, e."timestamp", e.event_date, e.mmsi, e.direction, e.vessel_class,
           e.capacity_dwt, e.direction = e.laden_direction AS laden,
           'direction' AS laden_method,
           CASE WHEN e.vessel_class IS NULL THEN NULL
                ELSE coalesce(lk.commodity, 'unknown') END AS commodity,
           e.capacity_dwt * CASE WHEN e.vessel_class IS NULL THEN NULL
                                 ELSE coalesce(lk.ncv, 0.0) END AS energy_gj
    FROM e LEFT JOIN lk ON e.vessel_class = lk.vessel_class
)
"""

_FLUX_MEASURES = """
    CAST(count(*) AS BIGINT) AS observed_crossings,
    CAST(count(*) FILTER (WHERE direction = 'inbound') AS BIGINT) AS inbound_crossings,
    CAST(count(*) FILTER (WHERE direction = 'outbound') AS BIGINT) AS outbound_crossings,
    CAST(sum(capacity_dwt) AS BIGINT) AS observed_capacity_dwt,
    CAST(count(*) FILTER (WHERE laden) AS BIGINT) AS laden_crossings,
    CAST(sum(capacity_dwt) FILTER (WHERE laden) AS BIGINT) AS laden_capacity_dwt,
    CAST(round(sum(energy_gj::DECIMAL(28,6)) FILTER (WHERE laden)) AS BIGINT) AS observed_energy_gj
"""

GATE_REGISTRY_SQL = """
SELECT name, start_lat, start_lon, end_lat, end_lon, laden_direction FROM gates
"""

GATE_BINDING_SQL = _CROSSINGS_CTE + """
SELECT observed_at, mmsi, latitude, longitude, signed_gate_distance_nm, vessel_class,
       capacity_dwt, gate, start_lat, start_lon, end_lat, end_lon, laden_direction
FROM b
"""

SIGNED_GATE_DISTANCE_SQL = _CROSSINGS_CTE + """
SELECT observed_at, mmsi, latitude, longitude, d AS signed_gate_distance_nm, vessel_class,
       capacity_dwt, gate
FROM b
"""

PREVIOUS_DISTANCE_SQL = _CROSSINGS_CTE + """
SELECT observed_at, mmsi, latitude, longitude, d AS signed_gate_distance_nm, vessel_class,
       capacity_dwt, gate, prev_d AS previous_gate_distance_nm
FROM p
"""

SIGN_CHANGE_FILTER_SQL = _CROSSINGS_CTE + """
SELECT observed_at, mmsi, latitude, longitude, d AS signed_gate_distance_nm, vessel_class,
       capacity_dwt, gate, prev_d AS previous_gate_distance_nm
FROM p
WHERE (d > 0 AND prev_d < 0) OR (d < 0 AND prev_d > 0)
"""

CROSSING_EVENTS_SQL = _CROSSINGS_CTE + """
SELECT gate, "timestamp", event_date, mmsi, direction, vessel_class, capacity_dwt FROM e
"""

LADEN_TAGGING_SQL = _CROSSINGS_CTE + """
SELECT gate, "timestamp", event_date, mmsi, direction, vessel_class, capacity_dwt,
       direction = laden_direction AS laden, 'direction' AS laden_method
FROM e
"""

COMMODITY_LOOKUP_SQL = """
WITH classes AS (SELECT DISTINCT vessel_class FROM telemetry)
SELECT c.vessel_class,
       CASE WHEN c.vessel_class IS NULL THEN NULL
            ELSE coalesce(m.commodity, 'unknown') END AS commodity
FROM classes c LEFT JOIN class_commodities m ON c.vessel_class = m.vessel_class
"""

ENERGY_CONTENT_SQL = """
WITH pairs AS (SELECT DISTINCT vessel_class, capacity_dwt FROM telemetry),
lk AS (
    SELECT c.vessel_class, c.commodity, coalesce(f.ncv_gj_per_t, 0.0) AS ncv
    FROM class_commodities c LEFT JOIN commodity_factors f ON c.commodity = f.commodity
)
SELECT p.vessel_class, p.capacity_dwt,
       CASE WHEN p.vessel_class IS NULL THEN NULL ELSE coalesce(lk.commodity, 'unknown') END
           AS commodity,
       CASE WHEN p.vessel_class IS NULL THEN NULL ELSE coalesce(lk.ncv, 0.0) END AS ncv_gj_per_t,
       p.capacity_dwt * CASE WHEN p.vessel_class IS NULL THEN NULL
                             ELSE coalesce(lk.ncv, 0.0) END AS energy_gj
FROM pairs p LEFT JOIN lk ON p.vessel_class = lk.vessel_class
"""

GATE_CROSSINGS_SQL = _CROSSINGS_CTE + """
SELECT gate, "timestamp", event_date, mmsi, direction, vessel_class, capacity_dwt, laden,
       laden_method, commodity, energy_gj
FROM ev
"""

CROSSINGS_DAY_SQL = GATE_CROSSINGS_SQL + f"WHERE event_date = DATE '{QUERY_DATE}'\n"

DAILY_FLUX_SQL = _CROSSINGS_CTE + f"""
SELECT gate, event_date, {_FLUX_MEASURES}
FROM ev GROUP BY gate, event_date
"""

DAILY_FLUX_ORDERED_SQL = _CROSSINGS_CTE + f"""
SELECT gate, event_date, {_FLUX_MEASURES}
FROM ev WHERE event_date = DATE '{QUERY_DATE}'
GROUP BY gate, event_date ORDER BY gate
"""

LADEN_ENERGY_BY_GATE_SQL = _CROSSINGS_CTE + f"""
SELECT gate,
       CAST(round(sum(energy_gj::DECIMAL(28,6)) FILTER (WHERE laden)) AS BIGINT) AS energy_gj,
       CAST(count(*) FILTER (WHERE laden) AS BIGINT) AS laden_crossings
FROM ev WHERE event_date = DATE '{QUERY_DATE}'
GROUP BY gate
"""

FLUX_BY_VESSEL_CLASS_SQL = _CROSSINGS_CTE + f"""
SELECT gate, event_date, vessel_class, {_FLUX_MEASURES}
FROM ev GROUP BY gate, event_date, vessel_class
"""

FLUX_ROLLUP_SQL = _CROSSINGS_CTE + """
SELECT CASE grouping(event_date, gate) WHEN 0 THEN 'gate_day' WHEN 1 THEN 'day' ELSE 'all' END
           AS level,
       gate, event_date,
       CAST(count(*) AS BIGINT) AS observed_crossings,
       CAST(count(*) FILTER (WHERE laden) AS BIGINT) AS laden_crossings,
       CAST(sum(capacity_dwt) FILTER (WHERE laden) AS BIGINT) AS laden_capacity_dwt,
       CAST(round(sum(energy_gj::DECIMAL(28,6)) FILTER (WHERE laden)) AS BIGINT) AS observed_energy_gj
FROM ev GROUP BY ROLLUP (event_date, gate)
"""

_METADATA_CTE = """
WITH m AS (
    SELECT name, (start_lat + end_lat) / 2 AS lat, (start_lon + end_lon) / 2 AS lon,
           laden_direction,
           (end_lon - start_lon) * 60 * cos(radians((start_lat + end_lat) / 2)) AS gx,
           (end_lat - start_lat) * 60 AS gy
    FROM gates
), meta AS (
    SELECT name, lat, lon, laden_direction,
           round(((degrees(atan2(-gy, gx)) % 360) + 360) % 360, 1) AS outbound_bearing_deg
    FROM m
)
"""

GATE_MIDPOINT_BEARING_SQL = _METADATA_CTE + """
SELECT name, lat, lon, laden_direction, outbound_bearing_deg FROM meta
"""

_OVERLAY = f"""
, le AS (
    SELECT gate,
           CAST(round(sum(energy_gj::DECIMAL(28,6)) FILTER (WHERE laden)) AS BIGINT) AS energy_gj,
           CAST(count(*) FILTER (WHERE laden) AS BIGINT) AS laden_crossings
    FROM ev WHERE event_date = DATE '{QUERY_DATE}' GROUP BY gate
), ov AS (
    SELECT meta.name, meta.lat, meta.lon, meta.laden_direction, meta.outbound_bearing_deg,
           CAST(coalesce(le.energy_gj, 0) AS BIGINT) AS energy_gj,
           CAST(coalesce(le.laden_crossings, 0) AS BIGINT) AS laden_crossings,
           coalesce(le.energy_gj, 0) / 1e6 AS pj
    FROM meta LEFT JOIN le ON meta.name = le.gate
)
"""

_DASHBOARD_CTE = _CROSSINGS_CTE + _METADATA_CTE.replace("WITH m AS", ", m AS", 1) + _OVERLAY

GATE_FLUX_OVERLAY_SQL = _DASHBOARD_CTE + "SELECT * FROM ov\n"

ACTIVE_GATES_SQL = _DASHBOARD_CTE + "SELECT * FROM ov WHERE energy_gj > 0\n"

NETWORK_TOTAL_SQL = _DASHBOARD_CTE + """
SELECT CAST(count(*) AS BIGINT) AS active_gates,
       coalesce(sum(energy_gj) / 1e6, 0.0) AS total_pj
FROM ov WHERE energy_gj > 0
"""

FLUX_LABELS_SQL = _DASHBOARD_CTE + """
SELECT name, replace(name, '_', ' ') AS name_label,
       printf('%d.%d', ((energy_gj + 50000) // 100000) // 10,
              ((energy_gj + 50000) // 100000) % 10) AS pj_label,
       format('{:,}', energy_gj) AS energy_label,
       CAST(laden_crossings AS VARCHAR) || ' laden' AS laden_label
FROM ov WHERE energy_gj > 0
"""

SIDE_LABEL_AUDIT_SQL = _CROSSINGS_CTE + """
SELECT gate, CAST(count(*) AS BIGINT) AS bound_rows,
       CAST(count(*) FILTER (WHERE d IS NOT NULL AND signed_gate_distance_nm IS NOT NULL)
            AS BIGINT) AS checked_rows,
       CAST(count(*) FILTER (WHERE d IS NOT NULL AND signed_gate_distance_nm IS NOT NULL
                             AND (d < 0) <> (signed_gate_distance_nm < 0)) AS BIGINT)
           AS mismatched_rows
FROM b GROUP BY gate
"""

TELEMETRY_DEDUP_SQL = """
SELECT observed_at, mmsi, latitude, longitude, signed_gate_distance_nm, vessel_class,
       capacity_dwt, gate, CAST(count(*) AS BIGINT) AS copies
FROM telemetry
GROUP BY observed_at, mmsi, latitude, longitude, signed_gate_distance_nm, vessel_class,
         capacity_dwt, gate
"""

SHARED_MMSI_SCREEN_SQL = """
WITH b AS (
    SELECT t.mmsi, t.gate, date_trunc('hour', timezone('UTC', t.observed_at)) AS hr
    FROM telemetry t JOIN gates g ON t.gate = g.name
), per_hour AS (
    SELECT mmsi, hr, count(DISTINCT gate) AS n FROM b GROUP BY mmsi, hr
), tot AS (
    SELECT mmsi, count(*) AS rows, count(DISTINCT gate) AS gates_seen FROM b GROUP BY mmsi
)
SELECT tot.mmsi, CAST(tot.rows AS BIGINT) AS rows, CAST(tot.gates_seen AS BIGINT) AS gates_seen,
       CAST(max(per_hour.n) AS BIGINT) AS max_gates_in_hour, max(per_hour.n) >= 2 AS flagged
FROM tot JOIN per_hour ON tot.mmsi = per_hour.mmsi
GROUP BY tot.mmsi, tot.rows, tot.gates_seen
"""

OBSERVATION_GAPS_SQL = _CROSSINGS_CTE + f"""
, q AS (
    SELECT gate, mmsi, observed_at,
           lag(observed_at) OVER (PARTITION BY gate, mmsi ORDER BY {_HISTORY_ORDER}) AS prev_at
    FROM b
)
SELECT gate, mmsi, prev_at AS gap_start, observed_at AS gap_end,
       CAST(epoch(observed_at) - epoch(prev_at) AS BIGINT) AS gap_seconds
FROM q
WHERE prev_at IS NOT NULL AND epoch(observed_at) - epoch(prev_at) > 1800
"""

VESSEL_METADATA_LATEST_SQL = """
SELECT mmsi, reported_at, name, ship_type, length_m, beam_m, draught_m, destination
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY mmsi
        ORDER BY reported_at DESC, name ASC NULLS FIRST, ship_type ASC NULLS FIRST,
                 length_m ASC NULLS FIRST, beam_m ASC NULLS FIRST, draught_m ASC NULLS FIRST,
                 destination ASC NULLS FIRST) AS rn
    FROM vessel_reports
)
WHERE rn = 1
"""

TELEMETRY_COMPACTION_SQL = """
SELECT observed_at, mmsi, latitude, longitude, signed_gate_distance_nm, vessel_class,
       capacity_dwt, gate
FROM telemetry
"""

DAILY_COVERAGE_QUALITY_SQL = _CROSSINGS_CTE + f"""
, bd AS (
    SELECT *, CAST(timezone('UTC', observed_at) AS DATE) AS observed_date FROM b
), q AS (
    SELECT gate, observed_at,
           lag(observed_at) OVER (PARTITION BY gate, mmsi ORDER BY {_HISTORY_ORDER}) AS prev_at
    FROM b
), gaps AS (
    SELECT gate, CAST(timezone('UTC', observed_at) AS DATE) AS observed_date,
           count(*) AS long_gaps
    FROM q WHERE prev_at IS NOT NULL AND epoch(observed_at) - epoch(prev_at) > 1800
    GROUP BY 1, 2
), dr AS (
    SELECT gate, observed_date, count(*) AS distinct_rows
    FROM (SELECT DISTINCT observed_at, mmsi, latitude, longitude, signed_gate_distance_nm,
                          vessel_class, capacity_dwt, gate, observed_date FROM bd)
    GROUP BY 1, 2
), pd AS (
    SELECT gate, observed_date, count(*) AS observations, count(DISTINCT mmsi) AS vessels,
           count(*) FILTER (WHERE latitude IS NULL OR longitude IS NULL
                            OR isnan(latitude) OR isnan(longitude)) AS unusable_rows
    FROM bd GROUP BY 1, 2
)
SELECT pd.gate, pd.observed_date, CAST(observations AS BIGINT) AS observations,
       CAST(vessels AS BIGINT) AS vessels, CAST(unusable_rows AS BIGINT) AS unusable_rows,
       CAST(observations - distinct_rows AS BIGINT) AS repeated_rows,
       CAST(coalesce(long_gaps, 0) AS BIGINT) AS long_gaps
FROM pd JOIN dr USING (gate, observed_date) LEFT JOIN gaps USING (gate, observed_date)
"""

FLUX_MOVING_BASELINE_SQL = _CROSSINGS_CTE + """
, daily AS (
    SELECT gate, event_date,
           coalesce(sum(capacity_dwt) FILTER (WHERE direction = 'outbound'), 0) AS ob
    FROM ev GROUP BY 1, 2
), spans AS (
    SELECT gate, min(event_date) AS f, max(event_date) AS l FROM ev GROUP BY gate
), cal AS (
    SELECT gate, CAST(unnest(generate_series(CAST(f AS TIMESTAMP), CAST(l AS TIMESTAMP),
                                             INTERVAL 1 DAY)) AS DATE) AS event_date
    FROM spans
), dense AS (
    SELECT cal.gate, cal.event_date, CAST(coalesce(daily.ob, 0) AS BIGINT) AS outbound_capacity_dwt
    FROM cal LEFT JOIN daily USING (gate, event_date)
), w AS (
    SELECT *,
           avg(outbound_capacity_dwt) OVER (PARTITION BY gate ORDER BY event_date
                                            ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS a,
           count(*) OVER (PARTITION BY gate ORDER BY event_date
                          ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS c
    FROM dense
)
SELECT gate, event_date, outbound_capacity_dwt,
       CASE WHEN c = 7 THEN a END AS baseline_dwt,
       CASE WHEN c = 7 AND a <> 0 THEN outbound_capacity_dwt / a END AS ratio
FROM w
"""

CROSSINGS_WITH_BUFFER_SQL = _CROSSINGS_CTE + f"""
, s AS (
    SELECT *, CASE WHEN d > 0.1 THEN 1 WHEN d < -0.1 THEN -1 END AS side FROM b
), sp AS (
    SELECT *, last_value(side IGNORE NULLS) OVER (
        PARTITION BY gate, mmsi ORDER BY {_HISTORY_ORDER}
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_side
    FROM s
), be AS (
    SELECT gate, observed_at AS "timestamp",
           CAST(timezone('UTC', observed_at) AS DATE) AS event_date, mmsi,
           CASE WHEN side > 0 THEN 'outbound' ELSE 'inbound' END AS direction,
           vessel_class, capacity_dwt, laden_direction
    FROM sp WHERE side IS NOT NULL AND prev_side IS NOT NULL AND side <> prev_side
)
SELECT be.gate, be."timestamp", be.event_date, be.mmsi, be.direction, be.vessel_class,
       be.capacity_dwt, be.direction = be.laden_direction AS laden,
       'direction' AS laden_method,
       CASE WHEN be.vessel_class IS NULL THEN NULL
            ELSE coalesce(lk.commodity, 'unknown') END AS commodity,
       be.capacity_dwt * CASE WHEN be.vessel_class IS NULL THEN NULL
                              ELSE coalesce(lk.ncv, 0.0) END AS energy_gj
FROM be LEFT JOIN lk ON be.vessel_class = lk.vessel_class
"""

LINGERING_VESSELS_SQL = _CROSSINGS_CTE + f"""
, s AS (
    SELECT *, (d IS NOT NULL AND abs(d) <= 0.5) AS in_band FROM b
), r AS (
    SELECT *,
           sum(CASE WHEN in_band THEN 0 ELSE 1 END) OVER (
               PARTITION BY gate, mmsi ORDER BY {_HISTORY_ORDER}
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS breaks,
           lag(d) OVER (PARTITION BY gate, mmsi ORDER BY {_HISTORY_ORDER}) AS prev_d,
           lag(in_band) OVER (PARTITION BY gate, mmsi ORDER BY {_HISTORY_ORDER}) AS prev_in
    FROM s
), ep AS (
    SELECT gate, mmsi, min(observed_at) AS started_at, max(observed_at) AS ended_at,
           count(*) AS observations,
           count(*) FILTER (WHERE coalesce(prev_in, false)
                            AND ((d > 0 AND prev_d < 0) OR (d < 0 AND prev_d > 0))) AS sign_changes
    FROM r WHERE in_band GROUP BY gate, mmsi, breaks
)
SELECT gate, mmsi, started_at, ended_at, CAST(observations AS BIGINT) AS observations,
       CAST(sign_changes AS BIGINT) AS sign_changes
FROM ep WHERE epoch(ended_at) - epoch(started_at) >= 1800
"""
