"""Static reports and energy of the live feed against plain Python."""

from __future__ import annotations

import json
import re
from collections import Counter
from datetime import datetime, timezone

from gateflow.operators import live_energy
from gateflow.operators.decode import decode_location_messages, static_reports
from gateflow.plans import live_jobs
from gateflow.streaming.positions import message_stream, start_report_ingest
from tests import brute, builders

UTC = timezone.utc


def number(value) -> float | None:
    return value if isinstance(value, (int, float)) and not isinstance(value, bool) else None


def total(*values, by: int = 1) -> float | None:
    numbers = list(map(number, values))
    return None if None in numbers else sum(numbers) / by


def report(topic: str, payload: str, received_at) -> tuple | None:
    """The static report in a message, if it holds one."""
    found = re.fullmatch(r"vessels-v2/([+-]?[0-9]+)/metadata", topic)
    try:
        data = json.loads(payload)
    except ValueError:
        return None
    if not found or not isinstance(data, dict):
        return None
    time = number(data.get("timestamp"))
    at = brute.utc(received_at).replace(microsecond=0) if time is None else datetime.fromtimestamp(
        (time / 1000 if time > 1e12 else time) // 1, UTC)
    text = [data[k] if isinstance(data.get(k), str) else None for k in ("name", "destination")]
    kind = data.get("shipType")
    return (int(found[1]), at, text[0], kind if type(kind) is int else None,
            total(data.get("refA"), data.get("refB")), total(data.get("refC"), data.get("refD")),
            total(data.get("draught"), by=10), text[1])


def as_tuples(rows) -> Counter:
    return Counter((r.mmsi, brute.utc(r.reported_at), *r[2:]) for r in rows)


def test_static_reports_match_plain_python(spark, odd_dir):
    rows = spark.read.parquet(f"{odd_dir}/position_messages.parquet").collect()
    want = Counter(filter(None, (report(*row) for row in rows)))
    assert len(want) > 20
    assert as_tuples(live_jobs.vessel_report_stream_ingest(spark, odd_dir).collect()) == want


def test_static_reports_read_json_types(spark):
    # made-up payloads: wrong types, a repeated key, a missing time, other topics
    at = builders.ts("2026-03-01 00:00:07")
    texts = ['{"name":7,"shipType":80.5,"refA":1,"refB":"2","refC":0,"refD":0,"draught":55}',
             '{"timestamp":"1700000000","name":"B","name":"C","shipType":99999999999,"refA":3,"refB":4}',
             '{"timestamp":1700000000123,"destination":"","refC":1}', '[1]', '{"a":1', '{} {}']
    rows = [("vessels-v2/5/metadata", text, at) for text in texts]
    rows += [(topic, "{}", at) for topic in ("vessels-v2/x/metadata", "vessels-v2/5/6/metadata",
                                             "vessels-v2/5/location", "vessels-v2/5/metadata\n")]
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    found = as_tuples(static_reports(builders.messages(spark, rows)).collect())
    assert found == Counter([
        (5, at, None, None, None, 0.0, 5.5, None), (5, at, "C", None, 7.0, None, None, None),
        (5, datetime.fromtimestamp(1700000000, UTC), None, None, None, None, None, "")])


def test_positions_take_the_last_of_repeated_keys(spark):
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    rows = [("vessels-v2/5/location", '{"lat":1,"lat":2,"lon":3}', builders.ts("2026-03-01 00:00"))]
    found = decode_location_messages(builders.messages(spark, rows)).collect()
    assert [(row.latitude, row.longitude) for row in found] == [(2.0, 3.0)]


def test_report_ingest_goes_on_after_a_stop(spark, scratch):
    at = builders.ts("2026-03-01 00:00")
    for part in range(3):
        builders.messages(spark, [(f"vessels-v2/{part}/metadata", "{}", at)] * 2).coalesce(1) \
            .write.mode("append").parquet(f"{scratch}/feed")
        stream = message_stream(spark, f"{scratch}/feed")
        start_report_ingest(stream, f"{scratch}/landed", f"{scratch}/state").awaitTermination()
        landed = spark.read.parquet(f"{scratch}/landed")
        assert Counter(row.mmsi for row in landed.collect()) == {k: 2 for k in range(part + 1)}


def test_deadweights_of_unseen_vessels(spark):
    """Made-up vessels whose deadweight follows from their hull; some reports lack values."""
    at, telemetry, reports = builders.ts("2026-01-01 00:00"), [], []
    for k in range(300):
        length, beam, draught = 100.0 + k % 90, 20.0 + k % 13, 8.0 + k % 5
        capacity = int(0.8 * length * beam * draught)
        kind = "crude_tanker" if k % 2 else "bulk_carrier"
        telemetry += [(at, k, 1.0, 1.0, None, kind, capacity, "g")] * 2
        reports.append((k, at, None, 80 if k % 2 else 70, length, beam, draught, None))
    reports += [(900, at, None, None, None, None, None, None), (901, at, None, 80, 0.0, 1.0, 1.0, None)]
    reports = spark.createDataFrame(reports, live_jobs.S.schemas.VESSEL_REPORTS)
    known = live_energy.known_vessels(
        builders.telemetry(spark, telemetry), reports, builders.class_commodities(spark),
        builders.commodity_factors(spark)).cache()
    estimates = live_energy.estimate_vessels(reports, known)
    error = live_energy.deadweight_error(estimates, known).first()
    assert error.vessels > 30 and error.good_share > 0.95 and error.median_error < 0.1
    found = {row.mmsi: row for row in estimates.collect()}
    largest = max(row[6] for row in telemetry)
    assert len(found) == 302 and all(1 <= row.deadweight <= largest for row in found.values())
    assert found[901].factor == found[1].factor == 42.3 and found[0].factor == 0

    day = at.date()
    events = spark.createDataFrame(
        [("g", at, day, 1, "outbound", True), ("g", at, day, 5000, "outbound", True),
         ("g", at, day, 3, "inbound", False)],
        "gate string, timestamp timestamp, event_date date, mmsi long, direction string, laden boolean")
    flux = live_energy.live_energy_flux(events, estimates).collect()
    assert [tuple(row) for row in flux] == [
        ("g", day, 3, 1, 2, 2, 1, found[1].deadweight, found[1].deadweight * 42.3)]
    none = live_energy.estimate_vessels(reports, known.limit(0)).collect()
    assert {(row.deadweight, row.factor) for row in none} == {(1.0, 0.0)}
