"""Five made-up tracks at two made-up gates, with totals worked by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from gateflow.operators import crossings as X
from gateflow.operators import dashboard as V
from gateflow.operators import flux
from gateflow.operators.gates import gate_midpoint_bearing

from builders import class_commodities, commodity_factors, gates, telemetry, ts

# Made-up gates: one runs east, so its left side is north; one runs north, left is west.
AMBER = ("amber_channel", 10.0, 20.0, 10.0, 21.0, "inbound")
TEAL = ("teal_strait", 40.0, 5.0, 41.0, 5.0, "outbound")
PLACES = {"north": (10.2, 20.5), "south": (9.9, 20.4), "west": (40.5, 4.8), "east": (40.4, 5.3)}
TRACKS = [
    ("amber_channel", 31, "crude_tanker", 50000,
     [("south", "2025-02-03 06:00"), ("north", "2025-02-03 07:00")]),
    ("amber_channel", 32, "lng_carrier", 70000,
     [("north", "2025-02-03 09:00"), ("south", "2025-02-03 11:00")]),
    ("amber_channel", 33, "product_tanker", 20000,
     [("north", "2025-02-03 22:00"), ("south", "2025-02-03 23:30"), ("north", "2025-02-04 00:30")]),
    ("teal_strait", 41, "crude_tanker", 100000,
     [("east", "2025-02-04 12:00"), ("west", "2025-02-04 13:00")]),
    ("teal_strait", 42, "crude_tanker", 90000,
     [("west", "2025-02-04 12:00"), ("west", "2025-02-04 15:00")]),
]


def _rows():
    return [(ts(when), mmsi, *PLACES[place], None, cls, dwt, gate)
            for gate, mmsi, cls, dwt, track in TRACKS for place, when in track]


@pytest.fixture(scope="module")
def events(spark):
    return X.gate_crossings(telemetry(spark, _rows()), gates(spark, [AMBER, TEAL]),
                            class_commodities(spark), commodity_factors(spark)).cache()


def test_daily_flux_matches_hand_worked_figures(events):
    got = {(r.gate, r.event_date.isoformat()): tuple(r)[2:] for r in flux.daily_flux(events).collect()}
    assert got == {
        # laden inbound: 70000 t of LNG at 48.0 and 20000 t of products at 44.3 GJ/t
        ("amber_channel", "2025-02-03"): (3, 2, 1, 140000, 2, 90000, 4246000),
        ("amber_channel", "2025-02-04"): (1, 0, 1, 20000, 0, None, None),
        ("teal_strait", "2025-02-04"): (1, 0, 1, 100000, 1, 100000, 4230000),
    }


def test_crossing_over_midnight_counts_on_the_later_day(events):
    days = sorted(r.event_date for r in events.collect() if r.mmsi == 33)
    assert days == [dt.date(2025, 2, 3), dt.date(2025, 2, 4)]


def test_one_day_order_and_network_total(spark, events):
    ordered = flux.daily_flux_for_day(events, "2025-02-04").collect()
    assert [r.gate for r in ordered] == ["amber_channel", "teal_strait"]
    meta = gate_midpoint_bearing(gates(spark, [AMBER, TEAL]))
    active = V.active_gates(V.gate_flux_overlay(meta, flux.laden_energy_by_gate(events, "2025-02-04")))
    total = V.network_total(active).first()
    assert (total.active_gates, round(total.total_pj, 2)) == (1, 4.23)
    label = V.flux_labels(active).first()
    assert (label.name_label, label.pj_label) == ("teal strait", "4.2")
    assert (label.energy_label, label.laden_label) == ("4,230,000", "1 laden")


def test_gate_metadata_midpoints_and_bearings(spark):
    meta = {r.name: r for r in gate_midpoint_bearing(gates(spark, [AMBER, TEAL])).collect()}
    amber, teal = meta["amber_channel"], meta["teal_strait"]
    assert (amber.lat, amber.lon, teal.lat, teal.lon) == (10.0, 20.5, 40.5, 5.0)
    assert min(amber.outbound_bearing_deg, 360 - amber.outbound_bearing_deg) < 0.2
    assert teal.outbound_bearing_deg == 270.0


def test_energy_of_each_event(events):
    energy = {r.mmsi: r.energy_gj for r in events.collect()}
    assert (round(energy[32], 3), round(energy[33], 3)) == (3360000.0, 886000.0)
