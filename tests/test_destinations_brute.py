"""Destination trips, classes, main destinations and circular flags on real visits equal plain Python."""

from __future__ import annotations

from collections import Counter

from pelikan.plans import mobility as M
from pelikan.plans import tourism as TR
from pelikan.plans.runs import anchored_stays


def _key(r):
    return (r["msisdn"], r["move_trip"], r["start_datetime"], r["end_datetime"], r["latitude"], r["longitude"])


def test_destination_steps(spark, small):
    trips = M.mobility_trips(M.drop_teleports(anchored_stays(spark, small)))
    merged = TR.merge_visits(TR.area_visits(TR.poi_visits(trips)))
    rows = [r.asDict() for r in merged.collect()]

    reaching = {(r["msisdn"], r["move_trip"]) for r in rows if r["activity_prov"] == "31"}
    dest = [r for r in rows if (r["msisdn"], r["move_trip"]) in reaching
            and r["flag_env"] == 0 and r["interval_trip_day"] < 365]
    longest = {}
    for r in dest:
        k = (r["msisdn"], r["move_trip"])
        longest[k] = max(longest.get(k, r["interval_visit_seconds"]), r["interval_visit_seconds"])
    for r in dest:
        s = r["interval_visit_seconds"]
        r["cat"] = ("main" if s >= 7200 and s == longest[(r["msisdn"], r["move_trip"])]
                    else "secondary" if s >= 7200 else "overstay_night")
    mains = {}
    for r in dest:
        if r["cat"] == "main":
            mains.setdefault((r["event_month"], r["msisdn"], r["move_trip"]), set()).add(r["h3_7"])
    out = [(r, h) for r in dest for h in sorted(mains.get((r["event_month"], r["msisdn"], r["move_trip"]), ()))]
    trips_per = {}
    for r, h in out:
        trips_per.setdefault((r["event_month"], r["msisdn"], h), set()).add(r["move_trip"])
    want = Counter(
        (*_key(r), r["cat"], h, len(trips_per[(r["event_month"], r["msisdn"], h)]),
         1 if len(trips_per[(r["event_month"], r["msisdn"], h)]) >= 4 else 0)
        for r, h in out
    )
    circ = TR.circular_trips(TR.main_destinations(TR.classify_destinations(TR.destination_trips(merged))))
    got = Counter(
        (*_key(r), r["destination_category"], r["main_dest_h3_7"], r["main_dest_h3_7_n_trip"], r["flag_circular_trip"])
        for r in circ.collect()
    )
    assert got == want
    assert len(want) > 0
