"""POI runs, area visits and merged visits on real trips equal a sequential Python scan."""

from __future__ import annotations

from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from pelikan.plans import mobility as M
from pelikan.plans import tourism as TR
from pelikan.plans.runs import anchored_stays


def _round(x, d):
    return float(Decimal(repr(x)).quantize(Decimal(1).scaleb(-d), rounding=ROUND_HALF_UP))


def _order(r):
    return (r["start_datetime"], r["end_datetime"], r["latitude"], r["longitude"])


def _runs(rows, value):
    """Run number of each row (rows already ordered) and each run's bounds over all its rows."""
    ids, n = [], 0
    for i, r in enumerate(rows):
        if i > 0 and value(r) != value(rows[i - 1]):
            n += 1
        ids.append(n)
    bounds = {}
    for r, k in zip(rows, ids):
        lo, hi = bounds.get(k, (r["start_datetime"], r["end_datetime"]))
        bounds[k] = (min(lo, r["start_datetime"]), max(hi, r["end_datetime"]))
    return ids, bounds


def _by_trip(rows):
    out = {}
    for r in rows:
        out.setdefault((r["msisdn"], r["move_trip"]), []).append(r)
    for rs in out.values():
        rs.sort(key=_order)
    return out


@pytest.fixture(scope="module")
def trips(spark, small):
    return M.mobility_trips(M.drop_teleports(anchored_stays(spark, small))).cache()


def _area(rows_by_trip):
    want = Counter()
    for (m, t), rs in rows_by_trip.items():
        ids, bounds = _runs(rs, lambda r: r["h3_7"])
        for r, k in zip(rs, ids):
            lo, hi = bounds[k]
            secs = int((hi - lo).total_seconds())
            days = (hi.date() - lo.date()).days
            if r["flag_env"] != 1 and (secs >= 7200 or days > 0):
                want[(m, t, *_order(r), k, lo, hi, secs, days)] += 1
    return want


def test_poi_area_and_merged_visits(spark, trips):
    by_trip = _by_trip([r.asDict() for r in trips.collect()])
    want_poi = Counter()
    for (m, t), rs in by_trip.items():
        ids, _ = _runs(rs, lambda r: "-" if r["poi_id"] is None else str(r["poi_id"]))
        bounds = {}
        for r, k in zip(rs, ids):
            if r["poi_id"] is not None:
                lo, hi = bounds.get(k, (r["start_datetime"], r["end_datetime"]))
                bounds[k] = (min(lo, r["start_datetime"]), max(hi, r["end_datetime"]))
        for r, k in zip(rs, ids):
            lo, hi = bounds.get(k, (None, None)) if r["poi_id"] is not None else (None, None)
            secs = int((hi - lo).total_seconds()) if lo is not None else None
            hours = _round(secs / 3600.0, 2) if secs is not None else None
            days = (hi.date() - lo.date()).days if lo is not None else None
            flag = 1 if r["flag_env"] != 1 and secs is not None and secs >= 7200 else 0
            want_poi[(m, t, *_order(r), k, lo, hi, secs, hours, days, flag)] += 1
    poi = TR.poi_visits(trips).cache()
    got_poi = Counter(
        (r["msisdn"], r["move_trip"], *_order(r), r["move_visit_poi"], r["first_datetime_visit_poi"],
         r["last_datetime_visit_poi"], r["interval_visit_seconds_poi"], r["interval_visit_hour_poi"],
         r["interval_visit_day_poi"], r["flag_visit_poi"])
        for r in poi.collect()
    )
    assert got_poi == want_poi

    def visits(df):
        return Counter(
            (r["msisdn"], r["move_trip"], *_order(r), r["move_visit"], r["first_datetime_visit_h3_7"],
             r["last_datetime_visit_h3_7"], r["interval_visit_seconds"], r["interval_visit_day"])
            for r in df.collect()
        )

    area = TR.area_visits(poi).cache()
    want_area = _area(by_trip)
    assert visits(area) == want_area

    kept = _by_trip([r.asDict() for r in area.collect()])
    merged = Counter()
    for (m, t), rs in kept.items():
        ids, bounds = _runs(rs, lambda r: r["h3_7"])
        for r, k in zip(rs, ids):
            lo, hi = bounds[k]
            merged[(m, t, *_order(r), k, lo, hi, int((hi - lo).total_seconds()), (hi.date() - lo.date()).days)] += 1
    assert visits(TR.merge_visits(area)) == merged


def test_visits_of_split_trips_equal_those_of_whole_ones(trips):
    visits = lambda t: TR.merge_visits(TR.area_visits(TR.poi_visits(t))).select(*TR.AREA_VISIT_COLUMNS)
    whole, split = visits(trips), visits(trips.withColumn("_day", F.to_date("start_datetime")))
    assert whole.count() > 0
    assert whole.exceptAll(split).isEmpty() and split.exceptAll(whole).isEmpty()
