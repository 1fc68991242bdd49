"""Teleport removal and trip segmentation on real stays equal a sequential pandas scan."""

from __future__ import annotations

import math
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import pytest

from pelikan.plans import mobility as M
from pelikan.plans.runs import anchored_stays


def _round(x, d):
    if x is None or (isinstance(x, float) and (math.isnan(x) or math.isinf(x))):
        return None
    return float(Decimal(repr(x)).quantize(Decimal(1).scaleb(-d), rounding=ROUND_HALF_UP))


def _haversine(lat1, lon1, lat2, lon2):
    dlat, dlon = math.radians(lat2 - lat1), math.radians(lon2 - lon1)
    a = math.sin(dlat / 2) ** 2 + math.cos(math.radians(lat1)) * math.cos(math.radians(lat2)) * math.sin(dlon / 2) ** 2
    return _round(6371.0 * 2 * math.atan2(math.sqrt(a), math.sqrt(1 - a)), 2)


def _order(r):
    return (r["start_datetime"], r["end_datetime"], r["latitude"], r["longitude"])


@pytest.fixture(scope="module")
def stays(spark, small):
    return anchored_stays(spark, small)


def test_drop_teleports(spark, stays):
    rows = [r.asDict() for r in stays.collect()]
    by = {}
    for r in rows:
        by.setdefault(r["msisdn"], []).append(r)
    want = Counter()
    for rs in by.values():
        rs.sort(key=_order)
        for prev, cur in zip(rs, rs[1:]):
            secs = int((cur["start_datetime"] - prev["end_datetime"]).total_seconds())
            if secs == 0:
                continue
            speed = _round(_haversine(prev["latitude"], prev["longitude"], cur["latitude"], cur["longitude"]) / (secs / 3600.0), 2)
            if speed <= 1061:
                want[(cur["msisdn"], *_order(cur), secs, speed)] += 1
    got = Counter(
        (r["msisdn"], *_order(r), r["time_seconds"], r["speed"]) for r in M.drop_teleports(stays).collect()
    )
    assert got == want


def test_mobility_trips(spark, stays):
    kept = M.drop_teleports(stays).cache()
    rows = [r.asDict() for r in kept.collect()]
    by = {}
    for r in rows:
        by.setdefault(r["msisdn"], []).append(r)
    want = Counter()
    for rs in by.values():
        rs.sort(key=_order)
        env = [1 if r["h3_7"] is not None and r["h3_7"] in (r["home_h3_7"], r["work_h3_7"]) else 0 for r in rs]
        trip, ids = 0, []
        for i, r in enumerate(rs):
            inbound = r["country"] != "INDONESIA"
            if inbound:
                new = r["time_seconds"] is not None and _round(r["time_seconds"] / 3600.0, 1) > 24
            else:
                new = i > 0 and env[i] != env[i - 1]
            trip += 1 if new else 0
            ids.append(trip)
        bounds = {}
        for r, t in zip(rs, ids):
            lo, hi = bounds.get(t, (r["start_datetime"], r["end_datetime"]))
            bounds[t] = (min(lo, r["start_datetime"]), max(hi, r["end_datetime"]))
        for i, (r, t) in enumerate(zip(rs, ids)):
            lo, hi = bounds[t]
            hours = _round((hi - lo).total_seconds() / 3600.0, 2)
            if hours >= 6:
                prev_env = env[i - 1] if i > 0 else None
                next_env = env[i + 1] if i + 1 < len(rs) else None
                want[(r["msisdn"], *_order(r), env[i], prev_env, next_env, t, lo, hi, hours, (hi.date() - lo.date()).days)] += 1
    got = Counter(
        (r["msisdn"], *_order(r), r["flag_env"], r["prev_env"], r["next_env"], r["move_trip"],
         r["start_trip_datetime"], r["end_trip_datetime"], r["interval_trip_hour"], r["interval_trip_day"])
        for r in M.mobility_trips(kept).collect()
    )
    assert got == want
