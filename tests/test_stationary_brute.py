"""Nearly-still weekday pings equal a sequential Python scan of the same rules."""

from __future__ import annotations

import math
import os
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import pytest

from pelikan.plans.mobility import geocode_pings, stationary_pings
from pelikan.sources.tables import read_table


def _round(x, d):
    if x is None or math.isnan(x) or math.isinf(x):
        return None
    return float(Decimal(repr(x)).quantize(Decimal(1).scaleb(-d), rounding=ROUND_HALF_UP))


def _haversine(lat1, lon1, lat2, lon2):
    dlat, dlon = math.radians(lat2 - lat1), math.radians(lon2 - lon1)
    a = math.sin(dlat / 2) ** 2 + math.cos(math.radians(lat1)) * math.cos(math.radians(lat2)) * math.sin(dlon / 2) ** 2
    return _round(6371.0 * 2 * math.atan2(math.sqrt(a), math.sqrt(1 - a)), 2)


def _band(h):
    return "home" if h <= 5 or h >= 20 else "work" if 8 <= h <= 16 else "others"


def _nf(v):
    return (v is not None, v if v is not None else 0)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_stationary_pings(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    geo = geocode_pings(read_table(spark, tables, "pings"), read_table(spark, tables, "cell_map"), ["2024-03"])
    pts = {(r["msisdn"], r["datetime"], _round(r["latitude"], 5) if r["latitude"] is not None else None,
            _round(r["longitude"], 5) if r["longitude"] is not None else None) for r in geo.collect()}
    by = {}
    for p in pts:
        if p[1].weekday() < 5:
            by.setdefault(p[0], []).append(p)
    want = Counter()
    for ps in by.values():
        ps.sort(key=lambda p: (p[1], _nf(p[2]), _nf(p[3])))
        for prev, cur in zip(ps, ps[1:]):
            gap = int((cur[1] - prev[1]).total_seconds())
            if gap == 0 or None in (prev[2], prev[3], cur[2], cur[3]):
                continue
            speed = _round(_haversine(prev[2], prev[3], cur[2], cur[3]) / (gap / 3600.0), 2)
            if speed <= 10:
                t = cur[1]
                want[(cur[0], t, cur[2], cur[3], speed, f"{t.year}-M{t.month:02d}", t.date(), t.hour, _band(t.hour))] += 1
    got = Counter(
        (r["msisdn"], r["datetime"], r["latitude"], r["longitude"], r["speed"], r["month"], r["date"], r["hour"],
         r["hour_category"])
        for r in stationary_pings(geo).collect()
    )
    assert got == want
