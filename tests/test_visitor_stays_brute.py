"""Inbound visitors' stays on real pings equal a sequential Python scan of the same rules."""

from __future__ import annotations

import math
import os
from decimal import ROUND_HALF_UP, Decimal

import pytest

from pelikan.plans.mobility import visitor_stays
from pelikan.sources.tables import read_table


def _round(x, d):
    if x is None or math.isnan(x) or math.isinf(x):
        return None
    return float(Decimal(repr(x)).quantize(Decimal(1).scaleb(-d), rounding=ROUND_HALF_UP))


def _coord(text):
    if text is None:
        return None
    try:
        return _round(float(text.strip(" ")), 5)
    except ValueError:
        return None


def _haversine(lat1, lon1, lat2, lon2):
    dlat, dlon = math.radians(lat2 - lat1), math.radians(lon2 - lon1)
    a = math.sin(dlat / 2) ** 2 + math.cos(math.radians(lat1)) * math.cos(math.radians(lat2)) * math.sin(dlon / 2) ** 2
    return _round(6371.0 * 2 * math.atan2(math.sqrt(a), math.sqrt(1 - a)), 2)


def _cell(lat, lon):
    if lat is None or lon is None:
        return None
    return f"10_{math.floor((lat + 90.0) / 0.0025)}_{math.floor((lon + 180.0) / 0.0025)}"


def _nulls_first(v):
    return (v is not None, v if v is not None else 0)


def _brute(rows):
    pts = set()
    for r in rows:
        if r["country"] is None or not ("2024-01-01" <= r["calling_date"] <= "2024-06-30"):
            continue
        pts.add((str(r["hash_msisdn"]), r["datetime"], _coord(r["latitude"]), _coord(r["longitude"])))
    by = {}
    for p in pts:
        by.setdefault(p[0], []).append(p)
    out = set()
    for m, ps in by.items():
        ps.sort(key=lambda p: (p[1], _nulls_first(p[2]), _nulls_first(p[3])))
        stay, stays, prev_fast = 0, [], None
        for i, (_, t, la, lo) in enumerate(ps):
            fast, start = False, False
            if i > 0:
                _, pt, pla, plo = ps[i - 1]
                gap = int((t - pt).total_seconds())
                speed = None
                if None not in (la, lo, pla, plo) and gap != 0:
                    speed = _round(_haversine(pla, plo, la, lo) / (gap / 3600.0), 2)
                fast = speed is not None and speed >= 10
                start = fast != prev_fast or _round(gap / 3600.0, 2) >= 8
                c, pc = _cell(la, lo), _cell(pla, plo)
                start = start or (c is not None and pc is not None and c != pc)
            prev_fast = fast
            stay += 1 if start else 0
            stays.append(stay)
        bounds = {}
        for (_, t, _, _), s in zip(ps, stays):
            lo_, hi_ = bounds.get(s, (t, t))
            bounds[s] = (min(lo_, t), max(hi_, t))
        for (_, t, la, lo), s in zip(ps, stays):
            out.add((m, la, lo, *bounds[s], _cell(la, lo)))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_visitor_stays_match_sequential_scan(spark, data_dir, folder):
    pings = read_table(spark, os.path.join(data_dir, folder), "pings")
    want = _brute([r.asDict() for r in pings.collect()])
    got = {
        (r["msisdn"], r["latitude"], r["longitude"], r["start_datetime"], r["end_datetime"], r["h3_10"])
        for r in visitor_stays(pings).collect()
    }
    assert got == want
