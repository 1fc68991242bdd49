"""Visit days and overnight cells on real destination visits equal plain Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pelikan.plans import mobility as M
from pelikan.plans import tourism as TR
from pelikan.plans.runs import anchored_stays


def test_visit_days_and_overnight_cells(spark, small):
    trips = M.mobility_trips(M.drop_teleports(anchored_stays(spark, small)))
    circ = TR.tourism_stages(trips)
    rows = [r.asDict() for r in circ.collect()]

    by = {}
    for r in rows:
        by.setdefault((r["msisdn"], r["move_trip"]), []).append(r)
    runs = set()
    for rs in by.values():
        rs.sort(key=lambda r: (r["start_datetime"], r["end_datetime"], r["latitude"], r["longitude"]))
        n, ids = 0, []
        for i, r in enumerate(rs):
            prev = rs[i - 1]["h3_9"] if i else None
            if i and r["h3_9"] is not None and prev is not None and r["h3_9"] != prev:
                n += 1
            ids.append(n)
        bounds = {}
        for r, k in zip(rs, ids):
            lo, hi = bounds.get(k, (r["start_datetime"], r["end_datetime"]))
            bounds[k] = (min(lo, r["start_datetime"]), max(hi, r["end_datetime"]))
        for r, k in zip(rs, ids):
            runs.add((r["msisdn"], r["move_trip"], r["h3_7"], r["move_visit"], k, r["h3_9"], *bounds[k]))
    days = []
    for m, t, h7, v, k, h9, first, last in runs:
        d = first.date()
        while d <= last.date():
            lo = first.hour if d == first.date() else 0
            hi = last.hour if d == last.date() else 23
            prev_n = max(0, min(hi, 3) - lo + 1)
            next_n = max(0, hi - max(lo, 22) + 1)
            days.append((m, t, v, k, h7, h9, first, last, int((last - first).total_seconds()), d, prev_n, next_n))
            d += dt.timedelta(days=1)
    got_days = Counter(tuple(r) for r in TR.visit_days(circ).collect())
    assert got_days == Counter(days)

    per_day = {}
    for row in days:
        per_day.setdefault((row[0], row[9]), []).append(row)
    want = {}
    for key, rs in per_day.items():
        rs.sort(key=lambda x: (x[8], x[6], x[5]))
        best = {}
        for n, x in enumerate(rs, start=1):
            for side, hours in (("prev", x[10]), ("next", x[11])):
                score = 10 * n * hours
                if score > 0 and (side not in best or (score, x[5]) > best[side]):
                    best[side] = (score, x[5])
        want[key] = (best.get("prev", (None, None))[1], best.get("next", (None, None))[1])
    got = {(r["msisdn"], r["date"]): (r["overstay_h3_9_prev"], r["overstay_h3_9_next"])
           for r in TR.overnight_cells(TR.visit_days(circ)).collect()}
    assert got == want
