"""Usual home and work, and what stays take from them, against plain loops over small rows with ties and gaps."""

from __future__ import annotations

import collections
import datetime as dt
import random

from pelikan.plans.mobility import ENRICHED_COLUMNS, attach_anchors, rolling_usual_environment, usual_environment
from pelikan.plans.runs import MONTHLY_SCHEMA

MONTHS = [f"2024-{m:02d}" for m in range(1, 7)]
PLACES = [("8_1_1", "31|71", "31|71|010"), ("8_1_2", "31|71", "31|71|020"), ("8_7_3", "32|03", None), (None, None, None)]


def monthly_rows(rng):
    rows = []
    for who in range(40):
        for month in MONTHS:
            if rng.random() < 0.7:
                row = {"msisdn": f"m{who}", "month": f"{month[:4]}-M{month[5:]}", "date": dt.date.fromisoformat(month + "-01")}
                for role in ("home", "work"):
                    place = rng.choice(PLACES)
                    row |= dict(zip((f"{role}_h3_8", f"{role}_kab", f"{role}_kec"), place))
                    row[f"{role}_entropy"] = rng.choice([None, 0.5, 1.0]) if place[0] else None
                rows.append(row)
    return rows


def voted(rows, role):
    """The winning (cell, regency, district) of one subscriber's rows."""
    groups = collections.defaultdict(list)
    for r in rows:
        groups[r[f"{role}_h3_8"], r[f"{role}_kab"], r[f"{role}_kec"]].append(r)

    def rank(place):
        known = [r[f"{role}_entropy"] for r in groups[place] if r[f"{role}_entropy"] is not None]
        latest = max(int(r["month"][-2:]) for r in groups[place])
        text = [(x is not None, x or "") for x in (place[0], place[2])]
        return -len({r["month"] for r in groups[place]}), bool(known), sum(known), -latest, text

    return min(groups, key=rank)


def usual(rows, months):
    out = {}
    for who in {r["msisdn"] for r in rows}:
        own = [r for r in rows if r["msisdn"] == who and r["date"].isoformat()[:7] in months]
        if own:
            home, work = voted(own, "home"), voted(own, "work")
            fill = lambda a, b: tuple(x if x is not None else y for x, y in zip(a, b))
            out[who] = fill(home, work) + fill(work, home)
    return out


def places(r):
    return tuple(r[f"{role}_{c}"] for role in ("home", "work") for c in ("h3_8", "kab", "kec"))


def test_usual_environment_equals_plain_votes(spark):
    rows = monthly_rows(random.Random(12))
    monthly = spark.createDataFrame([tuple(r.get(f) for f in MONTHLY_SCHEMA.names) for r in rows], MONTHLY_SCHEMA)
    found = usual_environment(monthly, "2024-02-01", "2024-05-31").collect()
    assert {r.msisdn: places(r) for r in found} == usual(rows, MONTHS[1:5]) and {r.event_month for r in found} == {"2024-M05"}
    rolled = rolling_usual_environment(monthly, MONTHS[2:], span=3).collect()
    for i in range(2, 6):
        label = f"2024-M{i + 1:02d}"
        assert {r.msisdn: places(r) for r in rolled if r.event_month == label} == usual(rows, MONTHS[i - 2 : i + 1])


def test_stays_take_anchors_or_country(spark):
    ue = [("2024-M01", "a", "8_10_20", "8_11_21", "31|71", "31|71|010", "31|71"), ("2024-M01", "b", "8_10_20", None, "31|71", "x", None)]
    stays = [("a", "2024-M01", None, "7_1_1"), ("a", "2024-M02", None, "7_1_1"), ("b", "2024-M01", " indonesia", "7_1_1"), ("b", "2024-M01", "Japan ", "7_1_1"), ("c", "2024-M01", "japan", "7_1_1"), ("c", "2024-M01", "japan", None)]
    types = {"latitude": "double", "longitude": "double", "start_datetime": "timestamp_ntz", "end_datetime": "timestamp_ntz", "poi_id": "bigint"}
    given = [dict(zip(("msisdn", "event_month", "country", "h3_7"), s)) for s in stays]
    found = attach_anchors(
        spark.createDataFrame([tuple(s.get(c) for c in ENRICHED_COLUMNS) for s in given], ", ".join(f"{c} {types.get(c, 'string')}" for c in ENRICHED_COLUMNS)),
        spark.createDataFrame(ue, "event_month string, msisdn string, home_h3_8 string, work_h3_8 string, home_kab string, home_kec string, work_kab string"),
        spark.createDataFrame([("31|71|010", "JAKARTA", "Z"), ("31|71|010", "JAKARTA", "B"), ("31|71|010", "KOTA", "A")], "kec string, nmkab string, nmkec string"),
    ).collect()
    # no anchors in the second month, none for work at home, and a stay without an area: all dropped
    assert sorted((r.msisdn, r.country or "", r.home_kab, r.home_nmkab or "", r.home_nmkec or "", r.work_kab, r.home_h3_7, r.work_h3_7) for r in found) == [
        ("a", "", "31|71", "JAKARTA", "B", "31|71", "7_5_10", "7_5_10"),
        ("b", "JAPAN", "31|71", "", "", "JAPAN", "7_5_10", "JAPAN"),
        ("c", "JAPAN", "JAPAN", "", "", "JAPAN", "JAPAN", "JAPAN"),
    ]
