"""Tourism: destination visits of trips, their classes and overnight locations.

Input is the trip table of :func:`pelikan.plans.mobility.mobility_trips`.
Steps, in order: POI runs, area visits (kept when long or overnight),
merged visits, destination trips, destination classes, main destinations,
circular trips, visit days, overnight cells and zones, and the monthly fact
table.  Ordered steps run per (subscriber, trip) through the bucketed scans of
:mod:`pelikan.operators.sequences`; group maxima are grouped aggregations
joined back, never whole-group windows.  The days by which very long trips are
split are found once and carried through the steps.  Where trips are split, each
run-numbering step ends with a lineage cut, since it repeats its input's plan a
few times and stacked steps would otherwise grow the plan geometrically.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pelikan.functions.calendar import month_label, month_label_of, seconds_between
from pelikan.functions.grid import parent_cell
from pelikan.operators.lineage import cut_lineage
from pelikan.operators.sequences import cut_if_split, packed, run_bounds, run_numbers, unpacked, with_buckets

TARGET_PROVINCE = "31"
MAX_TRIP_DAYS = 365
VISIT_SECONDS = 7200
CIRCULAR_MIN_TRIPS = 4
NIGHT_LATE_HOUR = 3  # touched hours up to this one count as the previous night
NIGHT_EARLY_HOUR = 22  # touched hours from this one count as the coming night

_TRIP = ["msisdn", "move_trip"]
_ORDER = ["start_datetime", "end_datetime", "latitude", "longitude"]

POI_VISIT_COLUMNS = [
    "msisdn", "event_month", "country", "home_kab", "home_nmkab", "home_kec", "home_nmkec", "work_kab",
    "home_h3_7", "work_h3_7", "h3_7", "h3_9", "activity_prov", "activity_kab", "activity_kec", "nmkab", "nmkec",
    "flag_env", "move_trip", "start_datetime", "end_datetime", "start_trip_datetime", "end_trip_datetime",
    "interval_trip_hour", "interval_trip_day", "h3_7_poi", "poi_id", "poi", "move_visit_poi",
    "first_datetime_visit_poi", "last_datetime_visit_poi", "interval_visit_seconds_poi", "interval_visit_hour_poi",
    "interval_visit_day_poi", "flag_visit_poi",
]
AREA_VISIT_COLUMNS = POI_VISIT_COLUMNS + [
    "move_visit", "first_datetime_visit_h3_7", "last_datetime_visit_h3_7", "interval_visit_seconds",
    "interval_visit_day", "flag_visit",
]
CLASSIFIED_COLUMNS = AREA_VISIT_COLUMNS + ["destination_category"]
MAIN_COLUMNS = CLASSIFIED_COLUMNS + ["main_dest_h3_7"]
CIRCULAR_COLUMNS = MAIN_COLUMNS + ["main_dest_h3_7_n_trip", "flag_circular_trip"]
VISIT_DAY_COLUMNS = [
    "msisdn", "move_trip", "move_visit", "move_visit_h9", "h3_7", "h3_9", "first_datetime_visit_h3_9",
    "last_datetime_visit_h3_9", "interval_visit_h3_9", "date", "prev_nhour_overstay", "next_nhour_overstay",
]
OVERNIGHT_COLUMNS = ["msisdn", "date", "overstay_h3_9_prev", "overstay_h3_9_next"]
ZONE_COLUMNS = OVERNIGHT_COLUMNS + ["zone_id_prev", "zone_category_prev", "zone_id_next", "zone_category_next"]
FACT_COLUMNS = [
    "msisdn", "event_month", "country", "home_kab", "home_nmkab", "home_kec", "home_nmkec", "work_kab",
    "home_h3_7", "work_h3_7", "h3_7", "activity_prov", "activity_kab", "activity_kec", "nmkab", "nmkec", "flag_env",
    "move_trip", "start_trip_datetime", "end_trip_datetime", "interval_trip_hour", "interval_trip_day", "h3_7_poi",
    "poi_id", "poi", "move_visit_poi", "first_datetime_visit_poi", "last_datetime_visit_poi",
    "interval_visit_seconds_poi", "interval_visit_hour_poi", "interval_visit_day_poi", "flag_visit_poi",
    "move_visit", "first_datetime_visit_h3_7", "last_datetime_visit_h3_7", "interval_visit_seconds",
    "interval_visit_day", "flag_visit", "destination_category", "main_dest_h3_7", "main_dest_h3_7_n_trip",
    "flag_circular_trip", "date", "overstay_h3_9_prev", "overstay_h3_9_next", "zone_id_prev",
    "zone_category_prev", "zone_id_next", "zone_category_next", "visit_overstay_night", "execute_month",
]
# Kept through the steps for ordering, dropped from reported columns.
_CARRY = ["latitude", "longitude", "_day"]


def _carried(df: DataFrame) -> list[str]:
    return [c for c in _CARRY if c in df.columns]


def _runs(df: DataFrame, value: Column, name: str, first: str, last: str, where: Column | None = None) -> DataFrame:
    """Numbers runs of equal ``value`` within each trip from 0 (the first row is never a change) and adds
    their least start and greatest end as ``first`` and ``last``.  Trips of very many rows are split by day."""
    d = with_buckets(df, _TRIP, F.to_date("start_datetime"), "_day")
    d = d.withColumns({"_value": value, "_bounded": F.lit(True) if where is None else where})
    d = packed(d, [*_TRIP, *_ORDER, "_day", "_value", "_bounded"])
    d = run_numbers(d, _TRIP, _ORDER, "_day", F.col("_value"), name)
    d = run_bounds(d, [*_TRIP, name], "start_datetime", "end_datetime", first, last, where if where is None else F.col("_bounded"), "_day")
    return unpacked(d.drop("_value", "_bounded"))


def poi_visits(trips: DataFrame) -> DataFrame:
    """Runs of one POI within each trip ("no POI" is its own run, with NULL bounds), flagged when
    at least two hours long outside the usual environment.  No rows are removed."""
    d = trips.withColumns({"activity_kab": F.col("kab"), "activity_kec": F.col("kec")})
    d = d.select(*[c for c in d.columns if c in POI_VISIT_COLUMNS + _CARRY])
    d = _runs(
        d, F.coalesce(F.col("poi_id").cast("string"), F.lit("-")), "move_visit_poi",
        "first_datetime_visit_poi", "last_datetime_visit_poi", where=F.col("poi_id").isNotNull(),
    )
    secs = seconds_between(F.col("first_datetime_visit_poi"), F.col("last_datetime_visit_poi"))
    d = d.withColumns({
        "interval_visit_seconds_poi": secs.cast("bigint"),
        "interval_visit_hour_poi": F.round(secs / 3600.0, 2),
        "interval_visit_day_poi": F.datediff(F.col("last_datetime_visit_poi"), F.col("first_datetime_visit_poi")),
    })
    d = d.withColumn(
        "flag_visit_poi",
        F.when((F.col("flag_env") != 1) & (F.col("interval_visit_seconds_poi") >= VISIT_SECONDS), 1).otherwise(0),
    )
    return cut_if_split(d.select(*POI_VISIT_COLUMNS, *_CARRY), "_day")


def _area_runs(df: DataFrame) -> DataFrame:
    d = _runs(
        df.drop("move_visit", "first_datetime_visit_h3_7", "last_datetime_visit_h3_7"), F.col("h3_7"), "move_visit",
        "first_datetime_visit_h3_7", "last_datetime_visit_h3_7",
    )
    return d.withColumns({
        "interval_visit_seconds": seconds_between(
            F.col("first_datetime_visit_h3_7"), F.col("last_datetime_visit_h3_7")
        ).cast("bigint"),
        "interval_visit_day": F.datediff(F.col("last_datetime_visit_h3_7"), F.col("first_datetime_visit_h3_7")),
    })


def area_visits(poi: DataFrame) -> DataFrame:
    """Runs of one resolution-7 area kept when outside the usual environment and either two hours
    long or crossing midnight."""
    d = _area_runs(poi)
    d = d.withColumn(
        "flag_visit",
        F.when(
            (F.col("flag_env") != 1)
            & ((F.col("interval_visit_seconds") >= VISIT_SECONDS) | (F.col("interval_visit_day") > 0)),
            1,
        ).otherwise(0),
    )
    return cut_if_split(d.where(F.col("flag_visit") == 1).select(*AREA_VISIT_COLUMNS, *_CARRY), "_day")


def merge_visits(visits: DataFrame) -> DataFrame:
    """Renumbers visits over the kept rows only, so A → short transit → A becomes one visit."""
    d = _area_runs(visits.drop("interval_visit_seconds", "interval_visit_day"))
    return cut_lineage(d.select(*AREA_VISIT_COLUMNS, *_carried(d)))


def destination_trips(visits: DataFrame, province: str = TARGET_PROVINCE, max_days: int = MAX_TRIP_DAYS) -> DataFrame:
    """Visits of trips reaching ``province`` and lasting under ``max_days`` days, minus usual-environment rows."""
    reaching = visits.where(F.col("activity_prov") == province).select(*_TRIP).distinct()
    d = visits.join(reaching, _TRIP, "left_semi")
    return d.where((F.col("flag_env") == 0) & (F.col("interval_trip_day") < max_days))


def classify_destinations(trips: DataFrame) -> DataFrame:
    """'main' for the longest two-hour visits of a trip (ties all main), 'secondary' for other
    two-hour visits, else 'overstay_night'."""
    longest = trips.groupBy(*_TRIP).agg(F.max("interval_visit_seconds").alias("_longest"))
    d = trips.join(longest, _TRIP, "left")
    long_enough = F.col("interval_visit_seconds") >= VISIT_SECONDS
    d = d.withColumn(
        "destination_category",
        F.when(long_enough & (F.col("interval_visit_seconds") == F.col("_longest")), F.lit("main"))
        .when(long_enough, F.lit("secondary"))
        .otherwise(F.lit("overstay_night")),
    )
    return d.select(*CLASSIFIED_COLUMNS, *_carried(d))


def main_destinations(classified: DataFrame) -> DataFrame:
    """Every visit row of a trip with the trip's main area (once per main area; trips without one drop)."""
    keys = ["event_month", *_TRIP]
    mains = (
        classified.where(F.col("destination_category") == "main")
        .select(*keys, F.col("h3_7").alias("main_dest_h3_7"))
        .distinct()
    )
    return classified.join(mains, keys, "inner").select(*MAIN_COLUMNS, *_carried(classified))


def circular_trips(mains: DataFrame, min_trips: int = CIRCULAR_MIN_TRIPS) -> DataFrame:
    """Distinct trips per (month, subscriber, main area), flagged when at least ``min_trips``."""
    keys = ["event_month", "msisdn", "main_dest_h3_7"]
    n = mains.groupBy(*keys).agg(F.count_distinct("move_trip").alias("main_dest_h3_7_n_trip"))
    d = mains.join(n, keys, "left")
    d = d.withColumn("flag_circular_trip", F.when(F.col("main_dest_h3_7_n_trip") >= min_trips, 1).otherwise(0))
    return d.select(*CIRCULAR_COLUMNS, *_carried(d))


def visit_days(circular: DataFrame) -> DataFrame:
    """Each run at one resolution-9 cell split into calendar days, with the night hours it touches.

    ``prev_nhour_overstay`` counts touched clock hours 0–3, ``next_nhour_overstay``
    hours 22–23, both ends of the run inclusive.
    """
    # runs need these columns only
    narrow = circular.select(*_TRIP, *_ORDER, "h3_7", "h3_9", "move_visit", *[c for c in ("_day",) if c in circular.columns])
    d = _runs(narrow, F.col("h3_9"), "move_visit_h9", "first_datetime_visit_h3_9", "last_datetime_visit_h3_9")
    runs = d.select(
        "msisdn", "move_trip", "h3_7", "move_visit", "move_visit_h9", "h3_9",
        "first_datetime_visit_h3_9", "last_datetime_visit_h3_9",
    ).distinct()
    first, last = F.col("first_datetime_visit_h3_9"), F.col("last_datetime_visit_h3_9")
    runs = runs.withColumn("interval_visit_h3_9", seconds_between(first, last).cast("bigint"))
    d0, d1 = F.to_date(first), F.to_date(last)
    days = F.when(d0 <= d1, F.sequence(d0, d1, F.expr("INTERVAL 1 DAY"))).otherwise(F.array().cast("array<date>"))
    runs = runs.withColumn("date", F.explode(days))
    lo = F.when(F.col("date") == d0, F.hour(first)).otherwise(F.lit(0))
    hi = F.when(F.col("date") == d1, F.hour(last)).otherwise(F.lit(23))
    prev_n = F.greatest(F.lit(0), F.least(hi, F.lit(NIGHT_LATE_HOUR)) - lo + 1)
    next_n = F.greatest(F.lit(0), hi - F.greatest(lo, F.lit(NIGHT_EARLY_HOUR)) + 1)
    runs = runs.withColumns({"prev_nhour_overstay": prev_n.cast("int"), "next_nhour_overstay": next_n.cast("int")})
    return runs.select(*VISIT_DAY_COLUMNS)


def overnight_cells(days: DataFrame) -> DataFrame:
    """Per (subscriber, date) the resolution-9 cells of the previous and the coming night.

    Rows are numbered by ascending run length (then start, cell); the score
    is 10 × number × night hours; the top positive score wins, ties to the
    greatest cell.  A subscriber-day holds only that day's runs, so the
    numbering window is small.
    """
    w = Window.partitionBy("msisdn", "date").orderBy(
        "interval_visit_h3_9", "first_datetime_visit_h3_9", "h3_9", "last_datetime_visit_h3_9", "move_trip", "move_visit"
    )
    d = days.withColumn("_n", F.row_number().over(w))
    sp = F.lit(10) * F.col("_n") * F.col("prev_nhour_overstay")
    sn = F.lit(10) * F.col("_n") * F.col("next_nhour_overstay")
    agg = d.groupBy("msisdn", "date").agg(
        F.max(F.when(sp > 0, F.struct(sp.alias("s"), F.col("h3_9").alias("c")))).alias("p"),
        F.max(F.when(sn > 0, F.struct(sn.alias("s"), F.col("h3_9").alias("c")))).alias("n"),
    )
    return agg.select("msisdn", "date", F.col("p.c").alias("overstay_h3_9_prev"), F.col("n.c").alias("overstay_h3_9_next"))


def cell_zones(cell_map: DataFrame) -> DataFrame:
    """Smallest (zone_id, zone_category) per resolution-9 cell among its mapped resolution-10 cells."""
    z = cell_map.where(F.col("zone_id").isNotNull()).withColumn("h3_9", parent_cell(F.col("h3_10"), 9))
    return z.groupBy("h3_9").agg(F.min(F.struct("zone_id", "zone_category")).alias("z")).select(
        "h3_9", F.col("z.zone_id").alias("zone_id"), F.col("z.zone_category").alias("zone_category")
    )


def overnight_zones(nights: DataFrame, cell_map: DataFrame) -> DataFrame:
    """Tourism zone and category of both overnight cells."""
    zones = cell_zones(cell_map)
    prev = zones.select(
        F.col("h3_9").alias("overstay_h3_9_prev"), F.col("zone_id").alias("zone_id_prev"),
        F.col("zone_category").alias("zone_category_prev"),
    )
    nxt = zones.select(
        F.col("h3_9").alias("overstay_h3_9_next"), F.col("zone_id").alias("zone_id_next"),
        F.col("zone_category").alias("zone_category_next"),
    )
    d = nights.join(prev, "overstay_h3_9_prev", "left").join(nxt, "overstay_h3_9_next", "left")
    return d.select(*ZONE_COLUMNS)


def zone_overnight_visitors(zones: DataFrame) -> DataFrame:
    """Subscribers and nights per tourism zone of the coming night."""
    return (
        zones.where(F.col("zone_id_next").isNotNull())
        .groupBy("zone_id_next", "zone_category_next")
        .agg(F.count_distinct("msisdn").alias("visitors"), F.count(F.lit(1)).alias("nights"))
    )


def tourism_stages(trips: DataFrame) -> DataFrame:
    """Trips through to :func:`circular_trips` (carrying coordinates for ordering)."""
    merged = merge_visits(area_visits(poi_visits(trips)))
    return cut_lineage(circular_trips(main_destinations(classify_destinations(destination_trips(merged)))))


def tourism_facts(circular: DataFrame, cell_map: DataFrame, execute_month: str) -> DataFrame:
    """Destination visits per day with main destination, circular flag and overnight zones,
    for visits ending in ``execute_month`` ('yyyy-MM')."""
    visit_cols = [c for c in CIRCULAR_COLUMNS if c not in ("h3_9", "start_datetime", "end_datetime")]
    v = circular.select(*visit_cols).distinct()
    days = visit_days(circular)
    zones = overnight_zones(overnight_cells(days), cell_map)
    d = days.select("msisdn", "move_trip", "move_visit", "date").distinct().join(zones, ["msisdn", "date"], "left")
    f = d.join(v, ["msisdn", "move_trip", "move_visit"], "left")
    label = month_label_of(execute_month)
    f = f.withColumns({
        "visit_overstay_night": F.when(F.col("interval_visit_day") > 0, 1).otherwise(0),
        "event_month": month_label(F.col("last_datetime_visit_h3_7")),
        "execute_month": F.lit(execute_month),
    })
    return f.where(F.col("event_month") == label).select(*FACT_COLUMNS)


def month_coverage(trips: DataFrame, facts: DataFrame, months: list[str]) -> DataFrame:
    """What the written months hold of themselves: rows, subscribers, trips and visits; zeros where nothing counts.

    A month's tables also hold the months before it; only rows of the month that they were written for count.
    """
    labels = F.create_map(*[F.lit(x) for m in months for x in (m, month_label_of(m))])
    own = F.col("event_month") == labels[F.col("execute_month")]
    trip, visit = F.struct("msisdn", "move_trip"), F.struct("msisdn", "move_trip", "move_visit")
    count = lambda df, name, **more: df.where(own).groupBy(F.col("execute_month").alias("month")).agg(
        F.count(F.lit(1)).alias(f"{name}_rows"), F.count_distinct("msisdn").alias(f"{name}_subscribers"), *[F.count_distinct(c).alias(n) for n, c in more.items()]
    )
    wanted = trips.sparkSession.createDataFrame([(m,) for m in months], "month string")
    both = wanted.join(count(trips, "trip", trips=trip), "month", "left").join(count(facts, "visit", visit_trips=trip, visits=visit), "month", "left")
    return both.fillna(0)
