"""Mobility: where subscribers live and work, and the trips they take.

Pipeline, one plan per stage, no driver loops over data:

* :func:`geocode_pings` → :func:`stationary_pings` → :func:`anchor_candidates`
  → :func:`monthly_home_work` — monthly home and work places;
* :func:`usual_environment` / :func:`rolling_usual_environment` — votes over
  six-month windows (every target month in one plan: each monthly row is
  fanned out to the six target months it belongs to);
* :func:`prepare_resident_stays` and :func:`visitor_stays` → :func:`enrich_stays`
  → :func:`attach_anchors` → :func:`drop_teleports` → :func:`mobility_trips`.

Per-subscriber ordered steps use :mod:`pelikan.operators.sequences`, which
splits the sequences of very active subscribers by time, so none of them ends
up in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pelikan.functions.calendar import hour_band, is_weekday, month_label, month_label_of, seconds_between
from pelikan.functions.geo import centroid_lat_lon, haversine_km, speed_kmh, unit_vector
from pelikan.functions.grid import cell_of, parent_cell
from pelikan.operators.relational import share_by
from pelikan.operators.lineage import cut_lineage
from pelikan.operators.sequences import packed, run_bounds, running_count, unpacked, with_buckets, with_neighbours
from pelikan.plans import dates
from pelikan.sources.tables import read_table

DEFAULT_MONTH = "2024-03"
DEFAULT_START = "2024-01-01"
DEFAULT_END = "2024-06-30"
HOME_COUNTRY = "INDONESIA"
OPERATOR = "own"
STATIONARY_KMH = 10.0
MIN_ANCHOR_DAYS = 5
TELEPORT_KMH = 1061.0
SEGMENT_GAP_HOURS = 8.0
INBOUND_TRIP_GAP_HOURS = 24.0
MIN_TRIP_HOURS = 6.0
#: Pings are short rows, and one task sorts this many.  A subscriber with more in a month is split by
#: the hour, for which the pings are read once more.
WHOLE_PINGS = 5_000_000

UE_COLUMNS = ["event_month", "msisdn", "home_h3_8", "work_h3_8", "home_kab", "home_kec", "work_kab", "work_kec"]
STAY_COLUMNS = [
    "msisdn", "latitude", "longitude", "start_datetime", "end_datetime", "operator", "country", "event_month",
    "h3_7", "h3_9", "h3_10",
]
ENRICHED_COLUMNS = STAY_COLUMNS + ["kab", "kec", "nmprov", "nmkab", "nmkec", "activity_prov", "poi_id", "poi", "h3_7_poi"]
ANCHORED_COLUMNS = ENRICHED_COLUMNS + [
    "home_kab", "home_nmkab", "home_kec", "home_nmkec", "work_kab", "home_h3_7", "work_h3_7",
]
TELEPORT_COLUMNS = ANCHORED_COLUMNS + ["time_seconds", "speed"]
TRIP_COLUMNS = TELEPORT_COLUMNS + [
    "category", "flag_env", "prev_env", "next_env", "move_trip", "start_trip_datetime", "end_trip_datetime",
    "interval_trip_hour", "interval_trip_day", "execute_month",
]


def parse_coordinate(c: Column) -> Column:
    """Decimal-degree text (blanks allowed around it) as double; unparsable text gives NULL."""
    return F.trim(c).try_cast("double")


def round_coordinate(c: Column, digits: int = 5) -> Column:
    return F.round(c, digits)


def _msisdn(c: str = "hash_msisdn") -> Column:
    return F.col(c).cast("string")


def _day(ts: str) -> Column:
    return F.to_date(F.col(ts))


def _without_repeats(df: DataFrame, fix: list[str]) -> DataFrame:
    """One row for each fix, after :func:`with_neighbours` put equal ones next to each other."""
    repeated = F.lit(True)
    for c in fix:
        repeated = repeated & F.col(c).eqNullSafe(F.col(f"prev_{c}"))
    return df.where(~repeated)


def _ping_bucket(ts: str) -> Column:
    """Bucket of ping-level ordered scans over very active subscribers: the clock hour of the fix.

    Pings are the largest table and one subscriber may hold a tenth of it, so
    even one day of that subscriber is too much for one task; an hour keeps
    each (subscriber, bucket) partition small.
    """
    return F.date_trunc("hour", F.col(ts))


def cell_districts(cell_map: DataFrame) -> DataFrame:
    """(h3_10, kab, kec) rows of the cell map, broadcast when the map is small enough."""
    return cell_map.select("h3_10", "kab", "kec")


# --------------------------------------------------------------------------- monthly anchors


def geocode_pings(pings: DataFrame, cell_map: DataFrame, months: list[str] | None = None) -> DataFrame:
    """Pings of the arrival months ``months`` ('yyyy-MM'; all when None) on the grid at resolutions
    10 and 8, with the administrative unit of the resolution-10 cell (every mapping row)."""
    p = pings
    if months is not None:
        cond = F.lit(False)
        for m in months:
            cond = cond | F.col("calling_date").startswith(m)
        p = p.where(cond)
    lat, lon = parse_coordinate(F.col("latitude")), parse_coordinate(F.col("longitude"))
    p = p.select(
        _msisdn().alias("msisdn"), "calling_date", "datetime",
        lat.alias("latitude"), lon.alias("longitude"),
    )
    p = p.withColumns({
        "h3_10": cell_of(F.col("latitude"), F.col("longitude"), 10),
        "h3_8": cell_of(F.col("latitude"), F.col("longitude"), 8),
    })
    out = p.join(cell_districts(cell_map), "h3_10", "left")
    return out.select("msisdn", "calling_date", "datetime", "latitude", "longitude", "h3_10", "h3_8", "kab", "kec")


def stationary_pings(geocoded: DataFrame, max_kmh: float = STATIONARY_KMH, pings: DataFrame | None = None) -> DataFrame:
    """Weekday pings at which the subscriber was nearly still, with calendar features.

    Coordinates are rounded to 5 decimals and repeated fixes dropped per
    arrival month; weekends are dropped *before* speed is derived from the
    previous kept fix.  A NULL speed (first fix, zero gap) fails the filter.
    Very active subscribers are found in ``pings``, if given, before these are
    placed on the grid.
    """
    run = F.substring("calling_date", 1, 7).alias("_run")
    counted = None if pings is None else pings.select(run, _msisdn().alias("msisdn"))
    g = geocoded.withColumn("_run", F.substring("calling_date", 1, 7))
    g = g.withColumns({"latitude": round_coordinate(F.col("latitude")), "longitude": round_coordinate(F.col("longitude"))})
    g = g.where(is_weekday(F.col("datetime")))
    # the subscriber comes first: it tells most rows apart at once when they are sorted
    keys, fix = ["msisdn", "_run"], ["datetime", "latitude", "longitude"]
    g = with_buckets(g, keys, _ping_bucket("datetime"), "_hour", WHOLE_PINGS, counted)
    g = _without_repeats(with_neighbours(g, keys, fix, "_hour", prev=fix), fix)
    dist = haversine_km(F.col("prev_latitude"), F.col("prev_longitude"), F.col("latitude"), F.col("longitude"))
    secs = seconds_between(F.col("prev_datetime"), F.col("datetime"))
    g = g.withColumn("speed", speed_kmh(dist, secs)).where(F.col("speed") <= max_kmh)
    return g.select(
        "_run", "msisdn", "datetime", "latitude", "longitude", "h3_8", "kab", "kec", "speed",
        month_label(F.col("datetime")).alias("month"),
        F.to_date("datetime").alias("date"),
        F.hour("datetime").alias("hour"),
        hour_band(F.hour("datetime")).alias("hour_category"),
    )


def anchor_candidates(stationary: DataFrame, min_days: int = MIN_ANCHOR_DAYS) -> DataFrame:
    """Candidate places per (msisdn, month, h3_8, kec, band) from hours seen on at least ``min_days`` dates.

    total_date sums the hours' date counts, total_count their pings; entropy
    is the Shannon entropy (bits, 2 decimals) of pings over the kept hours.
    An hour's dates lie in one month, so they are counted as bits of one number.
    """
    place = ["_run", "msisdn", "month", "h3_8", "kec", "hour_category"]
    hours = (
        stationary.groupBy(*place, "hour")
        .agg(F.count(F.lit(1)).alias("n"), F.bit_count(F.bit_or(F.expr("shiftleft(1, day(date) - 1)"))).alias("n_date"))
        .where(F.col("n_date") >= min_days)
    )
    w = Window.partitionBy(*place)
    p = F.col("n") / F.sum("n").over(w)
    hours = hours.withColumn("_h", -p * F.log2(p))
    out = hours.groupBy(*place).agg(
        F.sum("n_date").cast("bigint").alias("total_date"),
        F.sum("n").cast("bigint").alias("total_count"),
        (F.round(F.sum("_h"), 2) + F.lit(0.0)).alias("entropy"),
    )
    return out


def _month_start_of_label(label: Column) -> Column:
    return F.make_date(F.substring(label, 1, 4).cast("int"), F.substring(label, 7, 2).cast("int"), F.lit(1))


def monthly_home_work(candidates: DataFrame) -> DataFrame:
    """Home and work place per (msisdn, month).

    Per band the winner has the most dates, then most pings, then least
    entropy, then the smallest (h3_8, kec), NULL first.  Both winners come
    from one grouped aggregation (a ``min`` of a struct), so no window over a
    subscriber is needed.
    """
    c = candidates.where(F.col("hour_category").isin("home", "work"))

    def best(band: str) -> Column:
        s = F.struct(
            (-F.col("total_date")).alias("a"), (-F.col("total_count")).alias("b"), F.col("entropy").alias("c"),
            F.col("h3_8").alias("h3_8"), F.col("kec").alias("kec"),
        )
        return F.min(F.when(F.col("hour_category") == band, s)).alias(band)

    w = c.groupBy("_run", "msisdn", "month").agg(best("home"), best("work"))
    start = _month_start_of_label(F.col("month"))
    return w.select(
        "_run", "msisdn", "month",
        F.col("home.h3_8").alias("home_h3_8"), F.col("home.kec").alias("home_kec"),
        F.substring("home.kec", 1, 5).alias("home_kab"), F.col("home.c").alias("home_entropy"),
        F.col("work.h3_8").alias("work_h3_8"), F.col("work.kec").alias("work_kec"),
        F.substring("work.kec", 1, 5).alias("work_kab"), F.col("work.c").alias("work_entropy"),
        F.last_day(start).alias("date"), F.add_months(start, -5).alias("date_6m_ago"),
    )


MONTHLY_COLUMNS = [
    "msisdn", "month", "home_h3_8", "home_kec", "home_kab", "home_entropy", "work_h3_8", "work_kec", "work_kab",
    "work_entropy", "date", "date_6m_ago",
]


def monthly_anchors(pings: DataFrame, cell_map: DataFrame, months: list[str] | None = None) -> DataFrame:
    """Monthly home and work for the arrival months ``months`` (all when None).

    Each arrival month is its own run: its pings are deduplicated, ordered and
    scored apart from other months', as separate monthly runs would be.  Rows
    are kept for the months named by the runs themselves.
    """
    m = monthly_home_work(anchor_candidates(stationary_pings(geocode_pings(pings, cell_map, months), pings=pings)))
    m = m.where(F.col("month") == F.concat(F.substring("_run", 1, 4), F.lit("-M"), F.substring("_run", 6, 2)))
    return m.select(*MONTHLY_COLUMNS)


def _month_index(label: Column) -> Column:
    return F.substring(label, 1, 4).cast("int") * 12 + F.substring(label, 7, 2).cast("int")


def _vote(monthly: DataFrame, group: list[str]) -> DataFrame:
    """Winners of the home and of the work vote per ``group`` + msisdn, in one aggregation pass."""
    bands = []
    for band in ("home", "work"):
        bands.append(
            monthly.select(
                *group, "msisdn", F.lit(band).alias("band"), "month",
                F.col(f"{band}_h3_8").alias("h3_8"), F.col(f"{band}_kab").alias("kab"),
                F.col(f"{band}_kec").alias("kec"), F.col(f"{band}_entropy").alias("entropy"),
            )
        )
    rows = bands[0].unionByName(bands[1])
    votes = rows.groupBy(*group, "msisdn", "band", "h3_8", "kab", "kec").agg(
        F.count_distinct("month").alias("n_month"),
        F.sum("entropy").alias("entropy"),
        F.max(_month_index(F.col("month"))).alias("latest"),
    )
    rank = F.struct(
        (-F.col("n_month")).alias("a"), F.col("entropy").alias("b"), (-F.col("latest")).alias("c"),
        F.col("h3_8").alias("h3_8"), F.col("kec").alias("kec"), F.col("kab").alias("kab"),
    )
    win = votes.groupBy(*group, "msisdn").agg(
        F.min(F.when(F.col("band") == "home", rank)).alias("h"),
        F.min(F.when(F.col("band") == "work", rank)).alias("w"),
    )
    return win.select(
        *group, "msisdn",
        F.coalesce("h.h3_8", "w.h3_8").alias("home_h3_8"), F.coalesce("w.h3_8", "h.h3_8").alias("work_h3_8"),
        F.coalesce("h.kab", "w.kab").alias("home_kab"), F.coalesce("h.kec", "w.kec").alias("home_kec"),
        F.coalesce("w.kab", "h.kab").alias("work_kab"), F.coalesce("w.kec", "h.kec").alias("work_kec"),
    )


def usual_environment(monthly: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Usual home and work per subscriber over the monthly anchors dated between ``start`` and ``end``.

    Votes: most months, then least summed entropy (NULL first), then the
    latest month, then the smallest place; a missing anchor is filled from the
    other one, column by column.
    """
    m = monthly.where(F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    out = _vote(m, [])
    return out.select(F.lit(month_label_of(end)).alias("event_month"), *UE_COLUMNS[1:])


def rolling_usual_environment(monthly: DataFrame, months: list[str], span: int = 6) -> DataFrame:
    """:func:`usual_environment` for each target month ('yyyy-MM') over it and the ``span`` − 1 before.

    Every monthly row is sent to the target months whose window holds it
    (at most ``span``), and all targets are voted in one aggregation.
    """
    idx = [int(m[:4]) * 12 + int(m[5:7]) for m in months]
    targets = F.array(*[F.lit(i) for i in idx])
    own = _month_index(F.format_string("%d-M%02d", F.year("date"), F.month("date")))
    fan = monthly.withColumn(
        "_target", F.explode(F.filter(targets, lambda t: (t >= own) & (t < own + F.lit(span))))
    )
    fan = fan.withColumn(
        "event_month",
        F.format_string("%d-M%02d", F.floor((F.col("_target") - 1) / 12), ((F.col("_target") - 1) % 12) + 1),
    )
    return _vote(fan.drop("_target"), ["event_month"]).select(*UE_COLUMNS)


def commuter_matrix(ue: DataFrame) -> DataFrame:
    """Subscribers per (home regency, work regency) pair; ``same_area`` when both are equal."""
    return ue.groupBy("home_kab", "work_kab").agg(
        F.count_distinct("msisdn").alias("subscribers"),
    ).withColumn("same_area", F.coalesce(F.col("home_kab") == F.col("work_kab"), F.lit(False)))


# --------------------------------------------------------------------------- ping reports


def subscriber_shard(pings: DataFrame) -> DataFrame:
    """Rows and subscribers per shard, the last digit of the subscriber id."""
    s = pings.select(F.substring(F.col("hash_msisdn").cast("string"), -1, 1).alias("shard"), "hash_msisdn")
    return s.groupBy("shard").agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("hash_msisdn").alias("subscribers"))


def recent_partitions(pings: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` latest arrival dates with their row counts."""
    return pings.groupBy("calling_date").agg(F.count(F.lit(1)).alias("rows")).orderBy(F.col("calling_date").desc()).limit(n)


def approx_monthly_coverage(pings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per arrival month: exact ping rows, approximate distinct subscribers and roamers (HyperLogLog++)."""
    return pings.groupBy(F.substring("calling_date", 1, 7).alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("hash_msisdn", rsd).alias("subscribers"),
        F.approx_count_distinct(F.when(F.col("country").isNotNull(), F.col("hash_msisdn")), rsd).alias("roamers"),
    )


def cell_daily_visitors_approx(pings: DataFrame, precision: int = 14) -> DataFrame:
    """Pings and approximate distinct visitors per (date, resolution-8 cell).

    The sketch of a cell grows with its visitors, up to 2 to the power of
    ``precision`` bytes, so the many cells with few visitors stay small.
    """
    lat, lon = parse_coordinate(F.col("latitude")), parse_coordinate(F.col("longitude"))
    p = pings.select(
        F.to_date("datetime").alias("date"), cell_of(lat, lon, 8).alias("h3_8"), "hash_msisdn"
    ).where(F.col("h3_8").isNotNull())
    return p.groupBy("date", "h3_8").agg(
        F.count(F.lit(1)).alias("pings"), F.hll_sketch_estimate(F.hll_sketch_agg("hash_msisdn", precision)).alias("visitors")
    )


def normalise_country(c: Column) -> Column:
    return F.upper(F.trim(c))


def inbound_visitors_by_country(pings: DataFrame) -> DataFrame:
    """Inbound roamers and their pings per (month of the fix, normalised home country)."""
    p = pings.where(F.col("country").isNotNull()).select(
        F.date_format("datetime", "yyyy-MM").alias("month"), normalise_country(F.col("country")).alias("country"),
        "hash_msisdn",
    )
    return p.groupBy("month", "country").agg(
        F.count_distinct("hash_msisdn").alias("visitors"), F.count(F.lit(1)).alias("pings")
    )


def monthly_coverage(monthly: DataFrame) -> DataFrame:
    """Per month: anchored rows, subscribers and how many have home, work or both."""
    return monthly.groupBy("month").agg(
        F.count("msisdn").alias("rows"),
        F.count_distinct("msisdn").alias("subscribers"),
        F.count("home_h3_8").alias("with_home"),
        F.count("work_h3_8").alias("with_work"),
        F.count(F.when(F.col("home_h3_8").isNotNull() & F.col("work_h3_8").isNotNull(), 1)).alias("both"),
    )


# --------------------------------------------------------------------------- stays


def _with_cells(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "h3_10": cell_of(F.col("latitude"), F.col("longitude"), 10),
        "h3_9": cell_of(F.col("latitude"), F.col("longitude"), 9),
        "h3_7": cell_of(F.col("latitude"), F.col("longitude"), 7),
    })


def prepare_resident_stays(
    stays: DataFrame,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
    operator: str = OPERATOR,
    home_country: str = HOME_COUNTRY,
) -> DataFrame:
    """Home subscribers' stays of ``start``..``end``: rounded, on the grid, labelled, deduplicated."""
    s = stays.where(
        F.col("event_date").between(start, end) & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    ).select(
        _msisdn().alias("msisdn"),
        round_coordinate(F.col("latitude")).alias("latitude"),
        round_coordinate(F.col("longitude")).alias("longitude"),
        F.col("start_time").alias("start_datetime"),
        F.col("end_time").alias("end_datetime"),
        F.lit(operator).alias("operator"),
        F.lit(home_country).alias("country"),
        month_label(F.col("end_time")).alias("event_month"),
    )
    return _with_cells(s).select(*STAY_COLUMNS).distinct()


def visitor_points(
    pings: DataFrame,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
    fast_kmh: float = STATIONARY_KMH,
    gap_hours: float = SEGMENT_GAP_HOURS,
) -> DataFrame:
    """Inbound roamers' deduplicated fixes, each labelled with its stay and the stay's bounds.

    A segment starts where the fast/slow state flips (speed ≥ ``fast_kmh``;
    NULL is slow) or the gap, at 2 decimals of an hour, reaches ``gap_hours``;
    inside a segment a stay starts where the resolution-10 cell changes (a
    NULL cell is no change).
    """
    p = pings.where(F.col("country").isNotNull() & F.col("calling_date").between(start, end)).select(
        _msisdn().alias("msisdn"), "datetime", "country",
        round_coordinate(parse_coordinate(F.col("latitude"))).alias("latitude"),
        round_coordinate(parse_coordinate(F.col("longitude"))).alias("longitude"),
    )
    # the ordered steps below read their input several times: read the ping table once
    p = cut_lineage(p)
    keys, order, hour = ["msisdn"], ["datetime", "latitude", "longitude"], "_hour"
    p = with_buckets(p, keys, _ping_bucket("datetime"), "_hour")
    p = _without_repeats(with_neighbours(p, keys, order, hour, prev=order), order)
    p = _with_cells(p).withColumn("prev_h3_10", cell_of(F.col("prev_latitude"), F.col("prev_longitude"), 10))
    gap = seconds_between(F.col("prev_datetime"), F.col("datetime"))
    dist = haversine_km(F.col("prev_latitude"), F.col("prev_longitude"), F.col("latitude"), F.col("longitude"))
    p = p.withColumns({"_gap": gap, "_fast": F.coalesce(speed_kmh(dist, gap) >= fast_kmh, F.lit(False))})
    p = with_neighbours(p, keys, order, hour, prev=["_fast"])
    seg_start = (F.col("_fast") != F.col("prev__fast")) | (F.round(F.col("_gap") / 3600.0, 2) >= gap_hours)
    cell_change = F.col("h3_10") != F.col("prev_h3_10")
    p = p.withColumn("_start", F.coalesce(seg_start, F.lit(False)) | F.coalesce(cell_change, F.lit(False)))
    p = running_count(p, keys, order, hour, F.col("_start"), "_stay")
    p = run_bounds(p, ["msisdn", "_stay"], "datetime", "datetime", "start_datetime", "end_datetime", bucket=hour)
    return cut_lineage(p.drop("_hour", "prev_datetime", "prev_latitude", "prev_longitude", "prev_h3_10", "prev__fast", "_gap", "_fast", "_start"))


def visitor_stays(
    pings: DataFrame,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
    operator: str = OPERATOR,
    fast_kmh: float = STATIONARY_KMH,
    gap_hours: float = SEGMENT_GAP_HOURS,
) -> DataFrame:
    """Inbound roamers' stays: one row per distinct point of each stay, with the stay's bounds."""
    p = visitor_points(pings, start, end, fast_kmh, gap_hours)
    p = p.withColumns({"operator": F.lit(operator), "event_month": month_label(F.col("end_datetime"))})
    return p.select(*STAY_COLUMNS).distinct()


def stay_centroids(pings: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Spherical centroid (6 decimals) and ping count of each inbound visitor's stay."""
    p = visitor_points(pings, start, end)
    x, y, z = unit_vector(F.col("latitude"), F.col("longitude"))
    agg = p.groupBy("msisdn", "start_datetime", "end_datetime").agg(
        F.avg(x).alias("x"), F.avg(y).alias("y"), F.avg(z).alias("z"), F.count(F.lit(1)).alias("pings")
    )
    lat, lon = centroid_lat_lon(F.col("x"), F.col("y"), F.col("z"))
    return agg.select("msisdn", "start_datetime", "end_datetime", lat.alias("centroid_lat"), lon.alias("centroid_lon"), "pings")


def area_districts(cell_map: DataFrame) -> DataFrame:
    """One district per resolution-7 cell: the kec with most map rows inside it, ties to the smallest;
    kab and names are the smallest seen with that kec in the cell."""
    cm = cell_map.withColumn("h3_7", parent_cell(F.col("h3_10"), 7))
    per = cm.groupBy("h3_7", "kec").agg(
        F.count(F.lit(1)).alias("n"), F.min("kab").alias("kab"), F.min("nmprov").alias("nmprov"),
        F.min("nmkab").alias("nmkab"), F.min("nmkec").alias("nmkec"),
    )
    best = per.groupBy("h3_7").agg(
        F.min(F.struct((-F.col("n")).alias("n"), "kec", "kab", "nmprov", "nmkab", "nmkec")).alias("b")
    )
    return best.select("h3_7", "b.kec", "b.kab", "b.nmprov", "b.nmkab", "b.nmkec")


def cell_pois(cell_map: DataFrame) -> DataFrame:
    return cell_map.where(F.col("poi_id").isNotNull()).select("h3_10", "poi_id", "poi").distinct()


def enrich_stays(resident: DataFrame, visitor: DataFrame, cell_map: DataFrame) -> DataFrame:
    """Resident plus visitor stays with the district of their resolution-7 cell and their POI."""
    s = resident.select(*STAY_COLUMNS).unionByName(visitor.select(*STAY_COLUMNS))
    province = F.substring("kab", 1, 2).try_cast("int").cast("string")
    s = s.join(area_districts(cell_map).withColumn("activity_prov", province), "h3_7", "left")
    s = s.join(cell_pois(cell_map), "h3_10", "left")
    s = s.withColumn("h3_7_poi", F.coalesce(F.col("poi_id").cast("string"), F.col("h3_7")))
    return s.select(*ENRICHED_COLUMNS)


def district_names(cell_map: DataFrame) -> DataFrame:
    """Smallest (nmkab, nmkec) per district code."""
    return cell_map.groupBy("kec").agg(F.min(F.struct("nmkab", "nmkec")).alias("n")).select(
        F.col("kec").alias("home_kec"), F.col("n.nmkab").alias("home_nmkab"), F.col("n.nmkec").alias("home_nmkec")
    )


def attach_anchors(
    stays: DataFrame, ue: DataFrame, cell_map: DataFrame, home_country: str = HOME_COUNTRY
) -> DataFrame:
    """Adds the month's usual home and work; foreign visitors without anchors get their country.

    Rows still lacking a home or work area, or an area of their own, are dropped.
    Anchors get their areas and names before they are joined: they are fewer
    than the stays, and the step over the stays stays short enough to be compiled.
    """
    u = ue.select(
        "msisdn", "event_month", "home_kab", "home_kec", "work_kab",
        parent_cell(F.col("home_h3_8"), 7).alias("home_h3_7"), parent_cell(F.col("work_h3_8"), 7).alias("work_h3_7"),
    )
    u = u.join(district_names(cell_map), "home_kec", "left")
    s = stays.withColumn("country", normalise_country(F.col("country"))).join(u, ["msisdn", "event_month"], "left")
    foreign = F.col("country").isNotNull() & (F.col("country") != F.lit(home_country))
    s = s.withColumns({
        c: F.when(foreign & F.col(c).isNull(), F.col("country")).otherwise(F.col(c))
        for c in ("home_kab", "work_kab", "home_h3_7", "work_h3_7")
    })
    s = s.where(F.col("home_h3_7").isNotNull() & F.col("work_h3_7").isNotNull() & F.col("h3_7").isNotNull())
    return s.select(*ANCHORED_COLUMNS)


_STAY_ORDER = ["start_datetime", "end_datetime", "latitude", "longitude"]


def with_stay_days(stays: DataFrame) -> DataFrame:
    """Stays with the bucket ``_day`` of the ordered steps below, which then share it."""
    return with_buckets(stays, ["msisdn"], _day("start_datetime"), "_day")


def drop_teleports(df: DataFrame, max_kmh: float = TELEPORT_KMH) -> DataFrame:
    """Drops stays reached from the previous stay faster than ``max_kmh`` (one pass, unfiltered neighbours)."""
    d = packed(with_stay_days(df), ["msisdn", *_STAY_ORDER, "_day"])
    d = with_neighbours(d, ["msisdn"], _STAY_ORDER, "_day", prev=["end_datetime", "latitude", "longitude"])
    secs = seconds_between(F.col("prev_end_datetime"), F.col("start_datetime"))
    dist = haversine_km(F.col("prev_latitude"), F.col("prev_longitude"), F.col("latitude"), F.col("longitude"))
    d = d.withColumns({"time_seconds": secs.cast("bigint"), "speed": speed_kmh(dist, secs)})
    return unpacked(d.where(F.col("speed") <= max_kmh)).select(*TELEPORT_COLUMNS, *[c for c in ("_day",) if c in df.columns])


def mobility_trips(
    df: DataFrame,
    end: str = DEFAULT_END,
    home_country: str = HOME_COUNTRY,
    inbound_gap_hours: float = INBOUND_TRIP_GAP_HOURS,
    min_hours: float = MIN_TRIP_HOURS,
) -> DataFrame:
    """Trips away from the usual environment.

    Domestic: a new trip at every flip in or out of the home/work areas, so
    spells at home are numbered too.  Inbound: a new trip after a gap of more
    than ``inbound_gap_hours``.  Trips shorter than ``min_hours`` are dropped.
    """
    keys, day = ["msisdn"], "_day"
    d = with_stay_days(df).withColumns({
        "category": F.when(F.col("country") != F.lit(home_country), F.lit("Inbound")).otherwise(F.lit("Domestic")),
        "flag_env": F.when(
            (F.col("h3_7") == F.col("home_h3_7")) | (F.col("h3_7") == F.col("work_h3_7")), 1
        ).otherwise(0),
    })
    d = packed(d, [*keys, *_STAY_ORDER, day, "category", "flag_env", "time_seconds"])
    d = with_neighbours(d, keys, _STAY_ORDER, day, prev=["flag_env"], next=["flag_env"])
    d = d.withColumnsRenamed({"prev_flag_env": "prev_env", "next_flag_env": "next_env"})
    new_trip = (
        ((F.col("category") == "Inbound") & (F.round(F.col("time_seconds") / 3600.0, 1) > inbound_gap_hours))
        | ((F.col("category") == "Domestic") & (F.col("flag_env") != F.col("prev_env")))
    )
    d = running_count(d, keys, _STAY_ORDER, day, F.coalesce(new_trip, F.lit(False)), "move_trip")
    d = run_bounds(
        d, ["msisdn", "move_trip"], "start_datetime", "end_datetime", "start_trip_datetime", "end_trip_datetime", bucket=day
    )
    secs = seconds_between(F.col("start_trip_datetime"), F.col("end_trip_datetime"))
    d = d.withColumns({
        "interval_trip_hour": F.round(secs / 3600.0, 2),
        "interval_trip_day": F.datediff(F.col("end_trip_datetime"), F.col("start_trip_datetime")),
        "execute_month": F.lit(dates.month(end)),
    })
    return unpacked(d.where(F.col("interval_trip_hour") >= min_hours)).select(*TRIP_COLUMNS)


def venue_footprints(cell_map: DataFrame) -> DataFrame:
    """Points of interest lifted to the resolution-7 cells they touch, with their cell counts."""
    c = cell_map.where(F.col("poi_id").isNotNull()).withColumn("h3_7", parent_cell(F.col("h3_10"), 7))
    return c.groupBy("poi_id", "poi", "h3_7").agg(F.count_distinct("h3_10").alias("cells"))


def trip_category_share(trips: DataFrame) -> DataFrame:
    return share_by(trips, "category")


# --------------------------------------------------------------------------- jobs over a folder of tables


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def geocode_pings_job(spark: SparkSession, tables: str, month: str = DEFAULT_MONTH) -> DataFrame:
    return geocode_pings(_t(spark, tables, "pings"), _t(spark, tables, "cell_map"), [month])


def stationary_pings_job(spark: SparkSession, tables: str, month: str = DEFAULT_MONTH) -> DataFrame:
    return stationary_pings(geocode_pings_job(spark, tables, month)).drop("_run")


def anchor_candidates_job(spark: SparkSession, tables: str, month: str = DEFAULT_MONTH) -> DataFrame:
    return anchor_candidates(stationary_pings(geocode_pings_job(spark, tables, month))).drop("_run")


def pings_months(pings: DataFrame) -> list[str]:
    """Arrival months present in the pings (a small distinct list)."""
    rows = pings.select(F.substring("calling_date", 1, 7).alias("m")).distinct().collect()
    return sorted(r[0] for r in rows if r[0])


def subscriber_shard_job(spark: SparkSession, tables: str) -> DataFrame:
    return subscriber_shard(_t(spark, tables, "pings"))


def recent_partitions_job(spark: SparkSession, tables: str, n: int = 3) -> DataFrame:
    return recent_partitions(_t(spark, tables, "pings"), n)


def approx_monthly_coverage_job(spark: SparkSession, tables: str) -> DataFrame:
    return approx_monthly_coverage(_t(spark, tables, "pings"))


def cell_daily_visitors_approx_job(spark: SparkSession, tables: str) -> DataFrame:
    return cell_daily_visitors_approx(_t(spark, tables, "pings"))


def inbound_visitors_by_country_job(spark: SparkSession, tables: str) -> DataFrame:
    return inbound_visitors_by_country(_t(spark, tables, "pings"))


def prepare_resident_stays_job(spark: SparkSession, tables: str) -> DataFrame:
    return prepare_resident_stays(_t(spark, tables, "resident_stays"))


def visitor_stays_job(spark: SparkSession, tables: str) -> DataFrame:
    return visitor_stays(_t(spark, tables, "pings"))


def stay_centroids_job(spark: SparkSession, tables: str) -> DataFrame:
    return stay_centroids(_t(spark, tables, "pings"))


def enrich_stays_job(spark: SparkSession, tables: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    return enrich_stays(
        prepare_resident_stays(_t(spark, tables, "resident_stays"), start, end),
        visitor_stays(_t(spark, tables, "pings"), start, end),
        _t(spark, tables, "cell_map"),
    )


def venue_footprints_job(spark: SparkSession, tables: str) -> DataFrame:
    return venue_footprints(_t(spark, tables, "cell_map"))
