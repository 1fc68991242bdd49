"""Restartable mobility and tourism runs that write their stage tables.

Each stage writes a partitioned table next to the others (see
:func:`pelikan.session.tables_dir`) and records finished units (months) in
the table's ``_progress`` rows after the data is committed.  A restart skips
finished units and redoes the rest; rewriting a unit replaces its partition.
Later stages read the written tables, so work done once is reused.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pelikan.functions.calendar import month_label_of
from pelikan.operators.lineage import cut_lineage
from pelikan.operators.sequences import cut_if_split
from pelikan.plans import dates, mobility as M, tourism as TR
from pelikan.session import tables_dir
from pelikan.sources.tables import read_table
from pelikan.sources.writers import (
    ResumableRun,
    clear_partition,
    input_state,
    mark,
    overwrite_partitions,
    read_back,
    replace_partition,
    unit_states,
)
from pelikan.types import schema_of

MONTHLY_SCHEMA = schema_of(
    "msisdn string, month string, home_h3_8 string, home_kec string, home_kab string, home_entropy double, "
    "work_h3_8 string, work_kec string, work_kab string, work_entropy double, date date, date_6m_ago date"
)
UE_SCHEMA = schema_of(
    "event_month string, msisdn string, home_h3_8 string, work_h3_8 string, home_kab string, home_kec string, "
    "work_kab string, work_kec string"
)
_TRIP_TYPES = {
    "latitude": "double", "longitude": "double", "start_datetime": "timestamp_ntz", "end_datetime": "timestamp_ntz",
    "poi_id": "bigint", "time_seconds": "bigint", "speed": "double", "flag_env": "int", "prev_env": "int",
    "next_env": "int", "move_trip": "bigint", "start_trip_datetime": "timestamp_ntz",
    "end_trip_datetime": "timestamp_ntz", "interval_trip_hour": "double", "interval_trip_day": "int",
}
TRIP_SCHEMA = schema_of([(c, _TRIP_TYPES.get(c, "string")) for c in M.TRIP_COLUMNS])
_FACT_TYPES = {
    "flag_env": "int", "move_trip": "bigint", "start_trip_datetime": "timestamp_ntz",
    "end_trip_datetime": "timestamp_ntz", "interval_trip_hour": "double", "interval_trip_day": "int",
    "poi_id": "bigint", "move_visit_poi": "bigint", "first_datetime_visit_poi": "timestamp_ntz",
    "last_datetime_visit_poi": "timestamp_ntz", "interval_visit_seconds_poi": "bigint",
    "interval_visit_hour_poi": "double", "interval_visit_day_poi": "int", "flag_visit_poi": "int",
    "move_visit": "bigint", "first_datetime_visit_h3_7": "timestamp_ntz", "last_datetime_visit_h3_7": "timestamp_ntz",
    "interval_visit_seconds": "bigint", "interval_visit_day": "int", "flag_visit": "int",
    "main_dest_h3_7_n_trip": "bigint", "flag_circular_trip": "int", "date": "date", "visit_overstay_night": "int",
}
FACT_SCHEMA = schema_of([(c, _FACT_TYPES.get(c, "string")) for c in TR.FACT_COLUMNS])


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def _path(spark: SparkSession, tables: str, name: str) -> str:
    return f"{tables_dir(spark, tables)}/{name}"


# --------------------------------------------------------------------------- monthly anchors


def write_monthly_anchors(spark: SparkSession, tables: str, months: list[str] | None = None) -> str:
    """Computes and writes monthly anchors for the arrival months (all present when None).

    A month that was written from the same input files is left as it is; all
    others are computed in one plan and replaced.
    """
    path = _path(spark, tables, "monthly_home_work")
    pings, cell_map = _t(spark, tables, "pings"), _t(spark, tables, "cell_map")
    wanted = months if months is not None else M.pings_months(pings)
    made_from, states = input_state(pings, cell_map), unit_states(spark, path)
    todo = [m for m in wanted if states.get(f"month={m}") != made_from]
    if todo:
        anchors = cut_lineage(M.monthly_anchors(pings, cell_map, todo))
        _replace_months(spark, anchors, path, "month", todo, MONTHLY_SCHEMA, made_from)
    return path


def _replace_months(spark: SparkSession, df: DataFrame, path: str, col: str, months: list[str], schema, made_from: str) -> None:
    """Replaces the partitions of ``months`` in one write, then records what they were made from.

    Months with rows are replaced by a dynamic partition overwrite; months
    left without rows are cleared, so no earlier content survives a rerun.
    """
    labels = {m: month_label_of(m) for m in months}
    mark(spark, path, [f"{col}={m}" for m in months], "being replaced")
    overwrite_partitions(df.where(F.col(col).isin(list(labels.values()))), path, [col])
    present = {r[0] for r in df.select(col).distinct().collect()}
    for m, label in labels.items():
        if label not in present:
            clear_partition(spark, path, {col: label}, schema)
    mark(spark, path, [f"{col}={m}" for m in months], made_from)


def read_monthly_anchors(spark: SparkSession, path: str, months: list[str] | None = None) -> DataFrame:
    df = read_back(spark, path, MONTHLY_SCHEMA)
    if months is not None:
        df = df.where(F.col("month").isin([month_label_of(m) for m in months]))
    return df.select(*[f.name for f in MONTHLY_SCHEMA.fields])


def monthly_home_work_job(spark: SparkSession, tables: str) -> DataFrame:
    """Monthly home and work anchors for every arrival month of the pings, written by month."""
    path = write_monthly_anchors(spark, tables)
    return read_monthly_anchors(spark, path)


def monthly_coverage_job(spark: SparkSession, tables: str) -> DataFrame:
    return M.monthly_coverage(monthly_home_work_job(spark, tables))


def usual_environment_job(
    spark: SparkSession, tables: str, start: str = M.DEFAULT_START, end: str = M.DEFAULT_END
) -> DataFrame:
    path = write_monthly_anchors(spark, tables)
    return M.usual_environment(read_monthly_anchors(spark, path), start, end)


def commuter_matrix_job(spark: SparkSession, tables: str) -> DataFrame:
    return M.commuter_matrix(usual_environment_job(spark, tables))


# --------------------------------------------------------------------------- rolling usual environment


def write_rolling_ue(spark: SparkSession, tables: str, first: str = "2024-01", last: str = "2024-06") -> str:
    """Writes the rolling usual environment for every target month from ``first`` to ``last``.

    Only the anchors of these months and the five before are needed.  Target
    months that were written from the same input files are left as they are.
    """
    pings, cell_map = _t(spark, tables, "pings"), _t(spark, tables, "cell_map")
    present = set(M.pings_months(pings))
    needed = [m for m in dates.months(dates.add_months(first + "-01", -5)[:7], last) if m in present]
    anchors_path = write_monthly_anchors(spark, tables, needed)
    path = _path(spark, tables, "rolling_usual_environment")
    made_from, states = input_state(pings, cell_map), unit_states(spark, path)
    todo = [m for m in dates.months(first, last) if states.get(f"event_month={m}") != made_from]
    if todo:
        ue = cut_lineage(M.rolling_usual_environment(read_monthly_anchors(spark, anchors_path), todo))
        _replace_months(spark, ue, path, "event_month", todo, UE_SCHEMA, made_from)
    return path


def read_rolling_ue(spark: SparkSession, path: str, months: list[str]) -> DataFrame:
    labels = [month_label_of(m) for m in months]
    df = read_back(spark, path, UE_SCHEMA).where(F.col("event_month").isin(labels))
    return df.select(*M.UE_COLUMNS)


def rolling_usual_environment_job(
    spark: SparkSession, tables: str, first: str = "2024-01", last: str = "2024-06"
) -> DataFrame:
    path = write_rolling_ue(spark, tables, first, last)
    return read_rolling_ue(spark, path, dates.months(first, last))


# --------------------------------------------------------------------------- stays and trips


def anchored_stays(
    spark: SparkSession, tables: str, start: str = M.DEFAULT_START, end: str = M.DEFAULT_END,
    operator: str = M.OPERATOR, home_country: str = M.HOME_COUNTRY,
) -> DataFrame:
    """Enriched stays of ``start``..``end`` with the rolling usual environment of their month."""
    months = dates.months(dates.month(start), dates.month(end))
    ue = read_rolling_ue(spark, write_rolling_ue(spark, tables, months[0], months[-1]), months)
    cell_map = _t(spark, tables, "cell_map")
    stays = M.enrich_stays(
        M.prepare_resident_stays(_t(spark, tables, "resident_stays"), start, end, operator, home_country),
        M.visitor_stays(_t(spark, tables, "pings"), start, end, operator),
        cell_map,
    )
    return cut_lineage(M.attach_anchors(stays, ue, cell_map, home_country))


def attach_anchors_job(spark: SparkSession, tables: str) -> DataFrame:
    return anchored_stays(spark, tables)


def drop_teleports_job(spark: SparkSession, tables: str) -> DataFrame:
    return M.drop_teleports(anchored_stays(spark, tables))


def write_trips(
    spark: SparkSession, tables: str, start: str = M.DEFAULT_START, end: str = M.DEFAULT_END, force: bool = True,
    name: str = "mobility_trips",
) -> str:
    """Writes the trip table partition of ``end``'s month (the execute month), replacing it.

    Without ``force`` a partition is left as it is if it was written for the
    same dates from the same input files.
    """
    path = _path(spark, tables, name)
    unit = f"execute_month={dates.month(end)}"
    made_from = f"{start} {end} {input_state(*(_t(spark, tables, t) for t in ('pings', 'resident_stays', 'cell_map')))}"
    if force or unit_states(spark, path).get(unit) != made_from:
        mark(spark, path, [unit], "being replaced")
        kept = M.drop_teleports(M.with_stay_days(anchored_stays(spark, tables, start, end)))
        trips = M.mobility_trips(cut_if_split(kept, "_day"), end)
        replace_partition(trips, path, {"execute_month": dates.month(end)}, near=["msisdn"])
        mark(spark, path, [unit], made_from)
    return path


def read_trips(spark: SparkSession, path: str, execute_month: str) -> DataFrame:
    df = read_back(spark, path, TRIP_SCHEMA).where(F.col("execute_month") == execute_month)
    return df.select(*M.TRIP_COLUMNS)


def mobility_trips_job(
    spark: SparkSession, tables: str, start: str = M.DEFAULT_START, end: str = M.DEFAULT_END
) -> DataFrame:
    """The trip table for ``start``..``end``, written to the execute month's partition and read back."""
    path = write_trips(spark, tables, start, end, force=False)
    return read_trips(spark, path, dates.month(end))


def trip_category_share_job(spark: SparkSession, tables: str) -> DataFrame:
    return M.trip_category_share(mobility_trips_job(spark, tables))


# --------------------------------------------------------------------------- tourism


def _stage(spark: SparkSession, tables: str) -> DataFrame:
    return TR.tourism_stages(mobility_trips_job(spark, tables))


def _report(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.select(*cols)


def poi_visits_job(spark: SparkSession, tables: str) -> DataFrame:
    return _report(TR.poi_visits(mobility_trips_job(spark, tables)), TR.POI_VISIT_COLUMNS)


def area_visits_job(spark: SparkSession, tables: str) -> DataFrame:
    return _report(TR.area_visits(TR.poi_visits(mobility_trips_job(spark, tables))), TR.AREA_VISIT_COLUMNS)


def _merged(spark: SparkSession, tables: str) -> DataFrame:
    return TR.merge_visits(TR.area_visits(TR.poi_visits(mobility_trips_job(spark, tables))))


def merge_visits_job(spark: SparkSession, tables: str) -> DataFrame:
    return _report(_merged(spark, tables), TR.AREA_VISIT_COLUMNS)


def destination_trips_job(spark: SparkSession, tables: str) -> DataFrame:
    return _report(TR.destination_trips(_merged(spark, tables)), TR.AREA_VISIT_COLUMNS)


def classify_destinations_job(spark: SparkSession, tables: str) -> DataFrame:
    return _report(TR.classify_destinations(TR.destination_trips(_merged(spark, tables))), TR.CLASSIFIED_COLUMNS)


def main_destinations_job(spark: SparkSession, tables: str) -> DataFrame:
    d = TR.main_destinations(TR.classify_destinations(TR.destination_trips(_merged(spark, tables))))
    return _report(d, TR.MAIN_COLUMNS)


def circular_trips_job(spark: SparkSession, tables: str) -> DataFrame:
    return _report(_stage(spark, tables), TR.CIRCULAR_COLUMNS)


def visit_days_job(spark: SparkSession, tables: str) -> DataFrame:
    return TR.visit_days(_stage(spark, tables))


def overnight_cells_job(spark: SparkSession, tables: str) -> DataFrame:
    return TR.overnight_cells(visit_days_job(spark, tables))


def overnight_zones_job(spark: SparkSession, tables: str) -> DataFrame:
    return TR.overnight_zones(overnight_cells_job(spark, tables), _t(spark, tables, "cell_map"))


def zone_overnight_visitors_job(spark: SparkSession, tables: str) -> DataFrame:
    return TR.zone_overnight_visitors(overnight_zones_job(spark, tables))


def write_tourism_facts(spark: SparkSession, tables: str, trips: DataFrame, execute_month: str, name: str = "tourism_facts") -> str:
    path = _path(spark, tables, name)
    facts = TR.tourism_facts(TR.tourism_stages(trips), _t(spark, tables, "cell_map"), execute_month)
    replace_partition(facts, path, {"execute_month": execute_month}, near=["msisdn"])
    return path


def read_facts(spark: SparkSession, path: str, execute_month: str) -> DataFrame:
    df = read_back(spark, path, FACT_SCHEMA).where(F.col("execute_month") == execute_month)
    return df.select(*TR.FACT_COLUMNS)


def tourism_facts_job(spark: SparkSession, tables: str, execute_month: str = "2024-06") -> DataFrame:
    """Monthly tourism facts over the default trip table, written to the execute month's partition."""
    path = write_tourism_facts(spark, tables, mobility_trips_job(spark, tables), execute_month)
    return read_facts(spark, path, execute_month)


def write_month(spark: SparkSession, tables: str, run: ResumableRun, execute_month: str, unit: str = "") -> tuple[str, str]:
    """Writes the month's trips and tourism facts unless ``run`` already has; gives the paths of both tables.

    Trips cover the month and the five before it.  ``unit`` names the month within the run.
    """
    start, end = dates.add_months(execute_month + "-01", -5), dates.month_end(execute_month + "-01")
    write_rolling_ue(spark, tables, start[:7], execute_month)
    trips_path = write_trips(spark, tables, start, end, force=not run.done(f"{unit}trips"), name="monthly_trips")
    run.finish(f"{unit}trips")
    if not run.done(f"{unit}tourism"):
        write_tourism_facts(spark, tables, read_trips(spark, trips_path, execute_month), execute_month, "monthly_tourism_facts")
        run.finish(f"{unit}tourism")
    return trips_path, _path(spark, tables, "monthly_tourism_facts")


def _run_inputs(spark: SparkSession, tables: str) -> str:
    return input_state(*(_t(spark, tables, t) for t in ("pings", "resident_stays", "cell_map")))


def monthly_mobility_run_job(spark: SparkSession, tables: str, execute_month: str = "2024-06") -> DataFrame:
    """Monthly entry point: anchors, rolling usual environment, trips and tourism facts for one month.

    Stages run in order and each is recorded when written.  A run that was
    stopped goes on at its first unfinished stage if its input is still the
    same; a run after one that ended replaces this month's partitions.
    """
    run = ResumableRun(spark, _path(spark, tables, "monthly_mobility_run"), execute_month, _run_inputs(spark, tables))
    _, facts_path = write_month(spark, tables, run, execute_month)
    run.end()
    return read_facts(spark, facts_path, execute_month)


def mobility_backfill_job(spark: SparkSession, tables: str, first: str = "2024-01", last: str = "2024-06") -> DataFrame:
    """Builds every month from ``first`` to ``last`` as the monthly run does, and reports what each one covers.

    Months are written one by one and don't depend on each other.  A backfill
    that was stopped goes on at its first unfinished month; one that ended is
    done anew when called again and replaces the range's months only.
    """
    months = dates.months(first, last)
    run = ResumableRun(spark, _path(spark, tables, "mobility_backfill"), f"{first} {last}", _run_inputs(spark, tables))
    write_rolling_ue(spark, tables, dates.add_months(first + "-01", -5)[:7], last)  # for all months in one plan
    for month in months:
        trips_path, facts_path = write_month(spark, tables, run, month, f"{month} ")
    run.end()
    written = F.col("execute_month").isin(months)
    trips = read_back(spark, trips_path, TRIP_SCHEMA).where(written)
    facts = read_back(spark, facts_path, FACT_SCHEMA).where(written)
    return TR.month_coverage(trips, facts, months)
