"""Declared schemas of the CSV lookups the jobs accept, and their reader."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pelikan.sources.tables import read_lookup_csv
from pelikan.types import schema_of

CELL_MAP_SCHEMA = schema_of(
    "h3_10 string, kab string, kec string, nmprov string, nmkab string, nmkec string, poi_id bigint, poi string, "
    "zone_id string, zone_category string"
)
VENUE_SCHEMA = schema_of("event string, start_date_event string, end_date_event string, lokasi string, h3_10 string")
CAR_FREE_DAY_SCHEMA = schema_of(
    "id int, poi string, category string, nmprov string, kdprov int, nmkab string, kdkab string, h3_10 string"
)
CANNED_ANSWER_SCHEMA = schema_of("lists string")

LOOKUP_SCHEMAS = {
    "cell_map": CELL_MAP_SCHEMA,
    "venues": VENUE_SCHEMA,
    "car_free_day": CAR_FREE_DAY_SCHEMA,
    "canned_answers": CANNED_ANSWER_SCHEMA,
}


def read_lookup(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Reads a lookup of a known kind (cell map, venues, car-free-day areas, canned answers)."""
    return read_lookup_csv(spark, path, LOOKUP_SCHEMAS[kind])
