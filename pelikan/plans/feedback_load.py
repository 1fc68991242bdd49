"""Loading survey comments and contact notes into the feedback table.

The table's columns and types are declared, so every load writes the same
schema whatever a day's input looks like, and what a source doesn't have is a
real NULL, never text.  A load replaces its own day only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pelikan.plans import dates
from pelikan.plans.feedback import DEFAULT_RUN_DATE, event_identity
from pelikan.session import tables_dir
from pelikan.sources.tables import conform_schema, read_table
from pelikan.sources.writers import read_back, replace_partition
from pelikan.types import schema_of

FEEDBACK_TABLE = schema_of(
    "msisdn string, id_trx string, kip_id string, channel string, lac string, ci string, site_id string, "
    "unit_type string, area string, region string, city_kabupaten string, brand string, brand_type string, "
    "kip_cust_type string, kip_cust_sub_type string, kip_category string, tnps_score double, comment string, "
    "notes string, tnps_source string, tnps_category string, journey string, journey_category string, "
    "topic double, topic_probs string, sentiment double, sentiment_probs string, source string, event_id string, "
    "load_ts timestamp_ntz, load_user string, event_date string"
)


def feedback_rows(
    feedback: DataFrame, run_date: str = DEFAULT_RUN_DATE, load_ts: str = "2024-06-06 03:00:00", load_user: str = "loader"
) -> DataFrame:
    """The table rows of the day before ``run_date``: one for each survey comment (tnps) and contact note (kip)."""
    survey = F.col("kind") == "tnps"
    day = feedback.where(F.col("kind").isin("tnps", "kip") & (F.col("event_date") == dates.shift(run_date, -1)))
    named = day.withColumns({
        "comment": F.when(survey, F.col("text")),
        "notes": F.when(~survey, F.col("text")),
        "tnps_source": F.when(survey, F.col("channel")),
        "source": F.col("kind"),
        "event_id": event_identity(),
        "load_ts": F.lit(load_ts).cast("timestamp_ntz"),
        "load_user": F.lit(load_user),
    })
    return conform_schema(named, FEEDBACK_TABLE)


def load_feedback_job(
    spark: SparkSession, tables: str, run_date: str = DEFAULT_RUN_DATE, load_ts: str = "2024-06-06 03:00:00", load_user: str = "loader"
) -> DataFrame:
    """Loads one day, replacing it in the table, and returns it as written."""
    path, day = f"{tables_dir(spark, tables)}/feedback", dates.shift(run_date, -1)
    replace_partition(feedback_rows(read_table(spark, tables, "feedback"), run_date, load_ts, load_user), path, {"event_date": day})
    return read_back(spark, path, FEEDBACK_TABLE).where(F.col("event_date") == day).select(*FEEDBACK_TABLE.names)
