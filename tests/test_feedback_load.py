"""Loading feedback by its declared schema, and what one pass of a model gives."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pelikan.plans.feedback_load import FEEDBACK_TABLE, load_feedback_job
from pelikan.sources.tables import conform_schema
from pelikan.sources.writers import read_back
from pelikan.types import schema_of

COLUMNS = "feedback_id string, kind string, channel string, id_trx string, kip_id string, msisdn string, text string, tnps_score double, event_date string"
# made-up feedback for the test
ROWS = [
    ("a", "tnps", "web", "7", None, "62800", "Good~\n NULL ", 9.0, "2024-06-05"),
    ("a", "tnps", "web", "7", None, "62800", "Good~\n NULL ", 9.0, "2024-06-05"),
    ("b", "tnps", None, "8", None, None, None, None, "2024-06-05"),
    ("c", "kip", None, None, "K1", "62801", "nan", None, "2024-06-05"),
    ("d", "socmed", None, None, None, None, "a post", None, "2024-06-05"),
    ("e", "kip", None, None, "K2", "62802", "the day before", None, "2024-06-04"),
]


@pytest.fixture
def written(spark, tmp_path):
    spark.conf.set("pelikan.tables.dir", str(tmp_path / "written"))
    yield tmp_path
    spark.conf.unset("pelikan.tables.dir")


def test_a_reloaded_day_is_there_once_and_others_stay(spark, written):
    tables = str(written / "tables")
    spark.createDataFrame(ROWS, COLUMNS).write.parquet(f"{tables}/feedback.parquet")
    before = load_feedback_job(spark, tables, "2024-06-05", load_user="first").collect()
    for user in ("first", "second"):
        rows = load_feedback_job(spark, tables, "2024-06-06", load_user=user).collect()
    assert [r["notes"] for r in before] == ["the day before"]
    folder = next((written / "written").iterdir()) / "feedback"
    table = read_back(spark, str(folder), FEEDBACK_TABLE).select(*FEEDBACK_TABLE.names)
    assert table.schema == FEEDBACK_TABLE
    assert sorted((r["event_date"], r["load_user"]) for r in table.collect()) == [("2024-06-04", "first")] + [("2024-06-05", "second")] * 4
    found = {r["event_id"]: r for r in rows}
    assert set(found) == {"tnps-web-7", None, "kip-K1"}
    survey, note, unnamed = found["tnps-web-7"], found["kip-K1"], found[None]
    assert (survey["comment"], survey["notes"], survey["tnps_source"], survey["tnps_score"]) == ("Good~\n NULL ", None, "web", 9.0)
    assert (note["comment"], note["notes"], note["tnps_source"], note["source"]) == (None, "nan", None, "kip")
    assert [unnamed[c] for c in ("msisdn", "comment", "tnps_score", "topic", "topic_probs", "journey")] == [None] * 6
    assert note["load_ts"] == dt.datetime(2024, 6, 6, 3)


def test_values_that_do_not_convert_become_null(spark):
    given = spark.createDataFrame([("1.5", "x", 3)], "score string, Day string, extra int")
    found = conform_schema(given, schema_of("day int, score double, missing string, extra string"), {"Day": "day"})
    assert found.dtypes == [("day", "int"), ("score", "double"), ("missing", "string"), ("extra", "string")]
    assert [tuple(r) for r in found.collect()] == [(None, 1.5, None, "3")]
