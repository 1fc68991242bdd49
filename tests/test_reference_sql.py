"""Jobs whose result SQL can state, compared with DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from pelikan.plans import mobility, revenue, surveys
from pelikan.plans.expected_sql import SQL_FILES, reference_sql

from compare import assert_same_rows

JOBS = {
    "revenue_charging": revenue.revenue_charging_job,
    "revenue_data_usage": revenue.revenue_data_usage_job,
    "subscriber_location": revenue.subscriber_location_job,
    "decode_transactions": revenue.decode_transactions_job,
    "stage_breakage": revenue.stage_breakage_job,
    "geocode_pings": mobility.geocode_pings_job,
    "classify_allowance": revenue.classify_allowance_job,
    "subscriber_shard": mobility.subscriber_shard_job,
    "recent_partitions": mobility.recent_partitions_job,
    "inbound_visitors_by_country": mobility.inbound_visitors_by_country_job,
    "survey_nps_by_region": surveys.nps_by_region_job,
    "venue_footprints": mobility.venue_footprints_job,
}


def test_every_sql_has_a_job():
    assert set(SQL_FILES) == set(JOBS)
    assert set(reference_sql()) == set(JOBS)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, data_dir, folder, name):
    tables = os.path.join(data_dir, folder)
    if not os.path.isdir(tables):
        pytest.skip(f"no {folder} tables")
    assert_same_rows(JOBS[name](spark, tables), tables, reference_sql()[name])
