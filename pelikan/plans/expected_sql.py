"""DuckDB SQL stating what some queries return, kept beside the jobs as their own test.

Each ``*.sql`` file in this folder is named for what it computes and reads the
tables as views named after them, with the jobs' default parameters.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

# query name -> SQL file in this folder
SQL_FILES = {
    "revenue_charging": "prepaid_charging_revenue.sql",
    "revenue_data_usage": "prepaid_data_quota_revenue.sql",
    "subscriber_location": "subscriber_charging_location.sql",
    "decode_transactions": "decoded_order_keys.sql",
    "stage_breakage": "expected_breakage_stage.sql",
    "geocode_pings": "pings_on_grid.sql",
    "classify_allowance": "allowance_classes.sql",
    "subscriber_shard": "pings_per_shard.sql",
    "recent_partitions": "latest_arrival_dates.sql",
    "inbound_visitors_by_country": "inbound_roamers_by_country.sql",
    "survey_nps_by_region": "survey_promoters_by_region.sql",
    "venue_footprints": "poi_area_footprints.sql",
}


def reference_sql() -> dict[str, str]:
    out = {}
    for name, file in SQL_FILES.items():
        p = _HERE / file
        if p.exists():
            out[name] = p.read_text()
    return out
