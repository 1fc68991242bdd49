"""Field decoders and classifiers of the revenue feeds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# The nine sales-place columns of the ledger that get 'UNKNOWN' for missing text.
PLACE_COLUMNS = [
    "area_sales", "region_sales", "branch", "subbranch", "cluster_sales",
    "provinsi", "kabupaten", "kecamatan", "kelurahan",
]


def fill_unknown(c: Column) -> Column:
    """NULL or '' becomes 'UNKNOWN'; other text, blanks included, is kept as is."""
    return F.coalesce(F.nullif(c, F.lit("")), F.lit("UNKNOWN"))


def compact_date(c: Column) -> Column:
    """'yyyyMMdd…' → 'yyyy-MM-dd' by slicing, unvalidated ('' gives '--', NULL stays NULL)."""
    return F.concat(F.substring(c, 1, 4), F.lit("-"), F.substring(c, 5, 2), F.lit("-"), F.substring(c, 7, 2))


def dollar_field(c: Column, position: int, default: str = "0") -> Column:
    """The ``position``-th (1-based) '$'-separated field, or ``default`` when absent or NULL."""
    return F.coalesce(F.get(F.split(c, r"\$", -1), position - 1), F.lit(default))


def allowance_class(c: Column) -> Column:
    """DATA, SMS, VOICE or NONUSAGE from free text, first match on the upper-cased value."""
    u = F.upper(c)
    return (
        F.when(u.contains("DATA") | u.contains("UPCC"), F.lit("DATA"))
        .when(u.contains("SMS"), F.lit("SMS"))
        .when(u.contains("VOICE"), F.lit("VOICE"))
        .otherwise(F.lit("NONUSAGE"))
    )


def order_epoch_seconds(transaction_id: Column) -> Column:
    """Epoch seconds encoded in characters 3–13 of an order key.

    The 11 characters are a hexadecimal number: epoch seconds when they start
    with '000', otherwise epoch milliseconds (truncated to seconds).  Anything
    but 11 hex digits gives NULL.
    """
    hx = F.substring(transaction_id, 3, 11)
    valid = hx.rlike("^[0-9A-Fa-f]{11}$")
    n = F.conv(hx, 16, 10).cast("bigint")
    secs = F.when(hx.startswith("000"), n).otherwise(F.floor(n / F.lit(1000)).cast("bigint"))
    return F.when(valid, secs)


def local_time_of_epoch(seconds: Column, tz: str) -> Column:
    """Wall-clock time in ``tz`` of an epoch second, as a zone-less timestamp.

    Independent of the session time zone.
    """
    utc = F.timestamp_add("SECOND", seconds, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)


def leading_int(c: Column) -> Column:
    """Integer value of text, NULL when it is not an integer."""
    return F.trim(c).try_cast("int")
