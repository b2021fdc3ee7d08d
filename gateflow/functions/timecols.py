"""Time expressions that do not depend on the session time zone.

Event dates and hour buckets are computed from epoch seconds, so a job gives the same
UTC dates whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400

# Epoch seconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z, the timestamp range
# that Spark (and the reports) can represent.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(_c(ts)) / F.lit(SECONDS_PER_DAY)).cast("int")
    )


def utc_hour_start(ts: Column | str) -> Column:
    """Epoch seconds of the start of the UTC clock hour holding ``ts``."""
    return F.floor(F.unix_seconds(_c(ts)) / F.lit(3600)) * F.lit(3600)


def time_bucket(ts: Column | str, bucket_seconds: int) -> Column:
    """Index of the fixed-width time bucket holding ``ts``."""
    return F.floor(F.unix_seconds(_c(ts)) / F.lit(int(bucket_seconds)))


def seconds_between(earlier: Column | str, later: Column | str) -> Column:
    """Whole seconds from ``earlier`` to ``later`` (inputs carry whole seconds)."""
    return F.unix_seconds(_c(later)) - F.unix_seconds(_c(earlier))


def utc_text(ts: Column | str) -> Column:
    """``yyyy-MM-ddTHH:mm:ssZ`` text of a timestamp, in UTC."""
    secs = F.unix_seconds(_c(ts))
    day = F.date_from_unix_date(F.floor(secs / F.lit(SECONDS_PER_DAY)).cast("int"))
    sod = F.pmod(secs, F.lit(SECONDS_PER_DAY))
    return F.format_string(
        "%sT%02d:%02d:%02dZ",
        F.date_format(day, "yyyy-MM-dd"),
        (sod / 3600).cast("int"),
        (F.pmod(sod, F.lit(3600)) / 60).cast("int"),
        F.pmod(sod, F.lit(60)).cast("int"),
    )
