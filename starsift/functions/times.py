"""Date expressions over epoch milliseconds, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starsift.functions.columns import ColumnOrName, as_column

MINUTE_MS = 60_000
DAY_MS = 86_400_000


def period_number(epoch_ms: ColumnOrName, period_ms: int) -> Column:
    """Return the period index since the epoch by floor division; pre-epoch times are negative."""
    epoch_ms = as_column(epoch_ms)
    truncated = F.call_function("div", epoch_ms, F.lit(period_ms))
    return truncated - (epoch_ms % period_ms < 0).cast("long")


def review_date(epoch_ms: ColumnOrName = "timestamp") -> Column:
    """Return the UTC date. Out-of-range values return null instead of failing the job."""
    return F.date_from_unix_date(period_number(epoch_ms, DAY_MS).try_cast("int"))


def review_year(
    epoch_ms: ColumnOrName = "timestamp", zone: str | None = None
) -> Column:
    """Return the year in UTC, or in `zone` (such as "Europe/Berlin") if given."""
    if zone is None:
        return F.year(review_date(epoch_ms))
    local_timestamp = F.from_utc_timestamp(F.timestamp_millis(epoch_ms), zone)
    return review_year(F.unix_millis(local_timestamp))
