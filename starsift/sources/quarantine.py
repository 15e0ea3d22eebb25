"""Quarantine invalid rows in the same pass and commit that writes the valid ones."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.session import settings
from starsift.sources import files

_OUTCOME = "outcome"
_ACCEPTED = "accepted"
_QUARANTINED = "quarantined"


def accepted_path(path: str) -> str:
    """Return the Parquet partition path for a load's accepted rows."""
    return files.join_path(path, f"{_OUTCOME}={_ACCEPTED}")


def quarantine_path(path: str) -> str:
    """Return the Parquet partition path for quarantined rows. It exists only if there are any."""
    return files.join_path(path, f"{_OUTCOME}={_QUARANTINED}")


def write_with_quarantine(parsed: DataFrame, is_valid: Column, path: str) -> DataFrame:
    """Overwrite `path` with accepted and quarantined partitions, and return the rows of both.

    The raw line, `value`, is stored only for quarantined rows.
    """
    routed = parsed.withColumns(
        {
            "value": F.when(~is_valid, F.col("value")),
            _OUTCOME: F.when(is_valid, _ACCEPTED).otherwise(_QUARANTINED),
        }
    )
    # Dynamic overwrite would leave a stale quarantine partition if this run rejects no rows.
    writer = routed.write.option("partitionOverwriteMode", "static")
    # Concurrent writers keep one file open per outcome, avoiding a sort before the write.
    with settings(
        parsed.sparkSession, {"spark.sql.maxConcurrentOutputFileWriters": "3"}
    ):
        writer.parquet(path, mode="overwrite", partitionBy=_OUTCOME)
    return parsed.sparkSession.read.schema(routed.schema).parquet(path).drop(_OUTCOME)
