"""Persisted review aggregates, maintained incrementally as reviews are inserted or updated."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.columns import alias_columns, sums
from starsift.operators.versions import (
    VERSION_COLUMNS,
    get_latest_versions,
    filter_newer_versions,
)
from starsift.schema import FEED_SCHEMA
from starsift.session import cached, create_empty_dataframe
from starsift.sources.scratch import scratch_tables
from starsift.sources.versioned import KeyedTable, VersionLog, id_block

# Receives the new totals of the changed groups and stages additional tables for the same version.
ChangeCallback = Callable[[DataFrame], dict]

_STORED_COLUMN = "_stored"


class IncrementalTotals:
    """Per-group sums of review measures, updated from a feed without rescanning old review text.

    A narrow table stores each review's current contribution (`adds`), and a second stores the
    totals per group. Applying a feed reads and rewrites only the affected parts, and commits both
    tables in one version. Review versions that are not newer than the stored one are ignored.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        group_key: str,
        columns: Mapping[str, Column],
    ):
        """`columns` holds the grouping expression, named `group_key`, and the measures to sum."""
        self._group = group_key
        self._measures = [name for name in columns if name != group_key]
        self._adds = F.struct(*alias_columns(columns)).alias("adds")
        self._no_shares = create_empty_dataframe(spark, FEED_SCHEMA).select(
            *VERSION_COLUMNS, self._adds
        )
        schema = self._no_shares.schema.toNullable()
        self._versions = VersionLog(spark, path)
        self._shares = KeyedTable(
            spark, path, schema, ["review_id"], id_block(), "shares"
        )
        self._totals = KeyedTable(
            spark,
            path,
            schema["adds"].dataType,
            [group_key],
            F.xxhash64(group_key),
            "totals",
        )

    def is_started(self) -> bool:
        """Return whether an initial version has been committed."""
        return self._versions.next_number() > 0

    def start_from(
        self, reviews: DataFrame, on_change: ChangeCallback | None = None
    ) -> None:
        """Initialize the totals from `reviews`. No-op if the table is already initialized."""
        if not self.is_started():
            contributions = reviews.select("review_id", self._adds)
            with cached(
                self._no_shares.unionByName(contributions, allowMissingColumns=True)
            ) as contributions:
                partial_sums = contributions.select(
                    "adds.*", F.lit(False).alias(_STORED_COLUMN)
                )
                self._commit(
                    contributions, contributions.count(), partial_sums, on_change
                )

    def apply(self, feed: DataFrame, on_change: ChangeCallback | None = None) -> None:
        """Apply each review's latest version in the feed, replacing any earlier contribution."""
        with cached(
            get_latest_versions(feed.select(*VERSION_COLUMNS, self._adds))
        ) as latest_versions:
            stored_versions = self._shares.read(
                matching=latest_versions.select("review_id")
            )
            with (
                cached(
                    filter_newer_versions(latest_versions, stored_versions)
                ) as changes,
                scratch_tables(self._versions.spark, "deltas") as scratch,
            ):
                new_review_count = changes.filter(F.col("previous").isNull()).count()
                deltas = scratch.write(self._deltas(changes)).withColumn(
                    _STORED_COLUMN, F.lit(False)
                )
                stored_totals = self._totals.read(matching=deltas.select(self._group))
                partial_sums = stored_totals.withColumn(
                    _STORED_COLUMN, F.lit(True)
                ).unionByName(deltas)
                self._commit(changes, new_review_count, partial_sums, on_change)

    def read(self) -> DataFrame:
        """Return one row of totals per group. Groups emptied by updates keep a row of zeros."""
        return self._totals.read()

    def _deltas(self, changes: DataFrame) -> DataFrame:
        """Compute the net change per group: new contributions minus the ones they replace."""
        superseded = changes.filter(F.col("previous").isNotNull()).select(
            "previous.adds.*"
        )
        retractions = superseded.withColumns(
            {name: -F.col(name) for name in self._measures}
        )
        deltas = changes.select("adds.*").unionByName(retractions)
        return deltas.groupBy(self._group).agg(*sums(*self._measures))

    def _commit(
        self,
        contributions: DataFrame,
        new_review_count: int,
        partial_sums: DataFrame,
        on_change: ChangeCallback | None,
    ) -> None:
        aggregates = *sums(*self._measures), F.bool_or(_STORED_COLUMN).alias(
            _STORED_COLUMN
        )
        with cached(partial_sums.groupBy(self._group).agg(*aggregates)) as totals:
            new_group_count = totals.filter(~F.col(_STORED_COLUMN)).count()
            staged_tables = self._shares.prepare_upsert(
                contributions, added=new_review_count
            )
            staged_tables |= self._totals.prepare_upsert(totals, added=new_group_count)
            self._versions.publish(
                staged_tables
                | (on_change(totals.drop(_STORED_COLUMN)) if on_change else {})
            )
