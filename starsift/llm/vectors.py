"""Shared vector search utilities: input cleaning, and pairing query blocks with vector shards.

Vectors are sharded by a hash of their id, so duplicate vectors do not cause skew. A task indexes
one bounded shard and searches it for one bounded block of queries. It emits only the top `k`
results per query.
"""

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.llm.workers import map_groups
from starsift.operators.ranking import top_per_group
from starsift.session import get_shuffle_partitions
from starsift.sources.scratch import materialize

# Shards and blocks are sized in bytes so that task memory does not grow with vector dimension.
# Each shard is shuffled once per block and each block once per shard, so for a fixed memory
# budget, equal sizes minimize shuffle volume.
SHARD_BYTES = BLOCK_BYTES = 48 * 2**20
# Per-row memory overhead on top of the vector components: id, index entries and results.
_ROW_OVERHEAD = 256

# Takes a shard and a query block, both sorted by `vec_id`, and returns ids and scores per query.
ShardSearchFn = Callable[[pa.Table, pa.Table], Iterable[tuple[np.ndarray, np.ndarray]]]


@dataclass(frozen=True)
class Shards:
    """Materialized vectors of equal dimension (`vec_id`, `vector`) and their shard `count`."""

    vectors: DataFrame
    dimensions: int
    count: int

    @classmethod
    def of(cls, vectors: DataFrame) -> "Shards":
        """Shard the vectors, keeping only those with the most common dimension."""
        vectors_df = materialize(vectors, "vectors")
        length_counts = vectors_df.groupBy(F.size("vector").alias("length")).count()
        dimensions, num_rows = length_counts.orderBy(
            F.desc("count"), F.desc("length")
        ).first() or (1, 0)
        parallelism = vectors_df.sparkSession.sparkContext.defaultParallelism
        num_shards = max(
            math.ceil(num_rows * row_size(dimensions) / SHARD_BYTES),
            math.isqrt(parallelism),
        )
        return cls(
            vectors_df.filter(F.size("vector") == dimensions), dimensions, num_shards
        )

    def comparable(self, queries: DataFrame) -> DataFrame:
        """Filter to queries that match the shards' dimension and materialize them."""
        return materialize(
            queries.filter(F.size("vector") == self.dimensions), "queries"
        )

    def home(self) -> Column:
        """Return the shard id for a row's `vec_id`."""
        return F.pmod(F.xxhash64("vec_id"), F.lit(self.count))

    def everywhere(self, queries: DataFrame) -> DataFrame:
        """Replicate each query to every `shard`."""
        return queries.withColumn(
            "shard", F.explode(F.sequence(F.lit(0), F.lit(self.count - 1)))
        )

    def search(
        self, queries: DataFrame, search_fn: ShardSearchFn, score_type: str
    ) -> DataFrame:
        """Run each query against its assigned `shard`; return `query_id`, `vec_id` and `score`."""
        spark = queries.sparkSession
        num_blocks = max(
            math.ceil(
                queries.count() / self.count * row_size(self.dimensions) / BLOCK_BYTES
            ),
            math.ceil(spark.sparkContext.defaultParallelism / self.count),
        )
        all_blocks = F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1))).alias(
            "block"
        )
        query_block = F.pmod(F.hash("vec_id"), F.lit(num_blocks)).alias("block")
        replicated_vectors = self.vectors.select(
            "*", self.home().alias("shard"), all_blocks
        )
        combined_df = queries.select(
            "*", query_block, F.lit(True).alias("asks")
        ).unionByName(
            replicated_vectors.withColumn("asks", F.lit(False)),
            allowMissingColumns=True,
        )
        num_tasks = min(self.count * num_blocks, 16 * get_shuffle_partitions(spark))
        tile_id = F.col("shard") * num_blocks + F.col("block")
        tiled_df = combined_df.withColumns(
            {"tile": tile_id, "task": (tile_id % num_tasks).cast("int")}
        )

        def search_tile(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by("vec_id")
            shard = tile.filter(pc.invert(tile["asks"]))
            block = tile.filter(tile["asks"])
            no_hits = np.empty(0, np.int64), np.empty(
                0, float if score_type == "double" else int
            )
            hits = (
                search_fn(shard, block)
                if len(shard) and len(block)
                else [no_hits] * len(block)
            )
            ids, scores = zip(no_hits, *hits)
            query_ids = np.repeat(
                block["vec_id"].to_numpy(), [len(hit_ids) for hit_ids in ids[1:]]
            )
            columns = [query_ids, np.concatenate(ids), np.concatenate(scores)]
            return pa.table(columns, ["query_id", "vec_id", "score"])

        schema = f"query_id long, vec_id long, score {score_type}"
        return map_groups(
            tiled_df.repartitionById(num_tasks, "task"),
            ["task", "tile"],
            search_tile,
            schema,
        )


def row_size(dimensions: int) -> int:
    """Estimate the size in bytes of a vector of `dimensions` doubles in a shard or block."""
    return 8 * dimensions + _ROW_OVERHEAD


def select_finite_vectors(rows: DataFrame) -> DataFrame:
    """Select `vec_id` and `embedding`, cast to a `vector` of doubles.

    Drops rows with a null id or a null, empty or non-finite vector.
    """
    vectors = rows.select(
        F.col("vec_id").cast("long"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = F.forall("vector", lambda component: F.abs(component) < math.inf)
    return vectors.filter(
        F.col("vec_id").isNotNull() & (F.size("vector") > 0) & is_finite
    )


def deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    """Deduplicate by `vec_id`, keeping the lexicographically greatest `vector`."""
    return vectors.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def ranked(hits: DataFrame, k: int) -> DataFrame:
    """Return each query's top `k` hits by score with a 1-based `rank`; smaller ids win ties."""
    top_hits = top_per_group(hits, ["query_id"], [F.desc("score"), "vec_id"], k)
    return top_hits.select("query_id", F.col("place").alias("rank"), "vec_id", "score")


def to_matrix(rows: pa.Table, column: str = "vector") -> np.ndarray:
    """Convert a column of equal-length vectors to a matrix with one vector per row."""
    return pc.list_flatten(rows[column]).to_numpy().reshape(len(rows), -1)


def select_top_k(
    ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top `k` ids and scores, ordered by descending score, then ascending id."""
    if len(scores) > k:
        is_candidate = scores >= np.partition(scores, -k)[-k]
        ids = ids[is_candidate]
        scores = scores[is_candidate]
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]
