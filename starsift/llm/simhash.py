"""Near-duplicate detection with SimHash.

Only fingerprints and ids are shuffled. Exact duplicates share a fingerprint, which is searched
only once regardless of the number of duplicates.
"""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.columns import ColumnOrName
from starsift.llm.components import connected_components
from starsift.llm.hamming import find_hamming_edges
from starsift.llm.rows import row_hash
from starsift.llm.workers import map_texts
from starsift.operators.lookups import broadcast_if_small
from starsift.operators.skew import join_lookup
from starsift.sources.scratch import materialize

HASH_SEED = 42


def simhash(text: ColumnOrName, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash fingerprint of the full text as a bigint.

    Text is split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in the XXH64
    of more than half of the shingles, counting duplicates. A text shorter than `shingle_words`
    forms a single shingle; null, empty or blank text has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    return map_texts(
        text, partial(_compute_fingerprints, shingle_words=shingle_words), pa.int64()
    )


def near_duplicate_groups(
    corpus: DataFrame, *, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` (the group's minimum id) per input row.

    Groups are the connected components of documents whose fingerprints are within Hamming distance
    `max_distance`, so all texts without words share a group. Duplicate rows are preserved.
    `component_id` is null only if every id in the group is null. Empty input gives empty output.
    """
    fingerprints = corpus.select(
        "doc_id", simhash("text", shingle_words).alias("fingerprint")
    )
    fingerprints = materialize(fingerprints, "fingerprints")
    grouped_df = _with_group_representative(fingerprints, F.col("doc_id"), max_distance)
    return grouped_df.select(
        "doc_id", "fingerprint", F.col("leader").alias("component_id")
    )


def drop_near_duplicates(
    corpus: DataFrame, *, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Deduplicate to one row per `near_duplicate_groups` group, preserving all columns.

    Keeps the row with the smallest id (nulls last), breaking ties by the smallest row hash. Exact
    duplicates of that row are also dropped.
    """
    row_key = F.struct(
        F.col("doc_id").isNull().alias("unnamed"),
        "doc_id",
        row_hash(corpus).alias("hash"),
    ).alias("identity")
    fingerprints = corpus.select(
        row_key, simhash("text", shingle_words).alias("fingerprint")
    )
    fingerprints = materialize(
        fingerprints.groupBy(*fingerprints.columns).count(), "fingerprints"
    )
    is_representative = (F.col("identity") == F.col("leader")).alias("leads")
    duplicates = _with_group_representative(
        fingerprints, F.col("identity"), max_distance
    ).filter(~is_representative | (F.col("count") > 1))
    duplicates = materialize(
        duplicates.select("identity", is_representative, "count"), "duplicates"
    )

    records = corpus.select(row_key, F.struct("*").alias("record"))
    deduped_df = records.join(
        broadcast_if_small(duplicates.select("identity")), "identity", "left_anti"
    )
    repeated_keys = duplicates.filter("leads").select("identity")
    if not repeated_keys.isEmpty():
        exact_duplicates = records.join(
            broadcast_if_small(repeated_keys), "identity", "left_semi"
        )
        deduped_df = deduped_df.unionByName(
            exact_duplicates.dropDuplicates(["identity"])
        )
    return deduped_df.select("record.*")


def _with_group_representative(
    fingerprints: DataFrame, sort_key: Column, max_distance: int
) -> DataFrame:
    """Add a `leader` column holding the minimum `sort_key` of each row's group."""
    distinct_df = fingerprints.groupBy("fingerprint").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("rows")
    )
    distinct_df = materialize(distinct_df, "distinct-fingerprints")
    components = connected_components(
        find_hamming_edges(distinct_df.select("fingerprint"), max_distance)
    )
    components = broadcast_if_small(components.toDF("fingerprint", "root"))
    members = distinct_df.join(components, "fingerprint", "left")
    members = members.withColumn("root", F.coalesce("root", "fingerprint"))
    groups = members.groupBy("root").agg(
        F.min("first").alias("leader"), F.count("*").alias("size")
    )
    representatives = join_lookup(members, groups, ["root"], "size").select(
        "fingerprint", "rows", "leader"
    )
    return join_lookup(
        fingerprints, materialize(representatives, "leaders"), ["fingerprint"], "rows"
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    bits = [
        _majority_bits(text, shingle_words)
        for text in texts.cast(pa.binary()).to_pylist()
    ]
    return np.packbits(np.concatenate(bits)).view(np.int64)


def _majority_bits(text: bytes, shingle_words: int) -> np.ndarray:
    # On bytes, `lower` and `split` only handle ASCII letters and whitespace.
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[n:] for n in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.uint32)
    )
    return bit_counts > len(hashes) // 2
