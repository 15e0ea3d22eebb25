"""Set similarity join that uses prefix filtering to find sets with two or more common members.

A naive self-join on member is quadratic in the highest member degree (the number of sets containing
a member). Instead, each set's highest-degree member, its suffix, is excluded from the join. Two
sets with two common members still match on the lower-degree one, so no pairs are missed
(Chaudhuri, Ganti and Kaushik, "A Primitive Operator for Similarity Joins in Data Cleaning").

The highest-degree member overall generates no candidates. Any other member generates them only
among sets that also contain a higher-ranked member, so the cost of the k-th ranked member is at
most about k times the output size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.operators.skew import (
    explode_salts,
    assign_salt,
    salt_count,
    with_group_totals,
    with_hot_key_size,
)
from starsift.session import get_shuffle_partitions
from starsift.sources.scratch import materialize

# Approximate number of sets per salt bucket when generating a member's candidate pairs.
SETS_PER_PART = 200


def find_overlapping_sets(
    df: DataFrame, set_column: str, member_column: str
) -> DataFrame:
    """Return all pairs `set_a` < `set_b` with two or more common members.

    Each pair has its intersection size (`shared`) and `jaccard` index. Memberships are
    deduplicated, and rows with a null set or member are ignored.
    """
    pairs = df.select(
        F.col(set_column).alias("set"), F.col(member_column).alias("member")
    )
    memberships = materialize(pairs.dropna().distinct(), "memberships")
    with_degrees = materialize(
        with_group_totals(memberships, ["member"], "degree"), "ranked-members"
    )
    with_sizes = with_group_totals(
        with_degrees, ["set"], "size", busiest=F.max(F.struct("degree", "member"))
    )
    in_prefix = (F.col("degree") > 1) & (F.col("member") != F.col("busiest.member"))
    candidates = _generate_candidate_pairs(
        materialize(with_sizes.filter(in_prefix), "prefixes")
    )
    shared = F.col("shared")
    return (
        _add_suffix_matches(candidates, memberships)
        .filter(shared >= 2)
        .select(
            "set_a",
            "set_b",
            shared,
            (shared / (F.col("sizes") - shared)).alias("jaccard"),
        )
    )


def _generate_candidate_pairs(prefixes: DataFrame) -> DataFrame:
    """Return pairs of sets with overlapping prefixes and the size of that overlap."""
    spark = prefixes.sparkSession
    member_counts = prefixes.groupBy("member").count()
    prefixes = with_hot_key_size(
        prefixes, member_counts, ["member"], "count", SETS_PER_PART
    )
    num_salts = salt_count(spark, "hot_size", SETS_PER_PART)
    set_info = F.struct("set", "size", "busiest")
    left = prefixes.select(
        "member", assign_salt(num_salts, "set").alias("salt"), set_info.alias("a")
    )
    right = prefixes.select(
        "member", explode_salts(num_salts).alias("salt"), set_info.alias("b")
    )
    # Set the partition count explicitly because the join's output is far larger than its input.
    candidates = (
        left.repartition(get_shuffle_partitions(spark), "member", "salt")
        .join(right, ["member", "salt"])
        .filter(F.col("a.set") < F.col("b.set"))
    )
    # Of the two suffix members, only the lower-degree one can also be in the other set. If they
    # are the same, either set works, so use the smaller one to reduce join key skew.
    a, b = (
        F.struct(f"{side}.busiest", (-F.col(f"{side}.size")).alias("small"))
        for side in "ab"
    )
    return candidates.groupBy(
        F.col("a.set").alias("set_a"),
        F.col("b.set").alias("set_b"),
        (F.col("a.size") + F.col("b.size")).alias("sizes"),
        F.least("a.busiest", "b.busiest")["member"].alias("member"),
        F.when(a < b, F.col("b.set")).otherwise(F.col("a.set")).alias("set"),
    ).agg(F.count("*").alias("shared"))


def _add_suffix_matches(candidates: DataFrame, memberships: DataFrame) -> DataFrame:
    """Increment `shared` where the candidate's suffix `member` belongs to its `set`."""
    membership_flags = memberships.withColumn("found", F.lit(1))
    return candidates.join(membership_flags, ["set", "member"], "left").withColumn(
        "shared", F.col("shared") + F.coalesce("found", F.lit(0))
    )
