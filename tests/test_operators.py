"""Compare skew-safe operators with brute force when a hot key holds at least a third of rows."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from starsift.operators import overlaps
from starsift.operators.effects import ConvergenceError, fit_item_effects
from starsift.operators.ranking import top_n_by_count, top_per_group
from starsift.operators.running_totals import with_preceding_totals
from starsift.operators.sessions import with_session_start
from starsift.operators.skew import with_group_totals
from starsift.queries.products import adjusted_product_ratings
from tests.helpers import assert_same_rows, make_df, read_table_rows

OBSERVATIONS_SCHEMA = "item string, rater string, value double"


def largest_task_share(df) -> float:
    sizes = Counter(
        row.task for row in df.withColumn("task", F.spark_partition_id()).collect()
    )
    return max(sizes.values()) / sizes.total()


def solve_effects(observations, penalty):
    """Compute the reference solution from the dense normal equations over all items and raters."""
    items, raters, values = map(np.array, zip(*observations))
    item_ids, item_index = np.unique(items, return_inverse=True)
    rater_index = np.unique(raters, return_inverse=True)[1] + len(item_ids)
    design = np.zeros((len(values), rater_index.max() + 1))
    design[np.arange(len(values)), item_index] = design[
        np.arange(len(values)), rater_index
    ] = 1
    effects = np.linalg.solve(
        design.T @ design + penalty * np.eye(design.shape[1]),
        design.T @ (values - values.mean()),
    )
    values_by_item = [values[item_index == index] for index in range(len(item_ids))]
    return [
        (str(item_id), len(item_values), item_values.mean(), values.mean() + effect)
        for item_id, item_values, effect in zip(item_ids, values_by_item, effects)
    ]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "times",
    [range(40), [None, 1, 5, 5, 5, 5, 9], [5]],
    ids=["few ties", "many ties", "all tied"],
)
def test_running_totals_exclude_ties_across_partitions(spark, times):
    rng = random.Random(1)
    rows = [
        (i, rng.choice(["hot"] * 3 + [None, "a", "z"]), rng.choice(times), i % 7)
        for i in range(400)
    ]
    df = make_df(spark, rows, "id long, key string, time long, amount long")
    result = with_preceding_totals(
        df, ["key"], ["time"], {"before": "amount"}, row_id="id"
    )

    def sum_preceding(key, time):
        preceding = [
            row
            for row in rows
            if time is not None and (row[2] is None or row[2] < time)
        ]
        return sum(row[3] for row in preceding if row[1] == key)

    assert_same_rows(result, [(*row, sum_preceding(row[1], row[2])) for row in rows])


@pytest.mark.usefixtures("as_if_large")
def test_global_running_total_uses_multiple_partitions(spark):
    result = with_preceding_totals(spark.range(1000), [], ["id"], {"before": "id"})
    assert_same_rows(result, [(i, sum(range(i))) for i in range(1000)])
    assert largest_task_share(result) < 0.2


@pytest.mark.usefixtures("as_if_large")
def test_group_totals_distribute_hot_key_across_partitions(spark):
    rows = [(i, "hot" if i % 10 else f"k{i % 7}") for i in range(2000)]
    df = make_df(spark, rows, "id long, key string")
    result = with_group_totals(df, ["key"], "size", total=F.sum("id"))
    ids = defaultdict(list)
    for row_id, key in rows:
        ids[key].append(row_id)
    assert_same_rows(
        result, [(key, row_id, len(ids[key]), sum(ids[key])) for row_id, key in rows]
    )
    assert largest_task_share(result) < 0.3


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "merged_rows", [1000, 10], ids=["merged in one task", "ranked in slices"]
)
def test_top_n_by_count_returns_most_frequent_keys(spark, monkeypatch, merged_rows):
    monkeypatch.setattr("starsift.operators.ranking.MAX_MERGED_ROWS", merged_rows)
    rows = [(f"k{i}", i % 7) for i in range(200)]
    top_df = top_n_by_count(
        make_df(spark, rows, "key string, count long"), "count", "key", 40
    )
    assert_same_rows(top_df, sorted(rows, key=lambda row: (-row[1], row[0]))[:40])


@pytest.mark.parametrize("group_limit", ["1000", "2"], ids=["cut by spark", "salted"])
def test_top_rows_per_group(spark, configure, group_limit):
    configure({"spark.sql.optimizer.windowGroupLimitThreshold": group_limit})
    rows = [("hot", i) for i in range(100)] + [(None, 1), ("small", 2)]
    top_df = top_per_group(
        make_df(spark, rows, "key string, value int"), ["key"], [F.desc("value")], 3
    )
    expected = [
        ("hot", 99, 1),
        ("hot", 98, 2),
        ("hot", 97, 3),
        (None, 1, 1),
        ("small", 2, 1),
    ]
    assert_same_rows(top_df, expected)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("busy_members", [0, 1, 3])
def test_finds_all_overlapping_sets(spark, busy_members):
    rng = random.Random(busy_members)
    rows = [(rng.choice([0, rng.randrange(60)]), rng.randrange(80)) for _ in range(500)]
    rows += [
        (set_id, 100 + m)
        for m in range(busy_members)
        for set_id in rng.sample(range(70), 45)
    ]
    sets = defaultdict(set)
    for set_id, member in rows:
        sets[set_id].add(member)
    expected = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(sorted(sets), 2)
        if len(sets[a] & sets[b]) >= 2
    ]
    df = make_df(
        spark, [*rows, (None, 1), (1, None), (2, None)], "name int, member int"
    )
    assert_same_rows(overlaps.find_overlapping_sets(df, "name", "member"), expected)


def test_member_of_every_set_does_not_generate_all_pairs(spark):
    # A self-join on this member would generate twenty billion candidate pairs.
    hot_member_df = spark.range(200_000).selectExpr("id AS name", "'bot' AS member")
    other_members_df = make_df(
        spark, [(1, "a"), (2, "a"), (3, "b")], "name long, member string"
    )
    result = overlaps.find_overlapping_sets(
        hot_member_df.union(other_members_df), "name", "member"
    )
    assert_same_rows(result, [(1, 2, 2, 1.0)])


@pytest.mark.usefixtures("as_if_large")
def test_new_session_starts_when_gap_is_exceeded(spark):
    rng, gap = random.Random(2), 10
    keys = ["hot", "hot", "a", "b"]
    rows = [(rng.choice(keys), rng.randrange(-500, 500), i) for i in range(300)]
    rows += [("edge", time, 0) for time in (-(2**63), 0, 10, 20, 31, 2**63 - 1)]
    expected = []
    previous = (None, None)
    session_start = None
    for key, time, event_id in sorted(rows):
        if key != previous[0] or time - previous[1] > gap:
            session_start = time
        expected.append((key, time, event_id, session_start))
        previous = key, time
    events = make_df(spark, rows, "key string, time long, id int")
    assert_same_rows(with_session_start(events, "key", "time", gap), expected)


@pytest.mark.usefixtures("as_if_large")
def test_item_effects_converge_with_skewed_item_rater_pair(spark):
    rng = random.Random(4)
    observations = [
        (
            rng.choice(["hot", f"i{rng.randrange(12)}"]),
            rng.choice(["busy", f"r{rng.randrange(60)}"]),
            float(rng.randint(1, 5)),
        )
        for _ in range(600)
    ]
    observations += [("hot", "busy", 5.0)] * 20_000 + [("alone", "stranger", 1.0)]
    effects_df = fit_item_effects(
        make_df(spark, observations, OBSERVATIONS_SCHEMA), 5, max_iterations=20
    )
    assert_same_rows(effects_df, solve_effects(observations, 5))


def test_item_effects_raise_on_non_convergence(spark):
    observations = make_df(
        spark, [("a", "x", 1.0), ("b", "x", 5.0), ("b", "y", 2.0)], OBSERVATIONS_SCHEMA
    )
    with pytest.raises(ConvergenceError):
        fit_item_effects(observations, 5, max_iterations=1)


def test_adjusted_ratings_match_exact_solution(spark, tiny_dir):
    rows = [
        (r["parent_asin"], r["user_id"], r["rating"])
        for r in read_table_rows(tiny_dir, "reviews")
    ]
    expected = solve_effects([row for row in rows if None not in row], 5)
    assert_same_rows(adjusted_product_ratings(spark, tiny_dir), expected)


def test_empty_input_returns_no_adjusted_ratings(spark, empty_dir):
    assert adjusted_product_ratings(spark, empty_dir).collect() == []
