"""Test the analyses on small inputs with hand-computed expected results."""

from datetime import date

from starsift.models.features import index_category
from starsift.plans import customers, products, terms
from starsift.queries import formats, records, report_steps
from starsift.schema import FEED_SCHEMA
from tests.helpers import (
    assert_same_rows,
    make_delivery,
    epoch_ms,
    make_df,
    make_review,
    collect_rows,
)


def make_reviews_df(spark, columns, rows):
    return make_df(
        spark,
        [
            make_review(n, **dict(zip(columns.split(), row)))
            for n, row in enumerate(rows)
        ],
    )


def test_customer_cohorts(spark):
    ts_2020 = epoch_ms("2020-06-01")
    ts_2021 = epoch_ms("2021-06-01")
    rows = [
        ("a", ts_2020, 5.0),
        ("a", ts_2020, 3.0),
        ("b", ts_2020, 1.0),
        ("a", ts_2021, None),
    ]
    rows += [("c", ts_2021, 2.0), (None, ts_2020, 5.0), ("b", None, 5.0)]
    assert_same_rows(
        customers.customer_cohorts(
            make_reviews_df(spark, "user_id timestamp rating", rows)
        ),
        [
            (2020, 2020, 2, 3, 3.0, 1.0),
            (2020, 2021, 1, 1, None, 0.5),
            (2021, 2021, 1, 1, 2.0, 1.0),
        ],
    )


def test_rating_edits(spark):
    existing_df = make_reviews_df(spark, "rating", [(5.0,), (5.0,), (None,), (3.0,)])
    feed_rows = [
        make_delivery(1, 0, 2, rating=1.0),
        make_delivery(2, 0, 1, rating=4.0),
        make_delivery(3, 1, rating=1.0),
    ]
    feed_rows += [make_delivery(4, 2, rating=2.0), make_delivery(5, 99, rating=2.0)]
    edits_df = customers.rating_edits(
        existing_df, make_df(spark, feed_rows, FEED_SCHEMA)
    )
    assert_same_rows(edits_df, [(5.0, 1.0, 2), (None, 2.0, 1)])


def test_helpfulness_by_trait(spark):
    rows = [(6, "word " * 20, [{}], 5.0, True), (0, "word " * 19, [], 5.0, None)]
    rows += [(None, "unknown votes", [], 1.0, False)]
    reviews_df = make_reviews_df(
        spark, "helpful_vote text images rating verified_purchase", rows
    )
    assert_same_rows(
        customers.helpfulness_by_trait(reviews_df),
        [
            ("length", "medium", 1, 1.0, 6.0),
            ("length", "short", 1, 0.0, 0.0),
            ("images", "some", 1, 1.0, 6.0),
            ("images", "none", 1, 0.0, 0.0),
            ("stars", "5", 2, 0.5, 3.0),
            ("verified", "true", 1, 1.0, 6.0),
            ("verified", None, 1, 0.0, 0.0),
        ],
    )


def test_rating_shifts(spark):
    ratings_by_date = {
        "2020-01-15": [5.0, 5.0],
        "2020-02-15": [5.0, 3.0],
        "2020-03-15": [1.0, 2.0, 1.0, 2.0],
    }
    rows = [
        ("p", epoch_ms(day), rating)
        for day, ratings in ratings_by_date.items()
        for rating in ratings
    ]
    shifts_df = products.rating_shifts(
        make_reviews_df(spark, "parent_asin timestamp rating", rows), 2
    )
    assert_same_rows(shifts_df, [("p", date(2020, 3, 1), 4, 4.5, 4, 1.5, 3 / 0.5**0.5)])


def test_product_pros_and_cons(spark):
    rows = [("p", 5.0, "The sharp, SHARP screen")] * 2 + [
        ("p", 2.0, "the loud screen")
    ] * 2
    reviews_df = make_reviews_df(spark, "parent_asin rating text", rows)
    result_df = terms.product_pros_and_cons(reviews_df, ["the"], min_reviews=2)
    assert_same_rows(
        result_df,
        [("p", "pro", 1, "sharp", 2, 0.75), ("p", "con", 1, "loud", 2, -0.75)],
    )


def test_index_category(spark):
    df = make_df(spark, enumerate(["z", "b", "z", None, "a"]), "id long, kind string")
    expected = [
        (0, "z", 0.0),
        (1, "b", 2.0),
        (2, "z", 0.0),
        (3, None, None),
        (4, "a", 1.0),
    ]
    assert_same_rows(index_category(df, "kind"), expected)


def test_sort_report_orders_ascending_with_nulls_first(spark, awkward_dir):
    keys = [
        row[:2] for row in collect_rows(report_steps.sort_report(spark, awkward_dir))
    ]
    assert keys == sorted(
        keys, key=lambda key: [(value is not None, value) for value in key]
    )


def test_text_report_contains_dataset_profile(spark, tiny_dir):
    profile = records.dataset_profile(spark, tiny_dir).first()
    lines = [
        row.value for row in sorted(formats.sink_text_report(spark, tiny_dir).collect())
    ]
    labels = ["Rows", "Columns", "Column names", "Schema"]
    assert lines[2:] == [f"{label}: {value}" for label, value in zip(labels, profile)]
