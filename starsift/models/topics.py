"""Topic modelling of negative reviews with latent Dirichlet allocation (LDA).

The model is fitted on the sentiment model's term counts, restricted to terms overrepresented in
negative reviews. The full vocabulary yields topics about product categories and filler words.
"""

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.models.allocation import fit_lda
from starsift.models.features import (
    fit_features,
    build_count_vectorizer,
    explode_term_vectors,
)
from starsift.models.linear import partition_for_training
from starsift.models.sentiment import FEATURES, sentiment_examples
from starsift.models.split import SEED
from starsift.operators.stop_words import StopWords
from starsift.session import cached, create_small_dataframe

_TOPICS_SCHEMA = (
    "topic int, terms string, review_count long, review_share double, avg_rating double"
)


def complaint_topics(
    reviews: DataFrame,
    stop_words: StopWords,
    topics: int = 10,
    leading_terms: int = 8,
    min_lift: float = 1.5,
    passes: int = 20,
) -> DataFrame:
    """Return each topic's top `terms` and review statistics, by descending review count.

    Each negative review is assigned to its dominant topic. A complaint term is at least `min_lift`
    times as likely in a negative review as in a positive one; 0 disables this filter. Negative
    reviews with no complaint terms are counted in a final row with a null topic, so the shares sum
    to 1. Each of the `passes` processes as many rows as the dataset has, regardless of its size.
    """
    spark = reviews.sparkSession
    examples = sentiment_examples(reviews).select("rating", "label", "text")
    terms = _select_complaint_terms(examples, stop_words, min_lift)
    vectorizer = PipelineModel(
        [*FEATURES.tokenizer(), build_count_vectorizer(spark, terms)]
    )
    complaints = vectorizer.transform(examples.filter("label = 0")).select(
        "rating", "term_counts"
    )

    has_term = F.array_size(F.unwrap_udt("term_counts")["indices"]) > 0
    assigned, topic_labels = complaints.withColumn("theme", F.lit(None).cast("long")), {
        None: None
    }
    with cached(complaints):
        if terms:
            # Topic inference costs far more per row than a gradient, so small tasks are worthwhile.
            vectors = partition_for_training(complaints.filter(has_term), min_tasks=4)
            model = fit_lda(vectors, len(terms), topics, passes, SEED)
            top_indices = np.argsort(-model.weights)[:, :leading_terms]
            topic_labels |= {
                topic: " ".join(terms[i] for i in indices)
                for topic, indices in enumerate(top_indices)
            }
            assigned = model.main_topics(complaints, "theme")
        aggregations = F.count("*").alias("reviews"), F.avg("rating").alias("rating")
        topic_stats = assigned.groupBy("theme").agg(*aggregations).collect()

    topic_stats.sort(key=lambda row: (row.theme is None, -row.reviews, row.theme))
    total_negative = sum(row.reviews for row in topic_stats)
    return create_small_dataframe(
        spark,
        _TOPICS_SCHEMA,
        topic=[
            None if row.theme is None else rank
            for rank, row in enumerate(topic_stats, 1)
        ],
        terms=[topic_labels[row.theme] for row in topic_stats],
        review_count=[row.reviews for row in topic_stats],
        review_share=[row.reviews / total_negative for row in topic_stats],
        avg_rating=[row.rating for row in topic_stats],
    )


def _select_complaint_terms(
    examples: DataFrame, stop_words: StopWords, min_lift: float
) -> list[str]:
    """Return the sentiment vocabulary terms whose lift in negative reviews is at least `min_lift`."""
    label_counts = F.count_if(F.col("label") == 0), F.count_if(F.col("label") == 1)
    total_negative, total_positive = examples.agg(*label_counts).first()
    review_terms = explode_term_vectors(
        fit_features(examples, stop_words, FEATURES), examples, ["label"]
    )
    return sorted(
        term
        for term, negative, positive in review_terms.groupBy("term")
        .agg(*label_counts)
        .collect()
        if term
        and negative
        and negative * total_positive >= min_lift * positive * total_negative
    )
