"""Word, phrase and term queries over review text."""

from pyspark.sql import DataFrame, SparkSession

from starsift.functions.text import register_word_count
from starsift.plans import terms, words
from starsift.queries import _sql as sql
from starsift.queries._tables import load_reviews, load_stop_words, load_texts


def review_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each review using the `word_count` SQL function."""
    register_word_count(spark)
    return load_reviews(spark, data_dir).selectExpr(
        "review_id", "word_count(text) AS word_count"
    )


REVIEW_WORD_COUNTS_SQL = (
    f"SELECT review_id, {sql.WORD_COUNT} AS word_count FROM reviews"
)


def word_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word across all review texts."""
    return words.word_frequencies(load_texts(spark, data_dir))


WORD_FREQUENCIES_SQL = f"SELECT * FROM {sql.word_counts('text', 'reviews')}"


def review_length_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median, 90th percentile and maximum word count per rating."""
    return words.review_length_by_rating(load_reviews(spark, data_dir))


REVIEW_LENGTH_BY_RATING_SQL = f"""
SELECT rating, count(*) AS review_count, avg(words) AS avg_words,
       {sql.percentile("words", 50)} AS median_words,
       {sql.percentile("words", 90)} AS p90_words, max(words) AS max_words
FROM (SELECT rating, {sql.WORD_COUNT} AS words FROM reviews) GROUP BY rating
"""


def top_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent bigrams per sentiment label (positive or negative)."""
    return words.top_phrases(load_texts(spark, data_dir))


TOP_PHRASES_SQL = f"""
WITH texts AS (
    SELECT {sql.LABEL} AS label, {sql.split_words(sql.lower("text"))} AS words
    FROM reviews WHERE {sql.HAS_RATED_TEXT}
), phrases AS (
    SELECT label, unnest([words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))]) AS phrase
    FROM texts)
SELECT label, {sql.place("label", "count(*) DESC, phrase")}, phrase, count(*) AS count
FROM phrases GROUP BY label, phrase QUALIFY place <= 100
"""


def top_terms_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent terms per star rating, excluding stop words."""
    reviews = load_texts(spark, data_dir)
    return terms.top_terms_by_rating(reviews, load_stop_words(spark, data_dir))


TOP_TERMS_BY_RATING_SQL = f"""
SELECT CAST(rating AS INTEGER) AS stars, {sql.place("rating", "count(*) DESC, term")}, term,
       count(*) AS count, count(*) / sum(count(*)) OVER (PARTITION BY rating) AS share
FROM {sql.TERMS} WHERE rating IN (1, 2, 3, 4, 5) GROUP BY rating, term QUALIFY place <= 100
"""


def product_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most distinctive terms in each product's reviews, ranked by TF-IDF."""
    return terms.product_keywords(
        load_texts(spark, data_dir), load_stop_words(spark, data_dir)
    )


PRODUCT_KEYWORDS_SQL = f"""
WITH scored AS (
    SELECT parent_asin, term, count(*) AS count,
           count(*) * ln(
               (SELECT count(DISTINCT parent_asin) + 1 FROM reviews WHERE text IS NOT NULL)
               / (count(*) OVER (PARTITION BY term) + 1)) AS score
    FROM {sql.TERMS} WHERE parent_asin IS NOT NULL GROUP BY parent_asin, term)
SELECT parent_asin, {sql.place("parent_asin", "round(score, 9) DESC, term")}, term, count, score
FROM scored QUALIFY place <= 10
"""


def product_pros_and_cons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's top three positive and top three negative terms by rating effect."""
    reviews = load_texts(spark, data_dir)
    return terms.product_pros_and_cons(reviews, load_stop_words(spark, data_dir))


PRODUCT_PROS_AND_CONS_SQL = f"""
WITH means AS (
    SELECT parent_asin, avg(rating) AS mean FROM reviews WHERE text IS NOT NULL GROUP BY 1
), effects AS (
    SELECT parent_asin, term, count(rating) AS review_count,
           sum(rating - mean) / (review_count + 5) AS effect,
           CASE WHEN effect > 0 THEN 'pro' ELSE 'con' END AS side
    FROM (SELECT DISTINCT * FROM {sql.TERMS}) JOIN means USING (parent_asin)
    GROUP BY parent_asin, term HAVING review_count >= 5 AND round(effect, 9) <> 0)
SELECT parent_asin, side, {sql.place("parent_asin, side", "round(abs(effect), 9) DESC, term")},
       term, review_count, effect
FROM effects QUALIFY place <= 3
"""


def sentiment_term_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each term's lift in positive versus negative reviews."""
    reviews = load_texts(spark, data_dir)
    return terms.sentiment_term_lift(reviews, load_stop_words(spark, data_dir))


SENTIMENT_TERM_LIFT_SQL = f"""
WITH used AS (SELECT * FROM reviews WHERE {sql.HAS_RATED_TEXT})
SELECT term, count(*) FILTER (rating >= 4) AS positive_reviews,
       count(*) FILTER (rating < 4) AS negative_reviews, avg(rating) AS avg_rating,
       ((positive_reviews + 1) / (SELECT count(*) + 2 FROM used WHERE rating >= 4))
       / ((negative_reviews + 1) / (SELECT count(*) + 2 FROM used WHERE rating < 4)) AS lift
FROM (SELECT DISTINCT * FROM {sql.TERMS} WHERE rating IS NOT NULL)
GROUP BY term HAVING count(*) >= 5
"""


def rising_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten terms with the highest year-over-year growth for each year."""
    return terms.rising_terms(
        load_texts(spark, data_dir), load_stop_words(spark, data_dir)
    )


RISING_TERMS_SQL = f"""
WITH counts AS (
    SELECT {sql.YEAR} AS year, term, count(DISTINCT review_id) AS review_count
    FROM {sql.TERMS} GROUP BY year, term
), compared AS (
    SELECT this.*, coalesce(before.review_count, 0) AS previous_count,
           this.review_count / (previous_count + 1) AS growth
    FROM counts AS this
    LEFT JOIN counts AS before ON before.term = this.term AND before.year = this.year - 1
    WHERE this.review_count >= 5
      AND this.year - 1 IN (SELECT {sql.YEAR} FROM reviews WHERE text IS NOT NULL))
SELECT year, {sql.place("year", "growth DESC, term")}, term, review_count, previous_count, growth
FROM compared QUALIFY place <= 10
"""
