"""Stop word lists, given as a DataFrame of any size with a `word` column or as a few strings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

StopWords = DataFrame | Sequence[str]

# A list embedded in a model is serialized with every task, so its size is limited.
MAX_LISTED_STOP_WORDS = 50_000


def filter_stop_words(counts: DataFrame, stop_words: StopWords) -> DataFrame:
    """Keep rows whose `term` is null or not a stop word. Aggregate first to avoid hot keys."""
    term = F.col("term")
    if isinstance(stop_words, DataFrame):
        return counts.join(stop_words, term == stop_words["word"], "left_anti")
    return counts.filter(term.isNull() | ~term.isin(*stop_words))


def collect_stop_words(stop_words: StopWords) -> list[str]:
    """Collect the stop words into a sorted, deduplicated list for Spark's `StopWordsRemover`."""
    if isinstance(stop_words, DataFrame):
        stop_words = [row.word for row in stop_words.take(MAX_LISTED_STOP_WORDS + 1)]
    if len(stop_words) > MAX_LISTED_STOP_WORDS:
        raise ValueError(
            f"A stop list in a model may hold at most {MAX_LISTED_STOP_WORDS} words"
        )
    return sorted(set(stop_words))
