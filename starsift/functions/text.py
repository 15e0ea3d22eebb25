"""Tokenize review text into words and terms.

*Words* are whitespace-delimited tokens that keep their punctuation; the word count jobs use them.
*Terms* are lowercase ASCII words without punctuation; the content reports use them.
"""

import string

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from starsift.functions.columns import ColumnOrName, as_column

# These two patterns scan every character of every text. Neither starts with a multi-range
# character class, which the JVM matches over ten times slower with many concurrent threads.

# Unicode whitespace other than the plain space, plus the separators U+001C to U+001F.
_OTHER_WHITESPACE_PATTERN = r"[^ -~](?<=[\p{IsWhite_Space}\x1C-\x1F])"
# Everything except ASCII letters, digits, underscores and whitespace.
PUNCTUATION_PATTERN = rf"[^{string.ascii_letters}{string.digits}_ \t\n\x0B\f\r]"

# JSON syntax characters left on a token when words are counted in unparsed lines.
_TOKEN_TRIM_CHARS = "'\", "


def split_words(text: ColumnOrName) -> Column:
    """Split text into words, in order. Returns null for null and an empty array for blank text."""
    return F.array_remove(
        F.split(F.regexp_replace(text, _OTHER_WHITESPACE_PATTERN, " "), " "), ""
    )


def lowercase(text: ColumnOrName) -> Column:
    """Lowercase text using Unicode rules. The collation avoids depending on the JVM locale."""
    return F.lower(F.collate(text, "UNICODE")).cast("string")


def lowercase_words(text: ColumnOrName) -> Column:
    """Lowercase text using Unicode rules and split it into words."""
    return split_words(lowercase(text))


def word_count(text: ColumnOrName) -> Column:
    """Return the number of words in the text, or 0 for null."""
    return F.coalesce(F.array_size(split_words(text)), F.lit(0))


def register_word_count(spark: SparkSession) -> None:
    """Register `word_count(text)` as a SQL function. It is inlined into the plan, with no UDF."""
    words_sql = f"array_remove(split(regexp_replace(text, r'{_OTHER_WHITESPACE_PATTERN}', ' '), ' '), '')"
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION word_count(text STRING) RETURNS INT "
        f"RETURN coalesce(array_size({words_sql}), 0)"
    )


def is_blank(text: ColumnOrName) -> Column:
    """Check whether text is empty or whitespace-only. Returns null for null input."""
    return as_column(text).rlike(rf"\A(?: |{_OTHER_WHITESPACE_PATTERN})*+\z")


def strip_punctuation(text: ColumnOrName, unicode: bool = False) -> Column:
    """Remove punctuation without inserting spaces, so "don't 5/5" becomes "dont 55".

    Letters, digits, underscores and whitespace are kept: ASCII only, unless `unicode` is set.
    """
    return F.regexp_replace(
        text, r"(?U)[^\w\s]" if unicode else PUNCTUATION_PATTERN, ""
    )


def split_terms(text: ColumnOrName) -> Column:
    """Split text into terms, in order, without removing stop words."""
    return F.array_remove(F.split(F.lower(strip_punctuation(text)), r"\s"), "")


def trim_token(word: ColumnOrName) -> Column:
    """Remove quotes, commas and spaces from both ends of a word."""
    return F.btrim(word, F.lit(_TOKEN_TRIM_CHARS))


def join_tokens(tokens: ColumnOrName, separator: str = " ") -> Column:
    """Join a token array into a single string that can be written to flat files."""
    return F.array_join(tokens, separator)


def word_bigrams(words: ColumnOrName) -> Column:
    """Return the bigrams of a word array as structs of `first` and `second`."""
    bigram_count = F.greatest(F.array_size(words) - 1, F.lit(0))
    return F.arrays_zip(
        F.slice(words, 1, bigram_count).alias("first"),
        F.slice(words, 2, bigram_count).alias("second"),
    )
