"""Feature extraction from review text to sparse term vectors.

A fitted feature pipeline is a plain `PipelineModel` that adds `tokens`, `term_counts` and
optionally `tf_idf` to rows with a non-null `text`. Applying it requires no shuffle, and Spark
prunes stages whose output columns are unused.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import (
    CountVectorizerModel,
    ElementwiseProduct,
    RegexTokenizer,
    SQLTransformer,
    StopWordsRemover,
    StringIndexer,
    Tokenizer,
)
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starsift.functions.text import PUNCTUATION_PATTERN, join_tokens
from starsift.operators.ranking import top_n_by_count, rank_by_frequency
from starsift.operators.skew import join_lookup
from starsift.operators.stop_words import (
    StopWords,
    collect_stop_words,
    filter_stop_words,
)
from starsift.session import create_small_dataframe

# Tokens never contain whitespace, so a space can delimit terms sent to the JVM and a tab can be the
# placeholder for an empty vocabulary. Spark models need at least one feature; given only the
# placeholder, they fit just an intercept.
_SEPARATOR, _NO_TERM = " ", "\t"
_LOWERCASE_TEXT_COLUMN = "lowered_text"


def whitespace_tokenizer() -> list[Transformer]:
    """Lowercase and split on each ASCII whitespace character. Repeated spaces give empty tokens."""
    return [
        _build_lowercase_stage("text"),
        Tokenizer(inputCol=_LOWERCASE_TEXT_COLUMN, outputCol="tokens"),
    ]


def stripping_tokenizer() -> list[Transformer]:
    """Strip punctuation to produce `clean_text`, then tokenize it like `whitespace_tokenizer`."""
    return [
        *_build_text_cleaning_stages(),
        Tokenizer(inputCol=_LOWERCASE_TEXT_COLUMN, outputCol="tokens"),
    ]


def term_tokenizer() -> list[Transformer]:
    """Like `stripping_tokenizer`, but without empty tokens."""
    return [
        *_build_text_cleaning_stages(),
        RegexTokenizer(
            inputCol=_LOWERCASE_TEXT_COLUMN, outputCol="tokens", toLowercase=False
        ),
    ]


def letter_tokenizer() -> list[Transformer]:
    """Extract runs of Unicode letters, keeping inner apostrophes so "don't" matches a stop word."""
    tokenizer = RegexTokenizer(
        pattern=r"\p{L}++(?:'\p{L}++)*+", gaps=False, toLowercase=False
    )
    return [
        _build_lowercase_stage("text"),
        tokenizer.setInputCol(_LOWERCASE_TEXT_COLUMN).setOutputCol("tokens"),
    ]


@dataclass(frozen=True)
class FeatureSettings:
    """Vectorizer settings: use the `size` most frequent terms found in at least `min_df` reviews."""

    tokenizer: Callable[[], list[Transformer]]
    size: int
    min_df: int
    idf: bool = False

    @property
    def column(self) -> str:
        """The name of the features column to train on."""
        return "tf_idf" if self.idf else "term_counts"


def build_token_stages(
    tokenizer: Callable[[], list[Transformer]], stop_words: StopWords
) -> PipelineModel:
    """Build a pipeline that adds `tokens` and `filtered_tokens` and requires no fitting."""
    return with_filtered_tokens(PipelineModel(tokenizer()), stop_words)


def with_filtered_tokens(
    pipeline: PipelineModel, stop_words: StopWords
) -> PipelineModel:
    """Return the pipeline with an added stop word removal stage that outputs `filtered_tokens`."""
    # Tokens are already lowercase, so case-sensitive matching is sufficient.
    remover = StopWordsRemover(
        inputCol="tokens",
        outputCol="filtered_tokens",
        stopWords=collect_stop_words(stop_words),
        caseSensitive=True,
    )
    return PipelineModel([*pipeline.stages, remover])


def fit_vocabulary(
    examples: DataFrame, stop_words: StopWords, settings: FeatureSettings
) -> DataFrame:
    """Return the vocabulary terms with their `term_index`, total count and document frequency.

    Ties are broken by term. Tie-breaking in Spark's `CountVectorizer` depends on partitioning,
    which makes its vocabulary nondeterministic.
    """
    tokenized_df = PipelineModel(settings.tokenizer()).transform(
        examples.select("text")
    )
    # Prepending each review's distinct tokens to its full token list gives both the document
    # frequency and the total count per term without shuffling by review.
    exploded_terms = F.posexplode(F.concat("distinct", "tokens")).alias(
        "position", "term"
    )
    in_distinct_prefix = F.col("position") < F.col("distinct_count")
    counts = (
        tokenized_df.withColumn("distinct", F.array_distinct("tokens"))
        .withColumn("distinct_count", F.array_size("distinct"))
        .select("distinct_count", exploded_terms)
        .groupBy("term")
        .agg(
            F.count_if(~in_distinct_prefix).alias("total_count"),
            F.count_if(in_distinct_prefix).alias("review_count"),
        )
        .filter(F.col("review_count") >= settings.min_df)
    )
    counts = filter_stop_words(counts, stop_words)
    term_index = F.row_number().over(Window.orderBy(F.desc("total_count"), "term")) - 1
    return top_n_by_count(counts, "total_count", "term", settings.size).select(
        "term", term_index.alias("term_index"), "total_count", "review_count"
    )


def fit_features(
    examples: DataFrame,
    stop_words: StopWords,
    settings: FeatureSettings,
    example_count: int | None = None,
) -> PipelineModel:
    """Fit the vocabulary and, if enabled, the IDF weights `ln((N + 1) / (df + 1))`.

    If N is already known, provide it as `example_count` to avoid an extra scan.
    """
    vocabulary = (
        fit_vocabulary(examples, stop_words, settings).toArrow().sort_by("term_index")
    )
    terms = vocabulary["term"].to_pylist()
    stages = [
        *settings.tokenizer(),
        build_count_vectorizer(examples.sparkSession, terms),
    ]
    if settings.idf:
        doc_freqs = np.array(vocabulary["review_count"].to_pylist() or [0])
        example_count = examples.count() if example_count is None else example_count
        idf_weights = Vectors.dense(np.log((example_count + 1) / (doc_freqs + 1)))
        stages.append(
            ElementwiseProduct(
                scalingVec=idf_weights, inputCol="term_counts", outputCol="tf_idf"
            )
        )
    return PipelineModel(stages)


def build_count_vectorizer(
    spark: SparkSession, terms: Sequence[str]
) -> CountVectorizerModel:
    """Build a stage that vectorizes `tokens` into `term_counts` using the given vocabulary."""
    # `from_vocabulary` makes one JVM call per term, which takes 15 seconds for 2^18 terms.
    joined_terms = _SEPARATOR.join(terms or [_NO_TERM])
    java_terms = spark._jvm.java.util.regex.Pattern.compile(_SEPARATOR).split(
        joined_terms, -1
    )
    java_model = spark._jvm.org.apache.spark.ml.feature.CountVectorizerModel(java_terms)
    return (
        CountVectorizerModel(java_model)
        .setInputCol("tokens")
        .setOutputCol("term_counts")
    )


def get_vocabulary(model: PipelineModel) -> list[str]:
    """Return the vocabulary of a fitted feature pipeline or model, in feature index order."""
    vectorizer = next(
        stage for stage in model.stages if isinstance(stage, CountVectorizerModel)
    )
    return [term for term in vectorizer.vocabulary if term != _NO_TERM]


def explode_term_vectors(
    pipeline: PipelineModel, examples: DataFrame, keep_cols: Sequence[str]
) -> DataFrame:
    """Explode vectors to one row per review and term, with `term_count` and, if fitted, `tf_idf`."""
    terms = get_vocabulary(pipeline)
    last_stage = pipeline.stages[-1]
    has_idf = isinstance(last_stage, ElementwiseProduct)
    vocabulary = create_small_dataframe(
        examples.sparkSession,
        "term_index int, term string, idf double",
        term_index=np.arange(len(terms)),
        term=terms,
        idf=(
            last_stage.getScalingVec()[: len(terms)] if has_idf else np.ones(len(terms))
        ),
    )
    counts = F.unwrap_udt("term_counts")
    entries = F.arrays_zip(
        counts["indices"].alias("term_index"), counts["values"].alias("count")
    )
    # The vocabulary is bounded by its configured size, so it is safe to broadcast.
    exploded_df = (
        PipelineModel(pipeline.stages[:-1] if has_idf else pipeline.stages)
        .transform(examples)
        .select(*keep_cols, F.inline(entries))
        .join(F.broadcast(vocabulary), "term_index")
        .select(
            *keep_cols,
            "term",
            F.col("count").cast("int").alias("term_count"),
            (F.col("count") * F.col("idf")).alias("tf_idf"),
        )
    )
    return exploded_df if has_idf else exploded_df.drop("tf_idf")


def vocabulary_coverage(
    pipeline: PipelineModel, df: DataFrame, keep_cols: Sequence[str]
) -> DataFrame:
    """Count the in-vocabulary and out-of-vocabulary tokens of each text, excluding stop words.

    The pipeline must come from `with_filtered_tokens`.
    """
    counts = F.unwrap_udt("term_counts")["values"]
    known_tokens = F.aggregate(counts, F.lit(0.0), lambda acc, x: acc + x).cast("int")
    return (
        pipeline.transform(df)
        .withColumn("known_tokens", known_tokens)
        .select(
            *keep_cols,
            "known_tokens",
            (F.array_size("filtered_tokens") - F.col("known_tokens")).alias(
                "unknown_tokens"
            ),
            F.array_size(counts).alias("known_terms"),
        )
    )


def cleaned_tokens(examples: DataFrame, stop_words: StopWords) -> DataFrame:
    """Apply the rating model's preprocessing: strip punctuation, then remove stop words."""
    return (
        build_token_stages(stripping_tokenizer, stop_words)
        .transform(examples)
        .select(
            "review_id",
            "rating",
            "clean_text",
            F.array_size("tokens").alias("token_count"),
            F.array_size("filtered_tokens").alias("filtered_count"),
            join_tokens("filtered_tokens").alias("filtered_words"),
        )
    )


def index_verified_flag(examples: DataFrame) -> DataFrame:
    """Add `verified_purchase` as a string and as `verified_index` (0 is the most frequent value)."""
    cast_df = examples.withColumn(
        "verified_purchase_str", F.col("verified_purchase").cast("string")
    )
    indexer = StringIndexer(
        inputCol="verified_purchase_str", outputCol="verified_index"
    )
    return indexer.fit(cast_df).transform(cast_df)


def index_category(df: DataFrame, column: str) -> DataFrame:
    """Add a zero-based `category_index` by descending frequency, then value. Nulls stay null.

    Unlike `StringIndexer`, this does not collect labels to the driver, so it suits high-cardinality
    columns. Input rows must be distinct, which a unique ID column guarantees.
    """
    has_value = F.col(column).isNotNull()
    counts = df.filter(has_value).groupBy(column).agg(F.count("*").alias("_rows"))
    lookup_df = rank_by_frequency(counts, "_rows", column).select(
        column, "_rows", F.col("keys_ahead").cast("double").alias("category_index")
    )
    indexed_df = join_lookup(df, lookup_df, [column], "_rows").select(
        *df.columns, "category_index"
    )
    return indexed_df.unionByName(df.filter(~has_value), allowMissingColumns=True)


def _build_text_cleaning_stages() -> list[Transformer]:
    clean_expr = f"regexp_replace(text, r'{PUNCTUATION_PATTERN}', '')"
    statement = f"SELECT *, {clean_expr} AS clean_text FROM __THIS__"
    return [SQLTransformer(statement=statement), _build_lowercase_stage("clean_text")]


def _build_lowercase_stage(column: str) -> Transformer:
    """Build a locale-independent lowercasing stage.

    Spark's tokenizers use the JVM locale, and a Turkish locale maps "I" to a dotless i (U+0131).
    """
    lower_expr = f"CAST(lower({column} COLLATE UNICODE) AS STRING)"
    return SQLTransformer(
        statement=f"SELECT *, {lower_expr} AS {_LOWERCASE_TEXT_COLUMN} FROM __THIS__"
    )
