"""Mix a corpus's sources to target weights with exact word budgets. Runs entirely in the JVM.

Each source's documents are ordered by a seeded hash. A source contributes as many full epochs as
fit its budget, then documents in hash order until the budget is exhausted; the last one is
truncated. Ordering uses a range sort and the running word count a distributed prefix sum, so a
source of any size is spread across all tasks. No text is shuffled to compute the cutoffs.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.operators.lookups import broadcast_if_small
from starsift.operators.running_totals import with_preceding_totals
from starsift.sources.scratch import materialize

# Adds a `weight` column to a DataFrame with one row per `source` and its `source_size`.
Weighting = Callable[[DataFrame], DataFrame]

_SPACE = r"[\x20\x09-\x0D]"
_NOT_SPACE = r"[^\x20\x09-\x0D]"


def weights_by_source(
    weights: Mapping[str | None, float], others: float = 0.0
) -> Weighting:
    """Weight sources by name, defaulting to `others`. The key None matches the null source."""

    def add_weights(sources: DataFrame) -> DataFrame:
        cases = [
            F.when(F.col("source").eqNullSafe(name), w) for name, w in weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(others)))

    return add_weights


def round_robin_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to the sources in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        flagged = sources.withColumns(
            {"unnamed": F.col("source").isNull(), "one": F.lit(1)}
        )
        ranked = with_preceding_totals(
            flagged, [], ["unnamed", "source"], {"rank": "one"}
        )
        weight = F.get(
            F.lit([float(w) for w in weights]),
            (F.col("rank") % len(weights)).cast("int"),
        )
        return ranked.select(*sources.columns, weight.alias("weight"))

    return add_weights


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for mixing a corpus's sources.

    `cuts` has one row per `source`: its `source_size` and `target` in words, the number of full
    `epochs`, and `cut`, the cutoff in the final partial epoch (null if there is none).
    """

    corpus: DataFrame
    sizes: DataFrame
    cuts: DataFrame
    seed: int

    def allocation(self) -> DataFrame:
        """Return the number of words `taken` from each input row.

        The columns are `doc_id`, `size`, `source_size`, `target`, `taken` and `source`.
        """
        size = F.col("size")
        remainder = (
            F.when(_is_before_cutoff(size), size)
            .when(_is_at_cutoff(size), F.col("cut.words"))
            .otherwise(0)
        )
        sampled_words = (F.col("epochs") * size + remainder).alias("taken")
        return self._with_cuts(self.sizes).select(
            "doc_id", "size", "source_size", "target", sampled_words, "source"
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus with the input columns, repeating each row per epoch it is in.

        The row at a source's cutoff has its text truncated after the last sampled word.
        """
        text = F.col("record.text")
        # Size is only a tiebreaker at the cutoff key, so avoid recounting words for other rows.
        size = F.when(F.col("key") == F.col("cut.key"), _word_count(text))
        records = self.corpus.filter(F.col("text").rlike(_NOT_SPACE)).select(
            "source", _order_key(self.seed), F.struct("*").alias("record")
        )
        is_truncated = _is_at_cutoff(size) & (F.col("cut.words") > 0)
        planned = self._with_cuts(records).select(
            "record",
            (F.col("epochs") + F.when(_is_before_cutoff(size), 1).otherwise(0)).alias(
                "whole"
            ),
            F.when(is_truncated, F.col("cut.words")).alias("words"),
        )
        num_copies = (F.col("whole") + F.col("words").isNotNull().cast("int")).cast(
            "int"
        )
        repeated = planned.select(
            "*", F.posexplode(F.array_repeat(F.lit(0), num_copies))
        )
        truncated = F.col("record").withField(
            "text", _truncate_to_words(text, F.col("words"))
        )
        record = F.when(F.col("pos") < F.col("whole"), F.col("record")).otherwise(
            truncated
        )
        return repeated.select(F.inline(F.array(record)))

    def _with_cuts(self, df: DataFrame) -> DataFrame:
        cutoffs = broadcast_if_small(
            self.cuts.withColumnRenamed("source", "cut_source")
        )
        return df.join(cutoffs, F.col("source").eqNullSafe(F.col("cut_source")))


def plan_mix(
    corpus: DataFrame,
    weighting: Weighting,
    *,
    volume: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 42,
) -> MixPlan:
    """Plan a mix by the `source` column, totalling `volume` times the corpus's word count.

    Words are allocated to sources by weight. Each source is capped at `max_epochs` times its own
    word count, and the excess is redistributed to the others. Its budget is its rounded target.

    Words are delimited by ASCII whitespace. Null, empty and blank texts have no words and are never
    sampled. Null sources and ids are treated as regular values. Sources without a positive weight
    contribute nothing. Rows with the same id and text are treated identically: at the cutoff, they
    split the remaining budget equally, rounded down. An empty corpus produces an empty mix.
    """
    if volume < 0 or max_epochs < 0:
        raise ValueError("volume and max_epochs must not be negative")
    size = _word_count(F.col("text")).alias("size")
    sizes = materialize(
        corpus.select("doc_id", "source", _order_key(seed), size), "sizes"
    )
    sources = weighting(sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
    budgets = materialize(
        _allocate_budgets(materialize(sources, "sources"), volume, max_epochs),
        "budgets",
    )
    return MixPlan(
        corpus, sizes, materialize(_compute_cutoffs(sizes, budgets), "cuts"), seed
    )


def _allocate_budgets(
    sources: DataFrame, volume: float, max_epochs: float
) -> DataFrame:
    """Compute each source's `target`, split into full `epochs` and remaining words (`rest`)."""
    size = F.col("source_size")
    sources = sources.withColumns(
        {"weight": F.greatest("weight", F.lit(0.0)), "limit": size * float(max_epochs)}
    )
    target = F.least(
        "limit", F.col("weight") * _solve_words_per_weight(sources, volume)
    )
    budget = F.least(F.round(target).cast("long"), F.floor("limit"))
    epoch_size = F.greatest(size, F.lit(1))
    return sources.select(
        "source",
        "source_size",
        target.alias("target"),
        F.call_function("div", budget, epoch_size).alias("epochs"),
        (budget % epoch_size).alias("rest"),
    )


def _solve_words_per_weight(sources: DataFrame, volume: float) -> float:
    """Solve for the words per unit weight at which the capped targets sum to the requested volume.

    This is water-filling: sources saturate in order of limit / weight. Assuming that only those
    before a given source are saturated yields a lower bound, which is exact for one of the sources.
    """
    total_words, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    if not total_words or not total_weight:
        return 0.0
    ordered = with_preceding_totals(
        sources.filter("weight > 0").withColumn(
            "full_at", F.col("limit") / F.col("weight")
        ),
        keys=[],
        order=["full_at", "source"],
        totals={"words_before": "limit", "weight_before": "weight"},
    )
    remaining_weight = F.greatest(total_weight - F.col("weight_before"), "weight")
    return ordered.agg(
        F.max((volume * total_words - F.col("words_before")) / remaining_weight)
    ).first()[0]


def _compute_cutoffs(sizes: DataFrame, budgets: DataFrame) -> DataFrame:
    """Add `cut`: the `key` and `size` where the partial epoch ends, and the `words` kept there."""
    grouped = sizes.groupBy("source", "key", "size").agg(
        F.count("*").alias("copies"), F.sum("size").alias("words")
    )
    prefix_sums = with_preceding_totals(
        grouped, ["source"], ["key", "size"], {"before": "words"}
    )
    remainders = broadcast_if_small(
        budgets.select(F.col("source").alias("cut_source"), "rest")
    )
    same_source = F.col("source").eqNullSafe(F.col("cut_source"))
    remaining = F.col("rest") - F.col("before")
    words_per_copy = F.call_function("div", remaining, F.col("copies")).alias("words")
    cutoffs = (
        prefix_sums.join(remainders, same_source)
        .filter((F.col("rest") > 0) & (remaining >= 0) & (remaining < F.col("words")))
        .select("cut_source", F.struct("key", "size", words_per_copy).alias("cut"))
    )
    return budgets.join(cutoffs, same_source, "left").drop("cut_source", "rest")


def _order_key(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id", "text").alias("key")


def _is_before_cutoff(size: Column) -> Column:
    key, cutoff = F.col("key"), F.col("cut")
    return (key < cutoff["key"]) | (
        key.eqNullSafe(cutoff["key"]) & (size < cutoff["size"])
    )


def _is_at_cutoff(size: Column) -> Column:
    return F.col("key").eqNullSafe(F.col("cut.key")) & (size == F.col("cut.size"))


def _word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(f"{_NOT_SPACE}+")), F.lit(0)).cast(
        "long"
    )


def _truncate_to_words(text: Column, num_words: Column) -> Column:
    # Possessive quantifiers match iteratively, so large word counts cannot overflow the stack.
    pattern = F.format_string(f"^(?:{_SPACE}*+{_NOT_SPACE}++){{%d}}+", num_words)
    return F.regexp_substr(text, pattern)
