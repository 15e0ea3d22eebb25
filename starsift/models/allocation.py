"""Latent Dirichlet allocation (LDA) using online variational Bayes (Hoffman, Blei and Bach).

The cost of each pass is dominated by inferring the per-review topic mixtures (the E-step). Each
task vectorizes this over thousands of reviews, and a shuffle sums the sufficient statistics.
Priors, learning rates and random sampling match MLlib's `LDA`, which produces the same model but
processes one review at a time.
"""

import struct
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Pickle this module by value so that workers do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The usual offset assumes thousands of mini-batches; with only a few, the learning rate is too low.
_LEARNING_OFFSET = 1.0
_LEARNING_DECAY = 0.51
# A mixture has converged once its mean absolute change in one iteration is at most this value.
_TOLERANCE = 1e-3
_INIT_GAMMA_SHAPE = 100.0
# Fitted MLlib models initialize every review from this seed, regardless of the training seed.
_INFERENCE_SEED = 1421925485
# Number of term counts that a task buffers, and the number it processes per vectorized block.
_GROUP_COUNTS = 2**19
_BLOCK_COUNTS = 2**16

_Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class Allocation:
    """An LDA model with topic-term `weights` and a Dirichlet `prior` over topic mixtures."""

    weights: np.ndarray
    prior: np.ndarray

    def main_topics(self, df: DataFrame, output_col: str) -> DataFrame:
        """Replace `term_counts` with each row's dominant topic, or null if the row has no terms."""
        initial_mixture = _sample_initial_values(
            df.sparkSession, _INFERENCE_SEED, len(self.prior)
        )

        def assign_topics(batches: _Batches) -> _Batches:
            for batch in _coalesce_batches(batches):
                topic_ids = np.full(len(batch), -1)
                for row_indices, mixtures, _, _ in self._infer(batch, initial_mixture):
                    topic_ids[row_indices] = mixtures.argmax(0)
                passthrough = batch.drop_columns(["_terms", "_counts"])
                yield passthrough.append_column(
                    output_col, pa.array(topic_ids, pa.int64(), mask=topic_ids < 0)
                )

        output_df = df.drop("term_counts").withColumn(
            output_col, F.lit(None).cast("long")
        )
        return _unpack_term_counts(df).mapInArrow(assign_topics, output_df.schema)

    def _totals(
        self, sample_df: DataFrame, initial_mixtures: list[np.ndarray]
    ) -> np.ndarray:
        """Return each topic's expected term counts, summed log proportion and review count."""
        num_topics, vocab_size = self.weights.shape

        def compute_stats(batches: _Batches) -> _Batches:
            totals = np.zeros((num_topics, vocab_size + 2))
            initial_mixture = initial_mixtures[TaskContext.get().partitionId()]
            for batch in _coalesce_batches(batches):
                _, unique_indices, sample_counts = np.unique(
                    batch["_row"], return_index=True, return_counts=True
                )
                for row_indices, mixtures, term_ids, expected_counts in self._infer(
                    batch.take(unique_indices), initial_mixture
                ):
                    for total, counts in zip(totals, expected_counts):
                        total += np.bincount(
                            term_ids,
                            (counts * sample_counts[row_indices]).ravel(),
                            vocab_size + 2,
                        )
                    totals[:, -2] += (
                        _dirichlet_expectation(mixtures) * sample_counts[row_indices]
                    ).sum(1)
                totals[:, -1] += len(batch)
            yield pa.record_batch(
                {"slot": np.arange(totals.size), "total": totals.ravel()}
            )

        totals_df = (
            sample_df.mapInArrow(compute_stats, "slot long, total double")
            .groupBy("slot")
            .sum("total")
        )
        return (
            totals_df.toArrow()
            .sort_by("slot")[1]
            .to_numpy()
            .reshape(num_topics, vocab_size + 2)
        )

    def _infer(
        self, batch: pa.RecordBatch, initial_mixture: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield row indices, mixtures, term IDs and expected counts in length-bucketed blocks."""
        likelihoods = np.exp(_dirichlet_expectation(self.weights.T).T)
        term_ids, counts = (
            batch[name].flatten().to_numpy() for name in ("_terms", "_counts")
        )
        lengths = batch["_terms"].value_lengths().to_numpy()
        offsets = np.cumsum(lengths) - lengths
        buckets = np.frexp(lengths)[1]
        for bucket in np.unique(buckets[lengths > 0]):
            bucket_rows = np.flatnonzero(buckets == bucket)
            block_size = max(_BLOCK_COUNTS >> bucket, 1)
            for row_indices in np.split(
                bucket_rows, range(block_size, len(bucket_rows), block_size)
            ):
                positions = np.arange(lengths[row_indices].max())[:, None]
                valid_mask = positions < lengths[row_indices]
                flat_indices = offsets[row_indices] + positions * valid_mask
                topic_weights = likelihoods.take(term_ids[flat_indices], 1)
                padded_counts = counts[flat_indices] * valid_mask
                mixtures = _infer_topic_mixtures(
                    topic_weights, padded_counts, self.prior, initial_mixture
                )
                topic_weights *= _exp_digamma(mixtures)[:, None]
                topic_weights *= padded_counts / topic_weights.sum(0)
                yield row_indices, mixtures, term_ids[
                    flat_indices
                ].ravel(), topic_weights

    def _updated(self, totals: np.ndarray, learning_rate: float) -> "Allocation":
        """Return the model after an online update of the weights and a Newton step on the prior."""
        weights = (1 - learning_rate) * self.weights + learning_rate * (
            totals[:, :-2] + 1 / len(totals)
        )
        gradient = totals[:, -2] / totals[:, -1] - _dirichlet_expectation(self.prior)
        inv_curvature = 1 / _trigamma(self.prior)
        gradient += (
            gradient
            @ inv_curvature
            / (1 / _trigamma(self.prior.sum()) - inv_curvature.sum())
        )
        prior = self.prior + learning_rate * gradient * inv_curvature
        return Allocation(weights, prior if (prior > 0).all() else self.prior)


def fit_lda(
    vectors: DataFrame, vocab_size: int, topics: int, passes: int, seed: int
) -> Allocation:
    """Fit LDA on cached, non-empty `term_counts` vectors, using one bootstrap sample per pass."""
    if topics < 2:
        raise ValueError("At least two topics are needed")
    spark = vectors.sparkSession
    num_partitions = vectors.rdd.getNumPartitions()
    corpus_df = _unpack_term_counts(
        vectors.select("term_counts", F.monotonically_increasing_id().alias("_row"))
    )
    rng = spark._jvm.java.util.Random(seed)
    weights = _sample_initial_values(
        spark, rng.nextLong(), topics * vocab_size
    ).reshape(topics, vocab_size)
    model = Allocation(weights, np.full(topics, 1 / topics))
    steps = 0
    sample_seed = rng.nextLong()
    for _ in range(passes):
        sample_df, sample_seed = (
            corpus_df.sample(True, 1.0, sample_seed),
            rng.nextLong(),
        )
        initial_mixtures = [
            _sample_initial_values(spark, sample_seed + i, topics)
            for i in range(num_partitions)
        ]
        totals = model._totals(sample_df, initial_mixtures)
        if totals.any():
            steps, sample_seed = steps + 1, rng.nextLong()
            model = model._updated(
                totals, (_LEARNING_OFFSET + steps) ** -_LEARNING_DECAY
            )
    return model


def _sample_initial_values(spark: SparkSession, seed: int, count: int) -> np.ndarray:
    """Sample initial values from a low-variance gamma distribution with mean 1."""
    jvm = spark._jvm
    distributions = spark._jvm.breeze.stats.distributions
    seed_array = spark.sparkContext._gateway.new_array(jvm.int, 2)
    seed_array[0], seed_array[1] = struct.unpack(">2i", struct.pack(">Q", seed % 2**64))
    rng = getattr(jvm, "org.apache.commons.math3.random.MersenneTwister")(seed_array)
    gamma = distributions.Gamma(
        _INIT_GAMMA_SHAPE, 1 / _INIT_GAMMA_SHAPE, distributions.RandBasis(rng)
    )
    return np.array(gamma.sample(count).mkString(" ").split(), float)


def _unpack_term_counts(df: DataFrame) -> DataFrame:
    vector = F.unwrap_udt("term_counts")
    array_cols = {"_terms": vector["indices"], "_counts": vector["values"]}
    return df.withColumns(array_cols).drop("term_counts")


def _coalesce_batches(batches: _Batches) -> _Batches:
    buffer, buffer_size = [], 0
    for batch in batches:
        buffer.append(batch)
        buffer_size += len(batch) + len(batch["_terms"].flatten())
        if buffer_size >= _GROUP_COUNTS:
            yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()
            buffer, buffer_size = [], 0
    if buffer_size:
        yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()


def _infer_topic_mixtures(
    likelihoods: np.ndarray,
    counts: np.ndarray,
    prior: np.ndarray,
    initial_mixture: np.ndarray,
) -> np.ndarray:
    """Iterate each mixture to convergence. `likelihoods` has shape (topics, positions, reviews)."""
    result = np.empty((len(prior), counts.shape[1]))
    mixtures = np.broadcast_to(initial_mixture[:, None], result.shape).copy()
    row_indices, active = np.arange(counts.shape[1]), np.ones(counts.shape[1], bool)
    while len(row_indices):
        updated = _exp_digamma(mixtures)
        updated *= np.einsum(
            "tpr,pr->tr",
            likelihoods,
            counts / np.einsum("tpr,tr->pr", likelihoods, updated),
        )
        updated += prior[:, None]
        mixtures -= updated
        converged = active & ~(
            np.abs(mixtures, out=mixtures).sum(0) > _TOLERANCE * len(prior)
        )
        mixtures, converged = updated, np.flatnonzero(converged)
        if len(converged):
            result[:, row_indices[converged]], active[converged] = (
                mixtures[:, converged],
                False,
            )
            active_indices = np.flatnonzero(active)
            # Dropping converged reviews costs about as much as a few iterations, so do it in bulk.
            if len(active_indices) < 0.75 * len(active):
                compacted = (
                    array.take(active_indices, -1)
                    for array in (likelihoods, counts, mixtures, row_indices, active)
                )
                likelihoods, counts, mixtures, row_indices, active = compacted
    return result


def _dirichlet_expectation(concentrations: np.ndarray) -> np.ndarray:
    """Compute E[log X] under the Dirichlet distribution parameterized by each column."""
    return _digamma(concentrations) - _digamma(concentrations.sum(0, keepdims=True))


def _digamma(x: np.ndarray) -> np.ndarray:
    return np.log(x + 5.5) + _digamma_residual(x)


def _exp_digamma(x: np.ndarray) -> np.ndarray:
    result = np.exp(_digamma_residual(x))
    result *= x + 5.5
    return result


def _digamma_residual(x: np.ndarray) -> np.ndarray:
    """Compute `digamma(x) - log(x + 5.5)`.

    Evaluates the asymptotic series at `x + 6`, then subtracts the six recurrence terms.
    """
    inv_square = x + 5.5
    inv_square *= inv_square
    np.reciprocal(inv_square, out=inv_square)
    residual = inv_square * (-1414477 / 67092480)
    for coefficient in (511 / 67584, -127 / 30720, 31 / 8064, -7 / 960, 1 / 24):
        residual += coefficient
        residual *= inv_square
    # The recurrence terms 1/x and 1/(x + 5) combine into one fraction, as do the two inner pairs.
    numerator = x + 5
    denominator = x * numerator
    numerator += x
    for increment in (4, 2, 0):
        residual -= np.divide(numerator, denominator, out=inv_square)
        denominator += increment
    return residual


def _trigamma(x: np.ndarray) -> np.ndarray:
    shifted = x + 50
    series = (
        1 / shifted
        + 1 / (2 * shifted**2)
        + 1 / (6 * shifted**3)
        - 1 / (30 * shifted**5)
    )
    return series + sum(1 / (x + k) ** 2 for k in range(50))
