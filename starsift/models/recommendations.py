"""Item-based product recommendations from co-occurrence in customers' review sequences.

Each product has weighted edges to the products its reviewers reviewed shortly before or after it.
A popularity prior smooths the weights of products with little data. Only nearby reviews in a
sequence are paired, so fitting is linear in the number of reviews per customer.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.columns import comparable, sums
from starsift.functions.ratings import sentiment_label
from starsift.models.shortlists import ProductShares, shortlists
from starsift.operators.lookups import broadcast_if_small
from starsift.operators.ranking import rank_by_frequency, top_per_group
from starsift.operators.running_totals import with_preceding_totals
from starsift.operators.skew import join_lookup
from starsift.plans.selection import drop_incomplete
from starsift.sources.scratch import materialize

_PAIR = ["user_id", "parent_asin"]
_LEAD = ["product", "next"]
# Each additional pass divides the minimum edge weight by this factor.
_DEEPENING = 16


@dataclass(frozen=True)
class Recommender:
    """A fitted model: customer history (`reviewed`), `products` and co-occurrence edges (`leads`).

    A `product` id is its popularity rank. `doubt` is the weight of its popularity prior, which is
    spread over all products by their `share` of the reviews. The remaining weight goes to its
    edges, of which the top `neighbours` are flagged as `strong`.
    """

    reviewed: DataFrame
    products: DataFrame
    leads: DataFrame
    neighbours: int

    def recommend(self, n: int = 10) -> DataFrame:
        """Return the `n` highest-scoring unreviewed products for each customer.

        The ranking reflects all edges, but weak edges are looked up only if they can change it.
        """
        candidates = reduce(DataFrame.unionByName, self._shortlists(n))
        has_lookups = F.size("lookups") > 0
        lookups = candidates.select("user_id", F.inline("lookups"))
        weak_edges = broadcast_if_small(
            self.leads.filter(~F.col("strong")).select(*_LEAD, "lead")
        )
        weak_scores = lookups.join(weak_edges, _LEAD).select(
            "user_id", "next", F.col("lead").alias("score")
        )
        scores = candidates.filter(has_lookups).select(
            "user_id", F.inline("contenders")
        )
        scores = scores.unionByName(weak_scores).repartition("user_id")
        scores = scores.groupBy("user_id", F.col("next").alias("product")).agg(
            *sums("score")
        )
        reranked = top_per_group(
            scores, ["user_id"], [comparable("score").desc(), "product"], n
        )
        resolved = _explode_top_n(
            candidates.filter(~has_lookups), F.col("contenders.next"), n
        )
        return self._named(resolved.unionByName(reranked.drop("score")))

    def most_popular(self, n: int = 10) -> DataFrame:
        """Return each customer's `n` unreviewed products with the most reviewers, as a baseline."""
        customers = self.reviewed.groupBy("user_id").agg(
            F.collect_list("product").alias("own")
        )
        max_rank = F.least(F.size("own") + n, F.lit(self.products.count())) - 1
        return self._named(
            _explode_top_n(
                customers, F.array_except(F.sequence(F.lit(0), max_rank), "own"), n
            )
        )

    def _shortlists(self, n: int) -> Iterator[DataFrame]:
        """Yield each pass's shortlists, retrying unresolved customers with weaker edges included."""
        # N reviews yield fewer than sqrt(2N) distinct shares, so these are safe to collect.
        share_runs = self.products.groupBy("share").agg(
            (F.max("product") + 1).alias("end")
        )
        share_runs = share_runs.toArrow().sort_by("end")
        shares = ProductShares(
            share_runs["end"].to_numpy(), share_runs["share"].to_numpy()
        )
        pending = self.reviewed
        depth = max(self.neighbours, 1)
        while True:
            candidates = materialize(
                shortlists(self._sources(pending, depth), shares, n), "shortlists"
            )
            yield candidates
            unresolved = candidates.filter("open").select("user_id")
            if unresolved.isEmpty():
                return
            pending = pending.join(
                broadcast_if_small(unresolved), "user_id", "left_semi"
            )
            pending = materialize(pending, "waiting")
            depth = depth * _DEEPENING

    def _sources(self, reviewed: DataFrame, depth: int) -> DataFrame:
        """Add each product's edges that are strong or weigh at least `1 / depth` (up to `depth`)."""
        source_products = reviewed.groupBy("product").agg(
            F.count("*").alias("reviewers")
        )
        source_products = materialize(
            source_products.join(self.products, "product"), "wanted"
        )
        is_included = F.col("strong") | (F.col("lead") * depth >= 1)
        edges = self.leads.join(
            broadcast_if_small(source_products.select("product")),
            "product",
            "left_semi",
        )
        edges = edges.groupBy("product").agg(
            F.collect_list(F.when(is_included, F.struct("next", "count"))).alias(
                "leads"
            ),
            F.min(
                F.when(~is_included, F.struct(-F.col("count"), "next", "count"))
            ).alias("rest"),
        )
        lookup = source_products.join(edges, "product", "left").select(
            "product",
            "reviewers",
            "doubt",
            "unit",
            F.col("leads.next").alias("nexts"),
            F.col("leads.count").alias("counts"),
            F.coalesce("rest.count", F.lit(0)).alias("rest"),
            F.coalesce("rest.next", F.lit(0)).alias("rest_next"),
        )
        lookup = materialize(lookup, "followed-leads")
        return join_lookup(reviewed, lookup, ["product"], "reviewers").drop("reviewers")

    def _named(self, recommendations: DataFrame) -> DataFrame:
        asin_lookup = broadcast_if_small(self.products.select("product", "parent_asin"))
        return recommendations.join(asin_lookup, "product").select(
            "user_id", "place", "parent_asin"
        )


def fit_recommender(
    reviews: DataFrame,
    window: int = 5,
    neighbours: int = 50,
    prior_pairs: float = 100.0,
) -> Recommender:
    """Fit a recommender on all reviews with a customer and a product, including unrated ones.

    Two products co-occur if they are at most `window` positions apart in a customer's sequence.
    `prior_pairs` is the pseudocount of the popularity prior. Each product's top `neighbours` edges
    are evaluated first, which affects performance but not the recommendations.
    """
    first_reviews = (
        drop_incomplete(reviews, _PAIR)
        .groupBy(*_PAIR)
        .agg(F.min("timestamp").alias("time"))
    )
    first_reviews = materialize(
        first_reviews.withColumn("one", F.lit(1)), "first-reviews"
    )
    popularity = first_reviews.groupBy("parent_asin").agg(
        F.count("*").alias("reviewers")
    )
    ranked = rank_by_frequency(popularity, "reviewers", "parent_asin").select(
        "parent_asin",
        F.col("keys_ahead").cast("int").alias("product"),
        (F.col("reviewers") / max(first_reviews.count(), 1)).alias("share"),
    )
    ranked = materialize(ranked, "ranked")
    sequences = with_preceding_totals(
        first_reviews, ["user_id"], ["time", "parent_asin"], {"position": "one"}
    )
    sequences = sequences.join(broadcast_if_small(ranked.drop("share")), "parent_asin")
    reviewed = materialize(
        sequences.select("user_id", "product", "position"), "reviewed"
    )

    position = F.col("position")
    preceding = F.array_remove(
        F.sequence(F.greatest(position - window, F.lit(0)), position), position
    )
    successors = reviewed.withColumn(
        "position", F.explode(preceding)
    ).withColumnRenamed("product", "next")
    reversed_pair = F.struct(
        F.col("next").alias("product"), F.col("product").alias("next")
    )
    symmetric_pairs = F.inline(F.array(F.struct(*_LEAD), reversed_pair))
    pairs = (
        reviewed.join(successors, ["user_id", "position"])
        .select(symmetric_pairs)
        .groupBy(*_LEAD)
    )
    pairs = materialize(pairs.agg(F.count("*").cast("int").alias("count")), "pairs")

    smoothed_total = F.coalesce("count", F.lit(0)) + prior_pairs
    products = ranked.join(
        pairs.groupBy("product").agg(*sums("count")), "product", "left"
    )
    products = products.withColumns(
        {"doubt": prior_pairs / smoothed_total, "unit": 1 / smoothed_total}
    )
    products = materialize(products.drop("count"), "products")

    sort_key = F.struct(-F.col("count"), "next")
    cutoffs = top_per_group(
        pairs, ["product"], [F.desc("count"), "next"], neighbours + 1
    )
    cutoffs = cutoffs.filter(F.col("place") > neighbours).select(
        "product", sort_key.alias("first_weak")
    )
    product_stats = materialize(
        products.select("product", "unit").join(cutoffs, "product", "left"), "cuts"
    )
    edges = pairs.join(broadcast_if_small(product_stats), "product").select(
        *pairs.columns,
        (F.col("count") * F.col("unit")).alias("lead"),
        F.coalesce(sort_key < F.col("first_weak"), F.lit(True)).alias("strong"),
    )
    return Recommender(
        reviewed.drop("position"), products, materialize(edges, "leads"), neighbours
    )


def with_hits(recommendations: DataFrame, later_reviews: DataFrame) -> DataFrame:
    """Add `hit`, true if the customer has a positive review of the product in `later_reviews`."""
    positives = later_reviews.filter(sentiment_label() == 1).select(*_PAIR).distinct()
    positives = broadcast_if_small(
        materialize(positives.withColumn("hit", F.lit(True)), "liked")
    )
    joined = recommendations.join(positives, _PAIR, "left")
    return joined.select(
        *recommendations.columns, F.col("hit").isNotNull().alias("hit")
    )


def _explode_top_n(customers: DataFrame, ranked_products: Column, n: int) -> DataFrame:
    """Explode each customer's first `n` ranked products into rows with a 1-based `place`."""
    exploded = F.posexplode(F.slice(ranked_products, 1, n)).alias("place", "product")
    return customers.select("user_id", exploded).withColumn("place", F.col("place") + 1)
