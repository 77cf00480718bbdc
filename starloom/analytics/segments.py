"""Zip code segmentation by product mix, using k-means weighted by fact row count.

Multiple initializations (starts) run together. Each iteration is a single Spark aggregation over
all zip codes, and only centroids are collected. Centroids are ratios of exact counts and seeding
uses hash-based sampling, so the segments do not depend on how the data is partitioned.
"""

import json
import logging
from collections.abc import Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.hierarchy import Hierarchy
from starloom.operators.locations import ZIP
from starloom.scaling import materialize

# A start has converged when no centroid coordinate moves by more than this.
CONVERGENCE_TOLERANCE = 1e-4

log = logging.getLogger(__name__)


class Segmentation(NamedTuple):
    """Segment assignments per zip code, and centroids as each feature product's share of facts."""

    zips: DataFrame
    centres: DataFrame
    converged: bool


class _KMeansStep(NamedTuple):
    """One iteration's input ``centres`` and the resulting cluster ``means`` and ``weights``."""

    centres: np.ndarray
    means: np.ndarray
    weights: np.ndarray

    @property
    def is_settled(self) -> bool:
        return np.allclose(self.means, self.centres, rtol=0, atol=CONVERGENCE_TOLERANCE)

    @property
    def explained(self) -> float:
        """Explained sum of squares. The k-means cost is a constant minus this value."""
        return float((self.weights * self.means.T**2).sum())


def segment_zip_codes(
    facts: DataFrame,
    locations: Hierarchy,
    k: int = 4,
    num_features: int = 20,
    starts: int = 16,
    max_iterations: int = 300,
) -> Segmentation:
    """Cluster zip codes by their share of fact rows for each of the most frequent products.

    Uses the lowest-cost start. If it has not converged, logs a warning and ``converged`` is false.
    """
    counts = materialize(
        locations.lift(facts, zip_id=ZIP).groupBy("zip_id", "product_id").count()
    )
    product_counts = counts.groupBy("product_id").agg(F.sum("count").alias("facts"))
    top_products = product_counts.orderBy(F.desc("facts"), "product_id").take(
        num_features
    )
    products = [row.product_id for row in top_products]
    vectors = materialize(_build_feature_vectors(counts, products))

    steps = _run_kmeans(
        vectors, _init_centroids(vectors, k, starts), len(products), max_iterations
    )
    best = max(
        steps, key=lambda step: step.explained, default=_KMeansStep(*np.empty((3, 0)))
    )
    if not best.is_settled:
        log.warning("the zip code segments have not converged")

    centroid = _centroids_literal([best.means])[0][F.col("segment")]
    assignments = _assign_clusters(vectors, [best.centres]).withColumn(
        "centre", centroid
    )
    shares = F.map_from_arrays(F.lit(products).cast("array<string>"), "centre")
    distance_sql = f"sqrt({_squared_distance_sql('centre')}) AS distance"
    distinct_centroids = assignments.select("segment", "centre").distinct()
    return Segmentation(
        assignments.selectExpr("zip_id", "fact_rows", "segment", distance_sql),
        distinct_centroids.select(
            "segment", F.explode(shares).alias("product_id", "share")
        ),
        best.is_settled,
    )


def _build_feature_vectors(counts: DataFrame, products: list[str]) -> DataFrame:
    """Build each zip code's vectors of per-product fact counts (``bought``) and ``shares``."""
    feature_index = (
        F.array_position(F.lit(products).cast("array<string>"), F.col("product_id")) - 1
    )
    counts_sql = ", ".join(
        f"sum(if(feature = {i}, count, 0))" for i in range(len(products))
    )
    return (
        counts.withColumn("feature", feature_index)
        .groupBy("zip_id")
        .agg(
            F.expr("sum(count) AS fact_rows"),
            F.expr(f"cast(array({counts_sql}) AS array<bigint>) AS bought"),
        )
        .withColumn("shares", F.expr("transform(bought, facts -> facts / fact_rows)"))
    )


def _init_centroids(vectors: DataFrame, k: int, starts: int) -> list[np.ndarray]:
    """Choose ``k`` k-means++ centroids per start, or fewer if there are fewer distinct vectors.

    For weighted sampling, each zip code draws an exponential variate with its sampling weight as
    the rate, and the smallest draw is selected.
    """
    seeds: list[list] = [[] for _ in range(starts)]
    for round_no in range(k):
        uniform_sql = f"(pmod(xxhash64(zip_id, start, {round_no}), 4294967296) + 0.5D) / 4294967296"
        sampled = (
            _assign_clusters(vectors, [np.array(centroids) for centroids in seeds])
            .withColumn("odds", F.expr("fact_rows * coalesce(array_min(distances), 1)"))
            .withColumn("wait", F.expr(f"try_divide(-ln({uniform_sql}), odds)"))
            .groupBy("start")
            .agg(F.expr("min(if(wait IS NULL, NULL, (wait, shares))).shares AS shares"))
        )
        for start, shares in sampled.dropna().collect():
            seeds[start].append(shares)
    return [np.array(centroids) for centroids in seeds if centroids]


def _run_kmeans(
    vectors: DataFrame, seeds: list[np.ndarray], num_features: int, max_iterations: int
) -> list[_KMeansStep]:
    """Return the final step of each start. A start stops early if a cluster would become empty."""
    steps = _step(vectors, seeds, num_features)
    active = range(len(steps))
    for _ in range(max_iterations):
        active = [start for start in active if not steps[start].is_settled]
        if not active:
            break
        updates = zip(
            active,
            _step(vectors, [steps[start].means for start in active], num_features),
        )
        active = []
        for start, step in updates:
            if len(step.means) == len(step.centres):
                steps[start] = step
                active.append(start)
    return steps


def _step(
    vectors: DataFrame, centroids: list[np.ndarray], num_features: int
) -> list[_KMeansStep]:
    """Run one k-means assignment and update step for each set of centroids."""
    shares_sql = ", ".join(
        f"sum(bought[{i}]) / sum(fact_rows)" for i in range(num_features)
    )
    clusters = _assign_clusters(vectors, centroids).groupBy("start", "segment")
    stats = sorted(
        clusters.agg(F.expr(f"array({shares_sql})"), F.sum("fact_rows")).collect()
    )
    return [
        _KMeansStep(centroids[start], *map(np.array, zip(*(row[2:] for row in rows))))
        for start, rows in groupby(stats, lambda row: row.start)
    ]


def _assign_clusters(vectors: DataFrame, centroids: Sequence[np.ndarray]) -> DataFrame:
    """Compute squared ``distances`` and the nearest centroid for each zip code and ``start``."""
    distances_sql = f"transform(centres, centre -> {_squared_distance_sql('centre')})"
    return (
        vectors.select(
            "*", F.posexplode(_centroids_literal(centroids)).alias("start", "centres")
        )
        .withColumn("distances", F.expr(distances_sql))
        .withColumn(
            "segment",
            F.expr("int(array_position(distances, array_min(distances)) - 1)"),
        )
    )


def _centroids_literal(centroids: Sequence[np.ndarray]) -> Column:
    centroids_json = json.dumps([matrix.tolist() for matrix in centroids])
    return F.from_json(F.lit(centroids_json), "array<array<array<double>>>")


def _squared_distance_sql(centroid_col: str) -> str:
    diffs_sql = f"zip_with(shares, {centroid_col}, (own, other) -> own - other)"
    return f"aggregate({diffs_sql}, 0D, (total, gap) -> total + gap * gap)"
