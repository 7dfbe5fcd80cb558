"""K-means clustering of cities into climate types."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Row

from skyledger.functions.columns import alias_exprs
from skyledger.functions.geo import length
from skyledger.functions.numbers import exact_mean
from skyledger.scratch import materialize

log = logging.getLogger(__name__)

_MEASURES = ("temperature", "humidity", "pressure", "wind_speed")
_MEAN_COLUMNS = [f"mean_{measure}" for measure in _MEASURES]
_MAX_INIT_ATTEMPTS = 10


@dataclass(frozen=True)
class ClimateClusters:
    """Clustering result: each city's profile and cluster_id, and each cluster's size and centroid by cluster_id."""

    cities: DataFrame
    clusters: list[Row]


def cluster_cities_by_climate(
    aggregates: DataFrame, n_clusters: int = 4
) -> ClimateClusters:
    """Cluster cities by their standardized long-term means. Clusters are numbered in order of minimum city_id."""
    profiles = materialize(
        aggregates.groupBy("city_id").agg(
            *alias_exprs(
                **{
                    f"mean_{measure}": f"double({exact_mean(f'avg_{measure}')})"
                    for measure in _MEASURES
                }
            )
        )
    )
    scaled_profiles = profiles.select(
        "*", *alias_exprs(**_build_z_score_exprs(profiles))
    )
    distances = ", ".join(
        length(
            *(f"{measure} - ({value}D)" for measure, value in zip(_MEASURES, centroid))
        )
        for centroid in _fit_centroids(scaled_profiles, n_clusters)
    )
    assignments = scaled_profiles.select(
        "*",
        *alias_exprs(
            nearest=f"array_position(array({distances}), array_min(array({distances})))"
        ),
    )

    cluster_stats = assignments.groupBy("nearest").agg(
        *alias_exprs(
            lowest_city_id="min(city_id)",
            cities="count(*)",
            **{mean: f"avg({mean})" for mean in _MEAN_COLUMNS},
        )
    )
    summary = sorted(
        cluster_stats.collect(), key=lambda cluster: cluster.lowest_city_id
    )
    for cluster_id, cluster in enumerate(summary):
        log.info(
            "climate type %d: %d cities around %s",
            cluster_id,
            cluster.cities,
            {m: cluster[m] for m in _MEAN_COLUMNS},
        )
    cluster_order = f"CAST(array({', '.join(str(cluster.nearest) for cluster in summary)}) AS array<bigint>)"
    cluster_id = f"int(array_position({cluster_order}, nearest) - 1) AS cluster_id"
    return ClimateClusters(
        assignments.selectExpr("city_id", *_MEAN_COLUMNS, cluster_id), summary
    )


def _build_z_score_exprs(profiles: DataFrame) -> dict[str, str]:
    statistics = profiles.selectExpr(
        *(
            f"struct(avg({m}), stddev_pop({m}), min({m}) < max({m}))"
            for m in _MEAN_COLUMNS
        )
    )
    return {
        measure: f"(mean_{measure} - ({mean}D)) / {stddev}D" if has_variance else "0D"
        for measure, (mean, stddev, has_variance) in zip(_MEASURES, statistics.first())
    }


def _fit_centroids(scaled_profiles: DataFrame, n_clusters: int) -> list[list[float]]:
    distinct_profiles = scaled_profiles.groupBy(*_MEASURES).agg(
        *alias_exprs(cities="count(*)")
    )
    sample_rows = distinct_profiles.select(*_MEASURES).take(n_clusters + 1)
    if len(sample_rows) <= n_clusters:
        return [list(profile) for profile in sample_rows] or [[0.0] * len(_MEASURES)]

    features = VectorAssembler(
        inputCols=list(_MEASURES), outputCol="features"
    ).transform(distinct_profiles)
    # An initialization occasionally leaves a cluster empty, so retry with a different seed.
    for seed in range(_MAX_INIT_ATTEMPTS):
        model = KMeans(k=n_clusters, seed=seed, weightCol="cities", maxIter=100).fit(
            features
        )
        if sum(size > 0 for size in model.summary.clusterSizes) == n_clusters:
            return [centroid.tolist() for centroid in model.clusterCenters()]
    raise RuntimeError(
        f"none of {_MAX_INIT_ATTEMPTS} starts gave {n_clusters} clusters"
    )
