"""Behavioural customer clustering: k-means on the standardised logarithms of recency, frequency and spend (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.plans.customers import rfm_metrics
from orderloom.sources.scratch import keep

_RFM_FEATURES = ("recency_days", "frequency", "monetary")


def cluster_customers(
    facts: DataFrame, num_clusters: int = 5, seed: int = 7
) -> DataFrame:
    """Return each buyer's RFM metrics and ``cluster_id``. Clusters are numbered by ascending mean log spend."""
    rfm = keep(rfm_metrics(facts))
    log_features = [
        F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0)))
        for name in _RFM_FEATURES
    ]
    means, stddevs = rfm.agg(
        F.array(*map(F.avg, log_features)), F.array(*map(F.stddev_pop, log_features))
    ).first()
    if not any(stddevs):
        return rfm.withColumn("cluster_id", F.lit(0))

    scaled = [
        (value - mean) / stddev if stddev else F.lit(0.0)
        for value, mean, stddev in zip(log_features, means, stddevs)
    ]
    training = rfm.withColumn("features", array_to_vector(F.array(*scaled)))
    model = KMeans(k=num_clusters, seed=seed, maxIter=100, tol=0.01).fit(training)
    centroid_spend = [
        centroid[_RFM_FEATURES.index("monetary")] for centroid in model.clusterCenters()
    ]
    clusters_by_spend = sorted(
        range(len(centroid_spend)), key=centroid_spend.__getitem__
    )
    cluster_id = (
        F.array_position(F.lit(clusters_by_spend), F.col("prediction")) - 1
    ).cast("int")
    return model.transform(training).select(
        *rfm.columns, cluster_id.alias("cluster_id")
    )
