"""Buyer segmentation by recency, frequency and monetary value (RFM)."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from forecourt.defaults import REPORT_DATE
from forecourt.reports.buyers import buyer_activity
from forecourt.sources.exports import open_shop
from forecourt.sources.scratch import materialize_measured


def buyer_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = REPORT_DATE,
    num_segments: int = 5,
) -> DataFrame:
    """Return each buyer's activity and k-means ``segment``, numbered from lowest to highest spend.

    The three features are log-transformed and standardized, so that neither revenue nor the walk-in
    account dominates the distances.
    """
    log_features = {
        name: log1p(greatest(name, lit(0)))
        for name in ("recency_days", "order_count", "revenue")
    }
    activity, stats = materialize_measured(
        buyer_activity(open_shop(spark, data_dir), as_of),
        **{f"mean_{name}": avg(value) for name, value in log_features.items()},
        **{
            f"deviation_{name}": stddev_pop(value)
            for name, value in log_features.items()
        },
    )
    if not any(stats[f"deviation_{name}"] for name in log_features):
        return activity.withColumn("segment", lit(0))

    scaled_features = [
        (value - stats[f"mean_{name}"]) / (stats[f"deviation_{name}"] or 1.0)
        for name, value in log_features.items()
    ]
    # The block solver fails when there are fewer distinct points than clusters.
    k_means = KMeans(k=num_segments, seed=7, maxIter=40, tol=0.01, solver="row")
    model = k_means.fit(
        activity.select(array_to_vector(array(*scaled_features)).alias("features"))
    )
    centroids = sorted(
        (centroid.tolist() for centroid in model.clusterCenters()),
        key=lambda centroid: centroid[-1],
    )

    candidates = (
        struct(
            sum(
                (feature - coordinate) ** 2
                for feature, coordinate in zip(scaled_features, centroid)
            ).alias("distance"),
            lit(segment_id).alias("segment"),
        )
        for segment_id, centroid in enumerate(centroids)
    )
    return activity.withColumn("segment", array_min(array(*candidates))["segment"])
