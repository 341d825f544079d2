"""Customer segmentation by order recency, frequency and volume."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, lit, log1p, stddev_pop

from tillhouse.plans.orders import buyer_totals
from tillhouse.runtime import materialize

FEATURE_COLUMNS = ("recency_days", "orders_count", "line_count")


def segment_customers(
    order_items: DataFrame, orders: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Return each buyer's features and k-means ``segment``, numbered from 0.

    The features are long-tailed, so they are log-transformed and standardized before clustering.
    They are small integers that many buyers share, so training on distinct points weighted by
    buyer count optimizes the same objective with far fewer rows.
    """
    buyers = materialize(
        buyer_totals(order_items, orders).select("customer_id", *FEATURE_COLUMNS)
    )
    log_features = [log1p(name) for name in FEATURE_COLUMNS]
    means, stddevs = buyers.agg(
        array(*map(avg, log_features)), array(*map(stddev_pop, log_features))
    ).first()
    if not any(stddevs):
        return buyers.withColumn("segment", lit(0))

    scaled = [
        (col - mean) / (stddev or 1.0)
        for col, mean, stddev in zip(log_features, means, stddevs, strict=True)
    ]
    features = array_to_vector(array(*scaled))
    points = (
        buyers.groupBy(*FEATURE_COLUMNS)
        .count()
        .orderBy(*FEATURE_COLUMNS)
        .withColumn("features", features)
    )
    model = KMeans(
        k=num_segments, seed=seed, weightCol="count", predictionCol="segment", tol=0.01
    ).fit(points)
    return model.transform(buyers.withColumn("features", features)).drop("features")
