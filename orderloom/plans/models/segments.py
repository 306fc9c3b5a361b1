"""Supplier segmentation by order recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.amounts import total
from orderloom.plans.models.fitting import STABLE_DIGITS
from orderloom.sources.scratch import materialize

FEATURES = ("log_orders", "log_value", "log_recency")

_SUPPLIERS_PER_PARTITION = 250_000


def cluster_suppliers(orders: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return the RFM features and segment of each supplier with orders, using k-means on the features' z-scores.

    Segments are numbered by ascending order frequency.
    """
    features = orders.groupBy("supplier_id").agg(
        F.log(F.count("*")).alias("log_orders"),
        F.log1p(total(F.abs("order_total_amount")).cast("double") / F.count("*")).alias(
            "log_value"
        ),
        F.max("order_date").alias("last_order"),
    )
    recency_days = F.datediff(orders.agg(F.max("order_date")).scalar(), "last_order")
    features = materialize(
        features.withColumn("log_recency", F.log1p(recency_days)).drop("last_order"),
        "supplier-habits",
    )

    supplier_count, *feature_stats = features.agg(
        F.count("*"), *(F.struct(F.avg(name), F.stddev_pop(name)) for name in FEATURES)
    ).first()
    if supplier_count < 2:
        return features.withColumn("segment", F.lit(0))
    z_scores = [
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(
            FEATURES, map(_round_for_determinism, feature_stats)
        )
    ]
    # K-means initialization samples by row position, so fix the partitioning and sort order for reproducibility.
    training_data = (
        features.repartition(
            2 + supplier_count // _SUPPLIERS_PER_PARTITION, "supplier_id"
        )
        .sortWithinPartitions("supplier_id")
        .select(array_to_vector(F.array(*z_scores)).alias("features"))
    )
    model = KMeans(k=num_segments, seed=1, maxIter=60, tol=0.003).fit(training_data)
    centroids = sorted(
        [round(float(value), STABLE_DIGITS) for value in centroid]
        for centroid in model.clusterCenters()
    )
    distances = F.array(
        *(
            sum((z - coord) ** 2 for z, coord in zip(z_scores, centroid))
            for centroid in centroids
        )
    )
    return features.withColumn(
        "segment", (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
    )


def _round_for_determinism(numbers) -> list[float]:
    return [round(number, 2 * STABLE_DIGITS - 2) for number in numbers]
