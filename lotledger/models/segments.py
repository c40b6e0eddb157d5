"""Dealer segmentation by size, price level and share of multi-unit sales."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.functions.sales import is_priced, revenue_per_unit
from lotledger.runtime import run_concurrently
from lotledger.scratch import materialize

FEATURES = ["log_rows", "mean_log_price", "multi_unit_share"]

# A standard deviation below this is floating-point noise, so the feature is treated as constant.
_MIN_SPREAD = 1e-12


def dealer_features(sales: DataFrame) -> DataFrame:
    """Compute each dealer's three clustering features from its priced sales."""
    return (
        sales.filter(F.isnotnull("dealer_id") & is_priced())
        .groupBy("dealer_id")
        .agg(
            F.log(F.count("*")).alias("log_rows"),
            F.avg(F.log(revenue_per_unit())).alias("mean_log_price"),
            (F.count_if(F.col("units_sold") > 1) / F.count("*")).alias(
                "multi_unit_share"
            ),
        )
    )


def segment_dealers(
    sales: DataFrame, num_segments: int = 5, num_inits: int = 3
) -> DataFrame:
    """Return each dealer's features and ``segment``, using k-means on standardised features.

    k-means can converge to a poor local optimum, so the best of ``num_inits`` runs is used.
    """
    dealers = materialize(dealer_features(sales))
    moments = [F.struct(F.avg(name), F.stddev_pop(name)) for name in FEATURES]
    scaled_columns = {
        f"scaled_{name}": (F.col(name) - mean) / stddev
        for name, (mean, stddev) in zip(
            FEATURES, dealers.agg(*moments).first(), strict=True
        )
        if stddev is not None and stddev > _MIN_SPREAD
    }
    if not scaled_columns:
        return dealers.withColumn("segment", F.lit(0))

    assembler = VectorAssembler(inputCols=list(scaled_columns), outputCol="features")
    feature_vectors = assembler.transform(dealers.withColumns(scaled_columns))

    def fit(seed: int) -> KMeansModel:
        # An init step may find only one new centroid, so fewer steps could leave a cluster empty.
        params = {"seed": seed, "initSteps": num_segments, "maxIter": 50, "tol": 0.01}
        return KMeans(k=num_segments, predictionCol="segment", **params).fit(
            feature_vectors
        )

    models = run_concurrently(
        sales.sparkSession, *(partial(fit, seed) for seed in range(num_inits))
    )
    return (
        max(models, key=_score_clustering)
        .transform(feature_vectors)
        .select("dealer_id", *FEATURES, "segment")
    )


def _score_clustering(model: KMeansModel) -> tuple[int, float]:
    """Return a sort key that prefers more non-empty clusters, then lower training cost."""
    return (
        sum(size > 0 for size in model.summary.clusterSizes),
        -model.summary.trainingCost,
    )
