"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

import operator
from functools import partial, reduce

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.concurrency import run_in_parallel
from martwright.models.star import open_star
from martwright.operators.frames import literal_frame
from martwright.registry import job
from martwright.reports.customers import RFM_MEASURES, rfm_measures
from martwright.storage.scratch import materialize
from martwright.storage.warehouse import Warehouse

NUM_SEGMENTS = 5

# K-means can converge to a poor local optimum, so fit with several seeds and keep the best model.
_SEEDS = (1, 2, 3)


def fit_segments(rfm_df: DataFrame, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Fit k-means on the RFM measures and return one row per ``segment`` and ``measure``.

    The measures are heavy-tailed, so they are log-transformed and standardized before clustering.
    Each row holds the cluster ``centre`` and the ``mean`` and ``spread`` used for standardization.
    """
    log_cols = [_log_transform(measure) for measure in RFM_MEASURES]
    row_count, means, stddevs = rfm_df.agg(
        F.count("*"),
        F.array(*[F.zeroifnull(F.avg(col)) for col in log_cols]),
        F.array(
            *[F.coalesce(F.nullifzero(F.stddev_pop(col)), F.lit(1)) for col in log_cols]
        ),
    ).first()
    scaled_cols = [
        (col - mean) / stddev for col, mean, stddev in zip(log_cols, means, stddevs)
    ]
    features_df = rfm_df.select(
        array_to_vector(F.array(*scaled_cols)).alias("features")
    )

    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(k=num_segments, seed=seed, maxIter=100, tol=5e-3).fit(features_df)

    centroids = [[0.0] * len(RFM_MEASURES)]
    if row_count:
        models = run_in_parallel(
            rfm_df.sparkSession, *[partial(fit_kmeans, seed) for seed in _SEEDS]
        )
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        centroids = sorted(
            centroid.tolist() for centroid in best_model.clusterCenters()
        )
    rows = [
        (segment, *measure_stats)
        for segment, centroid in enumerate(centroids)
        for measure_stats in zip(RFM_MEASURES, centroid, means, stddevs)
    ]
    schema = "segment bigint, measure string, centre double, mean double, spread double"
    return literal_frame(rfm_df.sparkSession, rows, schema)


def nearest_segment(model_df: DataFrame) -> Column:
    """Return an expression for a customer's nearest segment in a :func:`fit_segments` model."""
    squared_diffs: dict[int, list[Column]] = {}
    for row in model_df.collect():
        diff = (_log_transform(row.measure) - row.mean) / row.spread - row.centre
        squared_diffs.setdefault(row.segment, []).append(diff * diff)
    distances = [
        F.struct(
            reduce(operator.add, terms).alias("distance"),
            F.lit(segment).alias("segment"),
        )
        for segment, terms in squared_diffs.items()
    ]
    return F.array_min(F.array(*distances))["segment"].cast("bigint")


@job
def learn_customer_segments(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Cluster buyers into five segments and save the model for scoring new buyers."""
    rfm_df = materialize(
        rfm_measures(open_star(spark, source_dir).agg_customer_lifetime)
    )
    model_df = Warehouse(spark, warehouse_dir).replace(
        "learned.segments", fit_segments(rfm_df)
    )
    return rfm_df.withColumn("segment", nearest_segment(model_df))


def _log_transform(measure: str) -> Column:
    return F.log1p(F.greatest(measure, F.lit(0)))
