"""Predict a buyer's future revenue as their run rate times a factor fitted on similar buyers.

The run rate is the buyer's recent order rate times their typical order value. Buyers are banded by
recency and frequency, and each band's factor is fitted on its subsequent order count. Subsequent
order amounts only set a global scale, so outliers cannot reorder the bands and need no clipping.
Predictions are proportional to spend, so the model suits trade accounts and one-time guests alike.
Fitting is a simple aggregation, so it cannot fail to converge.
"""

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.operators.frames import literal_frame

# Pseudo-counts that shrink small-sample estimates toward the global average: orders for a buyer's
# order value, and buyers for a band's factor.
_PRIOR_ORDERS = 3
_PRIOR_BUYERS = 10


def fit_value_model(train_df: DataFrame) -> DataFrame:
    """Fit a ``factor`` per ``band`` and return it with the global ``usual_value``.

    The row with a null band holds the fallback factor for unseen bands. Bands are log-scaled, so
    there are at most a few hundred of them.
    """
    (global_mean,) = train_df.agg(F.zeroifnull(F.avg("order_value"))).first()
    estimated_revenue = F.col("next_orders") * _typical_value(global_mean)
    bands = (
        train_df.groupBy(_band().alias("band"))
        .agg(
            F.sum("actual_revenue").alias("revenue"),
            F.sum(estimated_revenue).alias("ordered"),
            F.sum(_run_rate(global_mean)).alias("run_rate"),
            F.count("*").alias("buyers"),
        )
        .collect()
    )
    factors = {None: 0.0}
    run_rate = sum(band.run_rate for band in bands)
    ordered = sum(band.ordered for band in bands)
    if run_rate and ordered:
        scale = max(sum(band.revenue for band in bands), 0) / ordered
        baseline = ordered / run_rate
        factors[None] = scale * baseline
        prior = _PRIOR_BUYERS * run_rate / sum(band.buyers for band in bands)
        for band in bands:
            factors[band.band] = (
                scale * (band.ordered + prior * baseline) / (band.run_rate + prior)
            )
    return literal_frame(
        train_df.sparkSession,
        [(band, factor, global_mean) for band, factor in factors.items()],
        "band string, factor double, usual_value double",
    )


def predicted_value(model_df: DataFrame) -> Column:
    """Return an expression that scores a buyer using a :func:`fit_value_model` model."""
    rows = model_df.collect()
    factors = {row.band: row.factor for row in rows}
    factor = F.lit(factors.pop(None))
    if factors:
        factor_map = F.create_map(*map(F.lit, chain(*factors.items())))
        factor = F.coalesce(F.try_element_at(factor_map, _band()), factor)
    return factor * _run_rate(rows[0].usual_value)


def _band() -> Column:
    return F.concat_ws("/", F.floor(F.col("recency") * 2), F.floor(F.col("orders") * 2))


def _typical_value(global_mean: float) -> Column:
    buyer_weight = F.col("order_count") / (F.col("order_count") + _PRIOR_ORDERS)
    return F.expm1(
        buyer_weight * F.col("order_value") + (1 - buyer_weight) * global_mean
    )


def _run_rate(global_mean: float) -> Column:
    return F.col("pace") * _typical_value(global_mean)
