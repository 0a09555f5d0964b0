"""Predict 90-day repurchase and customer value with models trained on earlier cutoffs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.money import total_amount
from martwright.functions.times import literal_date, utc_date
from martwright.learning.logistic import LogisticModel
from martwright.learning.value import fit_value_model, predicted_value
from martwright.models.orders import purchases
from martwright.models.star import open_star
from martwright.registry import job
from martwright.storage.scratch import materialize
from martwright.storage.warehouse import Warehouse

CUTOFF = date(2026, 1, 31)
HORIZON_DAYS = 90

# Half-life of the exponentially decayed order count (the ``pace`` feature).
PACE_HALF_LIFE_DAYS = 180

REPURCHASE_MODEL = LogisticModel(
    numeric=(
        "recency",
        "tenure",
        "orders",
        "orders_90d",
        "orders_365d",
        "order_value",
        "is_repeat",
    )
)


def build_buyer_examples(orders: DataFrame, cutoff: date) -> DataFrame:
    """Build features and labels for each buyer at the cutoff and at each full horizon before it.

    Rows with ``horizons_back`` above 0 are for training, and their label windows end by the cutoff.
    Rows with 0 are for scoring. Only the last three columns, the labels, use later orders.
    """
    horizons_back = F.explode(
        F.expr(f"sequence(0, greatest(ceil(age / {HORIZON_DAYS}), 0))")
    )
    days_to_cutoff = F.datediff(literal_date(cutoff), utc_date("order_timestamp"))
    age = F.col("age")
    is_past = age > 0
    order_count = F.count_if(age > 0)
    avg_order_value = F.try_divide(
        total_amount("net_amount", where=is_past), order_count
    )
    return (
        purchases(orders)
        .select("customer_email", "net_amount", days_to_cutoff.alias("age"))
        .withColumn("horizons_back", horizons_back)
        .withColumn("age", age - F.col("horizons_back") * HORIZON_DAYS)
        .filter(age > -HORIZON_DAYS)
        .groupBy("customer_email", "horizons_back")
        .agg(
            F.log1p(F.min(F.when(is_past, age)) / 30).alias("recency"),
            F.log1p(F.max(F.when(is_past, age)) / 30).alias("tenure"),
            F.log1p(order_count).alias("orders"),
            F.log1p(F.count_if(age.between(1, 90))).alias("orders_90d"),
            F.log1p(F.count_if(age.between(1, 365))).alias("orders_365d"),
            F.log1p(F.greatest(avg_order_value, F.lit(0.0))).alias("order_value"),
            (order_count > 1).alias("is_repeat"),
            order_count.alias("order_count"),
            F.sum(F.when(is_past, F.pow(0.5, age / PACE_HALF_LIFE_DAYS))).alias("pace"),
            F.max(~is_past).alias("bought_again"),
            F.count_if(~is_past).alias("next_orders"),
            total_amount("net_amount", where=~is_past).alias("actual_revenue"),
        )
        .filter(F.col("recency").isNotNull())
    )


@job
def learn_repurchase(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Return each buyer's 90-day repurchase probability as of the cutoff, and the actual outcome."""
    examples = materialize(
        build_buyer_examples(open_star(spark, source_dir).stg_orders, cutoff)
    )
    weights = REPURCHASE_MODEL.fit(
        examples.filter("horizons_back > 0"), F.col("bought_again")
    )
    stored_weights = Warehouse(spark, warehouse_dir).replace(
        "learned.repurchase", weights
    )
    scored = REPURCHASE_MODEL.score(
        examples.filter("horizons_back = 0"), stored_weights
    )
    return scored.select("customer_email", "probability", "bought_again")


@job
def learn_customer_value(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Return each buyer's predicted and actual revenue for the 90 days starting at the cutoff."""
    examples = materialize(
        build_buyer_examples(open_star(spark, source_dir).stg_orders, cutoff)
    )
    model = fit_value_model(examples.filter("horizons_back > 0"))
    stored_model = Warehouse(spark, warehouse_dir).replace(
        "learned.customer_value", model
    )
    predicted_revenue = predicted_value(stored_model).alias("predicted_revenue")
    return examples.filter("horizons_back = 0").select(
        "customer_email", predicted_revenue, "actual_revenue"
    )
