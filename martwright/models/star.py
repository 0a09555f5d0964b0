"""Star schema models and the dependencies between them."""

from collections.abc import Callable
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from martwright.models import aggregates, customers, orders, staging
from martwright.models.calendar import build_date_dimension
from martwright.settings import Settings
from martwright.sources.parquet import read_source
from martwright.sources.raw import raw_name, sound_rows
from martwright.storage.scratch import materialize
from martwright.storage.warehouse import Snapshot, Warehouse

# Published models and their namespaces, in dependency order.
LAYERS = {
    "stg_customers": "staging",
    "stg_tier_history": "staging",
    "stg_orders": "staging",
    "stg_web_events": "staging",
    "dim_date": "marts",
    "dim_customer": "marts",
    "fct_orders": "marts",
    "agg_revenue_daily": "marts",
    "agg_customer_lifetime": "marts",
}

CORE_MARTS = ("dim_customer", "fct_orders")
AGGREGATES = ("agg_revenue_daily", "agg_customer_lifetime")

# Unpublished models that can be derived from a stored mart.
_SOURCE_MARTS = {"members": "dim_customer", "wide_fact": "fct_orders"}


def published_name(model: str) -> str:
    """Return a model's qualified table name in the warehouse and the catalog."""
    return f"{LAYERS[model]}.{model}"


class StarSchema:
    """Exposes each model as a lazy DataFrame over the raw tables.

    A model is computed only when an action needs it, and unused columns are pruned. The only eager
    step is a count of orders per buyer, which is used to plan the fact table join.
    """

    def __init__(
        self, spark: SparkSession, read_raw: Callable[[str], DataFrame]
    ) -> None:
        """Initialize the schema with ``read_raw``, which returns a raw table by name."""
        self.spark = spark
        self.raw = read_raw
        self.settings = Settings.of(spark)
        self.calendar = self.settings.calendar
        self._stored: set[str] = set()

    @cached_property
    def stg_customers(self) -> DataFrame:
        return self._stage(staging.CUSTOMERS)

    @cached_property
    def stg_tier_history(self) -> DataFrame:
        return self._stage(staging.TIER_HISTORY)

    @cached_property
    def stg_orders(self) -> DataFrame:
        return self._stage(staging.ORDERS)

    @cached_property
    def stg_web_events(self) -> DataFrame:
        return self._stage(staging.WEB_EVENTS)

    @cached_property
    def dim_date(self) -> DataFrame:
        return build_date_dimension(self.spark, self.calendar)

    @cached_property
    def tier_periods(self) -> DataFrame:
        return customers.tier_periods(
            customers.deduplicate_tier_history(self.stg_tier_history)
        )

    @cached_property
    def members(self) -> DataFrame:
        """The rows of ``dim_customer``, excluding guests."""
        if "dim_customer" in self._stored:
            return self.dim_customer.filter("NOT is_guest")
        return customers.build_member_versions(self.stg_customers, self.tier_periods)

    @cached_property
    def dim_customer(self) -> DataFrame:
        guest_emails = customers.find_guest_emails(self.stg_orders, self.stg_customers)
        return customers.build_customer_dimension(self.members, guest_emails)

    @cached_property
    def address_book(self) -> DataFrame:
        return customers.address_book(self.stg_customers, self.members)

    @cached_property
    def wide_fact(self) -> DataFrame:
        """``fct_orders`` denormalized with the order date and customer attributes."""
        if "fct_orders" in self._stored:
            return orders.denormalize_fact(
                self.fct_orders, self.dim_customer, self.calendar
            )
        return orders.build_wide_fact(self.stg_orders, self.address_book, self.calendar)

    @cached_property
    def fct_orders(self) -> DataFrame:
        return self.wide_fact.select(*orders.FACT_COLUMNS)

    @property
    def sales(self) -> DataFrame:
        """The fact table, excluding refunds."""
        return self.fct_orders.filter(orders.is_sale())

    @property
    def wide_sales(self) -> DataFrame:
        """The wide fact table, excluding refunds."""
        return self.wide_fact.filter(orders.is_sale())

    @cached_property
    def agg_revenue_daily(self) -> DataFrame:
        if "fct_orders" in self._stored:
            daily_totals = aggregates.daily_totals_from_marts(
                self.fct_orders, self.dim_customer
            )
            return aggregates.finalize_daily_revenue(daily_totals)
        return aggregates.build_daily_revenue(self.wide_fact)

    @cached_property
    def agg_customer_lifetime(self) -> DataFrame:
        today = self.settings.today
        if self._stored & set(CORE_MARTS):
            return aggregates.build_customer_lifetime(
                self.dim_customer, self.fct_orders, today
            )
        buyer_totals = aggregates.aggregate_buyer_totals(self.wide_fact)
        return aggregates.build_lifetime_from_totals(self.members, buyer_totals, today)

    def use_stored(self, model: str, stored_df: DataFrame) -> None:
        """Back a model with stored data, so that models accessed later build on it."""
        setattr(self, model, stored_df)
        self._stored.add(model)
        for derived, mart in _SOURCE_MARTS.items():
            if mart == model and derived not in self._stored:
                vars(self).pop(derived, None)

    def keep(self, *models: str) -> None:
        """Materialize models for reuse, unless they are already backed by stored tables."""
        for model in models:
            if not self._stored & {model, _SOURCE_MARTS.get(model)}:
                self.use_stored(model, materialize(getattr(self, model)))

    def _stage(self, model: staging.StagingModel) -> DataFrame:
        return model.apply(self.raw(model.source))


def open_star(spark: SparkSession, source_dir: str) -> StarSchema:
    """Return the star schema for a directory of raw Parquet tables or a built warehouse.

    This lets every report run directly on the sources or, more cheaply, on stored marts.
    """
    if Warehouse.exists(spark, source_dir):
        return star_from_warehouse(Warehouse(spark, source_dir))
    return StarSchema(spark, partial(read_source, spark, source_dir))


def star_from_raw(warehouse: Snapshot) -> StarSchema:
    """Return the star schema computed from a warehouse's raw tables, ignoring its marts."""
    return StarSchema(warehouse.spark, partial(sound_rows, warehouse))


def star_for_build(warehouse: Snapshot, source_dir: str) -> StarSchema:
    """Return the star schema for a job to write to a warehouse, without reusing stored marts.

    Raw tables that the warehouse has loaded or maintains from change feeds take precedence over
    those in the source.
    """
    source = open_star(warehouse.spark, source_dir)

    def read_raw(table: str) -> DataFrame:
        is_owned = warehouse.owns(raw_name(table))
        return sound_rows(warehouse, table) if is_owned else source.raw(table)

    return StarSchema(warehouse.spark, read_raw)


def star_from_warehouse(warehouse: Snapshot) -> StarSchema:
    """Return a warehouse's star schema, computing only the models that are not stored."""
    star = star_from_raw(warehouse)
    for model in LAYERS:
        if warehouse.has(published_name(model)):
            star.use_stored(model, warehouse.read(published_name(model)))
    return star
