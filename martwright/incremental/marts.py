"""Incrementally refresh stored marts from one batch of source changes.

The batch is first reduced to the affected email addresses. Each mart then passes only their rows
to the model functions used by a full build and merges the result. Only the buckets for these
emails and the changed keys are read, and the resulting tables match a full rebuild.
"""

from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.concurrency import run_in_parallel
from martwright.functions.money import from_cents, to_cents
from martwright.functions.times import utc_date
from martwright.incremental.sources import CUSTOMERS, ORDERS, TIERS, Accepted, CdcSource
from martwright.models import aggregates, customers, staging
from martwright.models.orders import is_sale, build_wide_fact, prepare_fact_for_write
from martwright.operators.frames import join_null_safe, union_all
from martwright.operators.skew import look_up
from martwright.plans.marts import (
    EMAIL_LOOKUP,
    AGG_REVENUE_DAILY,
    DAILY_AGG_STATE,
    DIM_CUSTOMER,
    FCT_ORDERS,
    FACT_TOTALS,
    AGG_CUSTOMER_LIFETIME,
    LIFETIME_DAY,
    mark_up_to_date,
)
from martwright.quality import checks
from martwright.settings import Settings
from martwright.storage.buckets import Wanted
from martwright.storage.scratch import Materializer
from martwright.storage.tables import bucket_of
from martwright.storage.warehouse import Snapshot, Transaction

# Sentinel day number that precedes all real dates. Also used for orders with a null timestamp.
_MIN_DAY = -(2**31)

# Columns that locate an order in the fact table: its key and the email that determines its bucket.
_FACT_LOOKUP_COLUMNS = ("order_id", "customer_email")

Changes = dict[CdcSource, Accepted]


def refresh_marts(
    before: Snapshot,
    after: Transaction,
    accepted: Changes,
    settings: Settings,
    keep: Materializer,
) -> None:
    """Propagate changes already applied to the raw tables in ``after`` to all of its marts."""
    _MartRefresh(before, after, accepted, settings, keep).run()
    derived_tables = (
        EMAIL_LOOKUP,
        FCT_ORDERS,
        DIM_CUSTOMER,
        AGG_CUSTOMER_LIFETIME,
        AGG_REVENUE_DAILY,
        DAILY_AGG_STATE,
    )
    mark_up_to_date(after, *filter(after.has, derived_tables))


def refresh_recency(transaction: Transaction, settings: Settings) -> None:
    """Recompute each stored customer's recency as of today, if the as-of date has changed."""
    today = settings.today
    if (
        transaction.has(AGG_CUSTOMER_LIFETIME)
        and transaction.progress.get(LIFETIME_DAY) != today.toordinal()
    ):
        transaction.replace(
            AGG_CUSTOMER_LIFETIME,
            aggregates.with_recency_as_of(
                transaction.read(AGG_CUSTOMER_LIFETIME), today
            ),
        )
        transaction.progress[LIFETIME_DAY] = today.toordinal()


def rebuild_daily_revenue(transaction: Transaction) -> None:
    """Rebuild daily revenue and its incremental aggregation state from the full fact table."""
    facts = transaction.read(FCT_ORDERS)
    dimension = transaction.read(DIM_CUSTOMER)
    daily_totals = aggregates.daily_totals_from_marts(facts, dimension)
    _write_daily_revenue(transaction, daily_totals, _bucket_totals(transaction))
    mark_up_to_date(transaction, AGG_REVENUE_DAILY, DAILY_AGG_STATE)


class _MartRefresh:
    """Applies one batch of changes to the marts."""

    def __init__(
        self,
        before: Snapshot,
        after: Transaction,
        accepted: Changes,
        settings: Settings,
        keep: Materializer,
    ) -> None:
        self._before = before
        self._after = after
        self._settings = settings
        self._keep = keep
        self._orders = accepted.get(ORDERS)
        self._records = None
        affected_emails = []
        if (customer_changes := _get_changed_crm_ids(accepted)) is not None:
            self._records = self._refresh_address_book(customer_changes)
            affected_emails.append(self._records.select("email"))
        if self._orders:
            self._old_orders = keep(
                staging.ORDERS.apply(self._orders.replaced(before)).select(
                    *_FACT_LOOKUP_COLUMNS
                )
            )
            self._new_orders = staging.ORDERS.apply(self._orders.surviving)
            order_keys = self._old_orders.union(
                self._new_orders.select(*_FACT_LOOKUP_COLUMNS)
            )
            affected_emails.append(
                order_keys.select(F.col("customer_email").alias("email"))
            )
        self._touched = keep(union_all(affected_emails).distinct())
        self._addresses = Wanted.of(self._touched, "email")
        self._book = keep(self._addresses.rows_in(after, EMAIL_LOOKUP, "email"))

    def run(self) -> None:
        """Refresh the fact table, then its downstream marts."""
        merged_facts = self._refresh_fact()
        if not self._after.has(DIM_CUSTOMER):
            return
        facts = self._keep(self._facts_after(merged_facts))
        guests = customers.find_guest_emails(facts, self._book)
        steps = {
            DIM_CUSTOMER: partial(self._refresh_dimension, guests),
            AGG_CUSTOMER_LIFETIME: partial(self._refresh_lifetime, guests, facts),
            AGG_REVENUE_DAILY: partial(self._refresh_daily, facts),
        }
        run_in_parallel(
            self._after.spark, *[steps[name] for name in steps if self._after.has(name)]
        )

    @cached_property
    def _facts_before(self) -> DataFrame:
        """Pre-merge fact rows for the affected emails, materialized to scan the table only once."""
        return self._keep(
            self._addresses.rows_in(self._before, FCT_ORDERS, "customer_email")
        )

    def _facts_after(self, merged_facts: DataFrame) -> DataFrame:
        """Return the post-merge fact rows for the affected emails."""
        changed_dfs = (
            [merged_facts, self._old_orders] if self._orders else [merged_facts]
        )
        order_ids = union_all(df.select("order_id") for df in changed_dfs)
        unchanged_facts = join_null_safe(
            self._facts_before, order_ids, ["order_id"], "left_anti"
        )
        return unchanged_facts.unionByName(merged_facts)

    def _refresh_address_book(self, changes: DataFrame) -> DataFrame:
        """Rebuild the versions of changed customers in the email lookup table.

        Returns the old and new ``email`` for each ``crm_id``, along with ``rekey_from``, the
        earliest order day that the change can affect.
        """
        crm_ids = Wanted.of(changes, "crm_id")
        old_customers, new_customers = (
            staging.CUSTOMERS.apply(
                crm_ids.rows_in(snapshot, CUSTOMERS.stored_name, "crm_id")
            )
            for snapshot in (self._before, self._after)
        )
        # A customer update that leaves the grouped columns intact (e.g. a new name) rekeys no orders.
        rekey_from = F.when(F.col("count") == 1, _MIN_DAY).otherwise(
            F.col("first_tier_day")
        )
        changed_customers = self._keep(
            old_customers.union(new_customers)
            .groupBy("crm_id", "email", *aggregates.BUYER_GRAIN)
            .count()
            .join(
                changes.groupBy("crm_id").agg(F.min("day").alias("first_tier_day")),
                "crm_id",
            )
            .select("crm_id", "email", rekey_from.alias("rekey_from"))
        )
        tier_log = crm_ids.rows_in(self._after, TIERS.stored_name, "crm_id")
        tier_history = customers.deduplicate_tier_history(
            staging.TIER_HISTORY.apply(tier_log)
        )
        versions = customers.build_member_versions(
            new_customers, customers.tier_periods(tier_history)
        )
        self._after.merge(
            EMAIL_LOOKUP,
            customers.address_book(new_customers, versions),
            delete=changed_customers,
        )
        return changed_customers

    def _refresh_fact(self) -> DataFrame:
        """Key, upsert and return changed orders and orders that a customer change may affect."""
        order_dfs = [self._new_orders] if self._orders else []
        if self._records is not None:
            order_dfs.append(self._keep(self._orders_to_rekey()))
        facts = prepare_fact_for_write(
            build_wide_fact(union_all(order_dfs), self._book, self._settings.calendar)
        )
        return self._after.merge(
            FCT_ORDERS, facts, delete=self._old_orders if self._orders else None
        )

    def _orders_to_rekey(self) -> DataFrame:
        changes_by_email = self._records.dropna().groupBy(
            F.col("email").alias("customer_email")
        )
        rekey_days = changes_by_email.agg(F.min("rekey_from").alias("rekey_from"))
        order_day = F.coalesce(
            F.unix_date(utc_date("order_timestamp")), F.lit(_MIN_DAY)
        )
        affected_orders = (
            look_up(
                self._facts_before,
                rekey_days,
                "customer_email",
                spread_by=F.hash("order_id"),
            )
            .filter(order_day >= F.col("rekey_from"))
            .select(*ORDERS.columns)
            .distinct()
        )
        if self._orders:
            affected_orders = affected_orders.join(
                self._orders.changes, "order_id", "left_anti"
            )
        return affected_orders

    def _refresh_dimension(self, guests: DataFrame) -> None:
        """Replace the versions of changed customers and update guest rows for affected emails."""
        members = customers.select_member_versions(self._book)
        changed_customers = members.limit(0) if self._records is None else self._records
        changed_customers = changed_customers.select("crm_id", "email")
        members = members.join(changed_customers, "crm_id", "left_semi")
        versions = customers.build_customer_dimension(members, guests)
        self._after.merge(
            DIM_CUSTOMER, versions, delete=union_all([changed_customers, self._touched])
        )

    def _refresh_lifetime(self, guests: DataFrame, facts: DataFrame) -> None:
        """Reaggregate the affected emails, since first and last orders cannot be updated by delta."""
        versions = customers.build_customer_dimension(
            customers.select_member_versions(self._book), guests
        )
        lifetime_rows = aggregates.build_customer_lifetime(
            versions, facts, self._settings.today
        )
        stale_rows = self._addresses.rows_in(
            self._before, DIM_CUSTOMER, "email"
        ).filter("is_current")
        self._after.merge(AGG_CUSTOMER_LIFETIME, lifetime_rows, delete=stale_rows)

    def _refresh_daily(self, facts: DataFrame) -> None:
        """Subtract the affected emails' previous daily totals and add their current ones.

        Each customer key belongs to one email, so even the distinct customer count can be updated
        by delta, and no day has to be fully reaggregated.
        """
        before = self._before
        affected_emails = self._addresses
        daily_totals = aggregates.apply_totals_delta(
            before.read(DAILY_AGG_STATE),
            minus=aggregates.daily_totals_from_marts(
                self._facts_before,
                affected_emails.rows_in(before, DIM_CUSTOMER, "email"),
            ),
            plus=aggregates.daily_totals_from_marts(facts, self._book),
        )
        buckets = affected_emails.buckets(before.layout(FCT_ORDERS))
        unchanged_totals = before.read(FACT_TOTALS).filter(
            ~F.col("bucket").isin(buckets)
        )
        _write_daily_revenue(
            self._after,
            daily_totals,
            unchanged_totals.union(_bucket_totals(self._after, buckets)),
        )


def _get_changed_crm_ids(accepted: Changes) -> DataFrame | None:
    """Return the ``crm_id`` of each change, with the effective ``day`` for tier changes."""
    day_exprs = {CUSTOMERS: "int(NULL)", TIERS: "unix_date(date(valid_from))"}
    changes = [
        accepted[source].changes.selectExpr("crm_id", f"{day_expr} AS day")
        for source, day_expr in day_exprs.items()
        if source in accepted
    ]
    return union_all(changes) if changes else None


def _bucket_totals(snapshot: Snapshot, buckets: list[int] | None = None) -> DataFrame:
    bucket = bucket_of("customer_email", snapshot.layout(FCT_ORDERS).buckets).alias(
        "bucket"
    )
    sales = snapshot.read(FCT_ORDERS, buckets).filter(is_sale())
    return sales.groupBy(bucket).agg(F.sum(to_cents("net_amount")).alias("cents"))


def _write_daily_revenue(
    transaction: Transaction, daily_totals: DataFrame, bucket_totals: DataFrame
) -> None:
    """Write daily revenue, and raise unless it reconciles with the fact table's bucket totals."""
    daily_totals, bucket_totals = run_in_parallel(
        transaction.spark,
        partial(transaction.replace, DAILY_AGG_STATE, daily_totals),
        partial(transaction.replace, FACT_TOTALS, bucket_totals),
    )
    daily_revenue = aggregates.finalize_daily_revenue(daily_totals)
    fact_revenue = bucket_totals.select(from_cents("cents").alias("net_amount"))
    mismatch = checks.totals_match(
        "agg_revenue_daily", daily_revenue.select("net_revenue"), fact_revenue
    )
    run_in_parallel(
        transaction.spark,
        lambda: transaction.replace(AGG_REVENUE_DAILY, daily_revenue),
        lambda: checks.assert_tests_pass(daily_revenue_matches=mismatch),
    )
