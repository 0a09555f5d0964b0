"""Staging models: light cleaning for each source. This is the only layer that reads raw tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from martwright.functions.cleaning import (
    normalize_email,
    parse_date,
    parse_timestamp,
    trim_whitespace,
)
from martwright.models.domains import TEST
from martwright.sources.schemas import RAW_SCHEMAS


@dataclass(frozen=True)
class StagingModel:
    """A row-level cleaning step that can run on a table, on a stream or as a catalog view.

    Attributes:
        name: the model name.
        source: the raw source table.
        cleaned: SQL expressions keyed by column name; other columns pass through unchanged.
        keep: a SQL predicate selecting the rows to keep.
    """

    name: str
    source: str
    cleaned: dict[str, str]
    keep: str = "true"

    def apply(self, raw_df: DataFrame, *extra_exprs: str) -> DataFrame:
        """Filter and clean raw rows, appending SQL ``extra_exprs`` evaluated on the raw columns."""
        return raw_df.filter(self.keep).selectExpr(*self._columns(), *extra_exprs)

    def sql(self, table: str) -> str:
        """Return the staging query for a catalog table."""
        return f"SELECT {', '.join(self._columns())} FROM {table} WHERE {self.keep}"

    def _columns(self) -> list[str]:
        return [
            f"{self.cleaned[name]} AS {name}" if name in self.cleaned else name
            for name in RAW_SCHEMAS[self.source].names
        ]


CUSTOMERS = StagingModel(
    name="stg_customers",
    source="raw_customers",
    cleaned={
        "email": normalize_email("email"),
        "signup_date": parse_date("signup_date"),
    },
)

TIER_HISTORY = StagingModel(
    name="stg_tier_history",
    source="raw_tier_history",
    cleaned={
        "crm_id": trim_whitespace("crm_id"),
        "valid_from": parse_date("valid_from"),
    },
)

# Blank emails are kept as '' so that these orders still map to a (guest) customer. Orders with a
# null status fail the predicate and are dropped along with the test orders.
ORDERS = StagingModel(
    name="stg_orders",
    source="raw_orders",
    cleaned={
        "customer_email": normalize_email("customer_email"),
        "order_timestamp": parse_timestamp("order_timestamp"),
    },
    keep=f"status != '{TEST}'",
)

# In web events a blank email means "not logged in", so it is converted to null.
WEB_EVENTS = StagingModel(
    name="stg_web_events",
    source="raw_web_events",
    cleaned={
        "customer_email": f"nullif({normalize_email('customer_email')}, '')",
        "event_timestamp": parse_timestamp("event_timestamp"),
    },
)

STAGING_MODELS = (CUSTOMERS, TIER_HISTORY, ORDERS, WEB_EVENTS)
