"""The declared schema of every source."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a source or has a different type."""


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _cdc_schema(table_schema: StructType) -> StructType:
    cdc_metadata = _schema(
        change_id=LongType(), op=_TEXT, changed_at=TimestampNTZType()
    )
    return StructType(cdc_metadata.fields + table_schema.fields)


_TEXT = StringType()
_AMOUNT = DoubleType()

# Dates and timestamps stay strings until staging, so that a malformed value does not drop its row.
RAW_SCHEMAS = {
    "raw_customers": _schema(
        crm_id=_TEXT,
        email=_TEXT,
        full_name=_TEXT,
        signup_date=_TEXT,
        region=_TEXT,
        acquisition_channel=_TEXT,
    ),
    "raw_tier_history": _schema(crm_id=_TEXT, tier=_TEXT, valid_from=_TEXT),
    "raw_orders": _schema(
        order_id=_TEXT,
        customer_email=_TEXT,
        order_timestamp=_TEXT,
        gross_amount=_AMOUNT,
        discount_amount=_AMOUNT,
        net_amount=_AMOUNT,
        channel=_TEXT,
        status=_TEXT,
    ),
    "raw_web_events": _schema(
        event_id=_TEXT,
        anonymous_id=_TEXT,
        customer_email=_TEXT,
        event_type=_TEXT,
        event_timestamp=_TEXT,
        session_id=_TEXT,
        page_url=_TEXT,
    ),
}

SCHEMAS = {
    **RAW_SCHEMAS,
    "cdc_customers": _cdc_schema(RAW_SCHEMAS["raw_customers"]),
    "cdc_tier_history": _cdc_schema(RAW_SCHEMAS["raw_tier_history"]),
    "cdc_orders": _cdc_schema(RAW_SCHEMAS["raw_orders"]),
    "csv_export_lines": _schema(
        file_name=_TEXT, line_no=LongType(), source_table=_TEXT, line_text=_TEXT
    ),
    "web_event_deliveries": _schema(
        delivery_id=LongType(), event_id=_TEXT, arrived_at=TimestampNTZType()
    ),
}

# The non-null, unique key column of each raw table that has one.
PRIMARY_KEYS = {"raw_customers": "crm_id", "raw_orders": "order_id"}


def check_schema(table: str, actual_schema: StructType) -> None:
    """Raise if a declared column is missing or has the wrong type. Extra columns are allowed."""
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()}"
        f" but is {actual_types.get(field.name, 'missing')}"
        for field in SCHEMAS[table]
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatchError(f"{table}: {'; '.join(mismatches)}")
