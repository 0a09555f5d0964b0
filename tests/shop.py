"""Helpers for building small source tables in tests. All names and addresses are synthetic."""

from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from martwright.sources.schemas import SCHEMAS

NOON = datetime(2025, 3, 8, 12)


def at(**offset: float) -> str:
    """Return ``NOON`` plus the offset as an ISO 8601 string, the source timestamp format."""
    return (NOON + timedelta(**offset)).isoformat()


def customer(crm_id, email, region="North", channel="search", **extra_fields) -> dict:
    return dict(
        crm_id=crm_id,
        email=email,
        region=region,
        acquisition_channel=channel,
        **extra_fields,
    )


def tier(crm_id, name, valid_from) -> dict:
    return dict(crm_id=crm_id, tier=name, valid_from=valid_from)


def order(
    order_id, email, timestamp=at(), net=10.0, status="completed", **overrides
) -> dict:
    row = dict(
        order_id=order_id,
        customer_email=email,
        order_timestamp=timestamp,
        status=status,
    )
    return (
        row
        | dict(gross_amount=net, discount_amount=0.0, net_amount=net, channel="web")
        | overrides
    )


def event(
    event_id, anonymous_id, timestamp, event_type="page_view", email=None, url="/"
) -> dict:
    row = dict(
        event_id=event_id,
        anonymous_id=anonymous_id,
        event_timestamp=timestamp,
        event_type=event_type,
    )
    return row | dict(customer_email=email, page_url=url)


def change(change_id: int, op: str, row: dict) -> dict:
    changed_at = datetime(2026, 5, 1) + timedelta(hours=change_id // 2)
    return dict(change_id=change_id, op=op, changed_at=changed_at) | row


def export(file_name: str, table: str, *lines: str | None) -> list[dict]:
    return [
        dict(file_name=file_name, line_no=line_no, source_table=table, line_text=line)
        for line_no, line in enumerate(lines, start=1)
    ]


def write_sources(source_dir: Path, **tables: Sequence[dict]) -> str:
    """Write each source table as a single Parquet file; omitted tables are written empty."""
    source_dir.mkdir(parents=True, exist_ok=True)
    for table in SCHEMAS:
        _write(table, tables.get(table, ()), source_dir / f"{table}.parquet")
    return str(source_dir)


def deliver(source_dir: Path, **tables: Sequence[dict]) -> str:
    """Append one Parquet file to each given table, using one directory per table."""
    for table in SCHEMAS:
        table_dir = source_dir / f"{table}.parquet"
        if table in tables or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            file_index = len(list(table_dir.iterdir()))
            _write(
                table, tables.get(table, ()), table_dir / f"{file_index:04d}.parquet"
            )
    return str(source_dir)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sort_nulls_last(
        map(tuple, (df.select(*columns) if columns else df).collect())
    )


def sort_nulls_last(records: Iterable[tuple]) -> list[tuple]:
    """Sort tuples in ascending order with nulls last."""
    return sorted(records, key=lambda row: [(value is None, value) for value in row])


def _write(table: str, records: Sequence[dict], path: Path) -> None:
    # Write to a hidden file and rename it so a running stream never reads a partial file.
    temp_path = path.with_name(f".{path.name}")
    pq.write_table(
        pa.Table.from_pylist(list(records), to_arrow_schema(SCHEMAS[table])), temp_path
    )
    temp_path.rename(path)
