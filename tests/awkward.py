"""Randomly generated source tables with a high proportion of edge cases.

Low-cardinality customers, browsers and dates produce many ties and shared keys, and timestamps fall
on and next to the jobs' boundary values. All data, including the corrupted text, is synthetic.
"""

import csv
import io
from datetime import datetime, timedelta
from random import Random

from martwright.models.domains import EVENT_TYPES, ORDER_STATUSES, TIERS
from martwright.sources.schemas import RAW_SCHEMAS
from tests.shop import change, customer, event, export, order, tier

NAMES = (
    "ann",
    "anne",
    "an",
    "nan",
    "zoë",
    "zoe",
    "bo",
    "bob",
    "émile",
    "kim",
    "kai",
    "lee",
    "li",
)
DAYS = (
    *(
        "1969-12-31",
        "2023-12-31",
        "2024-01-01",
        "2024-02-29",
        "2025-03-08",
        "2025-03-09",
    ),
    *(
        "2025-03-15",
        "2025-06-30",
        "2025-07-01",
        "2026-03-20",
        "2026-12-30",
        "2026-12-31",
    ),
)
INVALID_DATES = ("", "2025-02-30", "2025-1-5", "soon")
INVALID_TIMESTAMPS = (
    None,
    "",
    "2025-02-30T10:00:00",
    "2025-03-08",
    "2025-03-08T24:00:00",
)
EVENT_GAPS_SECONDS = (0, 0, 0, 1, 60, 120, 600, 1799, 1800, 1801, 3600, 3601, 86_400)
ORDER_DELAYS = (-121, -120, 0, 600, 601, 168 * 3600, 168 * 3600 + 1)
URLS = ("/", "/a", "/a?x=1", "/a#top", "/A", "/b", "/c/d", "", "?q", None)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate the rows of all source tables, keyed by table name."""
    gen = _DataGenerator(seed)
    events = gen.clickstream(400)
    raw = {
        "raw_customers": [gen.customer(index) for index in range(10)],
        "raw_tier_history": gen.redeliver([gen.tier_entry() for _ in range(30)]),
        "raw_orders": [gen.order(index, events) for index in range(150)],
        "raw_web_events": gen.redeliver(events),
    }
    return raw | {
        "cdc_customers": gen.feed(
            25, lambda: gen.customer(gen.randrange(14)), "crm_id"
        ),
        "cdc_tier_history": gen.feed(50, gen.tier_entry, "crm_id", "valid_from"),
        "cdc_orders": gen.feed(
            120, lambda: gen.order(gen.randint(90, 170), events), "order_id"
        ),
        "csv_export_lines": [
            line for table in raw for line in gen.exports(table, raw[table])
        ],
    }


class _DataGenerator(Random):
    def mostly(self, default, *edge_cases):
        return self.choice(edge_cases) if self.random() < 0.15 else default

    def email(self, *missing_values: str | None) -> str | None:
        address = f"{self.mostly(self.choice(NAMES), f'guest{self.randrange(30)}')}@example.com"
        return self.mostly(
            address, address.upper(), f"\t{address.title()}\u00a0", *missing_values
        )

    def customer(self, index: int) -> dict:
        return customer(
            f"C{index}",
            self.email(" "),
            self.choice(("North", "north", "South", "", None)),
            self.choice(("search", "social", None)),
            full_name=self.choice(("Plain Name", 'Doe, "J"', None)),
            signup_date=self.mostly(self.choice(DAYS), None, *INVALID_DATES),
        )

    def tier_entry(self) -> dict:
        crm_id = f"C{self.randint(1, 12)}"
        return tier(
            self.mostly(crm_id, f" {crm_id}\n"),
            self.mostly(self.choice(TIERS), None, "gold", ""),
            self.mostly(self.choice(DAYS), *INVALID_DATES),
        )

    def order(self, index: int, events: list[dict]) -> dict:
        email = self.email("", None)
        web_event = self.choice(events)
        timestamp = self.choice(DAYS) + self.choice(
            ("T00:00:00", " 23:59:59.999999", "T01:00:00+02:00")
        )
        if (
            self.random() < 0.5
            and web_event["event_timestamp"] not in INVALID_TIMESTAMPS
        ):
            delay = timedelta(seconds=self.choice(ORDER_DELAYS))
            timestamp = (
                datetime.fromisoformat(web_event["event_timestamp"]) + delay
            ).isoformat() + "Z"
            email = web_event["customer_email"] or email
        return order(
            f"O{index}",
            email,
            self.mostly(timestamp, timestamp, *INVALID_TIMESTAMPS),
            self.mostly(
                self.randrange(1, 30_000) / 100, None, 0.0, -12.34, 98_765_432.1
            ),
            self.mostly(self.choice(ORDER_STATUSES), "test", "TEST", None),
            discount_amount=self.mostly(0.0, None, 1.1),
            channel=self.choice(("web", "app", None)),
        )

    def clickstream(self, count: int) -> list[dict]:
        last_seen = dict.fromkeys([*"abcdefgh", "", None], datetime(2025, 3, 8, 22, 30))
        last_seen["ann@example.com"] = datetime(1969, 12, 31, 23)
        last_seen["late"] = datetime(2025, 12, 31, 23)
        events = []
        for index in self.sample(range(count), count):
            browser = self.choice(list(last_seen))
            last_seen[browser] += timedelta(
                seconds=self.choice(EVENT_GAPS_SECONDS) * (self.random() < 0.6)
            )
            timestamp = self.mostly(last_seen[browser].isoformat(), *INVALID_TIMESTAMPS)
            is_logged_in = browser != "a" and self.random() < (
                0.6 if browser in ("b", "c") else 0.1
            )
            email = self.email() if is_logged_in else self.choice((None, "", " "))
            event_type = self.mostly(self.choice(EVENT_TYPES), None, "Add_To_Cart")
            events.append(
                event(
                    f"E{index}",
                    browser,
                    timestamp,
                    event_type,
                    email,
                    self.choice(URLS),
                )
            )
        return events

    def redeliver(self, records: list[dict]) -> list[dict]:
        with_duplicates = records + self.choices(records, k=len(records) // 5)
        return self.sample(with_duplicates, len(with_duplicates))

    def feed(self, count: int, row_factory, *key_columns: str) -> list[dict]:
        changes = []
        for change_id in range(count):
            op, row = (
                self.choice(("insert", "update", "update", "delete")),
                row_factory(),
            )
            if op == "delete":
                row = {name: row[name] for name in key_columns}
            elif "email" in row:
                row["email"] = self.mostly(row["email"], None)
            changes.append(change(change_id, op, row))
        return self.redeliver(changes)

    def exports(self, table: str, records: list[dict]) -> list[dict]:
        columns = RAW_SCHEMAS[table].names
        lines = [
            _csv_line([record.get(name) for name in columns]) for record in records
        ]
        lines += [lines[0], lines[1] + "x", None, "", " "]
        lines = [
            line and self.mostly(line, *_malformed_variants(line)) for line in lines
        ]
        header = ",".join(columns)
        return [
            *export(f"{table} a=1.csv", table, header, *lines[::2]),
            *export(f"{table}[2].csv", table, "\ufeff" + header, *lines[1::2]),
            *export(f"{table}_empty.csv", table, header),
        ]


def _csv_line(values: list) -> str:
    buffer = io.StringIO()
    fields = [
        value.replace("\n", " ") if isinstance(value, str) else value
        for value in values
    ]
    csv.writer(buffer, lineterminator="").writerow(fields)
    return buffer.getvalue()


def _malformed_variants(line: str) -> tuple[str, ...]:
    return (
        line[:9],
        line + ",extra",
        '"' + line,
        line + '"',
        line.replace(",0.0,", ",1e3,"),
    )
