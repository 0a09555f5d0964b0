"""Tests for the cleaning, date and money functions. All malformed strings are synthetic."""

import hashlib
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import functions as F

from martwright.functions import cleaning, times
from martwright.functions.columns import surrogate_key, url_path
from martwright.functions.money import total_amount
from martwright.models.calendar import Calendar, build_date_dimension
from martwright.settings import Settings
from tests.shop import rows


def applied(spark, expression, texts) -> dict:
    """Evaluate an expression on the ``text`` column and map each input to its result."""
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(df.select("text", expression).collect())


def test_normalize_email_only_trims_and_lowercases(spark):
    expected = {
        "Ann@Example.COM": "ann@example.com",
        " \t\r\nann@example.com\u00a0\u3000": "ann@example.com",
        "ann@example.com\u0085": "ann@example.com",
        "ÉMILE@EXAMPLE.CÀ": "émile@example.cà",
        "a n.n@example.com": "a n.n@example.com",
        "\u200bann@example.com": "\u200bann@example.com",
        " \u00a0": "",
        "": "",
        None: None,
    }
    normalized = cleaning.normalize_email("text")
    assert applied(spark, F.expr(normalized), expected) == expected
    assert (
        applied(spark, F.expr(cleaning.normalize_email(normalized)), expected)
        == expected
    )


def test_trim_strips_all_and_only_unicode_whitespace(spark):
    characters = [chr(code) for code in range(1, 0x3100)]
    trimmed = applied(
        spark,
        F.expr(cleaning.trim_whitespace("text")),
        [f"{c}x{c}" for c in characters],
    )
    # Python treats four separator control characters as whitespace, but Unicode does not.
    whitespace = {c for c in characters if c.isspace()} - set("\x1c\x1d\x1e\x1f")
    assert trimmed == {
        f"{c}x{c}": "x" if c in whitespace else f"{c}x{c}" for c in characters
    }


def test_parse_date_accepts_only_valid_dates_in_exact_format(spark):
    invalid = (
        "2025-02-30",
        "2025-2-3",
        " 2025-02-03",
        "2025-02-03\n",
        "2025",
        "",
        None,
    )
    expected = {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(invalid)
    assert applied(spark, F.expr(cleaning.parse_date("text")), expected) == expected


def test_parse_timestamp_defaults_to_utc_without_offset(spark):
    valid = (
        *("2025-03-09T02:30:00", "2025-03-09 02:30:00", "2025-03-09T02:30:00.000123"),
        *(
            "2025-03-09T02:30:00Z",
            "2025-01-01T00:30:00+02:00",
            "2025-01-01T23:30:00.5-05:30",
        ),
        *("1969-12-31T23:59:59", "0001-01-01T00:00:00", "9999-12-31T23:59:59"),
    )
    invalid = (
        *(
            "2025-03-09",
            "2025-03-09T02:30",
            "2025-02-30T10:00:00",
            "2025-03-09T24:00:00",
        ),
        *(
            "2025-03-09T02:30:00.1234567",
            "2025-03-09T02:30:00+0200",
            "2025-03-09T02:30:00 UTC",
        ),
        *("2025-03-09T02:30:00\n", "now", "", None),
    )

    def to_epoch_micros(text: str) -> int:
        dt = datetime.fromisoformat(text)
        since_epoch = dt.replace(tzinfo=dt.tzinfo or UTC) - datetime(
            1970, 1, 1, tzinfo=UTC
        )
        return times.to_micros(since_epoch)

    expected = {text: to_epoch_micros(text) for text in valid} | dict.fromkeys(invalid)
    parsed = F.unix_micros(F.expr(cleaning.parse_timestamp("text")))
    assert applied(spark, parsed, expected) == expected


def test_utc_date_truncates_timestamp_in_utc(spark):
    expected = {
        "2025-01-01T00:30:00+02:00": date(2024, 12, 31),
        "2025-01-01T00:00:00": date(2025, 1, 1),
        "1969-12-31T23:59:59.999999": date(1969, 12, 31),
    }
    date_col = times.utc_date(F.expr(cleaning.parse_timestamp("text")))
    assert applied(spark, date_col, expected) == expected


def test_url_path_strips_query_and_fragment(spark):
    expected = {"/a?x=#1": "/a", "/a#b?c": "/a", "/A/": "/A/", "?q": "", None: None}
    assert applied(spark, url_path("text"), expected) == expected


def test_surrogate_key_hashes_columns_and_distinguishes_null_from_empty(spark):
    keys = applied(
        spark, surrogate_key("text", F.lit(date(2024, 1, 2))), ["C1", "", None]
    )
    assert keys["C1"] == hashlib.md5(b"C1-2024-01-02").hexdigest()
    assert len(set(keys.values())) == 3


def test_total_amount_avoids_floating_point_error(spark):
    amounts = [(0.1,)] * 1000 + [(1e12,), (None,), (-1e12,)]
    total_df = spark.createDataFrame(amounts, "amount double").agg(
        total_amount("amount")
    )
    assert rows(total_df) == [(100.0,)]


def test_date_dimension_matches_standard_library(spark):
    calendar = Settings().calendar
    days = [
        calendar.start + timedelta(n)
        for n in range((calendar.end - calendar.start).days)
    ]
    assert (len(days), days[-1]) == (1095, date(2026, 12, 30))
    dim_date_df = build_date_dimension(spark, calendar)
    assert rows(dim_date_df) == [
        (
            *(
                day,
                int(f"{day:%Y%m%d}"),
                day.year,
                (day.month + 2) // 3,
                day.month,
                f"{day:%B}",
            ),
            *(
                int(f"{day:%U}"),
                int(f"{day:%w}") + 1,
                f"{day:%A}",
                day.day,
                day.weekday() >= 5,
            ),
        )
        for day in days
    ]
    assert dim_date_df.filter(
        times.date_from_key("date_key") != F.col("date_day")
    ).isEmpty()


def test_settings_are_read_from_session_config(spark, set_option):
    set_option("spark.martwright.calendarEnd", "2030-01-01")
    set_option("spark.martwright.today", "2029-05-06")
    settings = Settings.of(spark)
    assert settings.calendar == Calendar(date(2024, 1, 1), date(2030, 1, 1))
    assert settings.today == date(2029, 5, 6)
