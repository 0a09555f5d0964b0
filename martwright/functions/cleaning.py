"""SQL expressions for cleaning and parsing source strings.

These functions take and return SQL strings rather than Columns because the staging views that use
them are stored in the catalog as SQL. They are independent of the session locale and time zone and
never fail on malformed input. They run on every row of every job, so each tries a fast path first.
"""

# The characters with the Unicode White_Space property, as a SQL literal.
_WHITESPACE = (
    r"'\u0009\u000A\u000B\u000C\u000D\u0020\u0085\u00A0\u1680"
    r"\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200A"
    r"\u2028\u2029\u202F\u205F\u3000'"
)

# Spark's casts also accept '2024-1' and padded values, so validate the format first.
_DATE_PATTERN = r"(?!0000)\d\d\d\d-\d\d-\d\d"
_TIMESTAMP_SECONDS_PATTERN = _DATE_PATTERN + r"[T ]\d\d:\d\d:\d\d"
_LOCAL_TIMESTAMP_PATTERN = _TIMESTAMP_SECONDS_PATTERN + r"(?:\.\d{1,6})?"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"


def trim_whitespace(text: str) -> str:
    """Strip leading and trailing Unicode whitespace; Spark's ``trim`` removes only spaces."""
    edge_bytes = [
        f"substr(CAST({text} AS BINARY), {position}, 1)" for position in (1, -1)
    ]
    has_visible_ascii_edges = " AND ".join(
        f"{b} > X'20' AND {b} < X'7F'" for b in edge_bytes
    )
    return f"IF({text} = '' OR {has_visible_ascii_edges}, {text}, btrim({text}, {_WHITESPACE}))"


def normalize_email(text: str) -> str:
    """Trim and lowercase an email address for use as the join key across all sources."""
    return f"(lower({trim_whitespace(text)} COLLATE UNICODE) COLLATE UTF8_BINARY)"


def parse_date(text: str) -> str:
    """Parse ``YYYY-MM-DD``, returning null for other formats and invalid dates."""
    return rf"CASE WHEN {text} RLIKE r'\A{_DATE_PATTERN}\z' THEN try_cast({text} AS DATE) END"


def parse_timestamp(text: str) -> str:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset; return null if invalid."""
    since_epoch = f"try_cast({text} AS TIMESTAMP_NTZ) - TIMESTAMP_NTZ '1970-01-01'"
    return (
        rf"CASE WHEN {text} RLIKE r'\A{_TIMESTAMP_SECONDS_PATTERN}\z'"
        f" THEN timestamp_seconds(CAST({since_epoch} AS BIGINT))"
        rf" WHEN {text} RLIKE r'\A{_LOCAL_TIMESTAMP_PATTERN}\z'"
        f" THEN try_cast({text} || 'Z' AS TIMESTAMP_LTZ)"
        rf" WHEN {text} RLIKE r'\A{_LOCAL_TIMESTAMP_PATTERN}{_UTC_OFFSET_PATTERN}\z'"
        f" THEN try_cast({text} AS TIMESTAMP_LTZ) END"
    )
