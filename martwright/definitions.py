"""Reference SQL definitions of job outputs.

Each package's ``sql`` directory holds one DuckDB query per output. The queries favor clarity over
scalability, and the tests validate the Spark jobs against them. In addition to the source tables,
a definition may use:

* other definitions, referenced by name as tables;
* the macros below, applied to a column;
* a ``-- with <table> from <definition>`` directive, which substitutes that definition for the
  table in the query and all its upstream dependencies;
* a ``-- with <table> where <condition>`` directive, which filters the table in the same scope.
"""

import re
from functools import cache
from pathlib import Path

_WHITESPACE_PATTERN = r"[\p{Z}\t-\r\x{85}]"
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r"[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?"
_STRIP_SQL = (
    f"regexp_replace(@, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"
)

# '@' is the placeholder for the macro's column argument.
_SQL_MACROS = {
    "strip": _STRIP_SQL,
    "clean_email": f"lower({_STRIP_SQL})",
    "read_date": f"if(regexp_full_match(@, '{_DATE_PATTERN}') AND @ >= '0001', try_cast(@ AS DATE), NULL)",
    "read_time": (
        f"CASE WHEN @ < '0001' THEN NULL"
        f" WHEN regexp_full_match(@, '{_TIMESTAMP_PATTERN}') THEN try_cast(@ AS TIMESTAMP)"
        rf" WHEN regexp_full_match(@, '{_TIMESTAMP_PATTERN}(Z|[+-]\d\d:\d\d)')"
        " THEN make_timestamp(epoch_us(try_cast(@ AS TIMESTAMPTZ))) END"
    ),
    "exact": "CAST(@ AS DECIMAL(18, 2))",
    "total": "CAST(coalesce(sum(CAST(@ AS DECIMAL(18, 2))), 0) AS DOUBLE)",
    "month_of": "CAST(date_trunc('month', @) AS DATE)",
}

_MACRO_PATTERN = re.compile(rf"\b({'|'.join(_SQL_MACROS)})\(([\w.]+)\)")
_TABLE_REF_PATTERN = re.compile(r"\b(FROM|JOIN) (\w+)")
_OVERRIDE_PATTERN = re.compile(
    r"^-- with (\w+) (?:from (\w+)|where (.+))$", re.MULTILINE
)


def has_definition(name: str) -> bool:
    """Return whether a SQL definition with this name exists."""
    return name in _load_sql_files()


def render_definition(name: str) -> str:
    """Render a definition as one SQL statement, with dependencies as CTEs and macros expanded."""
    ctes: dict[str, str] = {}

    def resolve_table(table: str, overrides: dict[str, str], prefix: str) -> str:
        if table in overrides or not has_definition(table):
            return overrides.get(table, table)
        cte_name = prefix + table
        sql = _load_sql_files()[table]
        if cte_name not in ctes:
            if directives := _OVERRIDE_PATTERN.findall(sql):
                for target, replacement, condition in directives:
                    source = resolve_table(replacement or target, overrides, prefix)
                    ctes[f"{cte_name}_{target}"] = (
                        f"SELECT * FROM {source} WHERE {condition or 'true'}"
                    )
                prefix = f"{cte_name}_"
                overrides = {target: prefix + target for target, _, _ in directives}
            ctes[cte_name] = _TABLE_REF_PATTERN.sub(
                lambda m: f"{m[1]} {resolve_table(m[2], overrides, prefix)}", sql
            )
        return cte_name

    resolve_table(name, {}, "")
    cte_clauses = ",\n".join(
        f"{cte_name} AS (\n{sql}\n)" for cte_name, sql in ctes.items()
    )
    statement = f"WITH {cte_clauses}\nSELECT * FROM {name}"
    return _MACRO_PATTERN.sub(lambda m: _SQL_MACROS[m[1]].replace("@", m[2]), statement)


@cache
def _load_sql_files() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8").strip() for file in files}
