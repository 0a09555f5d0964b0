"""Secret scanning with proximity matching for multi-part credentials.

Some strings are conclusive on their own, such as a key with a vendor prefix. Others, such as a
username, a database URL or forty random characters, are only sensitive in combination. These weak
candidates are reported only if an interval join finds a complementary match nearby in the same
scope (a paragraph or a section of a configuration file).

Only built-in expressions are used, and texts are scanned map-side. Only candidate positions are
shuffled, so secret values are never written out.
"""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.llm.columns import ColumnSteps, null_to_empty, row_key
from martwright.storage.scratch import materialize


@dataclass(frozen=True)
class CredentialPattern:
    """A detection rule for one part of a credential. Matches are leftmost and non-overlapping.

    Attributes:
        kind: Name reported in results.
        role: ``secret``, ``identifier`` or ``endpoint``. Secrets complement the other two roles.
        pattern: Regular expression to match.
        weak: Whether a match is reported only when linked to a complementary match.
        check: Validation regex. Matches that do not contain it are dropped.
        hint: Cheaper prefilter regex, present in every text that matches ``pattern``.
    """

    kind: str
    role: str
    pattern: str
    weak: bool = False
    check: str = ""
    hint: str = ""


_ASSIGNMENT_PATTERN = r"""["']?\x20*+[:=]\x20*+["']?"""
_VALUE_CHAR = r"[A-Za-z0-9+/_.=-]"
_SETTING_CHAR = r"""[^\s"',;<>]"""

CREDENTIAL_PATTERNS = (
    CredentialPattern(
        "assign",
        "secret",
        rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}{_VALUE_CHAR}+",
        check=rf"^[A-Za-z_]++{_ASSIGNMENT_PATTERN}{_VALUE_CHAR}{{12}}",
        hint="[:=]",
    ),
    CredentialPattern("access", "identifier", r"AKIA[A-Z0-9]{14,}"),
    CredentialPattern("hex", "secret", r"[0-9a-f]{16,}"),
    CredentialPattern(
        "vendor_token", "secret", r"(?:gh[opsu]_|xox[abps]-|sk_live_|AIza)[\w-]{20,}"
    ),
    CredentialPattern(
        "private_key",
        "secret",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+(?:-----END [A-Z ]{1,40}-----)?",
    ),
    CredentialPattern(
        "url_login",
        "secret",
        r"(?<=://)[^\s:/@]{1,128}+:[^\s/@]{1,128}+(?=@)",
        hint="@",
    ),
    CredentialPattern(
        "password",
        "secret",
        rf"(?i:pass(?:word|wd|phrase)?|pwd){_ASSIGNMENT_PATTERN}{_SETTING_CHAR}{{4,}}",
        weak=True,
        check=rf"^(?!(?i:password|passwd){_ASSIGNMENT_PATTERN}{_VALUE_CHAR}{{12,}}+$)[A-Za-z]++{_ASSIGNMENT_PATTERN}+[^$%{{*]",
        hint="[:=]",
    ),
    CredentialPattern(
        "random_string",
        "secret",
        r"[A-Za-z0-9+/_-]{24,}+={0,2}",
        weak=True,
        check=r"^(?=.{24,128}$)(?=.*[0-9])(?>.*?[a-z][A-Z]){3}",
        hint=r"\d",
    ),
    CredentialPattern(
        "account",
        "identifier",
        rf"(?<![A-Za-z])(?i:user(?:[_ ]?(?:name|id))?|uid|login|(?:client|app|account|key)_?id)"
        rf"{_ASSIGNMENT_PATTERN}{_SETTING_CHAR}{{2,}}",
        weak=True,
    ),
    CredentialPattern(
        "endpoint",
        "endpoint",
        r"(?i:(?:jdbc:[a-z]{2,20}|postgres(?:ql)?|mysql|mongodb(?:\+srv)?|rediss?|amqps?|s?ftp|ssh"
        r"|ldaps?|smtps?|s3a?)://|https?://(?=api[.-])"
        rf"|(?<![a-z])(?:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}){_SETTING_CHAR}{{3,}}",
        weak=True,
    ),
)

# A scope ends at a blank line, a line of dashes or a section header such as "[production]".
_SCOPE_BOUNDARY = CredentialPattern(
    "border", "border", r"\n[\x20\t\r-]*+(?=\n|\[[^\]\n]{1,80}\][\x20\t\r]*+\n)"
)
_FINDING_SCHEMA = "struct<kind:string,start:long,end:long,linked_with:array<string>>"


def find_secrets(docs: DataFrame, reach: int = 400) -> DataFrame:
    """Scan documents for credentials and return ``doc_id`` and ``secrets`` for every row.

    Each finding in ``secrets`` has a ``kind``, ``start`` and ``end`` (code point offsets, end
    exclusive) and ``linked_with``, the kinds of complementary matches within ``reach`` characters
    in the same scope. Findings are sorted by start, then in :data:`CREDENTIAL_PATTERNS` order.

    Null or empty text yields an empty list. Rows are scanned independently and all are returned,
    including duplicates and rows with a null or non-unique ``doc_id``. Other columns are ignored.
    """
    if reach < 1:
        raise ValueError("reach must be positive")
    keyed_df = docs.select(row_key().alias("doc"), null_to_empty("text").alias("text"))
    candidates_df = materialize(_resolve_positions_and_scopes(_matches(keyed_df)))
    findings = F.sort_array(
        F.collect_list(F.struct("start", "rank", "kind", "end", "linked_with"))
    )
    secrets = F.transform(
        findings, lambda s: F.struct(s.kind, s.start, s.end, s.linked_with)
    )
    findings_df = (
        _link(candidates_df, reach)
        .filter("NOT weak OR size(linked_with) > 0")
        .groupBy("doc")
        .agg(secrets.cast(f"array<{_FINDING_SCHEMA}>").alias("secrets"))
    )
    joined_df = keyed_df.select("doc").join(findings_df, "doc", "left")
    return joined_df.select(
        "doc.doc_id", F.coalesce("secrets", F.array()).alias("secrets")
    )


def _matches(docs: DataFrame) -> DataFrame:
    """Return one row per match, with its gap from the end of the previous match of that kind."""
    text = F.col("text")
    # Weak identifiers, endpoints and scope boundaries only matter if another pattern also matches.
    trigger_rules = [
        rule for rule in CREDENTIAL_PATTERNS if rule.role == "secret" or not rule.weak
    ]
    conditions = [
        text.rlike(rule.hint) & text.rlike(rule.pattern) for rule in trigger_rules
    ]
    steps = ColumnSteps(docs.filter(reduce(or_, conditions)))

    def extract_matches(rank: int, rule: CredentialPattern) -> Column:
        matches = steps.once(F.regexp_extract_all(text, F.lit(rule.pattern), 0))
        with_gaps = F.zip_with(
            matches,
            F.slice(F.split(text, rule.pattern), 1, F.size(matches)),
            lambda match, gap: F.struct(
                match.alias("text"), F.length(gap).alias("gap")
            ),
        )
        match_structs = F.transform(
            with_gaps,
            lambda match, index: F.struct(
                F.lit(rank).alias("rank"),
                F.lit(rule.kind).alias("kind"),
                F.lit(rule.role).alias("role"),
                F.lit(rule.weak).alias("weak"),
                index.alias("number"),
                match["gap"].alias("gap"),
                F.length(match["text"]).alias("length"),
                match["text"].rlike(rule.check).alias("sound"),
            ),
        )
        return F.when(F.size(matches) > 0, match_structs).otherwise(F.array())

    match_arrays = [
        extract_matches(rank, rule)
        for rank, rule in enumerate((*CREDENTIAL_PATTERNS, _SCOPE_BOUNDARY))
    ]
    return steps.finish(found=steps.once(F.concat(*match_arrays))).select(
        "doc", F.inline("found")
    )


def _resolve_positions_and_scopes(matches_df: DataFrame) -> DataFrame:
    """Convert gaps to offsets and boundaries to scope IDs, with a single shuffle by document."""
    end = F.sum(F.col("gap") + F.col("length")).over(
        Window.partitionBy("doc", "rank").orderBy("number")
    )
    scope = F.count_if(F.col("role") == _SCOPE_BOUNDARY.role).over(
        Window.partitionBy("doc").orderBy("start")
    )
    return (
        matches_df.repartition("doc")
        .distinct()
        .withColumn("end", end)
        .withColumn("start", F.col("end") - F.col("length"))
        .withColumn("scope", scope)
        .filter(F.col("sound") & (F.col("role") != _SCOPE_BOUNDARY.role))
        .select("doc", "scope", "rank", "kind", "role", "weak", "start", "end")
    )


def _link(candidates_df: DataFrame, reach: int) -> DataFrame:
    """Add ``linked_with``, the kinds of nearby complementary matches, to each candidate.

    The interval join uses bins of ``reach`` characters. Each bin holds a bounded number of
    candidates, so the join stays linear even for a file that contains only credentials.
    """

    def explode_bins(margin: int) -> DataFrame:
        bins = f"sequence(greatest(start - {margin}, 0) DIV {reach}, (end + {margin}) DIV {reach})"
        return candidates_df.withColumn("cell", F.explode(F.expr(bins)))

    join_condition = F.expr(
        f"""part.doc = other.doc AND part.scope = other.scope AND part.cell = other.cell
        AND (part.role = 'secret') != (other.role = 'secret')
        AND part.start <= other.end + {reach} AND other.start <= part.end + {reach}"""
    )
    return (
        explode_bins(0)
        .alias("part")
        .join(explode_bins(reach).alias("other"), join_condition, "left")
        .groupBy(
            "part.doc", "part.rank", "part.kind", "part.weak", "part.start", "part.end"
        )
        .agg(F.sort_array(F.collect_set("other.kind")).alias("linked_with"))
    )
