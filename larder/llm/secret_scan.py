"""Incremental secret scanning, backed by a ledger of content-addressed blobs.

The same content appears under many paths and in many versions. The ledger records the rules each
blob has been scanned with and their findings, so later runs only process new content and new or
changed rules. The scan is implemented entirely in Spark SQL.
"""

from collections.abc import Sequence
from dataclasses import astuple, dataclass
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.literals import quote, quote_all
from larder.llm.expressions import digest, let
from larder.llm.rows import pack_row, unpack_row
from larder.operators.columns import aggregate_by, with_columns
from larder.operators.joins import can_broadcast, lookup
from larder.sources.batches import AppendTable
from larder.sources.scratch import Measured, materialize_measured, releasing_shuffles


@dataclass(frozen=True)
class SecretRule:
    """A Java regular expression whose leftmost non-overlapping matches are reported as findings.

    A match is dropped if its capture ``group`` is shorter than ``min_length``. ``marker`` is a
    substring of every match, used as a fast prefilter. The pattern must not produce empty matches.
    """

    kind: str
    pattern: str
    marker: str = ""
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """A fingerprint that changes whenever the rule changes."""
        return f"{self.kind}@{sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{16,}", marker="AKIA"),
    SecretRule("hex", "[0-9a-f]{24,}"),
)

# The base rules plus standard credential formats: PEM, JWT, URL userinfo and HTTP headers.
DEFAULT_RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*(-----END [A-Z ]*PRIVATE KEY-----)?",
        marker="PRIVATE KEY",
    ),
    SecretRule(
        "web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}", marker=".eyJ"
    ),
    SecretRule("url_login", r"(?<=://)[^\s:/@]++:[^\s/@]++(?=@)", marker="://"),
    SecretRule("bearer", r"Bearer [\w.~+/-]{20,}=*", marker="Bearer "),
)

_FINDINGS_TYPE = "array<struct<rule: string, start: bigint, stop: bigint>>"


class BlobLedger:
    """A record of completed scans, persisted in a folder.

    An interrupted scan commits nothing. Concurrent writers are not supported. The ledger stores
    hashes and offsets, never the secrets themselves.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = f"blob binary, rules array<string>, findings {_FINDINGS_TYPE}"
        self._entries = AppendTable(spark, folder, schema)

    def scan(
        self, versions: DataFrame, rules: Sequence[SecretRule] = DEFAULT_RULES
    ) -> DataFrame:
        """Add the ``findings`` in each row's ``text``, scanning only blob and rule pairs not yet recorded.

        A finding covers a whole match and has a ``kind``, a ``start`` and an exclusive ``stop``, as
        zero-based code point offsets. Findings are sorted by start, then by rule order.

        Input rows are file versions, identified by ``doc_id`` and any other columns, such as a
        commit. Returns one row per input row; duplicates get the same result, and ids may be null.
        A null text is treated as empty. An existing ``findings`` column is replaced.
        """
        if not rules:
            raise ValueError("At least one rule is needed")
        rules = list(dict.fromkeys(rules))
        rows = pack_row(
            versions, blob=digest("text"), content="nvl(text, '')", spread="doc_id"
        )
        with releasing_shuffles(versions.sparkSession):
            unscanned = self._unseen(self._texts_to_shuffle(rows, rules), rules)
            self._entries.append(_scan_blobs(unscanned, rules))
        joined = lookup(
            rows, self._findings(rules), ["blob"], spread_by=["spread"], how="left"
        )
        return unpack_row(joined, findings="nvl(findings, array())")

    def scanned_pairs(self) -> DataFrame:
        """Return one row per scanned pair of ``blob`` and ``rule`` version."""
        return self._entries.read().selectExpr("blob", "explode(rules) AS rule")

    def _texts_to_shuffle(
        self, rows: DataFrame, rules: Sequence[SecretRule]
    ) -> DataFrame:
        """Filter out fully scanned texts before the shuffle if the unscanned hashes can be broadcast."""
        texts = rows.select("blob", "content")
        if self._entries.read().isEmpty():
            return texts
        unscanned = materialize_measured(
            self._unseen(rows.select("blob"), rules).select("blob")
        )
        return (
            texts.join(F.broadcast(unscanned.frame), "blob", "semi")
            if can_broadcast(unscanned)
            else texts
        )

    def _unseen(self, rows: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
        """Return the distinct blobs that still need scanning, with their pending ``rules``."""
        scanned = aggregate_by(
            self._entries.read(), ["blob"], "flatten(collect_list(rules)) AS seen"
        )
        blobs = rows.dropDuplicates(["blob"]).join(scanned, "blob", "left")
        pending_rules = (
            f"array_except({_rule_versions_expr(rules)}, nvl(seen, array()))"
        )
        return with_columns(blobs, rules=pending_rules).filter("size(rules) > 0")

    def _findings(self, rules: Sequence[SecretRule]) -> Measured:
        recorded = self._entries.read().selectExpr("blob", "inline(findings)")
        indexed = with_columns(
            recorded, place=f"array_position({_rule_versions_expr(rules)}, rule)"
        )
        kind = (
            f"element_at(array({quote_all(rule.kind for rule in rules)}), int(f.place))"
        )
        findings = f"""transform(
            sort_array(collect_list(struct(start, place, stop))),
            f -> struct({kind} AS kind, f.start AS start, f.stop AS stop)) AS findings"""
        return materialize_measured(
            aggregate_by(indexed.filter("place > 0"), ["blob"], findings)
        )


def _rule_versions_expr(rules: Sequence[SecretRule]) -> str:
    return f"array({quote_all(rule.version for rule in rules)})"


def _scan_blobs(blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Scan blobs and return their ledger entries.

    A match's end offset is the running total of the gap and match lengths up to and including it.
    """
    matches_expr = " || ".join(map(_rule_matches_expr, rules))
    matches = blobs.selectExpr("blob", "rules", f"inline_outer({matches_expr})")
    match_offsets = with_columns(
        matches, stop="sum(step) OVER (PARTITION BY blob, rule ORDER BY no)"
    )
    finding = "if(long_enough, struct(rule, stop - size AS start, stop), NULL)"
    return aggregate_by(
        match_offsets, ["blob", "rules"], f"collect_list({finding}) AS findings"
    )


def _rule_matches_expr(rule: SecretRule) -> str:
    pattern = quote(rule.pattern)
    version = quote(rule.version)
    match_structs = let(
        f"""transform(matches, (found, no) -> struct(
            {version} AS rule, no AS no, length(found) AS size,
            length(gaps[no]) + length(found) AS step,
            length(groups[no]) >= {rule.min_length} AS long_enough))""",
        gaps=f"split(content, {pattern})",
        groups=(
            f"regexp_extract_all(content, {pattern}, {rule.group})"
            if rule.group
            else "matches"
        ),
    )
    matches_expr = let(
        f"if(size(matches) > 0, {match_structs}, array())",
        matches=f"regexp_extract_all(content, {pattern}, 0)",
    )
    should_scan = (
        f"array_contains(rules, {version}) AND contains(content, {quote(rule.marker)})"
    )
    return f"if({should_scan}, {matches_expr}, array())"
