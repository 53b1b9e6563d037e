"""Incremental secret scanning over all versions of all files, deduplicated by content hash.

A *blob* is a text identified by its SHA-256. The ledger records which rule versions each blob has
been scanned with and the match offsets. It stores no text, so it contains no secrets.
"""

import hashlib
import uuid
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pollwright.operators.salting import look_up
from pollwright.workspace import mark_complete, list_completed_folders, materialize

_LEDGER_SCHEMA = """blob binary, rules array<long>,
    findings array<struct<rule: long, start: long, secret_start: long, end: long>>"""
_MATCHES_TYPE = (
    "array<struct<rule: long, step: int, whole: int, secret: int, passes: boolean>>"
)


@dataclass(frozen=True)
class SecretRule:
    """A Java regex whose capture ``group`` is a secret if at least ``min_length`` characters long.

    The group must end where the match ends; use a lookahead for trailing context. Matches are
    leftmost and non-overlapping, and a match that is too short still consumes its input.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> int:
        """A hash of all fields, so that any change to the rule triggers a rescan."""
        digest = hashlib.sha256(repr(astuple(self)).encode()).digest()
        return int.from_bytes(digest[:8], signed=True)


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", "[0-9a-f]{24,}"),
)
# Base rules plus the published formats of PEM keys, GitHub/Slack tokens, JWTs and URL credentials.
DEFAULT_RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:\s*+[\w+/=]{16,}+)*+"
    ),
    SecretRule(
        "service_token", r"gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,}"
    ),
    SecretRule("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}+"),
    SecretRule(
        "url_password", r"://[^\s/:@]++:([^\s/@]++)(?=@)", group=1, min_length=3
    ),
)


def scan_for_secrets(
    versions: DataFrame,
    ledger: str,
    keys: Sequence[str] = ("doc_id",),
    rules: Sequence[SecretRule] = DEFAULT_RULES,
) -> DataFrame:
    """Scan the (blob, rule version) pairs missing from ``ledger`` and return findings for all rows.

    ``versions`` has a ``text`` column and the ``keys`` columns, such as a path and a commit.
    Returns each row's keys and ``findings``, sorted by start offset and then by order in ``rules``.
    A finding has a ``kind``, the ``start`` and ``end`` of the match, and the ``secret_start``
    within it. All offsets are in code points from the start of the text. Findings for rules not in
    ``rules`` stay in the ledger but are not returned. Null text is treated as empty; null and
    duplicate keys are preserved.

    A run appends one subdirectory to the ``ledger`` directory, which is ignored until marked
    complete. Failed or concurrent runs may therefore duplicate work but do not affect results.
    """
    spark = versions.sparkSession
    text = F.coalesce("text", F.lit(""))
    hashed = versions.select(
        F.struct(*keys).alias("keys"),
        F.xxhash64(*keys).alias("place"),
        F.unhex(F.sha2(text, 256)).alias("blob"),
        text.alias("text"),
    )
    blob_refs = materialize(hashed.drop("text"))
    rule_versions = F.lit([rule.version for rule in rules]).cast("array<long>")
    unscanned = materialize(
        blob_refs.groupBy("blob")
        .agg(F.min("place").alias("place"))
        .join(read_ledger(spark, ledger), "blob", "left")
        .select(
            "blob",
            "place",
            F.coalesce(F.array_except(rule_versions, "rules"), rule_versions).alias(
                "rules"
            ),
        )
        .where("size(rules) > 0")
    )
    if not unscanned.isEmpty():
        run_dir = f"{ledger}/run-{uuid.uuid4().hex}"
        _scan_blobs(hashed.join(unscanned, ["blob", "place"]), rules).write.parquet(
            run_dir
        )
        mark_complete(spark, run_dir)

    def add_sort_key(finding: Column) -> Column:
        rule_order = F.array_position(rule_versions, finding.rule).cast("int")
        return F.struct(
            finding.start,
            rule_order.alias("order"),
            finding.dropFields("rule").alias("span"),
        )

    def add_kind(finding: Column) -> Column:
        kinds = F.lit([rule.kind for rule in rules]).cast("array<string>")
        return finding.span.withField("kind", F.get(kinds, finding.order - 1))

    active_findings = F.filter(
        F.transform("findings", add_sort_key), lambda x: x.order > 0
    )
    blob_findings = read_ledger(spark, ledger, where="size(findings) > 0").select(
        "blob", F.transform(F.sort_array(active_findings), add_kind).alias("findings")
    )
    joined = look_up(blob_refs, blob_findings, "blob", "place", "left")
    return joined.select("keys.*", F.coalesce("findings", F.array()).alias("findings"))


def read_ledger(spark: SparkSession, ledger: str, where: str = "true") -> DataFrame:
    """Return one row per ``blob`` with the ``rules`` it was scanned with and their ``findings``."""
    run_dirs = list_completed_folders(spark, f"{ledger}/run-*")
    entries = spark.read.schema(_LEDGER_SCHEMA).parquet(*run_dirs)
    agg_exprs = (
        F.array_distinct(F.flatten(F.collect_list(name))).alias(name)
        for name in ("rules", "findings")
    )
    return entries.where(where).groupBy("blob").agg(*agg_exprs)


def _scan_blobs(blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Scan each blob's text with its pending rules and return ledger entries.

    Spark's regex extraction does not return offsets, so each match's end offset is computed as a
    running sum of the match lengths and the gaps between them.
    """
    matches = F.concat(*(_find_matches(rule) for rule in dict.fromkeys(rules)))
    cumulative_window = Window.partitionBy("blob", "match.rule").orderBy("number")
    finding = "struct(match.rule, end - match.whole start, end - match.secret secret_start, end)"
    return (
        blobs.select("blob", "rules", matches.alias("matches"))
        .repartition("blob")
        .dropDuplicates(["blob"])
        .select("blob", "rules", F.posexplode_outer("matches").alias("number", "match"))
        .withColumn("end", F.sum("match.step").over(cumulative_window))
        .groupBy("blob", "rules")
        .agg(F.expr(f"collect_list({finding}) FILTER (WHERE match.passes) AS findings"))
    )


def _find_matches(rule: SecretRule) -> Column:
    """Return a rule's matches, each with its end offset relative to the previous match's end."""
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.split("text", pattern).alias("gap"),
        F.regexp_extract_all("text", pattern, 0).alias("whole"),
        F.regexp_extract_all("text", pattern, rule.group).alias("secret"),
    )

    def build_match(part: Column) -> Column:
        gap_len, match_len, secret_len = (
            F.length(part[name]) for name in ("gap", "whole", "secret")
        )
        return F.struct(
            F.lit(rule.version),
            gap_len + match_len,
            match_len,
            secret_len,
            secret_len >= rule.min_length,
        )

    matches = F.transform(
        F.filter(parts, lambda part: part.whole.isNotNull()), build_match
    )
    has_match = F.when(
        F.array_contains("rules", rule.version), F.regexp_like("text", pattern)
    )
    return F.when(has_match, matches.cast(_MATCHES_TYPE)).otherwise(
        F.array().cast(_MATCHES_TYPE)
    )
