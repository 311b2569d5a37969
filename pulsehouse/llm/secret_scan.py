"""Incremental secret scanning with a ledger of content-addressed blobs. Uses only built-in Spark functions."""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsehouse.functions.arrays import bind_once, coalesce_to_empty, struct_of
from pulsehouse.llm.scratch import ScratchDirectory, stored, write_table
from pulsehouse.operators.joins import lookup_join
from pulsehouse.sources import folders

_LEDGER_ENTRY_SCHEMA = (
    "blob binary, rule_version string, spans array<struct<start long, end long>>"
)


@dataclass(frozen=True)
class SecretRule:
    """A rule that detects the leftmost non-overlapping matches of a Java regex `pattern`.

    Matches whose capture `group` is shorter than `min_length` are ignored. The pattern must not match the empty string.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """A hash of the fields that affect matching, so that editing them triggers a rescan."""
        return hashlib.sha256(
            f"{self.group} {self.min_length} {self.pattern}".encode()
        ).hexdigest()[:16]


GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)

# The published formats of some common credentials.
FORMAT_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"),
    SecretRule("github_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google_key", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s:/@]++:[^\s/@]{3,}+@"),
)
RULES = GENERIC_RULES + FORMAT_RULES


@dataclass(frozen=True)
class BlobLedger:
    """An append-only table of the blobs scanned by each rule version and the spans that matched.

    It stores only digests and offsets, never the secrets themselves. Each entry records a scan together with its
    findings, so a failed run leaves no partial entries, and duplicate entries are harmless.
    """

    spark: SparkSession
    path: str

    def entries(self) -> DataFrame:
        """Read the ledger entries: `blob` (the SHA-256 of a text), `rule_version` and `spans`."""
        folders.make_dirs(self.spark, self.path)
        return self.spark.read.schema(_LEDGER_ENTRY_SCHEMA).parquet(self.path)

    def scan(
        self,
        files: DataFrame,
        location_columns: Sequence[str],
        rules: Sequence[SecretRule] = RULES,
    ) -> DataFrame:
        """Scan `files` and return each row's `location_columns` (e.g. path and revision), `blob` and `findings`.

        Only (`text`, rule version) pairs missing from the ledger are scanned, once each even if many rows share the
        text. Findings are the (`kind`, `start`, `end`) of full matches, as zero-based code point offsets with an
        exclusive end, sorted by start and then by rule order. Null text is treated as empty.
        """
        content_hash = F.unhex(F.sha2(F.ifnull("text", F.lit("")), 256))
        hashed_files = files.select(
            F.struct(*location_columns).alias("place"),
            content_hash.alias("blob"),
            "text",
        )
        locations = stored(hashed_files.drop("text"))
        with ScratchDirectory(self.spark) as scratch:
            pending = scratch.store(self._pending(locations, rules))
            if not pending.isEmpty():
                texts = hashed_files.join(pending, ["blob", "place"]).dropDuplicates(
                    ["blob", "place"]
                )
                write_table(
                    _build_ledger_entries(
                        pending, scratch.store(_find_matches(texts, rules))
                    ),
                    self.path,
                    mode="append",
                )
        results = lookup_join(locations, self._findings(rules), ["blob"])
        return results.select(
            "place.*",
            F.lower(F.hex("blob")).alias("blob"),
            coalesce_to_empty(F.col("findings")).alias("findings"),
        )

    def _pending(self, locations: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
        """Return the blobs still to be scanned, each with one `place` to read it from and its pending rule `versions`."""
        scanned_versions = (
            self.entries()
            .groupBy("blob")
            .agg(F.collect_set("rule_version").alias("seen"))
        )
        blobs = (
            locations.groupBy("blob")
            .agg(F.min("place").alias("place"))
            .join(scanned_versions, "blob", "left")
        )
        pending_versions = F.array_except(
            F.lit([rule.version for rule in rules]), coalesce_to_empty(F.col("seen"))
        )
        return blobs.select("blob", "place", pending_versions.alias("versions")).where(
            F.size("versions") > 0
        )

    def _findings(self, rules: Sequence[SecretRule]) -> DataFrame:
        rule_structs = [
            struct_of(
                rank=F.lit(rank), kind=F.lit(rule.kind), version=F.lit(rule.version)
            )
            for rank, rule in enumerate(rules)
        ]
        spans = self.entries().select("blob", "rule_version", F.inline("spans"))
        spans = spans.select("*", F.inline(F.array(*rule_structs))).where(
            F.col("version") == F.col("rule_version")
        )
        sorted_spans = F.sort_array(
            F.collect_set(F.struct("start", "rank", "kind", "end"))
        )
        findings = F.transform(
            sorted_spans,
            lambda span: struct_of(kind=span.kind, start=span.start, end=span.end),
        )
        return spans.groupBy("blob").agg(findings.alias("findings"))


def _find_matches(texts: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Return one row per blob, pending rule and match `number`.

    Each match has its `length`, the `gap` since the previous match, and a `counts` flag for meeting `min_length`.
    """

    def match_rule(rule: SecretRule) -> Column:
        def get_lengths(strings: Column) -> Column:
            return F.transform(strings, lambda string: F.length(string))

        def build_match_structs(full_matches: Column) -> Column:
            secrets = F.regexp_extract_all("text", F.lit(rule.pattern), rule.group)
            meets_min_length = F.transform(
                secrets, lambda secret: F.length(secret) >= rule.min_length
            )
            gaps = get_lengths(F.split("text", rule.pattern))
            return F.when(
                F.size(full_matches) > 0,
                F.arrays_zip(gaps, get_lengths(full_matches), meets_min_length),
            )

        matches = bind_once(
            F.regexp_extract_all("text", F.lit(rule.pattern), 0), build_match_structs
        )
        typed_matches = matches.cast(
            "array<struct<gap long, length long, counts boolean>>"
        )
        return struct_of(
            rule_version=F.lit(rule.version),
            matches=F.when(F.array_contains("versions", rule.version), typed_matches),
        )

    unique_rules = {rule.version: rule for rule in rules}.values()
    matches_by_rule = texts.select(
        "blob", F.inline(F.array(*map(match_rule, unique_rules)))
    )
    return matches_by_rule.select(
        "blob", "rule_version", F.posexplode("matches").alias("number", "match")
    )


def _build_ledger_entries(pending: DataFrame, matches: DataFrame) -> DataFrame:
    """Build one entry per pending (blob, rule version). End offsets are the running sum of gap and match lengths."""
    match = F.col("match")
    end = F.sum(match.gap + match.length).over(
        Window.partitionBy("blob", "rule_version").orderBy("number")
    )
    spans = matches.withColumn(
        "span", struct_of(start=end - match.length, end=end)
    ).where(match.counts)
    spans = spans.groupBy("blob", "rule_version").agg(
        F.sort_array(F.collect_list("span")).alias("spans")
    )
    spans_by_blob = spans.groupBy("blob").agg(
        F.map_from_entries(F.collect_list(F.struct("rule_version", "spans"))).alias(
            "found"
        )
    )
    pairs = pending.join(spans_by_blob, "blob", "left").select(
        "blob", "found", F.explode("versions").alias("rule_version")
    )
    return pairs.select(
        "blob",
        "rule_version",
        coalesce_to_empty(F.col("found")[F.col("rule_version")]).alias("spans"),
    )
