"""Incremental secret scanning, with a ledger of the contents already scanned by each rule.

Each file version is a *blob*, identified by the SHA-256 of its text. A run scans only the
(blob, rule version) pairs missing from the ledger, appends the results, and joins the findings back
to every row with that blob. A new crawl therefore scans only new texts, and adding a rule runs only
that rule. The ledger stores offsets, never the secrets. Only built-in Spark functions are used.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from hashlib import sha256
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat,
    element_at,
    expr,
    flatten,
    isnotnull,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from forecourt.llm.documents import digest, text_or_empty, replace_text
from forecourt.llm.execution import (
    attach,
    materialize,
    get_unused_column_name,
    write_parquet_atomically,
)
from forecourt.runtime import filesystem
from forecourt.runtime.frames import create_local_df
from forecourt.runtime.scratch import create_scratch_folder, temporary_pins

_LEDGER_COLUMNS = """
    blob binary,
    rule_versions array<string>,
    findings array<struct<rule_version: string, start: int, end: int>>
"""


@dataclass(frozen=True)
class Rule:
    """A secret detection rule defined by a Java regex.

    The pattern must never produce an empty match, and `secret_group` must end where the match ends.
    Matches are leftmost and non-overlapping; those with a secret shorter than `least_length` are
    then dropped. A finding spans only the secret, unless `whole_match` is set, in which case it also
    includes the preceding part of the match, such as the key name.
    """

    kind: str
    pattern: str
    secret_group: int = 0
    least_length: int = 1
    whole_match: bool = False

    @property
    def version(self) -> str:
        """An identifier derived from every setting that can affect the rule's findings."""
        scope_prefix = "whole " if self.whole_match else ""
        definition = (
            f"{scope_prefix}{self.secret_group} {self.least_length} {self.pattern}"
        )
        return f"{self.kind}@{sha256(definition.encode()).hexdigest()[:12]}"


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        secret_group=2,
        least_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# The base rules plus the documented formats of other common credentials.
RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----",
    ),
    Rule("service_token", r"gh[opsur]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("url_password", r"://[^\s:/@]++:([^\s/@\[]++)(?=@)", secret_group=1),
)


def read_ledger(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Read the ledger: one row per `blob` and run, with the applied `rule_versions` and `findings`."""
    if not filesystem.exists(spark, ledger_dir):
        return create_local_df(spark, [], _LEDGER_COLUMNS)
    reader = spark.read.schema(_LEDGER_COLUMNS)
    return reader.parquet(filesystem.escape_glob(ledger_dir), recursiveFileLookup=True)


def _extract_match_lengths(rule: Rule) -> Column:
    """Return the lengths of each match of a rule, its finding and the gap that precedes it."""
    text, pattern = col("text"), lit(rule.pattern)
    matches = arrays_zip(
        split(text, rule.pattern).alias("gap"),
        regexp_extract_all(text, pattern, 0).alias("whole"),
        regexp_extract_all(text, pattern, rule.secret_group).alias("secret"),
    )

    def measure_match(match: Column, index: Column) -> Column:
        lengths = (F.length(match[name]).alias(name) for name in ("gap", "whole"))
        span_length = F.length(match["whole" if rule.whole_match else "secret"]).alias(
            "span"
        )
        meets_min_length = F.length(match["secret"]) >= rule.least_length
        version = lit(rule.version).alias("rule_version")
        return struct(
            version,
            index.alias("number"),
            meets_min_length.alias("counts"),
            *lengths,
            span_length,
        )

    should_extract = array_contains("rule_versions", rule.version) & text.rlike(
        rule.pattern
    )
    return when(should_extract, transform(matches, measure_match)).otherwise(array())


def _scan(blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Scan blobs and return their ledger rows.

    Spark does not expose match positions, so offsets are computed as running sums of lengths.
    """
    match_window = Window.partitionBy("blob", "rule_version").orderBy("number")
    finding_sql = "struct(rule_version, end - span AS start, end)"
    return (
        blobs.select(
            "blob",
            "rule_versions",
            concat(*map(_extract_match_lengths, rules)).alias("matches"),
        )
        .dropDuplicates(["blob"])
        .selectExpr("blob", "rule_versions", "inline_outer(matches)")
        .withColumn("end", F.sum(expr("gap + whole")).over(match_window).cast("int"))
        .groupBy("blob", "rule_versions")
        .agg(expr(f"collect_list({finding_sql}) FILTER (WHERE counts) AS findings"))
    )


def update_ledger(
    docs: DataFrame,
    ledger_dir: str,
    rules: Sequence[Rule] = RULES,
    location_columns: Sequence[str] = ("doc_id",),
) -> int:
    """Scan and record the (blob, rule version) pairs missing from the ledger, and return their count.

    `location_columns`, such as a path and a commit, select the row from which each blob is read.
    Each run atomically writes its own directory, so failed or concurrent runs are safe.
    """
    texts_df = docs.select(
        digest(text_or_empty()).alias("blob"),
        xxhash64(*location_columns).alias("place"),
        text_or_empty().alias("text"),
    )
    applied_versions = flatten(collect_set("rule_versions")).alias("tried")
    history_df = (
        read_ledger(docs.sparkSession, ledger_dir).groupBy("blob").agg(applied_versions)
    )
    pending_versions = array_except(
        lit([rule.version for rule in rules]), coalesce("tried", array())
    )
    join_key = struct("blob", "place")
    with temporary_pins():
        pending_df = materialize(
            texts_df.groupBy("blob")
            .agg(F.min("place").alias("place"))
            .join(history_df, "blob", "left")
            .select(join_key.alias("holder"), pending_versions.alias("rule_versions"))
            .filter("size(rule_versions) > 0")
        )
        (pair_count,) = pending_df.selectExpr(
            "coalesce(sum(size(rule_versions)), 0)"
        ).first()
        if pair_count:
            scanned_df = _scan(attach(texts_df, join_key, pending_df, "inner"), rules)
            write_parquet_atomically(scanned_df, ledger_dir, f"run-{uuid4().hex}")
    return pair_count


def _refresh_and_read_findings(
    docs: DataFrame,
    ledger_dir: str | None,
    rules: Sequence[Rule],
    location_columns: Sequence[str],
) -> DataFrame:
    """Update the ledger and return `blob` and `secrets` for each blob with findings for these rules."""
    spark = docs.sparkSession
    ledger_dir = ledger_dir or f"{create_scratch_folder(spark)}/ledger"
    update_ledger(docs, ledger_dir, rules, location_columns)
    rule_position = array_position(
        lit([rule.version for rule in rules]), col("rule_version")
    )
    kind = element_at(lit([rule.kind for rule in rules]), col("rule"))
    secret = struct("start", "rule", kind.alias("kind"), "end")
    return materialize(
        read_ledger(spark, ledger_dir)
        .selectExpr("blob", "inline(findings)")
        .withColumn("rule", rule_position.cast("int"))
        .filter("rule > 0")
        .groupBy("blob")
        .agg(sort_array(collect_set(secret)).alias("secrets"))
    )


def scan_secrets(
    docs: DataFrame,
    ledger_dir: str | None = None,
    rules: Sequence[Rule] = RULES,
    location_columns: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add a `secrets` column with the findings in each row's text, sorted by start and then rule.

    Each finding has `start`, `rule` (1-based), `kind` and `end`. Offsets are 0-based, in code points,
    and `end` is exclusive. A finding spans only the secret unless its rule sets `whole_match`.

    Null and empty texts have no findings, long texts are scanned in full, and duplicate rows get the
    same findings. An existing `secrets` column is replaced, and empty input returns no rows.
    If `ledger_dir` is omitted, a temporary ledger is used for this call.
    """
    joined_df = attach(
        docs,
        digest(text_or_empty()),
        _refresh_and_read_findings(docs, ledger_dir, rules, location_columns),
    )
    return joined_df.withColumn("secrets", coalesce("secrets", array()))


def redact_secrets(
    docs: DataFrame,
    ledger_dir: str | None = None,
    rules: Sequence[Rule] = RULES,
    location_columns: Sequence[str] = ("doc_id",),
    marker: str = "[REDACTED]",
) -> DataFrame:
    """Replace each secret found by `scan_secrets` with `marker`, keeping all rows.

    Overlapping or adjacent secrets share one marker. Rows without secrets are unchanged.
    """
    # With starts and ends sorted independently, the gap from an end to the next start has no secret.
    gaps_sql = """
        filter(
            zip_with(
                array_prepend(sort_array(secrets.end), 0),
                secrets.start,
                (start, stop) -> named_struct('start', start, 'stop', stop)),
            gap -> gap.start = 0 OR gap.stop IS NULL OR gap.start < gap.stop)
    """
    gaps_column = get_unused_column_name(docs, "_gaps")
    gaps_df = _refresh_and_read_findings(
        docs, ledger_dir, rules, location_columns
    ).select("blob", expr(gaps_sql).alias(gaps_column))

    def redact(chars: Column) -> Column:
        def extract_gap_text(gap: Column) -> Column:
            length = coalesce(gap["stop"], size(chars)) - gap["start"]
            return array_join(F.slice(chars, gap["start"] + 1, length), "")

        return array_join(transform(gaps_column, extract_gap_text), marker)

    # Split the text into characters once; `substring` would rescan it for every gap.
    redacted_text = transform(array(split("text", "")), redact)[0]
    joined_df = attach(docs, digest(text_or_empty()), gaps_df)
    return replace_text(joined_df, isnotnull(gaps_column), redacted_text).drop(
        gaps_column
    )
