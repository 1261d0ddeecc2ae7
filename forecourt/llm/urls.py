"""URL filtering with host-suffix/path-prefix expressions, matched by hash prefix.

Each distinct (host, path) pair is expanded into the expressions that could match a rule. These are
joined to the rules on a four-byte SHA-256 prefix, and matches are verified against the full digest.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    element_at,
    explode,
    expr,
    lit,
    map_from_entries,
    max_by,
    raise_error,
    regexp_extract,
    regexp_replace,
    size,
    split,
    struct,
    substring,
    substring_index,
    translate,
    try_element_at,
    url_decode,
    when,
)

from forecourt.llm.documents import digest
from forecourt.llm.execution import attach, materialize
from forecourt.runtime.scratch import temporary_pins

ALLOW = "allow"
BLOCK = "block"
RULE_COLUMNS = "host string, path string, verdict string"

_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _lower_ascii(text: Column | str) -> Column:
    return translate(text, _UPPER_CASE, _UPPER_CASE.lower())


def _percent_decode(text: Column) -> Column:
    """Decode percent-encoded text.

    Spark's form decoder turns `+` into a space and rejects a bare `%`, so both are escaped first.
    """
    escaped = regexp_replace(text, r"%(?!\p{XDigit}{2})", "%25")
    return url_decode(regexp_replace(escaped, r"\+", "%2B"))


def _canonical_host(host: Column) -> Column:
    hostname = regexp_replace(substring_index(host, "@", -1), r":\d*\z", "")
    return btrim(_percent_decode(hostname), lit("."))


def _canonical_path(path: Column) -> Column:
    def resolve_segment(current_path: Column, segment: Column) -> Column:
        parent = regexp_replace(current_path, r"/[^/]*+\z", "")
        child = concat(current_path, lit("/"), segment)
        return (
            when(segment == "..", parent)
            .when(segment.isin("", "."), current_path)
            .otherwise(child)
        )

    segments = split(_percent_decode(path), "/")
    trailing_slash = when(element_at(segments, -1).isin("", ".", ".."), "/").otherwise(
        ""
    )
    return concat(aggregate(segments, lit(""), resolve_segment), trailing_slash)


def _with_host_and_path(pages_df: DataFrame, canonical: bool) -> DataFrame:
    host, path = (
        regexp_extract(coalesce("url", lit("")), _HOST_PATH_PATTERN, group)
        for group in (1, 2)
    )
    if canonical:
        path = when(host == "", path).otherwise(_canonical_path(path))
        host = _canonical_host(host)
    return pages_df.withColumns({"host": _lower_ascii(host), "path": path})


def _hash_prefix(expression: Column, prefix_bytes: int) -> Column:
    return substring(digest(expression), 1, prefix_bytes)


def _build_rule_index(rules_df: DataFrame, prefix_bytes: int) -> DataFrame:
    """Return one row per hash `prefix`, with a `verdicts` map from full digest to verdict."""
    verdict_error = raise_error(lit(f"A rule's verdict must be {ALLOW} or {BLOCK}."))
    verdict = when(col("verdict").isin(ALLOW, BLOCK), col("verdict")).otherwise(
        verdict_error
    )
    expression = col("expression")
    return (
        rules_df.groupBy(concat("host", "path").alias("expression"))
        .agg(max_by(verdict, verdict == BLOCK).alias("verdict"))
        .groupBy(_hash_prefix(expression, prefix_bytes).alias("prefix"))
        .agg(collect_list(struct(digest(expression), "verdict")).alias("entries"))
        .select("prefix", map_from_entries("entries").alias("verdicts"))
    )


def _expand_url_expressions(urls_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Expand URLs into host suffixes and path prefixes, using only lengths that occur in the rules."""
    label_count = size(split("host", r"\."))
    path_length = F.length("path")
    # Safe to collect: both lists are bounded by the longest rule's length, not the number of rules.
    label_counts, path_lengths = rules_df.agg(
        collect_set(label_count), collect_set(path_length)
    ).first()
    suffix_lengths = F.filter(
        lit(label_counts).cast("array<int>"), lambda count: count <= label_count
    )
    prefix_lengths = F.filter(
        lit(path_lengths).cast("array<int>"), lambda length: length <= path_length
    )
    return (
        urls_df.withColumn("labels", explode(suffix_lengths))
        .withColumn("length", explode(prefix_lengths))
        .withColumn(
            "rule", expr("substring_index(host, '.', -labels) || left(path, length)")
        )
    )


def apply_url_rules(
    pages_df: DataFrame,
    rules_df: DataFrame,
    default: str = ALLOW,
    prefix_bytes: int = 4,
    canonical: bool = False,
) -> DataFrame:
    """Add `host`, `path`, the matched `rule` and the `verdict` to rows with a `url` column.

    Each rule has a `host`, `path` and `verdict`. It matches URLs on that host or any subdomain whose
    path starts with the rule's path, which must be empty or begin with a slash. The longest rule
    takes precedence; ties go to block rules, then to the longer host. If no rule matches, `rule` is
    null and the verdict is `default`.

    A URL that is null or lacks `://` has an empty host and path. A rule without a host is ignored,
    and one with a null path matches every path. Duplicate rows get the same verdict, empty input
    returns no rows, and existing columns with any of the four output names are replaced.

    By default, URLs are matched as written, without truncation. With `canonical`, they are normalized
    first so that alternate spellings cannot bypass a rule: user info, the port and leading or
    trailing dots are stripped from the host, percent-encoding is decoded, and empty, `.` and `..`
    path segments are resolved.
    """
    path = coalesce("path", lit(""))
    path = _percent_decode(path) if canonical else path
    rules_df = rules_df.filter("host <> ''").select(
        _lower_ascii("host").alias("host"), path.alias("path"), "verdict"
    )
    pages_df = _with_host_and_path(pages_df, canonical)
    join_key = struct("host", "path")
    rule = col("rule")
    precedence = struct(
        F.length(rule), col("verdict") == BLOCK, "labels", rule, "verdict"
    )
    with temporary_pins() as keep:
        expressions_df = _expand_url_expressions(
            pages_df.select("host", "path").distinct(), rules_df
        )
        rule_index_df = materialize(_build_rule_index(rules_df, prefix_bytes))
        verdicts_df = (
            attach(
                expressions_df, _hash_prefix(rule, prefix_bytes), rule_index_df, "inner"
            )
            .withColumn("verdict", try_element_at("verdicts", digest(rule)))
            .filter("verdict IS NOT NULL")
            .groupBy("host", "path")
            .agg(F.max(precedence).alias("winner"))
            .select(join_key.alias("address"), "winner.rule", "winner.verdict")
        )
        joined_df = attach(pages_df, join_key, keep(materialize(verdicts_df)))
    return joined_df.withColumn("verdict", coalesce("verdict", lit(default)))
