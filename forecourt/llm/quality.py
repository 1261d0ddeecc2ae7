"""Quality rules with adaptive thresholds per language and source.

Each signal is summarized per group in a sketch with logarithmic buckets, as in Masson et al.,
"DDSketch" (VLDB 2019). Sketches merge by adding counts, so the thresholds are independent of
partitioning and sketches from earlier crawls can be reused. A document fails if a signal lies far
outside its group's interquartile range, so these rules drop nothing from a group without outliers.

Only Spark's built-in functions are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    create_map,
    expr,
    greatest,
    lit,
    map_from_entries,
    regexp_count,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    when,
)

from forecourt.llm.documents import document_key, text_or_empty
from forecourt.llm.execution import (
    attach,
    with_join_hint,
    materialize,
    get_unused_column_name,
)
from forecourt.runtime.frames import union_all
from forecourt.runtime.scratch import temporary_pins

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOL = r"[#*$%&|<>]"
_BASE_FAILURE_CONDITION = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"

# Ratio between consecutive bucket bounds, which keeps the relative error of quantiles within 1%.
_BUCKET_GROWTH_FACTOR = 1.02
_GROUP_COLUMNS = ("lang", "source")


@dataclass(frozen=True)
class QualitySignal:
    """A ratio of counts, with outlier fences at least `least_margin` outside its quartiles."""

    name: str
    formula: str
    least_margin: float
    two_sided: bool = False


SIGNALS = (
    QualitySignal("word_length", "word_chars / n_words", 2.0, two_sided=True),
    QualitySignal("symbol_rate", "n_symbols / n_words", 0.05),
    # Allow one duplicate line, such as a heading repeated at the end of the text.
    QualitySignal("dup_line_share", "greatest(n_dup_lines - 1, 0) / n_lines", 0.3),
    QualitySignal("repeat_share", "n_repeat_words / n_words", 0.3),
)


def _with_repeat_words(df: DataFrame) -> DataFrame:
    """Count the words covered by repeated trigrams, sorting so that duplicates are adjacent."""
    num_trigrams = "greatest(size(words) - 2, 0)"
    word_columns = [
        expr(f"slice(words, {pos}, {num_trigrams})").alias(f"word{pos}")
        for pos in (1, 2, 3)
    ]
    positions = expr(f"slice(sequence(0, {num_trigrams}), 1, {num_trigrams})").alias(
        "place"
    )
    matches_previous = " AND ".join(
        f"windows[i].word{pos} = windows[i - 1].word{pos}" for pos in (3, 2, 1)
    )
    covered_positions = ", ".join(
        f"windows[{i}].place + {offset}" for i in ("i - 1", "i") for offset in range(3)
    )
    duplicate_idx = f"filter(sequence(1, size(windows) - 1), i -> {matches_previous})"
    repeat_count = f"size(array_distinct(flatten(transform({duplicate_idx}, i -> array({covered_positions})))))"
    with_trigrams = df.withColumn(
        "windows", sort_array(arrays_zip(*word_columns, positions))
    )
    return with_trigrams.withColumn(
        "n_repeat_words", expr(f"if(size(windows) < 2, 0, {repeat_count})")
    )


def compute_text_counts(docs: DataFrame) -> DataFrame:
    """Return each row's `document` key, `lang`, `source`, `COUNTS` and non-blank line count."""
    lines = F.filter(split(text_or_empty(), "\n"), lambda line: line.rlike(_WORD))
    tokenized = docs.select(
        document_key().alias("document"),
        *_GROUP_COLUMNS,
        regexp_extract_all(text_or_empty(), lit(_WORD), 0).alias("words"),
        regexp_count(text_or_empty(), lit(_SYMBOL)).alias("n_symbols"),
        lines.alias("lines"),
    )
    return _with_repeat_words(tokenized).selectExpr(
        "document",
        *_GROUP_COLUMNS,
        "bigint(size(words)) AS n_words",
        "bigint(length(concat_ws('', words))) AS word_chars",
        "bigint(n_symbols) AS n_symbols",
        "bigint(size(lines) - size(array_distinct(lines))) AS n_dup_lines",
        "bigint(n_repeat_words) AS n_repeat_words",
        "bigint(size(lines)) AS n_lines",
    )


def sketch_signals(counts: DataFrame) -> DataFrame:
    """Count the `documents` with at least one word per `lang`, `source`, `signal` and `bucket`.

    A value of 0 maps to the null bucket. A group has at most a few thousand buckets per signal.
    """
    bucket_exprs = ", ".join(
        f"struct('{signal.name}' AS signal, ceil(log({_BUCKET_GROWTH_FACTOR}D, {signal.formula})) AS bucket)"
        for signal in SIGNALS
    )
    bucketed = counts.filter("n_words > 0").selectExpr(
        *_GROUP_COLUMNS, f"inline(array({bucket_exprs}))"
    )
    return bucketed.groupBy(*bucketed.columns).agg(count("*").alias("documents"))


def merge_sketches(
    *sketches: DataFrame, by: tuple[str, ...] = _GROUP_COLUMNS
) -> DataFrame:
    """Merge sketches of disjoint document sets, or roll sketches up to a coarser grouping."""
    buckets = union_all(sketches).groupBy(*by, "signal", "bucket")
    return buckets.agg(F.sum("documents").alias("documents"))


def estimate_quartiles(
    sketches: DataFrame, by: tuple[str, ...] = _GROUP_COLUMNS
) -> DataFrame:
    """Return the `documents` count and the `lower` and `upper` quartiles per group and signal."""
    window = Window.partitionBy(*by, "signal")
    cdf = F.sum("documents").over(window.orderBy("bucket")) / F.sum("documents").over(
        window
    )
    value = coalesce(
        2 * F.pow(lit(_BUCKET_GROWTH_FACTOR), "bucket") / (_BUCKET_GROWTH_FACTOR + 1),
        lit(0.0),
    )
    return (
        merge_sketches(sketches, by=by)
        .withColumns({"reached": cdf, "value": value})
        .groupBy(*by, "signal")
        .agg(
            expr("sum(documents) AS documents"),
            expr("min(value) FILTER (WHERE reached >= 0.25) AS lower"),
            expr("min(value) FILTER (WHERE reached >= 0.75) AS upper"),
        )
    )


def compute_adaptive_fences(
    sketches: DataFrame, iqr_multiplier: float = 3.0, min_documents: int = 30
) -> DataFrame:
    """Return each `group` with `fences`, a map from signal to its lower and upper outlier bounds.

    Fences lie `iqr_multiplier` interquartile ranges outside the quartiles. A group with fewer than
    `min_documents` falls back to the fences of its language. If the language is also too small, the
    corpus-wide fences apply regardless of corpus size.
    """
    min_margins = [
        lit(item) for signal in SIGNALS for item in (signal.name, signal.least_margin)
    ]
    margin = greatest(
        iqr_multiplier * expr("upper - lower"), create_map(min_margins)[col("signal")]
    )
    low = col("lower") - margin
    high = col("upper") + margin
    entries = collect_list(
        struct("signal", struct(low.alias("low"), high.alias("high")))
    )
    fences_or_null = when(
        F.min("documents") >= min_documents, map_from_entries(entries)
    )

    def compute_fences(output_column: str, *by: str) -> DataFrame:
        groups = estimate_quartiles(sketches, by).groupBy(struct(*by).alias("group"))
        return groups.agg(fences_or_null.alias(output_column))

    language_fences = materialize(compute_fences("of_language", "lang"))
    group_fences = attach(
        compute_fences("own", *_GROUP_COLUMNS), struct("group.lang"), language_fences
    )
    corpus_fences = (
        estimate_quartiles(sketches, ()).agg(map_from_entries(entries)).scalar()
    )
    return group_fences.select(
        "group", coalesce("own", "of_language", corpus_fences).alias("fences")
    )


def _failed_rules() -> Column:
    def check_signal(signal: QualitySignal) -> Column:
        value = expr(signal.formula)
        fence = col("fences")[signal.name]
        is_outlier = (value > fence["high"]) | (
            lit(signal.two_sided) & (value < fence["low"])
        )
        return when(col("n_words") > 0, when(is_outlier, signal.name))

    return array_compact(array(*map(check_signal, SIGNALS)))


def evaluate_quality(
    docs: DataFrame,
    iqr_multiplier: float = 3.0,
    min_documents: int = 30,
    earlier_sketches: DataFrame | None = None,
) -> DataFrame:
    """Return `compute_text_counts` plus `base_failed`, adaptive `failed_rules` and a `kept` flag.

    The base rule rejects texts under 50 words (including null and empty ones) and texts with over
    half their words in repeated trigrams. A null language or source forms its own group. Duplicate
    rows are each counted and get the same result. Values equal to a fence pass. Long texts are not
    truncated, other columns are ignored, and empty input returns no rows.
    """
    with temporary_pins() as keep:
        counts = keep(materialize(compute_text_counts(docs)))
        extra_sketches = [] if earlier_sketches is None else [earlier_sketches]
        sketches = materialize(merge_sketches(sketch_signals(counts), *extra_sketches))
        fences = keep(
            materialize(
                compute_adaptive_fences(sketches, iqr_multiplier, min_documents)
            )
        )
    return (
        attach(counts, struct(*_GROUP_COLUMNS), fences)
        .withColumns(
            {
                "base_failed": expr(_BASE_FAILURE_CONDITION),
                "failed_rules": _failed_rules(),
            }
        )
        .withColumn("kept", expr("NOT base_failed AND size(failed_rules) = 0"))
        .drop("fences")
    )


def drop_low_quality(
    docs: DataFrame, iqr_multiplier: float = 3.0, min_documents: int = 30
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, preserving all input columns."""
    join_key = get_unused_column_name(docs, "_document")
    with temporary_pins() as keep:
        failed = evaluate_quality(docs, iqr_multiplier, min_documents).filter(
            "NOT kept"
        )
        rejected_keys = keep(
            materialize(
                failed.select(
                    struct("document", *_GROUP_COLUMNS).alias(join_key)
                ).distinct()
            )
        )
    keyed_docs = docs.withColumn(
        join_key, struct(document_key().alias("document"), *_GROUP_COLUMNS)
    )
    return keyed_docs.join(with_join_hint(rejected_keys), join_key, "left_anti").drop(
        join_key
    )
