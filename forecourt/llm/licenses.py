"""License detection by TF-IDF cosine similarity to templates, with inheritance through folders.

Vectors are stored sparsely, one row per term, and compared by joining on the term. Passages are
deduplicated across files so that each is scored once. A passage is pruned only if an upper bound on
its cosine similarity rules out a match. Only built-in Spark functions are used.
"""

import math

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_position,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    exists,
    explode,
    expr,
    flatten,
    isnotnull,
    isnull,
    lit,
    ln,
    lower,
    map_from_arrays,
    max_by,
    min_by,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from forecourt.llm.documents import digest, text_or_empty
from forecourt.llm.execution import attach, materialize, get_unused_column_name
from forecourt.llm.license_templates import (
    PROPRIETARY,
    GENERIC_BSD,
    build_notice_templates,
)
from forecourt.runtime.scratch import temporary_pins

UNKNOWN = "unknown"

_SENTENCE_END = r"\n\s*|(?<=[.!?])\s+"
_TERM = r"\p{L}+|\d+(?:\.\d+)?"
_LICENSE_FILE = r"(?i)(^|/)((un)?licen[sc]e|copying)(-[^/]*|\.(txt|md|rst|lesser))?\z"

# Sliding window sizes for candidate headers, in lines or sentences.
_HEADER_LENGTHS = (1, 2, 4, 12, 28)

# Scores are rounded to six decimal places, so pruning bounds need this tolerance.
_SCORE_TOLERANCE = 1e-6

# These also match parts of other licenses, so they apply, in order, only if nothing else matches.
_FALLBACK_LICENSES = [GENERIC_BSD, PROPRIETARY]


def _extract_terms(text: Column) -> Column:
    normalized = regexp_replace(lower(text), r"\blicen[sc]e[ds]?\b", "license")
    return regexp_extract_all(
        regexp_replace(normalized, r"(?<=\d)\.0\b", ""), lit(_TERM), 0
    )


def _compute_term_frequencies(texts: DataFrame, *keys: str) -> DataFrame:
    terms = texts.select(*keys, explode(_extract_terms(col("text"))).alias("term"))
    return terms.groupBy(*keys, "term").agg(expr("1 + ln(count(*)) AS frequency"))


def _smoothed_idf(num_licenses: int, doc_freq: Column) -> Column:
    """Return the smoothed inverse document frequency of a term found in `doc_freq` licenses."""
    return 1 + ln((1 + num_licenses) / (1 + doc_freq))


def _build_inverted_index(templates: DataFrame, num_licenses: int) -> DataFrame:
    """Return each `term` with its IDF (`rarity`) and L2-normalized template weights (`postings`)."""
    unique_templates = templates.distinct().withColumn("template", xxhash64("text"))
    terms = _compute_term_frequencies(unique_templates, "license", "template")
    doc_freq = size(collect_set("license").over(Window.partitionBy("term")))
    weight = expr("frequency * rarity")
    norm = sqrt(F.sum(weight * weight).over(Window.partitionBy("license", "template")))
    return (
        terms.withColumn("rarity", _smoothed_idf(num_licenses, doc_freq))
        .withColumn(
            "posting", struct("license", "template", (weight / norm).alias("weight"))
        )
        .groupBy("term", "rarity")
        .agg(collect_list("posting").alias("postings"))
    )


def _index_templates(templates: DataFrame) -> tuple[DataFrame, int]:
    """Return the templates' materialized inverted index and the number of distinct licenses."""
    templates = templates.select("license", "text").dropna()
    num_licenses = templates.select("license").distinct().count()
    return materialize(_build_inverted_index(templates, num_licenses)), num_licenses


def match_licenses(
    passages: DataFrame, templates: DataFrame, min_score: float
) -> DataFrame:
    """Return the `license` and cosine `score` of the best template for each `passage`'s `text`.

    Terms are weighted by IDF across licenses, so out-of-vocabulary terms penalize a match the most.
    Ties are broken by license name. Passages scoring below `min_score` are dropped.
    """
    return _select_best_match(
        _compute_cosine_scores(passages, *_index_templates(templates), min_score)
    )


def _compute_cosine_scores(
    passages: DataFrame, index: DataFrame, num_licenses: int, min_score: float
) -> DataFrame:
    """Return each match's `score`, flagging one-term matches to longer templates as `stray`."""
    weight = col("frequency") * coalesce("rarity", _smoothed_idf(num_licenses, lit(0)))

    def l2_norm(weights: Column) -> Column:
        return sqrt(F.sum(weights * weights).over(Window.partitionBy("passage")))

    # Cosine similarity is at most the ratio of a passage's in-vocabulary norm to its full norm.
    upper_bound = l2_norm(when(isnotnull("rarity"), weight)) / l2_norm(weight)
    return (
        attach(
            _compute_term_frequencies(passages, "passage"),
            col("term"),
            index.drop("postings"),
        )
        .withColumns(
            {"own_weight": weight / l2_norm(weight), "ceiling": F.round(upper_bound, 6)}
        )
        .filter(col("ceiling") >= min_score)
        .transform(attach, col("term"), index.drop("rarity"), "inner")
        .selectExpr("passage", "own_weight", "inline(postings)")
        .groupBy("passage", "license", "template")
        .agg(
            expr("round(sum(own_weight * weight), 6) AS score"),
            expr("count(*) = 1 AND round(max(weight), 6) < 1 AS stray"),
        )
        .filter(col("score") >= min_score)
    )


def _select_best_match(scores: DataFrame) -> DataFrame:
    return scores.groupBy("passage").agg(
        expr("min_by(license, (-score, license)) AS license"),
        expr("max(score) AS score"),
    )


def _is_license_file() -> Column:
    return coalesce(col("path").rlike(_LICENSE_FILE), lit(False))


def _file_key() -> Column:
    return struct("path", xxhash64(text_or_empty()).alias("text_hash"))


def _parent_folder() -> Column:
    """Return the parent folder with its trailing slash, or an empty string for a top-level path."""
    return expr("left(path, length(path) - length(substring_index(path, '/', -1)))")


def _collect_vocabulary(index: DataFrame, threshold: float) -> list[Row]:
    """Collect each template `term` with its IDF (`rarity`) and `cue` flag, most common first.

    A template's cues are enough of its long, high-weight terms that the rest of its unit vector has
    a norm below `threshold`. A passage with no cue term therefore always scores below `threshold`.
    """
    sort_cols = col("weight") * F.length("term"), "term"
    running_window = Window.partitionBy("license", "template").orderBy(*sort_cols)
    terms = (
        index.selectExpr("term", "rarity", "inline(postings)")
        .withColumn(
            "cue",
            sqrt(F.sum(expr("weight * weight")).over(running_window)) >= threshold,
        )
        .groupBy("rarity", "term")
        .agg(bool_or("cue").alias("cue"))
    )
    return sorted(terms.collect())


def _extract_candidate_passages(
    files: DataFrame, index: DataFrame, num_licenses: int, min_score: float
) -> DataFrame:
    """Return each `file`'s headers that could reach `min_score`, plus license files in full."""
    threshold = max(min_score - _SCORE_TOLERANCE, 0.0)
    vocab = _collect_vocabulary(index, threshold)
    vocab_terms = [row.term for row in vocab]
    cue_terms = [row.term for row in vocab if row.cue]
    # The squared sublinear TF of a term that occurs n times, (1 + ln n) ** 2, is at most n * 4 / e.
    sq_weight_bounds = lit([row.rarity**2 * 4 / math.e for row in vocab]).cast(
        "array<double>"
    )
    bound_by_term = map_from_arrays(
        lit(vocab_terms).cast("array<string>"), sq_weight_bounds
    )

    def sum_array(values: Column) -> Column:
        return aggregate(values, lit(0.0), lambda acc, x: acc + x)

    def sum_vocab_bounds(terms: Column) -> Column:
        known_terms = F.filter(terms, lambda term: term.isin(vocab_terms))
        return sum_array(transform(known_terms, lambda term: bound_by_term[term]))

    def hash_oov_terms(terms: Column) -> Column:
        # Hash collisions undercount out-of-vocabulary (OOV) terms, which only keeps more candidates.
        oov_terms = F.filter(terms, lambda term: ~term.isin(vocab_terms))
        return transform(oov_terms, lambda term: F.hash(term))

    def may_match(start: Column, length: int) -> Column:
        # Cosine similarity is at most the ratio of a passage's in-vocabulary norm to its full norm.
        max_vocab_sq_norm = sum_array(F.slice("inside", start, length))
        num_oov_terms = size(array_distinct(flatten(F.slice("outside", start, length))))
        min_oov_sq_norm = num_oov_terms * _smoothed_idf(num_licenses, lit(0)) ** 2
        may_reach_threshold = max_vocab_sq_norm >= threshold**2 * (
            max_vocab_sq_norm + min_oov_sq_norm
        )
        return (
            array_contains(F.slice("cued", start, length), True) & may_reach_threshold
        )

    def extract_headers(length: int) -> Column:
        positions = expr("sequence(1, size(sentences))")
        starts = F.filter(positions, lambda start: may_match(start, length))
        return transform(
            starts, lambda pos: array_join(F.slice("sentences", pos, length), " ")
        )

    cue_flags = transform(
        "terms", lambda terms: exists(terms, lambda term: term.isin(cue_terms))
    )
    has_cue = array_contains("cued", True)
    features = (
        files.select(
            _file_key().alias("file"),
            when(_is_license_file(), text_or_empty()).alias("whole"),
            split(text_or_empty(), _SENTENCE_END).alias("sentences"),
        )
        .withColumn("terms", transform("sentences", _extract_terms))
        .withColumn("cued", cue_flags)
        .withColumn("inside", when(has_cue, transform("terms", sum_vocab_bounds)))
        .withColumn("outside", when(has_cue, transform("terms", hash_oov_terms)))
    )
    headers = when(has_cue, concat(*map(extract_headers, _HEADER_LENGTHS))).otherwise(
        array()
    )
    texts = array_compact(array_append(headers, col("whole")))
    passages = features.select("file", explode(array_distinct(texts)).alias("text"))
    return passages.withColumn("passage", digest(col("text")))


def _best_finding(finding: Column) -> Column:
    """Aggregate to the most specific `finding`, breaking ties by highest score, then by name."""
    fallback_rank = array_position(lit(_FALLBACK_LICENSES), finding["license"])
    sort_key = struct(
        isnull(finding["score"]), fallback_rank, -finding["score"], finding
    )
    return min_by(finding, sort_key).alias("finding")


def _detect_file_licenses(
    files: DataFrame, templates: DataFrame, min_score: float
) -> DataFrame:
    """Return the `finding` for each `file` that contains a license notice or is a license file."""
    index, num_licenses = _index_templates(templates)
    passages = materialize(
        _extract_candidate_passages(files, index, num_licenses, min_score)
    )
    unique_passages = passages.drop("file").dropDuplicates(["passage"])
    # One word can identify a license in a license file. Elsewhere it is prose, e.g. German "mit".
    scores = (
        _compute_cosine_scores(unique_passages, index, num_licenses, min_score)
        .withColumn("in_license_file", explode(lit([True, False])))
        .filter("in_license_file OR NOT stray")
    )
    matches = materialize(
        _select_best_match(
            scores.withColumn("passage", struct("passage", "in_license_file"))
        )
    )
    join_key = struct("passage", _is_license_file().alias("in_license_file"))
    scored = attach(passages.withColumn("path", col("file.path")), join_key, matches)
    finding = struct(
        coalesce("license", lit(UNKNOWN)).alias("license"), "score", "path"
    )
    candidates = scored.filter(isnotnull("score") | _is_license_file())
    return candidates.groupBy("file").agg(_best_finding(finding))


def _resolve_inherited_licenses(
    files: DataFrame, file_findings: DataFrame
) -> DataFrame:
    """Return each `folder` with the `finding` of the nearest license file in it or an ancestor."""
    folder_findings = (
        file_findings.withColumn("path", col("file.path"))
        .filter(_is_license_file())
        .groupBy(_parent_folder().alias("folder"))
        .agg(_best_finding(col("finding")))
    )
    folder_depths = (
        files.select(_parent_folder().alias("folder"))
        .distinct()
        .selectExpr(
            "folder", "explode(sequence(0, regexp_count(folder, '/'))) AS depth"
        )
    )
    ancestor = expr("if(depth = 0, '', substring_index(folder, '/', depth) || '/')")
    ancestor_findings = attach(
        folder_depths, ancestor, materialize(folder_findings), "inner"
    )
    return ancestor_findings.groupBy("folder").agg(
        max_by("finding", "depth").alias("finding")
    )


def scan_licenses(
    files: DataFrame, templates: DataFrame | None = None, min_score: float = 0.7
) -> DataFrame:
    """Detect the license of each file from its `path` and `text`.

    Adds the columns `license`, `license_score`, `license_path` and `license_inherited`.

    A file's own best notice takes precedence, and any license grant outranks "all rights reserved".
    A file with no notice inherits from the nearest enclosing folder with a license file; if that
    file matches no template, the license is `unknown`. If neither applies, all four columns are
    null. Outside license files, a notice must share at least two terms with a multi-term template.

    Paths are slash-separated and start with the repository. A file with a null path inherits no
    license, null or empty text has no notice, and long texts are scanned in full. Score ties are
    broken by license name. Duplicate rows get the same result, empty input gives empty output, and
    existing columns with any of the four output names are overwritten.
    """
    templates = (
        build_notice_templates(files.sparkSession) if templates is None else templates
    )
    direct_col = get_unused_column_name(files, "_own")
    inherited_col = get_unused_column_name(files, "_above")
    with temporary_pins() as keep:
        file_findings = keep(
            materialize(_detect_file_licenses(files, templates, min_score))
        )
        inherited_findings = keep(
            materialize(_resolve_inherited_licenses(files, file_findings))
        )
    joined = attach(files, _file_key(), file_findings.toDF("file", direct_col))
    joined = attach(
        joined, _parent_folder(), inherited_findings.toDF("folder", inherited_col)
    )
    finding = coalesce(direct_col, inherited_col)
    columns = {
        "license": finding["license"],
        "license_score": finding["score"],
        "license_path": finding["path"],
        "license_inherited": when(finding.isNotNull(), isnull(direct_col)),
    }
    return joined.withColumns(columns).drop(direct_col, inherited_col)
