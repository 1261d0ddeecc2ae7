import re
from collections import Counter

import pytest

from forecourt.llm.quality import (
    drop_low_quality,
    evaluate_quality,
    merge_sketches,
    estimate_quartiles,
    sketch_signals,
    compute_text_counts,
)
from forecourt.llm.queries import quality_verdicts
from forecourt.runtime.frames import create_local_df
from tests.llm.corpora import create_documents_df, random_text, with_clashing_columns
from tests.support import assert_same_rows, tuples

WORD = re.compile(r"[^\x20\x09-\x0D]+")
COLUMNS = "doc_id long, text string, lang string, source string"


def reference_counts(text):
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    covered = {
        pos + i
        for pos, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    num_symbols, num_dup_lines = sum(map(text.count, "#*$%&|<>")), len(lines) - len(
        set(lines)
    )
    base_failed = len(words) < 50 or 2 * len(covered) > len(words)
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        num_dup_lines,
        len(covered),
        base_failed,
    )


def test_text_counts_match_reference(spark, corpus):
    verdicts_df = quality_verdicts(spark, corpus.folder)
    expected = [(doc_id, *reference_counts(text or "")) for doc_id, text in corpus.docs]
    assert_same_rows(verdicts_df.drop("kept", "failed_rules"), expected)
    assert verdicts_df.filter("kept = (base_failed OR failed_rules <> '')").isEmpty()


def symbol_heavy_text(seed):
    return random_text(seed, 100).replace(" ", "# ")


def test_applies_quality_thresholds_per_group(spark):
    docs = [(n, random_text(n, 100), "en", "news") for n in range(200)]
    docs.append(
        (299, f"Title\n{' '.join(random_text(299, 100).split())}\nTitle", "en", "news")
    )
    docs += [(n, symbol_heavy_text(n), "en", None) for n in range(200, 240)]
    docs += [
        (300, symbol_heavy_text(300), "en", "news"),
        (301, symbol_heavy_text(301), "en", "small source"),
        (302, symbol_heavy_text(302), None, "news"),
        (303, random_text(303, 400).replace(" ", "", 250), "en", "news"),
        (None, None, None, None),
    ]
    df = with_clashing_columns(create_local_df(spark, docs + docs[:1], COLUMNS))
    rejected_df = (
        evaluate_quality(df)
        .filter("NOT kept")
        .select("document.doc_id", "failed_rules")
    )
    symbol_rate_failures = [(doc_id, ["symbol_rate"]) for doc_id in (300, 301, 302)]
    assert_same_rows(
        rejected_df, [*symbol_rate_failures, (303, ["word_length"]), (None, [])]
    )
    assert_same_rows(drop_low_quality(df), df.filter("doc_id < 300"))


@pytest.mark.parametrize("common", [12, 60])
def test_rare_or_null_language_falls_back_to_corpus_thresholds(spark, common):
    docs = [(n, random_text(n, 100), "en", "news") for n in range(common)]
    docs += [
        (100, random_text(100, 100), "es", "news"),
        (101, random_text(101, 100), None, "news"),
    ]
    # Synthetic low-quality documents.
    docs += [
        (200, symbol_heavy_text(200), "es", "news"),
        (201, symbol_heavy_text(201), None, None),
    ]
    rejected_df = evaluate_quality(create_local_df(spark, docs, COLUMNS)).filter(
        "NOT kept"
    )
    expected = [(200, ["symbol_rate"]), (201, ["symbol_rate"])]
    assert_same_rows(rejected_df.select("document.doc_id", "failed_rules"), expected)


def test_merged_partial_sketches_match_full_sketch(spark):
    counts_df = compute_text_counts(
        create_documents_df(spark, [(n, "x" * n) for n in range(1, 401)])
    )
    partials = (
        sketch_signals(counts_df.filter(f"document.doc_id % 3 = {i}")) for i in range(3)
    )
    merged_df = merge_sketches(*partials)
    assert_same_rows(merged_df, sketch_signals(counts_df))
    quartiles_df = (
        estimate_quartiles(merged_df)
        .filter("signal = 'word_length'")
        .select("lower", "upper")
    )
    assert tuples(quartiles_df) == [pytest.approx((100, 300), rel=0.01)]


def test_earlier_sketches_set_outlier_thresholds_for_small_batch(spark):
    sketches_df = sketch_signals(
        compute_text_counts(
            create_documents_df(spark, [(n, random_text(n, 100)) for n in range(50)])
        )
    )
    batch_df = create_documents_df(spark, [(100, symbol_heavy_text(100))])
    assert evaluate_quality(batch_df).first()["kept"]
    assert not evaluate_quality(batch_df, earlier_sketches=sketches_df).first()["kept"]
