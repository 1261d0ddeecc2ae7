import random
import re
from collections import Counter
from hashlib import sha256
from string import ascii_letters

import pytest

from forecourt.llm.queries import repeated_passages
from forecourt.llm.repeats import (
    RepeatLimit,
    find_passages,
    find_repeats,
    remove_repeats,
)
from tests.llm.corpora import (
    create_documents_df,
    random_text,
    with_clashing_columns,
    write_documents,
)
from tests.support import assert_same_rows, tuples


def reference_spans(texts, length):
    def get_windows(text):
        return [text[i : i + length] for i in range(len(text) - length + 1)]

    counts = Counter(window for text in texts for window in get_windows(text))
    for text in texts:
        mask = bytearray(len(text))
        for i, window in enumerate(get_windows(text)):
            if counts[window] > 1:
                mask[i : i + length] = b"x" * length
        yield [run.span() for run in re.finditer(b"x+", mask)]


def reference_passages(texts, length, num_words):
    def get_windows(text):
        words = list(re.finditer(rb"\S+", text))
        return [
            slice(first.start(), last.end())
            for first, last in zip(words, words[num_words - 1 :])
        ]

    counts = Counter(text[window] for text in texts for window in get_windows(text))
    for text, spans in zip(texts, reference_spans(texts, length)):
        repeated = [window for window in get_windows(text) if counts[text[window]] > 1]
        mask = bytearray(len(text))
        for byte_range in [*repeated, *(slice(*span) for span in spans)]:
            mask[byte_range] = b"x" * (byte_range.stop - byte_range.start)
        yield [run.span() for run in re.finditer(b"x+", mask)]


def assert_spans_match_reference(spark, texts, length, **kwargs):
    repeats_df = find_repeats(
        create_documents_df(spark, list(enumerate(texts))), length, **kwargs
    )
    rows = sorted(tuples(repeats_df.select("doc_id", "repeats")))
    spans = [
        [(span["start"], span["end"]) for span in doc_spans] for _, doc_spans in rows
    ]
    assert spans == list(reference_spans([text.encode() for text in texts], length))


def test_repeated_passages_query_matches_brute_force(spark, corpus):
    texts = [(text or "").encode() for _, text in corpus.docs]
    expected = []
    reference = zip(
        corpus.docs,
        texts,
        reference_spans(texts, 400),
        reference_passages(texts, 400, 51),
    )
    for (doc_id, _), text, spans, passages in reference:
        deduplicated = bytearray(text)
        for start, end in reversed(spans):
            del deduplicated[start:end]
        num_removed = len(text) - len(deduplicated)
        dedup_stats = (
            doc_id,
            len(text),
            num_removed,
            len(spans),
            sha256(deduplicated).hexdigest(),
        )
        passage_ranges = ",".join(f"{start}:{end}" for start, end in passages)
        expected.append(
            (*dedup_stats, sum(end - start for start, end in passages), passage_ranges)
        )
    assert_same_rows(repeated_passages(spark, corpus.folder), expected)


def test_passages_under_400_bytes_are_reported_at_51_words_but_not_50(spark, tmp_path):
    passage = " ".join(ascii_letters[:51])
    quotation = " ".join(map(str, range(10, 60)))
    duplicate = " ".join(map(str, range(100, 151)))
    texts = [
        passage,
        f"one {passage} two",
        quotation,
        f"three {quotation} four",
        duplicate,
        duplicate,
    ]
    report_df = repeated_passages(
        spark, write_documents(tmp_path, list(enumerate(texts)))
    )
    expected = [
        (101, "0:101"),
        (101, "4:105"),
        (0, ""),
        (0, ""),
        (203, "0:203"),
        (203, "0:203"),
    ]
    assert_same_rows(
        report_df.select("doc_id", "n_removed", "n_passage_bytes", "passages"),
        [(doc_id, 0, *row) for doc_id, row in enumerate(expected)],
    )


@pytest.mark.parametrize(("length", "words"), [(30, 8), (200, 51)])
def test_passages_in_overlapping_texts_match_brute_force(spark, length, words):
    # Build synthetic texts from shared blocks.
    rng = random.Random(words)
    fragments = ["a ", "a ", "b ", "é\n", "cd \t", "\x00\u00a0", "\x0b", "longword\r\n"]
    blocks = [
        "".join(rng.choices(fragments, k=rng.randint(1, words))) for _ in range(25)
    ]
    texts = ["".join(rng.choices(blocks, k=rng.randrange(12))) for _ in range(150)]
    texts += ["z " * words, "y " * (words + 1), " " * (2 * words)]
    passages_df = find_passages(
        create_documents_df(spark, list(enumerate(texts))), length, words
    )
    rows = sorted(tuples(passages_df.select("doc_id", "passages")))
    spans = [
        [(span["start"], span["end"]) for span in doc_spans] for _, doc_spans in rows
    ]
    encoded = [text.encode() for text in texts]
    assert spans == list(reference_passages(encoded, length, words))
    assert spans != list(reference_spans(encoded, length))


def test_spans_near_length_threshold_have_exact_byte_offsets(spark):
    rng, texts = random.Random(7), []

    def random_letters(count):
        return "".join(rng.choices("abc", k=count))

    for size in [*range(394, 406), 330, 480, 900]:
        passage = random_letters(size)
        texts += [
            passage.join(map(random_letters, rng.choices(range(90), k=2)))
            for _ in range(12)
        ]
    head = random_letters(200)
    tail = random_letters(200)
    distant_repeat = random_letters(450)
    texts += [
        random_letters(300) + head,
        tail + random_letters(300),
        head + tail,
        "z" * 400,
        "y" * 401,
    ]
    texts.append(
        random_letters(65_300)
        + distant_repeat
        + random_letters(70_000)
        + distant_repeat
    )
    assert_spans_match_reference(spark, texts, 400, slice_rows=7)


@pytest.mark.parametrize(("length", "slice_rows"), [(14, 1), (40, 5), (40, 2000)])
def test_heavily_overlapping_texts_match_brute_force_for_any_slice_size(
    spark, length, slice_rows
):
    rng = random.Random(length)
    blocks = ["".join(rng.choices("ab", k=rng.randint(1, length))) for _ in range(12)]
    texts = ["".join(rng.choices(blocks, k=rng.randrange(9))) for _ in range(150)]
    assert_spans_match_reference(spark, texts, length, slice_rows=slice_rows)


def test_removal_preserves_utf8_boundaries_and_unaffected_rows(spark):
    passage, duplicate, unique_text = (random_text(seed, 100) for seed in range(3))
    unaffected = [(3, unique_text), (None, None), (4, "")]
    # The characters before the passage share their last UTF-8 byte; those after it, their first.
    before = [
        (1, f"oneé{passage}étwo"),
        (1, f"ĩ{passage}è"),
        (2, duplicate),
        (2, duplicate),
        *unaffected,
    ]
    after = [(1, "onetwo"), *unaffected]
    before, after = (
        with_clashing_columns(create_documents_df(spark, docs))
        for docs in (before, after)
    )
    assert_same_rows(remove_repeats(before), after)


def test_keeps_only_repeats_within_both_word_and_byte_limits(spark):
    def make_words(prefix, count):
        return " ".join(f"{prefix}{i:03d}" for i in range(count))

    def make_unspaced_text(first_code_point, count):
        return "".join(chr(first_code_point + i) for i in range(count))

    within_limit = [make_words("a", 50), make_unspaced_text(0x4E00, 133)]
    over_limit = [make_words("b", 51), f"{make_unspaced_text(0x5E00, 133)}x"]
    repeats = [*within_limit, *over_limit]
    texts = [
        f"{left}{repeat}{right}" for repeat in repeats for left, right in ("()", "[]")
    ]
    df = create_documents_df(
        spark, list(enumerate([*texts, f"<{within_limit[0]}> and /{over_limit[0]}/"]))
    )
    limit = RepeatLimit(most_words=50, most_bytes=399)
    result_df = remove_repeats(
        df.selectExpr("doc_id", "text", "-1 AS n_chars"), 200, 50, limit
    )
    edited = ["()", "[]", "()", "[]", f"<{within_limit[0]}> and //"]
    expected = [
        *((text, -1) for text in texts[:4]),
        *((text, len(text)) for text in edited),
    ]
    assert_same_rows(result_df, [(doc_id, *row) for doc_id, row in enumerate(expected)])
