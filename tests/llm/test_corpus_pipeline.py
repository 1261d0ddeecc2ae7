from collections import defaultdict
from string import ascii_letters

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from forecourt.llm.encoding import TOKEN_ID
from forecourt.llm.queries import BYTE_TOKENIZER, get_tokenizer_path
from forecourt.runtime.frames import create_local_df
from tests.llm.corpora import (
    create_documents_df,
    edge_case_documents,
    random_text,
    with_clashing_columns,
    write_documents,
)
from tests.support import assert_same_rows, tuples

EDGE_CASE_ROWS = {
    "nulls": (None, None, None, None, None),
    "empty": (1, "", "en", "web", 0),
    "unlabelled": (2, random_text("unlabelled", 120), None, None, None),
    "no id": (None, random_text("no id", 120), "en", "web", 5),
    "long": (3, random_text("long", 20_000), "en", "web", 0),
    "once": (4, random_text("twice", 120), "en", None, 0),
    "again": (4, random_text("twice", 120), "en", None, 0),
}


def create_edge_case_df(spark, without=()):
    rows = [row for name, row in EDGE_CASE_ROWS.items() if name not in without]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    return with_clashing_columns(create_local_df(spark, rows, schema))


def test_pipeline_applies_all_stages_and_skips_them_on_rerun(
    spark, tmp_path, monkeypatch
):
    clean_docs = [(100 + i, random_text(i, 200)) for i in range(40)]
    original = random_text("original", 3000)
    passage = random_text("passage", 90)
    text_a, text_b, text_c = (
        random_text(seed, 150) for seed in ("one", "other", "third")
    )
    dirty_docs = [
        (200, "too short"),
        (201, random_text("markup", 200).replace(" ", " # ")),
        (202, original),
        (203, f"{original} again"),
        (204, f"{text_a}({passage})"),
        (205, f"[{passage}]{text_b}"),
        # Dummy password, used only in this test.
        (206, f"{text_c} password=testonly"),
    ]
    data_dir = write_documents(
        tmp_path, [*clean_docs, *dirty_docs, *edge_case_documents()]
    )
    output_dir = tmp_path / "output"
    pieces_df = corpus_pipeline.run(spark, data_dir, str(output_dir))

    ids_by_doc = defaultdict(list)
    subset_df = pieces_df.filter("doc_id BETWEEN 100 AND 300").select(
        "doc_id", "piece", "token_ids"
    )
    for doc_id, _, token_ids in sorted(tuples(subset_df)):
        ids_by_doc[doc_id] += np.frombuffer(token_ids, TOKEN_ID).tolist()
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_TOKENIZER))
    deduplicated_docs = [(202, original), (204, f"{text_a}()"), (205, f"[]{text_b}")]
    assert_same_rows(
        [(doc_id, tokenizer.decode(ids[:-1])) for doc_id, ids in ids_by_doc.items()],
        [*clean_docs, *deduplicated_docs, (206, f"{text_c} password=[REDACTED]")],
    )

    *doc_stage_dirs, _ = sorted(output_dir.iterdir())
    dtypes = spark.read.parquet(f"{data_dir}/documents.parquet").dtypes
    assert [spark.read.parquet(str(path)).dtypes for path in doc_stage_dirs] == [
        dtypes
    ] * 4

    failing_stages = [(name, pytest.fail) for name, _ in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages)
    assert_same_rows(corpus_pipeline.run(spark, data_dir, str(output_dir)), pieces_df)


def test_removes_repeated_passage_of_51_short_words_but_keeps_50(spark):
    passage, quotation = (
        " ".join(f"{n}w{count}" for n in range(count)) for count in (51, 50)
    )
    assert len(passage) < 400
    texts = [f"({passage})", f"[{passage}]", f"({quotation})", f"[{quotation}]"]
    result_df = corpus_pipeline.repeated_passages(
        spark, create_documents_df(spark, list(enumerate(texts))), ""
    )
    assert_same_rows(
        result_df.select("doc_id", "text"), enumerate(["()", "[]", *texts[2:]])
    )


def test_removes_shortest_51_word_passage_but_keeps_longer_50_word_passage(spark):
    passage = " ".join(ascii_letters[:51])
    quotation = " ".join(map(str, range(10, 60)))
    assert len(passage) == 101 < len(quotation)
    texts = [f"({passage})", f"[{passage}]", f"({quotation})", f"[{quotation}]"]
    result_df = corpus_pipeline.repeated_passages(
        spark, create_documents_df(spark, list(enumerate(texts))), ""
    )
    assert_same_rows(
        result_df.select("doc_id", "text"), enumerate(["()", "[]", *texts[2:]])
    )


@pytest.mark.parametrize(
    ("stage", "dropped"),
    [
        (corpus_pipeline.quality_rules, ["nulls", "empty"]),
        (corpus_pipeline.near_duplicates, ["nulls", "again"]),
        (corpus_pipeline.repeated_passages, ["once", "again"]),
        (corpus_pipeline.secrets, []),
    ],
)
def test_stage_drops_only_expected_edge_case_rows(spark, stage, dropped):
    result_df = stage(spark, create_edge_case_df(spark), "")
    expected_df = create_edge_case_df(spark, without=dropped)
    assert result_df.dtypes == expected_df.dtypes
    assert_same_rows(result_df, expected_df)


def test_packing_stage_packs_all_tokens_of_edge_case_rows(spark):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_TOKENIZER))
    token_counts = defaultdict(int)
    for doc_id, text, *_ in EDGE_CASE_ROWS.values():
        token_counts[doc_id] += (
            len(tokenizer.encode(text or "", add_special_tokens=False)) + 1
        )
    pieces_df = corpus_pipeline.packing(spark, create_edge_case_df(spark), "")
    assert_same_rows(pieces_df.groupBy("doc_id").sum("length"), token_counts.items())
    positions = tuples(pieces_df.select("sequence_id", "offset"))
    assert len(set(positions)) == len(positions)


def test_failed_stage_leaves_no_partial_output(spark, tmp_path, monkeypatch):
    def failing_stage(spark, docs, sf_dir):
        return docs.filter("assert_true(doc_id < 0, 'failed on purpose') IS NULL")

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("failing", failing_stage)])
    with pytest.raises(Exception, match="failed on purpose"):
        corpus_pipeline.run(
            spark, write_documents(tmp_path, [(1, "a")]), str(tmp_path / "output")
        )
    assert list((tmp_path / "output").iterdir()) == []


def test_empty_corpus_produces_no_pieces(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_documents(tmp_path, [])).collect() == []
