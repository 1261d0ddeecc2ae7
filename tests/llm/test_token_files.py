from zlib import crc32

import numpy as np
import pytest
from pyspark import TaskContext
from tokenizers import Tokenizer
from zstandard import ZstdError

from forecourt.llm import token_files
from forecourt.llm.encoding import TOKEN_ID
from forecourt.llm.queries import (
    WORD_TOKENIZER,
    token_file_contents,
    get_tokenizer_path,
)
from forecourt.llm.token_files import (
    ShardLayout,
    from_planes,
    read_index,
    read_token_files,
    read_token_range,
    to_planes,
    write_token_files,
)
from tests.llm.corpora import create_documents_df, random_text
from tests.support import assert_same_rows, tuples

DOCS = [(doc_id, random_text(doc_id, doc_id * 7 % 90)) for doc_id in range(40)]


def encode_documents(docs):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(WORD_TOKENIZER))
    return [
        np.array([*tokenizer.encode(text or "").ids, 1], TOKEN_ID) for _, text in docs
    ]


def write(spark, token_dir, layout=ShardLayout()):
    tokenizer_path = get_tokenizer_path(WORD_TOKENIZER)
    write_token_files(
        create_documents_df(spark, DOCS), str(token_dir), tokenizer_path, 1, layout
    )
    return str(token_dir)


def read_token_ids(spark, token_dir):
    rows = sorted(
        tuples(read_token_files(spark, token_dir).select("start", "token_ids"))
    )
    return b"".join(ids for _, ids in rows)


def test_documents_are_stored_contiguously_in_id_order(spark, corpus):
    rows = sorted(
        tuples(token_file_contents(spark, corpus.folder)), key=lambda row: row[1]
    )
    encoded_docs = zip(corpus.docs, encode_documents(corpus.docs))
    expected = [(doc_id, len(ids), crc32(ids)) for (doc_id, _), ids in encoded_docs]
    assert_same_rows([(doc_id, *rest) for doc_id, _, *rest in rows], expected)
    doc_ids = [-np.inf if row[0] is None else row[0] for row in rows]
    assert doc_ids == sorted(doc_ids)
    assert [row[1] for row in rows] == np.cumsum([0, *(row[2] for row in rows)])[
        :-1
    ].tolist()


@pytest.mark.parametrize("plane_bits", [1, 8])
@pytest.mark.parametrize(
    "ids", [[], [0, 0, 0], [1, 255], [256] * 9, [2**32 - 1, 0, 70_000]]
)
def test_plane_encoding_round_trips(ids, plane_bits):
    planes = to_planes(np.array(ids, TOKEN_ID), plane_bits)
    assert from_planes(planes, plane_bits, len(ids)).tolist() == ids


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_full_and_range_reads_with_small_chunks_and_shards(spark, tmp_path, plane_bits):
    layout = ShardLayout(
        plane_bits, chunk_tokens=50, shard_tokens=400, shard_documents=5
    )
    token_dir = write(spark, tmp_path / "a b%20[c]", layout)
    ids = np.concatenate(encode_documents(DOCS))
    assert read_index(spark, token_dir).count() >= 8
    assert read_token_ids(spark, token_dir) == ids.tobytes()
    for start, stop in [(0, 1), (49, 951), (len(ids) - 3, len(ids) + 9)]:
        assert (
            read_token_range(spark, token_dir, start, stop).tolist()
            == ids[start:stop].tolist()
        )


def test_ignores_files_from_failed_task_attempts(spark, tmp_path, monkeypatch):
    def flaky_write_shards(*args):
        yield from token_files._write_shards(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost on purpose for the test")

    # Workers import the module separately, so `_write_shards` is unpatched inside tasks.
    monkeypatch.setattr(token_files, "_write_shards", flaky_write_shards)
    token_dir = write(spark, tmp_path)
    assert (
        len(list((tmp_path / "shards").iterdir()))
        == 2 * read_index(spark, token_dir).count()
    )
    assert (
        read_token_ids(spark, token_dir)
        == np.concatenate(encode_documents(DOCS)).tobytes()
    )


def test_rejects_overwrite_and_detects_corruption(spark, tmp_path):
    token_dir = write(spark, tmp_path)
    with pytest.raises(FileExistsError):
        write(spark, tmp_path)
    for shard in (tmp_path / "shards").iterdir():
        # Deliberately corrupt the shard by zeroing its last four bytes.
        shard.write_bytes(shard.read_bytes()[:-4] + bytes(4))
    with pytest.raises(ZstdError):
        read_token_range(spark, token_dir, 0, 1)
