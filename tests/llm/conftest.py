from typing import NamedTuple

import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import Documents, edge_case_documents, write_documents
from tests.support import LARGE_SCALE_CONF, settings, tuples


class Corpus(NamedTuple):
    folder: str
    docs: Documents


@pytest.fixture(params=["typical", "odd", "empty"])
def corpus(request, spark, data_root, tmp_path):
    """Yield a data directory and its documents. Edge cases run with the large-scale config."""
    if request.param == "typical":
        data_dir = data_root / "sf0.001"
        table = pq.read_table(
            data_dir / "documents.parquet", columns=["doc_id", "text"]
        )
        yield Corpus(str(data_dir), tuples(table))
        return
    docs = edge_case_documents() if request.param == "odd" else []
    with settings(spark, LARGE_SCALE_CONF if docs else {}):
        yield Corpus(write_documents(tmp_path, docs), docs)
