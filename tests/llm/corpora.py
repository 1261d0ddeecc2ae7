"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from forecourt.runtime.frames import create_local_df

Documents = Sequence[tuple[int | None, str | None]]

# Column names the operators use internally, for testing name collisions.
CLASHING_NAMES = """
    _key __key _facts _document _repeats _gaps _own _above document fingerprint component_id words
    n_words kept group blob place secrets repeats digest copies length offset sequence_id start row
    token_ids decoded rule verdict host license finding rank score
""".split()

_COLUMNS = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)
_SYLLABLES = [
    "an",
    "ble",
    "ção",
    "de",
    "er",
    "ing",
    "kö",
    "lu",
    "mi",
    "or",
    "st",
    "th",
    "ve",
    "zu",
]


def random_text(seed: object, num_words: int) -> str:
    """Generate lines of random words. Each seed gives a distinct, reproducible text."""
    rng = random.Random(repr(seed))
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def edge_case_documents() -> Documents:
    """Return documents with edge-case texts and null, boundary and duplicate IDs."""
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "Two WORDS",
        "ÉCOLE İstanbul ΟΔΟΣ ǅ e\u0301 \U0001f697\U0001f697 漢字 \x00\x1c\x85",
        "it's  he'LL\u00a0 \u2003x \n\n  y\t\tz 12345 ... a<|endoftext|> b \n <|endoftext|>  ",
        "a" * 3000,
        "ab " * 700,
        random_text("long", 30_000),
    ]
    duplicate_text = random_text("twice", 120)
    return [
        *enumerate(texts),
        *[(20, duplicate_text)] * 2,
        (21, random_text("first", 90)),
        (21, random_text("second", 90)),
        (None, random_text("no id", 90)),
        (None, None),
        (-(2**63), random_text("least", 90)),
        (2**63 - 1, duplicate_text),
    ]


def _to_records(docs: Documents) -> list[tuple]:
    return [
        (doc_id, text, "en", "web", text and len(text) or 0) for doc_id, text in docs
    ]


def create_documents_df(spark: SparkSession, docs: Documents) -> DataFrame:
    """Create a documents DataFrame with multiple partitions."""
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    return create_local_df(spark, _to_records(docs), schema).repartition(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("own") for name in CLASHING_NAMES})


def write_documents(data_dir: Path, docs: Documents) -> str:
    """Write `documents.parquet` with the clashing columns added, and return the folder."""
    records = [dict(zip(_COLUMNS.names, row)) for row in _to_records(docs)]
    table = pa.Table.from_pylist(records, _COLUMNS)
    for name in CLASHING_NAMES:
        table = table.append_column(name, pa.repeat("own", len(table)))
    pq.write_table(table, data_dir / "documents.parquet")
    return str(data_dir)
