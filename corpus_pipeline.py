"""Pipeline that turns raw documents into packed training sequences.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage writes its output as Parquet, which the next stage reads. If an output directory is
given, a rerun resumes after the last completed stage.

Every stage processes texts without truncation and returns no rows for empty input. The first four
pass extra columns through unchanged, regardless of name, and update `n_chars` when they edit text.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from forecourt.llm.execution import write_parquet_atomically
from forecourt.llm.packing import split_into_pieces, pack_pieces
from forecourt.llm.quality import drop_low_quality
from forecourt.llm.queries import (
    BYTE_TOKENIZER,
    SEQUENCE_END_ID,
    SEQUENCE_TOKENS,
    get_tokenizer_path,
)
from forecourt.llm.repeats import RepeatLimit, remove_repeats
from forecourt.llm.secret_scans import redact_secrets
from forecourt.llm.simhash import drop_near_duplicates
from forecourt.runtime import filesystem
from forecourt.runtime.scratch import create_scratch_folder, temporary_pins
from forecourt.runtime.session import session_builder
from forecourt.sources.files import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or outliers for their language and source.

    Null and empty texts count as too short. A null language or source forms its own group, null
    IDs are allowed, and duplicate rows are either all kept or all dropped.
    """
    return drop_low_quality(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per cluster, linking SimHashes within a Hamming distance of 3.

    The document with the smallest ID is kept, with null IDs ordered last. Null and empty texts
    form a single cluster, and duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate spans of over 50 words or at least 400 bytes, and drop emptied documents.

    Spans are built from matches as short as 101 bytes, the minimum length of 51 words.
    Null and empty input texts are kept, IDs are ignored, and duplicate rows match each other.
    """
    return remove_repeats(
        docs, length=101, allowance=RepeatLimit(most_words=50, most_bytes=399)
    )


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace passwords, keys and tokens with a redaction marker.

    All rows are kept, including duplicates and rows with nulls. Overlapping secrets share a marker.
    """
    return redact_secrets(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk of token IDs a position in a training sequence.

    A null or empty text encodes to just the EOS token. Duplicates and null IDs are packed as usual.
    """
    chunks_df = split_into_pieces(
        docs, get_tokenizer_path(BYTE_TOKENIZER), SEQUENCE_END_ID, SEQUENCE_TOKENS
    )
    packed_df = pack_pieces(
        chunks_df.withColumn("ids_crc32", crc32("token_ids")), SEQUENCE_TOKENS
    )
    return packed_df.select(*packed_df.drop("token_ids").columns, "token_ids")


STAGES = [
    ("quality_rules", quality_rules),
    ("simhash_near_dedup", near_duplicates),
    ("suffix_array_dedup", repeated_passages),
    ("secret_scans", secrets),
    ("best_fit_packing", packing),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packed chunks.

    Stage outputs go to `output_dir`, or to a scratch directory removed when the application exits.
    """
    output_dir = output_dir or create_scratch_folder(spark)
    docs = read_table(spark, sf_dir, "documents")
    for stage_number, (name, stage) in enumerate(STAGES, start=1):
        stage_dir = f"{stage_number}_{name}"
        if not filesystem.exists(spark, f"{output_dir}/{stage_dir}"):
            with temporary_pins():
                write_parquet_atomically(
                    stage(spark, docs, sf_dir), output_dir, stage_dir
                )
        docs = spark.read.parquet(filesystem.escape_glob(f"{output_dir}/{stage_dir}"))
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(
        description="Filter, deduplicate, redact and pack a corpus."
    )
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument("output_dir", help="folder for the result of each stage")
    arguments = parser.parse_args()
    run(session_builder().getOrCreate(), arguments.data_dir, arguments.output_dir)
