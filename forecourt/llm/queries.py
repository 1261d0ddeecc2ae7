"""Reports that each run one corpus operator over a full table with standard parameters.

Each takes a Spark session and a data directory. Large outputs are summarized as counts and digests
so that runs are easy to compare.
"""

import os
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    octet_length,
    sha2,
    size,
    transform,
)

from forecourt.errors import SettingError
from forecourt.llm.bpe import decode_tokens, encode_texts
from forecourt.llm.documents import text_or_empty
from forecourt.llm.encoding import TOKEN_ID
from forecourt.llm.packing import split_into_pieces, pack_pieces
from forecourt.llm.quality import COUNTS, evaluate_quality
from forecourt.llm.repeats import bytes_outside_spans, find_passages
from forecourt.llm.search import search_top_k
from forecourt.llm.secret_scans import BASE_RULES, RULES, scan_secrets
from forecourt.llm.simhash import find_near_duplicate_groups
from forecourt.llm.token_files import read_token_files, write_token_files
from forecourt.llm.urls import ALLOW, BLOCK, RULE_COLUMNS, apply_url_rules
from forecourt.runtime.frames import create_local_df
from forecourt.runtime.scratch import create_scratch_folder
from forecourt.sources.files import read_table

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 1024
SEQUENCE_END_ID = 2
FILE_END_ID = 1

URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer in `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise SettingError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return os.path.join(directory, name)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", expr("lpad(lower(hex(fingerprint)), 16, '0')")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts, quality verdict and failed adaptive rules."""
    verdicts = evaluate_quality(read_table(spark, data_dir, "documents"))
    failed_rules = array_join("failed_rules", ",").alias("failed_rules")
    return verdicts.select(
        "document.doc_id", *COUNTS, "base_failed", "kept", failed_rules
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its longest match in `URL_RULES`; unmatched pages are allowed."""
    rules = create_local_df(spark, URL_RULES, RULE_COLUMNS)
    verdicts = apply_url_rules(read_table(spark, data_dir, "pages"), rules)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of both results."""
    tokenizer_path = get_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    encoded = encode_texts(read_table(spark, data_dir, "documents"), tokenizer_path)
    return decode_tokens(encoded, tokenizer_path).selectExpr(
        "doc_id",
        f"length(token_ids) DIV {TOKEN_ID.itemsize} AS n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece with its checksum and position in a 1,024-token sequence."""
    docs = read_table(spark, data_dir, "documents")
    tokenizer_path = get_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    pieces = split_into_pieces(docs, tokenizer_path, SEQUENCE_END_ID, SEQUENCE_TOKENS)
    with_checksums = pieces.withColumn("ids_crc32", crc32("token_ids")).drop(
        "token_ids"
    )
    return pack_pieces(with_checksums, SEQUENCE_TOKENS)


def secret_findings(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Return the spans of each document's secrets, with counts and a digest of base rule matches.

    The span of an assignment runs from its keyword to the end of its value.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_span(secret: Column) -> Column:
        return concat_ws(":", secret["kind"], secret["start"], secret["end"])

    base_kinds = [rule.kind for rule in BASE_RULES]
    rules = [replace(rule, whole_match=rule.kind == "assign") for rule in RULES]
    return scan_secrets(
        read_table(spark, data_dir, "documents"), ledger_dir, rules
    ).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(
            array_join(transform(filter_by_kind(*base_kinds), format_span), ","), 256
        ).alias("base_sha256"),
        array_join(transform("secrets", format_span), ",").alias("spans"),
    )


def token_file_contents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write documents to token files, read them back and return their locations and checksums."""
    output_dir = output_dir or create_scratch_folder(spark)
    tokenizer_path = get_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    write_token_files(
        read_table(spark, data_dir, "documents"),
        output_dir,
        tokenizer_path,
        FILE_END_ID,
    )
    stored = read_token_files(spark, output_dir)
    return stored.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document lies in repeats of 400+ bytes, with a digest of the rest.

    `n_passage_bytes` and the byte spans in `passages` also include shorter repeats over 50 words.
    """

    def sum_span_bytes(spans_column: str) -> Column:
        return expr(
            f"aggregate({spans_column}, 0L, (sum, span) -> sum + span.end - span.start)"
        )

    formatted_spans = transform(
        "passages", lambda span: concat_ws(":", span["start"], span["end"])
    )
    return find_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        sum_span_bytes("repeats").alias("n_removed"),
        expr("bigint(size(repeats)) AS n_spans"),
        sha2(bytes_outside_spans(spark, col("repeats")), 256).alias("kept_sha256"),
        sum_span_bytes("passages").alias("n_passage_bytes"),
        array_join(formatted_spans, ",").alias("passages"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbors by inner product for each vector with an id divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return search_top_k(vectors.filter("vec_id % 50 = 0"), vectors)
