"""Tests for the query plans of the operators' materialized and returned DataFrames."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, expr

from forecourt.llm import queries
from forecourt.llm.execution import attach, materialize
from forecourt.llm.licenses import scan_licenses
from forecourt.sources.files import read_table
from tests.support import (
    LARGE_SCALE_CONF,
    largest_partition_share,
    get_formatted_plan,
    settings,
)


def license_findings(spark, data_dir):
    return scan_licenses(
        read_table(spark, data_dir, "documents").selectExpr("source path", "text")
    )


JVM_ONLY_QUERIES = [queries.quality_verdicts, queries.secret_findings, license_findings]
OTHER_QUERIES = [
    queries.simhash_groups,
    queries.url_verdicts,
    queries.nearest_embeddings,
]


@pytest.mark.parametrize("report", [*JVM_ONLY_QUERIES, *OTHER_QUERIES])
def test_plans_avoid_cross_joins_and_jvm_only_queries_avoid_python(
    spark, data_root, report
):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(get_formatted_plan(writer._df))
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", capture_plan_and_write):
        plans.append(get_formatted_plan(report(spark, str(data_root / "sf0.001"))))
    forbidden = "Cartesian|NestedLoop" + "|Python|Pandas|Arrow|RDD" * (
        report in JVM_ONLY_QUERIES
    )
    assert len(plans) > 1 and not re.findall(forbidden, "".join(plans))


def test_attach_splits_skewed_join_key_across_partitions(spark):
    small_partition_conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }
    df = spark.range(60_000, numPartitions=16)
    with settings(spark, LARGE_SCALE_CONF | small_partition_conf):
        lookup_df = materialize(df.selectExpr("id", "-id AS fact"))
        joined_df = attach(df, expr("if(id % 2 = 0, 0, id)"), lookup_df)
        assert largest_partition_share(joined_df.where("nvl(fact, 0) + id >= 0")) < 0.2


def test_large_but_highly_compressible_table_is_not_broadcast(spark):
    def get_join_plan(num_rows):
        lookup_df = materialize(
            spark.range(num_rows, numPartitions=1).selectExpr("id", "0 AS fact")
        )
        return get_formatted_plan(attach(spark.range(10**6), col("id"), lookup_df))

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        assert "Broadcast" in get_join_plan(100) and "Broadcast" not in get_join_plan(
            10_000
        )
