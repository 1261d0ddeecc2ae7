"""Key check reports: failure counts, and the violating rows to fix at the source."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.catalog import FACT
from forecourt.models.fact import Models
from forecourt.models.star import read_star_schema
from forecourt.operators.checks import NOT_NULL, RELATIONSHIP, count_failures
from forecourt.operators.copies import ROW_WEIGHT_COL, expand_duplicates, row_weight_sql
from forecourt.operators.keys import KeySet, find_duplicate_keys
from forecourt.quality.rules import CHECKS, MODEL_KEYS
from forecourt.runtime.frames import union_all
from forecourt.runtime.threads import map_concurrently


def find_null_values(models: Models) -> DataFrame:
    """Return the model, column and row key of each null in a required column."""

    def find_model_nulls(model: str, key: str) -> DataFrame:
        required_cols = [
            c.column for c in CHECKS if c.model == model and c.kind == NOT_NULL
        ]
        null_cols_sql = ", ".join(
            f"nvl2({column}, NULL, '{column}')" for column in required_cols
        )
        invalid_df = models[model].filter(
            " OR ".join(f"{column} IS NULL" for column in required_cols)
        )
        return invalid_df.selectExpr(
            f"'{model}' AS model",
            f"explode(array({null_cols_sql})) AS column_name",
            f"{key} AS row_key",
            f"{row_weight_sql(invalid_df)} AS {ROW_WEIGHT_COL}",
        )

    violations_df = union_all(
        find_model_nulls(model, key) for model, key in MODEL_KEYS.items()
    )
    return expand_duplicates(violations_df.filter("column_name IS NOT NULL"))


def find_duplicate_values(models: Models) -> DataFrame:
    """Return each model's duplicate non-null keys with their row counts."""
    keys_df = union_all(
        models[model].selectExpr(
            f"'{model}' AS model",
            f"'{key}' AS column_name",
            f"{key} AS key_value",
            f"{row_weight_sql(models[model])} AS {ROW_WEIGHT_COL}",
        )
        for model, key in MODEL_KEYS.items()
    )
    duplicates_df = find_duplicate_keys(keys_df, "key_value", ["model", "column_name"])
    return duplicates_df.withColumnRenamed(ROW_WEIGHT_COL, "n_rows")


def find_orphan_rows(models: Models) -> DataFrame:
    """Return each row whose non-null foreign key is missing from the referenced dimension."""
    fk_checks = [check for check in CHECKS if check.kind == RELATIONSHIP]
    parents = {
        check.parent: models[check.parent].select(check.column) for check in fk_checks
    }
    parent_keys = map_concurrently(
        models[FACT].sparkSession, lambda name: KeySet(parents[name]), parents
    )

    def flag_foreign_keys(model: str) -> DataFrame:
        model_checks = [check for check in fk_checks if check.model == model]
        flagged_df = models[model]
        for check in model_checks:
            flagged_df = parent_keys[check.parent].flag(
                flagged_df, f"known_{check.column}", models[model]
            )
        stack_args = ", ".join(
            f"'{check.column}', '{check.parent}', bigint({check.column}), known_{check.column}"
            for check in model_checks
        )
        return flagged_df.selectExpr(
            f"'{model}' AS model",
            f"{MODEL_KEYS[model]} AS row_key",
            f"stack({len(model_checks)}, {stack_args}) AS (column_name, parent_model, missing_value, known)",
            f"{row_weight_sql(flagged_df)} AS {ROW_WEIGHT_COL}",
        )

    child_models = dict.fromkeys(check.model for check in fk_checks)
    return expand_duplicates(
        union_all(map(flag_foreign_keys, child_models))
        .filter("missing_value IS NOT NULL AND NOT known")
        .select(
            "model",
            "column_name",
            "parent_model",
            "row_key",
            "missing_value",
            ROW_WEIGHT_COL,
        )
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every not-null, uniqueness and relationship check, and count the failures of each."""
    return count_failures(read_star_schema(spark, data_dir), CHECKS)


def not_null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that fail a not-null check."""
    return find_null_values(read_star_schema(spark, data_dir))


def unique_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key values that fail a uniqueness check."""
    return find_duplicate_values(read_star_schema(spark, data_dir))


def relationship_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that fail a relationship check, with the missing key."""
    return find_orphan_rows(read_star_schema(spark, data_dir))
