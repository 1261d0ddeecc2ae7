"""Not-null, uniqueness and foreign-key checks over named models. Supports weighted rows."""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from forecourt.operators.copies import ROW_WEIGHT_COL, row_weight_sql
from forecourt.operators.keys import KeySet, find_duplicate_keys
from forecourt.runtime.frames import create_local_df, union_all
from forecourt.runtime.sizing import is_small
from forecourt.runtime.threads import map_concurrently

NOT_NULL = "not_null"
UNIQUE = "unique"
RELATIONSHIP = "relationships"


@dataclass(frozen=True)
class Check:
    """A rule for one column. A relationship references the column of the same name in `parent`."""

    model: str
    column: str
    kind: str
    parent: str | None = None


class _CheckExpressions(NamedTuple):
    """The SQL expressions evaluated on a model's rows for one check."""

    applies: str
    number: int
    value: str = "NULL"
    in_parent: bool = False


_Models = Mapping[str, DataFrame]
_ChecksById = Mapping[int, Check]


def _find_duplicate_failures(models: _Models, checks: _ChecksById) -> DataFrame:
    """Return one failure per duplicated value."""
    values = union_all(
        models[check.model].selectExpr(
            f"{check_id} AS number",
            f"`{check.column}` AS value",
            f"{row_weight_sql(models[check.model])} AS {ROW_WEIGHT_COL}",
        )
        for check_id, check in checks.items()
    )
    return find_duplicate_keys(values, "value", ["number"]).selectExpr(
        "number", "1L AS failures"
    )


def _collect_broadcast_parent_keys(
    models: _Models, checks: _ChecksById
) -> dict[Check, KeySet]:
    """Collect the broadcastable parent key sets for foreign-key checks on large child tables."""
    parents = {
        check: (check.parent, check.column)
        for check in checks.values()
        if check.kind == RELATIONSHIP and not is_small(models[check.model])
    }

    def build_key_set(parent: tuple[str, str]) -> KeySet:
        model_name, column = parent
        return KeySet(models[model_name].select(column))

    spark = next(iter(models.values())).sparkSession
    key_sets = map_concurrently(spark, build_key_set, set(parents.values()))
    return {
        check: key_sets[parent]
        for check, parent in parents.items()
        if key_sets[parent].fits_broadcast
    }


def _scan_candidate_failures(
    models: _Models, checks: _ChecksById
) -> Iterator[DataFrame]:
    """Scan each model once, emitting a row for each null and each potentially orphaned foreign key.

    Foreign keys with a broadcast parent key set are resolved during the scan. Other parents emit
    their keys as rows too, to be matched during aggregation.
    """
    models = dict(models)
    exprs_by_model = defaultdict(list)
    broadcast_keys = _collect_broadcast_parent_keys(models, checks)
    for check_id, check in checks.items():
        column = f"`{check.column}`"
        is_not_null = f"{column} IS NOT NULL"
        if check.kind == NOT_NULL:
            exprs_by_model[check.model].append(
                _CheckExpressions(f"NOT {is_not_null}", check_id)
            )
        elif check in broadcast_keys:
            models[check.model] = broadcast_keys[check].flag(
                models[check.model], f"known_{check_id}"
            )
            exprs_by_model[check.model].append(
                _CheckExpressions(f"{is_not_null} AND NOT known_{check_id}", check_id)
            )
        else:
            exprs_by_model[check.model].append(
                _CheckExpressions(is_not_null, check_id, column)
            )
            exprs_by_model[check.parent].append(
                _CheckExpressions(is_not_null, check_id, column, in_parent=True)
            )
    for model_name, check_exprs in exprs_by_model.items():
        # Filter first so that predicate pushdown lets Parquet skip row groups with no nulls.
        candidates = models[model_name].filter(
            " OR ".join(entry.applies for entry in check_exprs)
        )
        stack_args = ", ".join(str(expr) for entry in check_exprs for expr in entry)
        yield candidates.selectExpr(
            f"stack({len(check_exprs)}, {stack_args}) AS ({', '.join(_CheckExpressions._fields)})",
            f"{row_weight_sql(models[model_name])} AS rows",
        )


def _count_nulls_and_orphans(models: _Models, checks: _ChecksById) -> DataFrame:
    """Count null and orphaned rows per check and value."""
    return (
        union_all(_scan_candidate_failures(models, checks))
        .filter("applies")
        .groupBy("number", "value")
        .agg(F.expr("if(bool_or(in_parent), 0, sum(rows)) AS failures"))
        .drop("value")
    )


def count_failures(models: _Models, checks: Sequence[Check]) -> DataFrame:
    """Run all checks in one query that shuffles only pre-aggregated values.

    Returns one row per check. `failures` counts null rows, duplicated values or orphaned rows,
    depending on the kind of check.
    """
    checks_by_id = dict(enumerate(checks))
    # Only values of the same type can share a shuffle. Not-null checks have no values, so they are
    # batched with the `LongType` id columns.
    batches = defaultdict(dict)
    for check_id, check in checks_by_id.items():
        find_failures = (
            _find_duplicate_failures
            if check.kind == UNIQUE
            else _count_nulls_and_orphans
        )
        data_type = models[check.model].schema[check.column].dataType
        batches[find_failures, LongType() if check.kind == NOT_NULL else data_type][
            check_id
        ] = check
    failures = union_all(
        find_failures(models, batch) for (find_failures, _), batch in batches.items()
    )
    failure_counts = failures.groupBy("number").agg(F.expr("sum(failures) AS failures"))
    check_metadata = create_local_df(
        failures.sparkSession,
        [
            (check_id, check.model, check.column, check.kind)
            for check_id, check in checks_by_id.items()
        ],
        "number int, model string, column_name string, check_name string",
    )
    return check_metadata.join(failure_counts, "number", "left").selectExpr(
        "model",
        "column_name",
        "check_name",
        "coalesce(failures, 0) AS failures",
        "coalesce(failures, 0) = 0 AS passed",
    )
