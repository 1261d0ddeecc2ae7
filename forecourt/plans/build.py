"""Build the 18 models layer by layer: staging views, dimensions, the fact table, then the marts."""

import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from forecourt.catalog import FACT, LANDING_TABLES, MASTER_TABLES, SALE_DIMENSIONS
from forecourt.errors import MissingTableError, SettingError
from forecourt.marts.mart import Mart
from forecourt.marts.refresh import refresh_mart, store_mart
from forecourt.marts.sales import DAILY_MARTS
from forecourt.models.dimensions import rename_to_star_columns
from forecourt.models.fact import Models, refresh_fact
from forecourt.models.stage import register_stage_view
from forecourt.operators.checks import Check, count_failures
from forecourt.quality.rules import CHECKS
from forecourt.runtime.frames import create_local_df, union_all
from forecourt.runtime.scratch import temporary_pins
from forecourt.runtime.threads import map_concurrently, run_concurrently
from forecourt.sources.files import read_tables
from forecourt.sources.table import Snapshot
from forecourt.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Materialization of each layer, in build order.
LAYERS = {
    "stage": "view",
    "dimensions": "table",
    "facts": "incremental",
    "analysis": "table",
}


@dataclass(frozen=True)
class Model:
    """A model's layer and its direct upstream dependencies."""

    layer: str
    reads: Sequence[str] = ()


MODELS = {
    **{f"stg_{table}": Model("stage") for table in LANDING_TABLES},
    **{
        f"dim_{table}": Model("dimensions", [f"stg_{table}"]) for table in MASTER_TABLES
    },
    FACT: Model(
        "facts", ["stg_vendas", *(f"dim_{table}" for table in SALE_DIMENSIONS.values())]
    ),
    **{
        mart.name: Model("analysis", [FACT, *(f"dim_{table}" for table in mart.chain)])
        for mart in DAILY_MARTS
    },
}
STORED_MODELS = tuple(name for name, model in MODELS.items() if model.layer != "stage")


@dataclass
class BuildResult:
    """The result of a build: the models built or read, and the failure count of each check.

    `layers` maps each selected model to its layer.
    """

    spark: SparkSession
    layers: Mapping[str, str]
    models: dict[str, DataFrame] = field(default_factory=dict)
    failures: dict[Check, int] = field(default_factory=dict)

    @property
    def failed(self) -> bool:
        """Whether any check found violations."""
        return any(self.failures.values())

    def _counts(self, model: str) -> list[int]:
        return [count for check, count in self.failures.items() if check.model == model]

    def status(self, model: str) -> str:
        """Return the model's status: `skipped`, `failed` if any check failed, or `passed`."""
        if model not in self.models:
            return "skipped"
        return "failed" if any(self._counts(model)) else "passed"

    def run_due_checks(self) -> None:
        """Run the pending checks whose models are all built."""
        pending = {
            (check.model, check.column, check.kind): check
            for check in CHECKS
            if check not in self.failures
            and check.model in self.layers
            and {check.model, check.parent or check.model} <= self.models.keys()
        }
        if not pending:
            return
        for *check_key, failures, passed in count_failures(
            self.models, list(pending.values())
        ).collect():
            self.failures[pending[tuple(check_key)]] = failures
            if not passed:
                log.warning("%s.%s fails its %s check %d times", *check_key, failures)

    def check_results(self) -> DataFrame:
        """Return one row for each check that was run."""
        return create_local_df(
            self.spark,
            [
                (c.model, c.column, c.kind, count, not count)
                for c, count in self.failures.items()
            ],
            "model string, column_name string, check_name string, failures bigint, passed boolean",
        )

    def report(self) -> DataFrame:
        """Return one summary row per model, reading each model back to count its rows."""
        summaries = []
        for model, layer in self.layers.items():
            counts = self._counts(model)
            failed = sum(map(bool, counts))
            summaries.append(
                (model, layer, LAYERS[layer], self.status(model), len(counts), failed)
            )
        built = self.layers.keys() & self.models.keys()
        rows_df = union_all(
            self.models[model].select(lit(model).alias("model")) for model in built
        )
        return (
            create_local_df(
                self.spark,
                summaries,
                "model string, layer string, materialized string, status string,"
                " checks_run bigint, checks_failed bigint",
            )
            .join(rows_df.groupBy("model").count(), "model", "left")
            .withColumn(
                "row_count", expr("if(status = 'skipped', NULL, coalesce(count, 0))")
            )
            .drop("count")
        )


def _get_model_builders(
    landing: Models, warehouse: Warehouse, incremental_marts: bool, **fact_options
) -> dict[str, Callable[[Models], DataFrame]]:
    def build_stage_view(table: str, _: Models) -> DataFrame:
        return register_stage_view(table, landing[table])

    def build_dimension(table: str, models: Models) -> DataFrame:
        dimension_df = rename_to_star_columns(table, models[f"stg_{table}"])
        return warehouse.table(f"dim_{table}").replace(dimension_df)

    def build_fact(models: Models) -> DataFrame:
        return refresh_fact(
            warehouse.table(FACT), landing["vendas"], models, **fact_options
        )

    def build_mart(mart: Mart, models: Models) -> DataFrame:
        if incremental_marts:
            return refresh_mart(warehouse, mart, models)
        return store_mart(warehouse, mart, mart.compute(models))

    return {
        **{
            f"stg_{table}": partial(build_stage_view, table) for table in LANDING_TABLES
        },
        **{f"dim_{table}": partial(build_dimension, table) for table in MASTER_TABLES},
        FACT: build_fact,
        **{mart.name: partial(build_mart, mart) for mart in DAILY_MARTS},
    }


def _get_upstream_models(select: Collection[str]) -> set[str]:
    """Return the selection's direct dependencies that are not themselves selected."""
    if unknown := sorted(set(select) - MODELS.keys()):
        raise SettingError(f"There are no such models: {', '.join(unknown)}.")
    return {name for model in select for name in MODELS[model].reads} - set(select)


def _read_stored_inputs(
    warehouse: Warehouse, select: Collection[str]
) -> dict[str, DataFrame]:
    """Read the stored models that the selection depends on or that its checks reference."""
    required = _get_upstream_models(select) & set(STORED_MODELS)
    parents = {check.parent for check in CHECKS if check.model in select} - {
        None,
        *select,
    }
    existing = {name for name in required | parents if warehouse.table(name).exists()}
    if missing := sorted(required - existing):
        raise MissingTableError(f"Neither stored nor selected: {', '.join(missing)}.")
    return warehouse.read_all(existing)


def build(
    landing: Models,
    warehouse: Warehouse,
    select: Collection[str] = tuple(MODELS),
    *,
    full_refresh: bool = False,
    gated: bool = False,
    incremental_marts: bool = False,
    stored_sales: Snapshot | None = None,
) -> BuildResult:
    """Build and check the selected models (all by default), merging into any existing fact table.

    Staging views always reflect the landing tables; other unselected models are read from storage.
    A `gated` build checks each layer before the next and skips any model with a failed or skipped
    dependency, leaving its stored data unchanged. Otherwise failures are non-blocking, so the
    checks run in a single pass while the marts are built. With `incremental_marts`, the marts give
    the same results but read only the fact rows that changed since their last refresh.
    """
    builders = _get_model_builders(
        landing,
        warehouse,
        incremental_marts,
        full_refresh=full_refresh,
        stored_sales=stored_sales,
    )
    views = {
        name: builders[name]({})
        for name in _get_upstream_models(select) - set(STORED_MODELS)
    }
    layers = {name: model.layer for name, model in MODELS.items() if name in select}
    result = BuildResult(
        warehouse.spark, layers, views | _read_stored_inputs(warehouse, select)
    )

    def is_ready(name: str) -> bool:
        return not gated or all(
            result.status(model) == "passed" for model in MODELS[name].reads
        )

    def build_layer(layer: str) -> None:
        ready = [name for name in layers if layers[name] == layer and is_ready(name)]
        built = map_concurrently(
            warehouse.spark, lambda name: builders[name](result.models), ready
        )
        result.models.update(built)

    *star_layers, mart_layer = LAYERS
    with temporary_pins():
        for layer in star_layers:
            build_layer(layer)
            if gated:
                result.run_due_checks()
        run_concurrently(
            warehouse.spark, partial(build_layer, mart_layer), result.run_due_checks
        )
        result.run_due_checks()
    return result


def build_from_own_tables(
    warehouse: Warehouse, select: Collection[str] = tuple(MODELS), **options: bool
) -> BuildResult:
    """Build from the warehouse's landing tables, reading only those the selection depends on."""
    names = [
        name
        for name in LANDING_TABLES
        if f"stg_{name}" in {*select, *_get_upstream_models(select)}
    ]
    landing = read_tables(warehouse.spark, warehouse.root, names)
    sales_snapshot = (
        warehouse.table("vendas").snapshot() if "vendas" in landing else None
    )
    return build(landing, warehouse, select, stored_sales=sales_snapshot, **options)


def ensure_warehouse_built(warehouse: Warehouse) -> Warehouse:
    """Return the warehouse, building it first if any model table is missing."""
    if not set(STORED_MODELS) <= set(warehouse.table_names()):
        build_from_own_tables(warehouse)
    return warehouse


def build_warehouse(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    full_refresh: bool = False,
) -> DataFrame:
    """Build, check and report on all 18 models. Check failures do not stop the build."""
    landing = read_tables(spark, data_dir, LANDING_TABLES)
    result = build(landing, Warehouse(spark, warehouse_dir), full_refresh=full_refresh)
    return result.report().select(
        "model", "layer", "materialized", "row_count", "checks_failed"
    )


def build_warehouse_gated(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    full_refresh: bool = False,
) -> DataFrame:
    """Build only the models whose inputs passed their checks, and report the status of each."""
    landing = read_tables(spark, data_dir, LANDING_TABLES)
    result = build(
        landing, Warehouse(spark, warehouse_dir), full_refresh=full_refresh, gated=True
    )
    if result.failed:
        log.error("The build failed; %d models were built", len(result.models))
    return result.report().select(
        "model", "status", "checks_run", "checks_failed", "row_count"
    )
