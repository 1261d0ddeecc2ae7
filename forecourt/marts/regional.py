"""Regional sales measures. Averages are computed from sums and counts, never from other averages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, expr

from forecourt.catalog import FACT
from forecourt.functions import ratio
from forecourt.marts.labels import GEOGRAPHY_JOIN_PATH
from forecourt.marts.mart import Mart
from forecourt.marts.measures import build_rollup_aggregates, with_measures
from forecourt.models.fact import Models
from forecourt.models.star import read_star_schema
from forecourt.operators.joins import lookup_join
from forecourt.runtime.scratch import checkpoint

_IDS = ("estado_id", "cidade_id", "concessionaria_id")

BY_CITY = Mart(
    "analise_vendas_cidade",
    GEOGRAPHY_JOIN_PATH,
    {"id": "cidade_id", "cidade": "nome_cidade"},
)
BY_STATE = Mart(
    "analise_vendas_estado",
    GEOGRAPHY_JOIN_PATH,
    {"id": "estado_id", "estado": "nome_estado"},
)
BY_LOCATION = Mart(
    "analise_vendas_regional", GEOGRAPHY_JOIN_PATH, {column: column for column in _IDS}
)


def build_regional_rollup(models: Models) -> DataFrame:
    """Compute the measures at the grand total, state, city and dealership levels."""
    location_totals = BY_LOCATION.label(BY_LOCATION.totals(models[FACT]), models)
    regions = checkpoint(
        location_totals.groupingSets([_IDS[:1], _IDS[:2], _IDS], *_IDS).agg(
            *build_rollup_aggregates()
        )
    )
    # Unlike a rollup, a global aggregate returns a row even when there are no sales.
    grand_total = (
        regions.filter("cidade_id IS NULL").agg(*build_rollup_aggregates()).fillna(0)
    )
    levels = with_measures(regions.unionByName(grand_total, allowMissingColumns=True))
    levels = levels.withColumn("path", array_compact(array(*_IDS)))

    parents = levels.filter("concessionaria_id IS NULL").selectExpr(
        "path AS parent", "faturamento AS parent_revenue"
    )
    children = levels.selectExpr(
        "*", "if(size(path) > 0, slice(path, 1, size(path) - 1), NULL) AS parent"
    )
    return lookup_join(children, parents, "parent", "left").select(
        expr("elt(size(path) + 1, 'total', 'state', 'city', 'dealership') AS level"),
        *_IDS,
        "quantidade_vendas",
        "faturamento",
        "faturamento_medio",
        ratio("faturamento", "parent_revenue").alias("share_of_parent"),
    )


def sales_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales count, revenue and average amount for each city with a matching state."""
    return BY_CITY.compute(read_star_schema(spark, data_dir))


def sales_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales count, revenue and average amount per state."""
    return BY_STATE.compute(read_star_schema(spark, data_dir))


def regional_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total, state, city and dealership sales, each with its share of parent revenue."""
    return build_regional_rollup(read_star_schema(spark, data_dir))
