"""The measures that all marts share: sales count, revenue and average amount.

Intermediate results hold `ADDITIVE_MEASURES`: integers that can be re-aggregated, multiplied or
subtracted. The average is computed last, from the revenue and the count of non-null amounts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from forecourt.functions import from_money_parts, money_parts, month_start, ratio
from forecourt.operators.copies import row_weight_sql

ADDITIVE_MEASURES = (
    "quantidade_vendas",
    "revenue_units",
    "revenue_cents",
    "priced_sales",
)
MONTH = "mes_venda"


def with_month(fact: DataFrame) -> DataFrame:
    """Add the calendar month of each sale. Undated sales have a null month."""
    return fact.withColumn(MONTH, month_start("data_venda"))


def build_sale_aggregates(fact: DataFrame) -> list[Column]:
    """Build the expressions that aggregate fact rows into `ADDITIVE_MEASURES`.

    The sales count uses non-null sale ids; the average's denominator uses non-null amounts.
    """
    weight = row_weight_sql(fact)
    units, cents = money_parts("valor_venda")
    return [
        expr(f"sum(nvl2(venda_id, {weight}, 0)) AS quantidade_vendas"),
        expr(f"sum({units} * {weight}) AS revenue_units"),
        expr(f"sum({cents} * {weight}) AS revenue_cents"),
        expr(f"sum(nvl2(valor_venda, {weight}, 0)) AS priced_sales"),
    ]


def build_rollup_aggregates() -> list[Column]:
    """Build the expressions that sum pre-aggregated `ADDITIVE_MEASURES`."""
    return [expr(f"sum({name}) AS {name}") for name in ADDITIVE_MEASURES]


def with_measures(totals: DataFrame) -> DataFrame:
    """Replace `ADDITIVE_MEASURES` with `quantidade_vendas`, `faturamento` and `faturamento_medio`."""
    revenue = from_money_parts(
        "if(priced_sales > 0, revenue_units, NULL)", "revenue_cents"
    )
    first_measure_index = totals.columns.index(ADDITIVE_MEASURES[0])
    return totals.withColumn("faturamento", revenue).select(
        *totals.columns[: first_measure_index + 1],
        "faturamento",
        ratio("faturamento", "priced_sales").alias("faturamento_medio"),
        *totals.columns[first_measure_index + len(ADDITIVE_MEASURES) :],
    )
