"""Mart computation: aggregate the fact table by one key, then join dimension attributes.

Aggregating first reduces a hot key to one row per task and avoids joining attributes to each sale.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from forecourt.catalog import FACT, get_star_key
from forecourt.marts.labels import flatten
from forecourt.marts.measures import (
    ADDITIVE_MEASURES,
    MONTH,
    build_rollup_aggregates,
    build_sale_aggregates,
    with_measures,
    with_month,
)
from forecourt.models.fact import Models
from forecourt.operators.copies import ROW_WEIGHT_COL
from forecourt.operators.joins import join_aggregate


@dataclass(frozen=True)
class Mart:
    """Sales measures grouped by `columns`, or by calendar month if there are none.

    `chain` is the join path of dimensions that a sale must match, each with a foreign key to the
    next. `columns` maps each output name to a column of those dimensions.
    """

    name: str
    chain: tuple[str, ...] = ()
    columns: Mapping[str, str] = field(default_factory=dict)

    @property
    def grain(self) -> str:
        """The grouping column used to aggregate the fact table."""
        return get_star_key(self.chain[0]) if self.chain else MONTH

    def totals(self, fact: DataFrame, *extra_aggs: str) -> DataFrame:
        """Aggregate fact rows into `ADDITIVE_MEASURES` and any extra SQL aggregates."""
        return (
            with_month(fact)
            .groupBy(self.grain)
            .agg(*build_sale_aggregates(fact), *map(expr, extra_aggs))
        )

    def label(self, totals: DataFrame, dimensions: Models) -> DataFrame:
        """Join the mart's dimension columns to `totals`, weighting measures by the match count."""
        if not self.chain:
            return totals
        dimension_cols = [
            column for column in self.columns.values() if column != self.grain
        ]
        lookup = flatten(dimensions, self.chain, *dimension_cols)
        joined = join_aggregate(
            lookup, totals, self.grain, dimensions[f"dim_{self.chain[0]}"]
        )
        enriched = joined.selectExpr(
            *(f"{column} AS {name}" for name, column in self.columns.items()),
            *(f"{name} * {ROW_WEIGHT_COL} AS {name}" for name in ADDITIVE_MEASURES),
            *(
                name
                for name in totals.columns
                if name not in (self.grain, *ADDITIVE_MEASURES)
            ),
        )
        if self.grain in self.columns.values():
            return enriched
        return enriched.groupBy(*self.columns).agg(*build_rollup_aggregates())

    def compute(self, models: Models) -> DataFrame:
        """Compute the mart from the fact and dimension tables."""
        return with_measures(self.label(self.totals(models[FACT]), models))
