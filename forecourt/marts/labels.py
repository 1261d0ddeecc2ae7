"""Dimension hierarchies flattened into weighted lookup tables that a mart can join in one step."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from forecourt.catalog import get_star_key
from forecourt.models.fact import Models
from forecourt.operators.copies import collapse_duplicates, join_weighted

# Each dimension in a join path has a foreign key to the next.
GEOGRAPHY_JOIN_PATH = ("concessionarias", "cidades", "estados")
SELLER_JOIN_PATH = ("vendedores", "concessionarias")


def flatten(
    models: Models, join_path: Sequence[str], *columns: str, how: str = "inner"
) -> DataFrame:
    """Join the dimensions in `join_path` and return the first dimension's key and `columns`.

    The row weight is the number of join matches that produce the row. An inner join drops rows that
    are unmatched anywhere along the path; a left join keeps them with nulls in the missing columns.
    """
    keys = [get_star_key(table) for table in join_path]
    attribute_cols = [column for column in columns if column not in keys]
    joined = None
    for index, table in enumerate(join_path):
        dimension = models[f"dim_{table}"].filter(f"{keys[index]} IS NOT NULL")
        dimension_cols = [
            column for column in attribute_cols if column in dimension.columns
        ]
        lookup = collapse_duplicates(
            dimension, *keys[index : index + 2], *dimension_cols
        )
        joined = (
            lookup
            if joined is None
            else join_weighted(joined, {keys[index]: lookup}, how)
        )
    return (
        joined
        if len(join_path) == 1
        else collapse_duplicates(joined, keys[0], *columns)
    )
