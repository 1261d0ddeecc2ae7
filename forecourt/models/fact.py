"""The sales fact: every staged sale, left-joined to its vehicle, dealership, seller and customer.

These joins add no columns and drop no rows. Their only effect is to fan out sales that match a
duplicate dimension key, so only duplicate keys are joined. A healthy warehouse has few or none, in
which case the sales are not shuffled at all.
"""

from collections.abc import Callable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame

from forecourt.catalog import SALE_DIMENSIONS, UPDATED_AT, get_star_key
from forecourt.functions import changed_since, latest_wall_clock, wall_clock
from forecourt.models.dimensions import build_star_rows
from forecourt.operators.copies import join_weighted, join_and_expand
from forecourt.operators.keys import find_duplicate_keys
from forecourt.operators.merge import cluster_by_key, upsert
from forecourt.runtime.scratch import temporary_pins
from forecourt.runtime.sizing import fits_broadcast, is_small, prepare_join_tables
from forecourt.sources.table import Snapshot, Table

Models = Mapping[str, DataFrame]

KEY = get_star_key("vendas")

# Default watermark for a merge when the stored fact table has no change timestamps.
EARLIEST_BOUND = datetime(1900, 1, 1)


def _find_duplicate_dimension_keys(dimensions: Models) -> dict[str, DataFrame]:
    return {
        get_star_key(table): find_duplicate_keys(
            dimensions[f"dim_{table}"], get_star_key(table)
        )
        for table in SALE_DIMENSIONS.values()
    }


def build_weighted_fact(landed_sales: DataFrame, dimensions: Models) -> DataFrame:
    """Return one weighted fact row per landed sale, which is sufficient for aggregation."""
    sales = build_star_rows("vendas", landed_sales)
    return join_weighted(sales, _find_duplicate_dimension_keys(dimensions), "left")


def build_fact_rows(landed_sales: DataFrame, dimensions: Models) -> DataFrame:
    """Return the expanded fact rows for storage, keeping them clustered by sale id."""
    sales = build_star_rows("vendas", landed_sales)
    duplicate_keys = prepare_join_tables(
        sales, _find_duplicate_dimension_keys(dimensions)
    )
    fact = join_and_expand(sales, duplicate_keys, "left").select(*sales.columns)
    is_order_preserved = is_small(fact) or all(
        map(fits_broadcast, duplicate_keys.values())
    )
    return fact if is_order_preserved else cluster_by_key(fact, KEY)


def refresh_fact(
    table: Table,
    landed_sales: DataFrame,
    dimensions: Models,
    *,
    stored_sales: Snapshot | None = None,
    full_refresh: bool = False,
    reshape: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Upsert changed sales into the fact table, or fully rebuild it, and return the stored rows.

    The upsert selects sales changed at or after the watermark, the table's latest change timestamp.
    Unlike the landing load, this ignores keys, so a new sale with an old or null change timestamp
    is skipped until a full refresh. `reshape` transforms the fact's columns, and the table's schema
    evolves to match. If `stored_sales`, the snapshot behind `landed_sales`, is provided, the upsert
    reads only the directories that may contain changed sales.
    """
    with temporary_pins():
        if full_refresh or not table.exists():
            return table.replace(
                reshape(build_fact_rows(landed_sales, dimensions)), KEY
            )
        latest_rows = table.snapshot().leading().read()
        watermark = (
            latest_rows.agg(latest_wall_clock(UPDATED_AT)).first()[0] or EARLIEST_BOUND
        )
        if stored_sales:
            landed_sales = stored_sales.changed_since(watermark).read()
        changed_sales = landed_sales.filter(
            changed_since(wall_clock(watermark))
        ).filter("id_vendas IS NOT NULL")
        upsert(table, reshape(build_fact_rows(changed_sales, dimensions)), [KEY])
    return table.read()
