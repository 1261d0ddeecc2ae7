"""Registry of jobs that can be run by name.

A job takes a SparkSession and an input directory, and returns a DataFrame. Jobs that write tables
also take `warehouse_dir`; without it they use a temporary warehouse scoped to the application.
"""

from forecourt.analytics.estimates import (
    approx_buyers_by_state,
    approx_frequent_keys,
    approx_price_quantiles,
    approx_rolling_buyers,
)
from forecourt.analytics.restatements import revenue_restatements
from forecourt.ingestion.audits import landing_profile, missed_changes
from forecourt.ingestion.load import (
    daily_ingestion,
    daily_ingestion_guarded,
    extract_sales_incremental,
    initial_ingestion,
    load_customers_incremental,
    load_sales_incremental,
)
from forecourt.ingestion.marks import landing_watermarks
from forecourt.ingestion.repairs import (
    backfill_missing_sales,
    deduplicate_landing_sales,
    purge_deleted_sales,
    resync_landing_tables,
)
from forecourt.ingestion.replay import replay_daily_loads
from forecourt.learning.forecast import monthly_sales_forecast
from forecourt.learning.prices import sale_price_model
from forecourt.learning.recommendations import next_vehicle_recommendations
from forecourt.learning.repeat_buyers import repeat_buyer_model
from forecourt.marts.dashboard import dashboard_cube, dashboard_extract
from forecourt.marts.regional import regional_rollup, sales_by_city, sales_by_state
from forecourt.marts.sales import (
    sales_by_customer,
    sales_by_dealership,
    sales_by_month,
    sales_by_seller,
    sales_by_vehicle,
)
from forecourt.models.dimensions import (
    dim_cities,
    dim_customers,
    dim_dealerships,
    dim_sellers,
    dim_states,
    dim_vehicles,
)
from forecourt.models.history import (
    customer_dimension_changes,
    customer_history,
    sales_with_customer_as_of,
)
from forecourt.models.stage import (
    stage_cities,
    stage_customers,
    stage_dealerships,
    stage_sales,
    stage_sellers,
    stage_states,
    stage_vehicles,
)
from forecourt.plans.build import build_warehouse, build_warehouse_gated
from forecourt.plans.combined import build_selected_models, stream_and_batch_run
from forecourt.plans.daily import daily_ingestion_resume, daily_run
from forecourt.plans.fact_upkeep import (
    fact_sales_full,
    fact_sales_full_refresh,
    fact_sales_incremental,
    fact_sales_schema_sync,
    sales_by_month_refresh,
    sales_by_seller_refresh,
)
from forecourt.plans.publishing import publish_warehouse
from forecourt.plans.trusted import build_warehouse_trusted
from forecourt.quality.identity import customer_identity_clusters
from forecourt.quality.quarantine import quarantine_sales
from forecourt.quality.reconciliation import mart_reconciliation
from forecourt.quality.report import (
    not_null_violations,
    quality_report,
    relationship_violations,
    unique_violations,
)
from forecourt.quality.suspects import double_entered_sales, price_outliers
from forecourt.streaming.monitors import stream_dealership_activity, stream_load_ledger
from forecourt.streaming.validation import (
    stream_sales_before_customer,
    stream_validated_fact,
)

__all__ = [
    "approx_buyers_by_state",
    "approx_frequent_keys",
    "approx_price_quantiles",
    "approx_rolling_buyers",
    "backfill_missing_sales",
    "build_selected_models",
    "build_warehouse",
    "build_warehouse_gated",
    "build_warehouse_trusted",
    "customer_dimension_changes",
    "customer_history",
    "customer_identity_clusters",
    "daily_ingestion",
    "daily_ingestion_guarded",
    "daily_ingestion_resume",
    "daily_run",
    "dashboard_cube",
    "dashboard_extract",
    "deduplicate_landing_sales",
    "dim_cities",
    "dim_customers",
    "dim_dealerships",
    "dim_sellers",
    "dim_states",
    "dim_vehicles",
    "double_entered_sales",
    "extract_sales_incremental",
    "fact_sales_full",
    "fact_sales_full_refresh",
    "fact_sales_incremental",
    "fact_sales_schema_sync",
    "initial_ingestion",
    "landing_profile",
    "landing_watermarks",
    "load_customers_incremental",
    "load_sales_incremental",
    "mart_reconciliation",
    "missed_changes",
    "monthly_sales_forecast",
    "next_vehicle_recommendations",
    "not_null_violations",
    "price_outliers",
    "publish_warehouse",
    "purge_deleted_sales",
    "quality_report",
    "quarantine_sales",
    "regional_rollup",
    "relationship_violations",
    "repeat_buyer_model",
    "replay_daily_loads",
    "resync_landing_tables",
    "revenue_restatements",
    "sale_price_model",
    "sales_by_city",
    "sales_by_customer",
    "sales_by_dealership",
    "sales_by_month",
    "sales_by_month_refresh",
    "sales_by_seller",
    "sales_by_seller_refresh",
    "sales_by_state",
    "sales_by_vehicle",
    "sales_with_customer_as_of",
    "stage_cities",
    "stage_customers",
    "stage_dealerships",
    "stage_sales",
    "stage_sellers",
    "stage_states",
    "stage_vehicles",
    "stream_and_batch_run",
    "stream_dealership_activity",
    "stream_load_ledger",
    "stream_sales_before_customer",
    "stream_validated_fact",
    "unique_violations",
]
