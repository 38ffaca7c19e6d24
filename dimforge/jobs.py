"""Entry points: one job per warehouse table or report.

Every job takes a Spark session and the folder holding the seven raw
extracts (``<name>.parquet``) and returns a DataFrame. Jobs that only read
compose one lazy plan over the sources; jobs that store tables, keep
streaming state or merge batches write below the session's shared checkpoint
folder (``spark.checkpoint.dir``) in a fresh sub-folder per run, and return
what they stored, read back. Merges take a ``store_dir`` and streams a
``run_dir`` instead: called again with the same folder, they go on where the
last run stopped.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from dimforge.operators.dedup import latest_per_key
from dimforge.operators.merge import SnapshotTable, batch_numbers
from dimforge.plans import (
    activity,
    analytics,
    audits,
    baskets,
    daily_customers,
    history,
    incremental,
    parties,
    planning,
    quality,
    quarantine,
    refresh,
    supply,
)
from dimforge.plans import warehouse as build
from dimforge.plans.graph import LAYER_OF, LAYERS, Warehouse
from dimforge.sources import events
from dimforge.sources.layers import LayerStore
from dimforge.sources.raw import read_raw_tables
from dimforge.sources.workspace import work_dir
from dimforge.streaming import events as event_stream
from dimforge.streaming import sales as sales_stream


def _w(spark: SparkSession, source_dir: str) -> Warehouse:
    return Warehouse.from_folder(spark, source_dir)


def _table(name: str):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return _w(spark, source_dir).table(name)

    job.__name__ = name
    job.__qualname__ = name
    job.__doc__ = f"The {LAYER_OF[name]} table {name}, built from the sources in ``source_dir``."
    return job


# ------------------------------------------------------------ table models

stg_customers = _table("stg_customers")
stg_providers = _table("stg_providers")
stg_raw_materials = _table("stg_raw_materials")
stg_ingredients = _table("stg_ingredients")
stg_flavours = _table("stg_flavours")
stg_recipes = _table("stg_recipes")
stg_sales_transactions = _table("stg_sales_transactions")
int_customers = _table("int_customers")
int_providers = _table("int_providers")
int_flavours_scd2 = _table("int_flavours_scd2")
int_recipes = _table("int_recipes")
dim_customers = _table("dim_customers")
dim_providers = _table("dim_providers")
dim_raw_materials = _table("dim_raw_materials")
dim_ingredients = _table("dim_ingredients")
dim_flavours = _table("dim_flavours")
dim_recipes = _table("dim_recipes")
dim_date = _table("dim_date")
fct_sales_transactions = _table("fct_sales_transactions")
fct_provider_inventory = _table("fct_provider_inventory")
fct_recipe_composition = _table("fct_recipe_composition")


# ---------------------------------------------------------- analyst reports


def top_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _w(spark, source_dir)
    return analytics.top_customers_by_sales(w.fct_sales_transactions, w.dim_customers)


def inventory_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.inventory_value_by_country(_w(spark, source_dir).fct_provider_inventory)


def flavour_history(spark: SparkSession, source_dir: str, flavour_id: int = 7) -> DataFrame:
    return analytics.flavour_versions(_w(spark, source_dir).dim_flavours, flavour_id)


def sales_by_quarter(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.sales_cube_by_quarter(_w(spark, source_dir).fct_sales_transactions)


def top_flavours(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _w(spark, source_dir)
    return analytics.top_flavours_by_liters(w.fct_sales_transactions, w.dim_flavours)


def recipe_flavour_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _w(spark, source_dir)
    return analytics.flavour_usage_in_recipes(w.fct_recipe_composition, w.dim_flavours)


def sales_flavour_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _w(spark, source_dir)
    return analytics.sales_with_flavour_version(w.fct_sales_transactions, w.dim_flavours)


def recipe_ratio_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.ratio_violations(_w(spark, source_dir).fct_recipe_composition)


def recipe_orphan_ingredients(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _w(spark, source_dir)
    return analytics.orphan_ingredients_in_recipes(w.fct_recipe_composition, w.dim_ingredients)


def ingredients_without_provider(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _w(spark, source_dir)
    return analytics.ingredients_missing_provider(w.dim_ingredients, w.dim_providers)


def sales_outside_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.sales_off_calendar(_w(spark, source_dir).stg_sales_transactions)


def current_flavours(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.current_flavour_versions(_w(spark, source_dir).dim_flavours)


def scd2_change_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.flavour_change_stats(_w(spark, source_dir).int_flavours_scd2)


def provider_batch_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.provider_snapshot_changes(_w(spark, source_dir).stg_providers)


# ------------------------------------------------------------------ history


def flavour_scd2_all_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.flavour_history_all_batches(_w(spark, source_dir).stg_flavours)


def customer_scd2_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.customer_location_history(_w(spark, source_dir).stg_customers)


# ------------------------------------------------------------------- audits


def dq_duplicate_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.duplicate_transactions(_w(spark, source_dir).table("sales_transactions"))


def dq_exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.exact_duplicates(read_raw_tables(spark, source_dir))


def late_sales_by_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.late_sales(_w(spark, source_dir).stg_sales_transactions)


def generation_date_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.generation_date_spellings(read_raw_tables(spark, source_dir))


def approx_key_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.approximate_key_profile(read_raw_tables(spark, source_dir))


def sales_amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.amount_quantiles(_w(spark, source_dir).fct_sales_transactions)


def _all_tables(w: Warehouse) -> dict[tuple[str, str], DataFrame]:
    return {(layer, t): w.table(t) for layer, tables in LAYERS.items() for t in tables}


def row_count_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.row_counts(_all_tables(_w(spark, source_dir)))


def warehouse_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.catalog(spark, _all_tables(_w(spark, source_dir)))


# ------------------------------------------------------------ quality rules


def dq_primary_key(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.primary_keys(_w(spark, source_dir))


def dq_foreign_key(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.foreign_keys(_w(spark, source_dir))


def dq_foreign_key_current(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.foreign_keys_current(_w(spark, source_dir))


def dq_known_orphans(spark: SparkSession, source_dir: str, expect: quality.Expectations | None = None) -> DataFrame:
    return quality.known_orphans(_w(spark, source_dir), expect)


def dq_scd2_one_current(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.one_current(_w(spark, source_dir))


def dq_scd2_validity(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.validity(_w(spark, source_dir))


def dq_scd2_continuity(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.continuity(_w(spark, source_dir))


def dq_ratio_sum(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.ratio_sum(_w(spark, source_dir))


def dq_range(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.ranges(_w(spark, source_dir))


def dq_known_anomaly(spark: SparkSession, source_dir: str, expect: quality.Expectations | None = None) -> DataFrame:
    return quality.known_anomalies(_w(spark, source_dir), expect)


def dq_row_count(spark: SparkSession, source_dir: str, expect: quality.Expectations | None = None) -> DataFrame:
    return quality.row_count_checks(_w(spark, source_dir), expect)


def dq_distinct_count(spark: SparkSession, source_dir: str, expect: quality.Expectations | None = None) -> DataFrame:
    return quality.distinct_count(_w(spark, source_dir), expect)


def dq_suite(spark: SparkSession, source_dir: str, expect: quality.Expectations | None = None) -> DataFrame:
    """Evaluate all rules, write the report (``reports/dq_suite``) and return the stored report.

    ``gate_passed`` on every row signals whether the whole gate passed. The dimensions,
    which many rules look at, are stored first and so built only once.
    """
    w, store = _w(spark, source_dir), LayerStore(spark, work_dir(spark, "dq_suite"))
    store.write_all("marts", {t: w.table(t) for t in quality.SHARED_MARTS})
    w = w.with_tables({t: store.read("marts", t) for t in quality.SHARED_MARTS})
    store.write("reports", "dq_suite", quality.suite(w, expect))
    return store.read("reports", "dq_suite")


# ------------------------------------------------------------------ builds


def _store(spark: SparkSession, name: str) -> LayerStore:
    return LayerStore(spark, work_dir(spark, name))


def raw_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the manifest's sources into a new raw layer and report what was loaded."""
    results = build.ingest_raw(spark, source_dir, _store(spark, "raw_ingest"))
    return spark.createDataFrame(results, build.INGEST_SCHEMA)


def staging_build(spark: SparkSession, source_dir: str) -> DataFrame:
    store = _store(spark, "staging_build")
    build.ingest_raw(spark, source_dir, store)
    return spark.createDataFrame(list(build.build_staging(store).items()), build.COUNT_SCHEMA)


def intermediate_build(spark: SparkSession, source_dir: str) -> DataFrame:
    store = _store(spark, "intermediate_build")
    build.ingest_raw(spark, source_dir, store)
    build.build_staging(store)
    return spark.createDataFrame(list(build.build_intermediate(store).items()), build.COUNT_SCHEMA)


def marts_build(spark: SparkSession, source_dir: str) -> DataFrame:
    store = _store(spark, "marts_build")
    build.ingest_raw(spark, source_dir, store)
    build.build_staging(store)
    build.build_intermediate(store)
    return spark.createDataFrame(list(build.build_marts(store).items()), build.COUNT_SCHEMA)


def warehouse_build(
    spark: SparkSession, source_dir: str, expect: quality.Expectations | None = None, enforce_gate: bool = True
) -> DataFrame:
    """Build all four layers and the gate report; returns the row count of every table written.

    The gate's report is stored with the tables (``reports/dq_suite``). A failed rule
    raises :class:`QualityGateError`, unless ``enforce_gate`` is off.
    """
    store = _store(spark, "warehouse_build")
    result = build.build_warehouse(spark, source_dir, store, expect=expect, enforce_gate=enforce_gate)
    return result.audit(spark)


def warehouse_build_recorded(spark: SparkSession, source_dir: str) -> DataFrame:
    """``warehouse_build`` for sources known to break rules: failed rules are reported, not raised."""
    return warehouse_build(spark, source_dir, enforce_gate=False)


def table_overwrite(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write dim_customers twice into a new layer and read the stored table back."""
    store = _store(spark, "table_overwrite")
    return build.overwrite_table(store, "published", "dim_customers", dim_customers(spark, source_dir))


def facts_quarantine_load(spark: SparkSession, source_dir: str, store_dir: str | None = None) -> DataFrame:
    """Publish the facts without rows that break a rule; returns the quarantined rows with their reasons."""
    store = LayerStore(spark, store_dir) if store_dir else _store(spark, "facts_quarantine")
    return quarantine.load_facts(_w(spark, source_dir), store)


# ---------------------------------------------------------------- planning


def sales_restatement_by_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reported revenue of each quarter after each batch, and what the batch changed."""
    sales = _w(spark, source_dir).table("sales_transactions")
    return planning.revenue_restatements(incremental.sales_rows(sales), batch_numbers(sales))


def flavour_abc_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stock classes A, B and C of all flavours by revenue."""
    w = _w(spark, source_dir)
    return planning.stock_classes(w.stg_flavours, w.fct_sales_transactions, work_dir(spark, "flavour_abc"))


def flavour_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly litres per flavour for the three months from October 2024, forecast and actual."""
    return planning.demand_forecast(incremental.sales_rows(_w(spark, source_dir).table("sales_transactions")))


def provider_supply_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recipe lines, flavours and sales that depend on each provider."""
    w = _w(spark, source_dir)
    return planning.provider_dependence(w.fct_recipe_composition, w.dim_ingredients, w.dim_providers, w.fct_sales_transactions)


def component_requirements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Litres of raw materials and ingredients that each quarter's sales need."""
    w = _w(spark, source_dir)
    kept = latest_per_key(incremental.sales_rows(w.table("sales_transactions")), ["transaction_id"], incremental.sales_merge_order())
    return supply.component_requirements(kept, w.fct_recipe_composition)


def supply_network_rank(spark: SparkSession, source_dir: str, run_dir: str | None = None) -> DataFrame:
    """Providers by how much the flavour range hangs on them, indirect ties included."""
    w = _w(spark, source_dir)
    links = supply.supply_links(w.fct_recipe_composition, w.dim_ingredients, w.dim_providers)
    return supply.provider_rank(links, w.dim_providers, run_dir or work_dir(spark, "supply_rank"))


# --------------------------------------------------------------- customers


def customer_spelling_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers grouped by party, where one was recorded under several spellings."""
    return parties.spelling_groups(_w(spark, source_dir).dim_customers)


def flavours_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sets of flavours that at least ten customers bought, with their lift."""
    return baskets.bought_together(_w(spark, source_dir).fct_sales_transactions)


def active_customers_by_span(spark: SparkSession, source_dir: str, store_dir: str | None = None) -> DataFrame:
    """Distinct buying customers of the last 7, 30, 90 and 365 days, for each calendar day, from daily sketches."""
    w, path = _w(spark, source_dir), store_dir or work_dir(spark, "daily_customers")
    daily_customers.store_daily_sketches(w.fct_sales_transactions, path)
    return daily_customers.customers_by_span(daily_customers.read_daily_sketches(spark, path), w.dim_date, (7, 30, 90, 365))


# ------------------------------------------------------ incremental merges


def customer_incremental_upsert(spark: SparkSession, source_dir: str, store_dir: str | None = None) -> DataFrame:
    """Merge the customer extract batch by batch into a stored dimension; returns the final table."""
    table = SnapshotTable(spark, store_dir or work_dir(spark, "customer_upsert"))
    incremental.upsert_customers(table, _w(spark, source_dir).table("customers"))
    return incremental.stored_customers(table)


def sales_fact_incremental_merge(spark: SparkSession, source_dir: str, store_dir: str | None = None) -> DataFrame:
    """Upsert the sales extract batch by batch on transaction id; returns the final fact."""
    table = SnapshotTable(spark, store_dir or work_dir(spark, "sales_merge"))
    incremental.upsert_sales(table, _w(spark, source_dir).table("sales_transactions"))
    return incremental.stored_sales(table)


def warehouse_batch_refresh(spark: SparkSession, source_dir: str, store_dir: str | None = None) -> DataFrame:
    """Apply every delivery of extracts to a lasting warehouse; returns what each changed in each mart."""
    target = refresh.LivingWarehouse(spark, store_dir or work_dir(spark, "warehouse_refresh"))
    refresh.apply_deliveries(target, _w(spark, source_dir))
    return target.changes()


# ---------------------------------------------------------------- streams


def sales_stream_fact(
    spark: SparkSession, source_dir: str, run_dir: str | None = None, files_per_batch: int = 1000
) -> DataFrame:
    """Run the streaming sales fact over the landed sales files until caught up; returns the sink."""
    run = run_dir or work_dir(spark, "sales_stream_fact")
    query = sales_stream.run_sales_fact_stream(
        sales_stream.sales_line_stream(spark, source_dir, max_files_per_trigger=files_per_batch), f"{run}/fact", f"{run}/checkpoint"
    )
    query.awaitTermination()
    return spark.read.parquet(f"{run}/fact")


def sales_stream_quarterly_totals(
    spark: SparkSession, source_dir: str, run_dir: str | None = None, files_per_batch: int = 1000
) -> DataFrame:
    """Run the streaming quarterly totals until caught up; returns the published totals."""
    run = run_dir or work_dir(spark, "sales_stream_totals")
    query = sales_stream.run_quarterly_totals(
        sales_stream.sales_line_stream(spark, source_dir, max_files_per_trigger=files_per_batch), f"{run}/totals", f"{run}/checkpoint"
    )
    query.awaitTermination()
    try:
        return spark.read.parquet(f"{run}/totals")
    except AnalysisException as exc:
        if exc.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        # No micro-batch ran (no sales files yet): the totals are empty.
        return spark.createDataFrame([], sales_stream.TOTALS_SCHEMA)


# ----------------------------------------------------------------- events


def user_sessions(spark: SparkSession, source_dir: str, run_dir: str | None = None) -> DataFrame:
    """Sessions of each user, split where half an hour passes without an event, from the event stream."""
    return event_stream.run_sessions(events.event_stream(spark, source_dir), run_dir or work_dir(spark, "user_sessions"))


def purchase_view_credit(spark: SparkSession, source_dir: str, run_dir: str | None = None) -> DataFrame:
    """The value of each purchase, shared among its user's views of the seven days before."""
    return event_stream.run_purchase_credits(events.event_stream(spark, source_dir), run_dir or work_dir(spark, "purchase_credits"))


def purchase_funnel_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Viewers of each day, and those who went on to click and to purchase within three days."""
    return activity.purchase_funnel(events.read_events(spark, source_dir))


def peak_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """The most users active at one instant of each hour."""
    return activity.peak_active_users(events.read_events(spark, source_dir))


def event_property_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Paths and value types of the events' JSON properties, with their fill rates."""
    return activity.property_profile(events.read_events(spark, source_dir))
