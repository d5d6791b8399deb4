"""End-to-end refresh jobs: load sources into a warehouse, then rebuild models.

A warehouse is a folder with one Parquet dataset per table:
``raw/<table>``, ``marts/<table>`` and ``analytics/<table>``; the erp jobs also
keep a ``landing/<table>/load_id=<id>`` history. Large raw tables are stored in
buckets, so a refresh rewrites only those with new rows. Every table is also
registered by name, as ``<namespace>_<layer>.<table>``. Every job returns one row
per written table with its row count, read back from storage.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.plans.erp import models as erp
from tradelens.plans.retail import models as retail
from tradelens.sources import landing, loads
from tradelens.sources.catalog import register_folder
from tradelens.sources.parts import BUCKET, merge_into_buckets
from tradelens.sources.schemas import CURRENT_ROWS, SCHEMAS
from tradelens.sources.storage import _fs_and_path
from tradelens.sources.tables import ERP_TABLES, RETAIL_TABLES

RETAIL_DIMENSIONS = ("branches", "products", "ingredients")
ERP_DIMENSIONS = ("distributors", "materials")
# Sources that the half-hourly erp refresh lands again.
ERP_INCREMENTAL_TABLES = ("sales_orders", "sales_items", "ecommerce_orders")


def _path(warehouse: str, layer: str, table: str) -> str:
    return f"{warehouse.rstrip('/')}/{layer}/{table}"


def table_counts(spark: SparkSession, written: list[tuple[str, str]]) -> DataFrame:
    """Row count of each written table, read back from its folder."""
    parts = [spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count"))
                  .select(F.lit(name).alias("table"), "row_count") for name, path in written]
    return reduce(DataFrame.unionByName, parts)


def raw_tables(spark: SparkSession, warehouse: str, names: Iterable[str]) -> dict[str, DataFrame]:
    return {t: spark.read.parquet(_path(warehouse, "raw", t)).drop(BUCKET) for t in names}


def store_models(models: Mapping[tuple[str, str], DataFrame], warehouse: str, namespace: str | None) -> list[tuple[str, str]]:
    """Write each model, named by layer and table, and register it; returns names and paths."""
    written = []
    for (layer, name), df in models.items():
        path = loads.write_replacing(df, _path(warehouse, layer, name))
        if namespace:
            register_folder(df.sparkSession, path, df.columns, f"{namespace}_{layer}", name)
        written.append((name, path))
    return written


#: Lets Spark merge the small partitions of what it keeps, as it does for other results.
MERGE_KEPT_PARTITIONS = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"


@contextmanager
def kept(totals: Sequence[DataFrame]) -> Iterator[None]:
    """Compute each of ``totals`` once for all models that are written meanwhile.

    Spark finds them in the plans of the models. They should be small sums, so
    that the rows behind them are read and shuffled once instead of per model.
    """
    conf = totals[0].sparkSession.conf
    before = conf.get(MERGE_KEPT_PARTITIONS)
    conf.set(MERGE_KEPT_PARTITIONS, "true")
    try:
        for df in totals:
            df.persist()
        yield
    finally:
        conf.set(MERGE_KEPT_PARTITIONS, before)
        for df in totals:
            df.unpersist()


# --------------------------------------------------------------------------- retail

def retail_load(spark: SparkSession, sources: Mapping[str, DataFrame], warehouse: str,
                incremental: bool = False, namespace: str | None = "retail") -> list[tuple[str, str]]:
    """Replace dimensions; merge orders, lines and stock by key.

    ``incremental`` extracts only orders and stock strictly newer than the
    greatest cursor already loaded (2010-01-01 when nothing is).
    """
    written = store_models({("raw", t): sources[t] for t in RETAIL_DIMENSIONS}, warehouse, namespace)
    orders, stock = sources["pos_orders"], sources["inventory"]
    if incremental:
        orders = loads.extract_after_cursor(
            orders, "order_date", loads.loaded_mark(spark, _path(warehouse, "raw", "pos_orders"), "order_date"))
        stock = loads.extract_after_cursor(
            stock, "last_updated", loads.loaded_mark(spark, _path(warehouse, "raw", "inventory"), "last_updated"))
    for t, batch in (("pos_orders", orders), ("order_items", sources["order_items"]), ("inventory", stock)):
        written.append((t, merge_raw(batch, warehouse, t, namespace)))
    return written


def merge_raw(batch: DataFrame, warehouse: str, table: str, namespace: str | None) -> str:
    """Merge new rows into a raw table, register it and return its path."""
    path = _path(warehouse, "raw", table)
    merge_into_buckets(batch, path, *CURRENT_ROWS[table])
    if namespace:
        register_folder(batch.sparkSession, path, batch.columns, f"{namespace}_raw", table)
    return path


def retail_totals(raw: Mapping[str, DataFrame]) -> list[DataFrame]:
    """The sums that several of the restaurant models start from."""
    return [retail.hourly_sales(raw["pos_orders"]), retail.lines_per_product(raw["order_items"])]


def retail_models(spark: SparkSession, raw: Mapping[str, DataFrame],
                  as_of: str = retail.DEFAULT_AS_OF) -> dict[tuple[str, str], DataFrame]:
    """The three marts and four analytics tables, by layer and name."""
    daily = retail.int_daily_sales(raw["pos_orders"], raw["branches"])
    perf = retail.int_product_performance(raw["order_items"], raw["products"])
    return {
        ("marts", "mart_revenue_summary"): retail.mart_revenue_summary(daily),
        ("marts", "mart_menu_analytics"): retail.mart_menu_analytics(perf),
        ("marts", "mart_inventory_forecast"): retail.mart_inventory_forecast(
            raw["inventory"], raw["ingredients"], raw["branches"], raw["pos_orders"], raw["order_items"],
            retail.recipe_frame(spark), as_of=as_of),
        ("analytics", "daily_revenue"): retail.daily_revenue(raw["pos_orders"], raw["branches"]),
        ("analytics", "menu_popularity"): retail.menu_popularity(raw["order_items"], raw["products"]),
        ("analytics", "peak_hours"): retail.peak_hours(raw["pos_orders"], raw["branches"]),
        ("analytics", "branch_comparison"): retail.branch_comparison(raw["pos_orders"], raw["branches"]),
    }


def retail_refresh(spark: SparkSession, sources: Mapping[str, DataFrame], warehouse: str,
                   incremental: bool = False, as_of: str = retail.DEFAULT_AS_OF,
                   namespace: str | None = "retail") -> DataFrame:
    """Load the sources, then rebuild the marts and analytics tables from the raw layer."""
    loaded = retail_load(spark, sources, warehouse, incremental, namespace)
    raw = raw_tables(spark, warehouse, RETAIL_TABLES)
    with kept(retail_totals(raw)):
        stored = store_models(retail_models(spark, raw, as_of), warehouse, namespace)
    return table_counts(spark, loaded + stored)


# --------------------------------------------------------------------------- erp

def next_load_id(spark: SparkSession, landing_dir: str) -> str:
    """The id after the greatest ``load_id=`` folder, zero-padded so ids sort as text."""
    fs, p = _fs_and_path(spark, landing_dir)
    ids = []
    if fs.exists(p):
        for st in fs.listStatus(p):
            name = st.getPath().getName()
            if st.isDirectory() and name.startswith("load_id="):
                try:
                    ids.append(int(name.split("=", 1)[1]))
                except ValueError:
                    continue
    return f"{(max(ids) + 1) if ids else 1:06d}"


def erp_land(spark: SparkSession, sources: Mapping[str, DataFrame], warehouse: str,
             tables=ERP_TABLES) -> dict[str, str]:
    """Land each source as a new gzip JSON-lines load; returns the load ids."""
    ids = {}
    for t in tables:
        folder = _path(warehouse, "landing", t)
        ids[t] = next_load_id(spark, folder)
        landing.land_jsonl(sources[t], folder, ids[t])
    return ids


def erp_publish(spark: SparkSession, warehouse: str, load_ids: Mapping[str, str],
                namespace: str | None = "erp") -> None:
    """Bring the raw tables up to date with one landed load each.

    Dimensions are replaced. Of versioned tables the newest row per key stays,
    so landing an extract twice adds nothing, and earlier loads are not read again.
    """
    for t, load_id in load_ids.items():
        history = landing.read_landing_history(spark, _path(warehouse, "landing", t), SCHEMAS[t])
        rows = history.where(F.col("load_id") == F.lit(load_id)).drop("load_id")
        if t in ERP_DIMENSIONS:
            store_models({("raw", t): rows}, warehouse, namespace)
        else:
            merge_raw(rows, warehouse, t, namespace)


def erp_totals(raw: Mapping[str, DataFrame]) -> list[DataFrame]:
    """The sums that several of the distributor models start from."""
    return [erp.orders_per_channel(raw["sales_orders"]), erp.marketplace_per_month(raw["ecommerce_orders"]),
            erp.orders_per_distributor(raw["sales_orders"]), erp.lines_per_material(raw["sales_items"])]


def erp_models(raw: Mapping[str, DataFrame], as_of: str = erp.DEFAULT_AS_OF) -> dict[tuple[str, str], DataFrame]:
    """The five marts and three analytics tables, by layer and name."""
    channel = erp.int_channel_sales_exact(raw["sales_orders"], raw["ecommerce_orders"])
    margin = erp.product_margin_exact(raw["sales_items"], raw["materials"])
    return {
        ("marts", "mart_executive_summary"): erp.mart_executive_summary(channel),
        ("marts", "mart_brand_performance"): erp.mart_brand_performance(margin),
        ("marts", "mart_channel_comparison"): erp.mart_channel_comparison(
            erp.int_channel_sales(raw["sales_orders"], raw["ecommerce_orders"])),
        ("marts", "mart_distribution_network"): erp.mart_distribution_network(
            erp.int_distributor_performance(raw["sales_orders"], raw["distributors"])),
        ("marts", "mart_inventory_optimization"): erp.mart_inventory_optimization(
            erp.int_inventory_aging(raw["inventory_movements"], raw["materials"], as_of)),
        ("analytics", "channel_sales_mix"): erp.channel_sales_mix(raw["sales_orders"]),
        ("analytics", "brand_margin_analysis"): erp.brand_margin_analysis(raw["sales_items"], raw["materials"]),
        ("analytics", "distributor_scorecard"): erp.distributor_scorecard(raw["sales_orders"], raw["distributors"]),
    }


def erp_refresh(spark: SparkSession, sources: Mapping[str, DataFrame], warehouse: str,
                tables=ERP_TABLES, as_of: str = erp.DEFAULT_AS_OF,
                namespace: str | None = "erp") -> DataFrame:
    """Land ``tables`` as a new load, republish them, rebuild every model.

    The full refresh lands all six sources; the half-hourly refresh lands only
    sales orders, lines and marketplace orders and leaves the rest published.
    """
    erp_publish(spark, warehouse, erp_land(spark, sources, warehouse, tables), namespace)
    raw = raw_tables(spark, warehouse, ERP_TABLES)
    with kept(erp_totals(raw)):
        stored = store_models(erp_models(raw, as_of), warehouse, namespace)
    return table_counts(spark, [(t, _path(warehouse, "raw", t)) for t in ERP_TABLES] + stored)


# --------------------------------------------------------------------------- queries over a source folder

def _sources(spark: SparkSession, base: str, names) -> dict[str, DataFrame]:
    from tradelens.sources.tables import read_table
    return {t: read_table(spark, base, t) for t in names}


def retail_full_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Load every restaurant source into a fresh warehouse and rebuild all models."""
    from tradelens.session import new_work_dir
    return retail_refresh(spark, _sources(spark, base, RETAIL_TABLES), new_work_dir(spark, "retail-warehouse"))


def erp_full_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Land and publish every distributor source in a fresh warehouse; rebuild all models."""
    from tradelens.session import new_work_dir
    return erp_refresh(spark, _sources(spark, base, ERP_TABLES), new_work_dir(spark, "erp-warehouse"))
