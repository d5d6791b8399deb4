"""One catalog for both businesses: every source table, mart and analytics table by name."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.plans.jobs import erp_models, erp_totals, kept, raw_tables, retail_models, retail_totals, store_models
from tradelens.session import new_work_dir
from tradelens.sources.loads import dedupe_batch
from tradelens.sources.schemas import CURRENT_ROWS
from tradelens.sources.tables import ERP_TABLES, LEDGER_TABLES, OUTLET_TABLES, RETAIL_TABLES, read_table

SOURCES = {"retail": RETAIL_TABLES, "erp": ERP_TABLES + OUTLET_TABLES + LEDGER_TABLES}


def publish_warehouse(spark: SparkSession, sources: Mapping[str, DataFrame], warehouse: str, prefix: str = "") -> DataFrame:
    """Store and register all tables; returns business, layer, table_name and row_count.

    Tables are named ``<prefix><business>_<layer>.<table>``, with the layers raw
    (current rows of the sources), marts and analytics. Publishing again
    replaces the tables of the same prefix and folder only. Rows are counted by
    querying each table by its name.
    """
    published = []
    for business, tables in SOURCES.items():
        folder, namespace = f"{warehouse.rstrip('/')}/{prefix}{business}", f"{prefix}{business}"
        current = {("raw", t): dedupe_batch(sources[t], *CURRENT_ROWS[t]) for t in tables}
        store_models(current, folder, namespace)
        raw = raw_tables(spark, folder, tables)
        models = retail_models(spark, raw) if business == "retail" else erp_models(raw)
        with kept(retail_totals(raw) if business == "retail" else erp_totals(raw)):
            store_models(models, folder, namespace)
        published += [(business, layer, table, f"`{namespace}_{layer}`.`{table}`") for layer, table in [*current, *models]]
    counts = [spark.table(name).agg(F.count("*").alias("row_count")).select(
        F.lit(business).alias("business"), F.lit(layer).alias("layer"), F.lit(table).alias("table_name"), "row_count")
        for business, layer, table, name in published]
    return reduce(DataFrame.unionAll, counts)


def warehouse_catalog_publish(spark: SparkSession, base: str, prefix: str = "") -> DataFrame:
    """Publish the tables of a source folder from a new warehouse folder."""
    sources = {t: read_table(spark, base, t) for tables in SOURCES.values() for t in tables}
    return publish_warehouse(spark, sources, new_work_dir(spark, "warehouse"), prefix)
