"""Landing folders: extracts stored as compressed JSON lines, one folder per load.

A landing folder holds ``load_id=<id>/`` subfolders. Landing a new load never
touches earlier ones; landing the same ``load_id`` again replaces only that
folder. Readers declare the schema, so decimals, dates and timestamps come
back exactly as they were written.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tradelens.operators.dedupe import latest_as_of, latest_per_key
from tradelens.sources.storage import has_files

log = logging.getLogger(__name__)

# Text formats that keep microseconds and stay zone-less.
JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
}
# Landing file names accepted by the scanners: plain or gzip JSON lines.
LANDING_GLOB = "*.{jsonl,jsonl.gz,json,json.gz}"


def land_jsonl(df: DataFrame, landing_dir: str, load_id: str) -> str:
    """Write ``df`` as gzip JSON lines under ``landing_dir/load_id=<id>``."""
    target = f"{landing_dir.rstrip('/')}/load_id={load_id}"
    (df.write.mode("overwrite").options(**JSON_OPTIONS)
       .option("compression", "gzip").option("ignoreNullFields", "true")
       .json(target))
    return target


def scan_jsonl(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Every JSON-lines file under ``folder`` at any depth, compressed or not.

    A missing or empty folder yields an empty table and a warning.
    """
    if not has_files(spark, folder):
        log.warning("landing folder %s is missing or empty; returning no rows", folder)
        return spark.createDataFrame([], schema)
    return (spark.read.schema(schema).options(**JSON_OPTIONS)
                 .option("recursiveFileLookup", "true")
                 .option("pathGlobFilter", LANDING_GLOB)
                 .option("mode", "FAILFAST")
                 .json(folder))


def scan_parquet(spark: SparkSession, folder: str, schema: StructType | None = None) -> DataFrame:
    """Every Parquet file under ``folder`` at any depth."""
    if not has_files(spark, folder):
        log.warning("folder %s is missing or empty; returning no rows", folder)
        return spark.createDataFrame([], schema or StructType([]))
    reader = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(folder)


def read_landing_history(spark: SparkSession, landing_dir: str, schema: StructType) -> DataFrame:
    """All loads of a landing folder with their ``load_id`` as a string column.

    Partition discovery (not a recursive scan) exposes ``load_id``; declaring
    it as a string keeps ids such as '01' intact.
    """
    full = StructType(list(schema.fields) + [StructField("load_id", StringType())])
    if not has_files(spark, landing_dir):
        log.warning("landing folder %s is missing or empty; returning no rows", landing_dir)
        return spark.createDataFrame([], full)
    return spark.read.schema(full).options(**JSON_OPTIONS).json(landing_dir)


def current_from_landing(spark: SparkSession, landing_dir: str, schema: StructType,
                         keys: Sequence[str], version: str | None) -> DataFrame:
    """Current rows over every load: newest ``version`` per key, or distinct rows."""
    rows = read_landing_history(spark, landing_dir, schema).drop("load_id")
    if version is None:
        return rows.distinct()
    return latest_per_key(rows, keys, version)


def read_as_of(rows: DataFrame, keys: Sequence[str], version: str, as_of) -> DataFrame:
    """The table as it stood at ``as_of``: newest version per key up to that instant."""
    return latest_as_of(rows, keys, version, as_of)


def read_as_of_load(spark: SparkSession, landing_dir: str, schema: StructType, keys: Sequence[str],
                    version: str, load_id: str) -> DataFrame:
    """The table as published after load ``load_id``; shorter ids come first, so '9' is before '10'."""
    hist = read_landing_history(spark, landing_dir, schema)
    place = lambda c: F.struct(F.length(c), c)
    upto = hist.where(place(F.col("load_id")) <= place(F.lit(load_id))).drop("load_id")
    return latest_per_key(upto, keys, version)
