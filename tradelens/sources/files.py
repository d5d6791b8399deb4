"""Delimited-file and relational-database sources and sinks."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradelens.sources.storage import has_files

log = logging.getLogger(__name__)

# CSV text conventions: header line, ISO timestamps, empty field = NULL, and
# spaces inside values preserved.
CSV_OPTIONS = {
    "header": "true",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
    "dateFormat": "yyyy-MM-dd",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


def scan_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """All CSV exports under ``folder`` (for example one per branch), typed by ``schema``."""
    if not has_files(spark, folder):
        log.warning("CSV folder %s is missing or empty; returning no rows", folder)
        return spark.createDataFrame([], schema)
    return (spark.read.schema(schema).options(**CSV_OPTIONS)
                 .option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv")
                 .csv(folder))


def write_csv(df: DataFrame, folder: str) -> None:
    """Write ``df`` as CSV in the format ``scan_csv`` reads."""
    (df.write.mode("overwrite").options(**CSV_OPTIONS).option("emptyValue", "\"\"")
       .csv(folder))


def key_bounds(df: DataFrame, key: str):
    """Least and greatest value of ``key``: a one-row aggregate."""
    row = df.agg(F.min(key), F.max(key)).first()
    return row[0], row[1]


def extract_table(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
                  lower: int | None = None, upper: int | None = None, num_partitions: int = 8,
                  fetch_size: int = 1000, properties: dict | None = None) -> DataFrame:
    """Read a whole database table, split into parallel ranges of a numeric key.

    Each of ``num_partitions`` tasks reads one key range with its own
    connection and fetches ``fetch_size`` rows per round trip. Filters applied
    afterwards are pushed into the database's ``WHERE`` clause.
    """
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
                   .option("fetchsize", str(fetch_size)))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        if lower is None or upper is None:
            bounds = (spark.read.format("jdbc").option("url", url)
                      .option("query", f"SELECT MIN({partition_column}), MAX({partition_column}) FROM {table}")
                      .load().first())
            lower, upper = bounds[0], bounds[1]
        if lower is not None and upper is not None:
            reader = (reader.option("partitionColumn", partition_column)
                            .option("lowerBound", str(lower)).option("upperBound", str(upper))
                            .option("numPartitions", str(num_partitions)))
    return reader.load()


def load_jdbc(df: DataFrame, url: str, table: str, mode: str = "append", batch_size: int = 1000,
              properties: dict | None = None) -> None:
    """Write rows to a database table, one connection per partition."""
    writer = (df.write.format("jdbc").option("url", url).option("dbtable", table)
                .option("batchsize", str(batch_size)).mode(mode))
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()
