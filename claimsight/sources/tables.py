"""Reading the landed tables and storing results.

Tables are Parquet folders or files named ``<name>.parquet`` under a data
folder. Reads select only the columns a job needs so the scan prunes the rest.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..presets import CLAIM_COLUMNS


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str, columns=None) -> DataFrame:
    """Read one stored table, optionally projecting to ``columns``."""
    df = spark.read.parquet(table_path(data_dir, name))
    if columns:
        df = df.select(*columns)
    return df


def read_claims_raw(spark: SparkSession, data_dir: str, with_landing: bool = True) -> DataFrame:
    """Landed claim records with every claim field as a string."""
    return landed_claims(read_table(spark, data_dir, "claims_raw"), with_landing)


def landed_claims(df: DataFrame, with_landing: bool = True) -> DataFrame:
    cols = list(CLAIM_COLUMNS) + (["received_at", "source_file"] if with_landing else [])
    return df.select(*[F.col(c).cast("string") if c in CLAIM_COLUMNS else F.col(c) for c in cols])


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def publish_table(df: DataFrame, name: str, root: str, expect_rows: int | None = None,
                  partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Store ``df`` under the catalog name ``name``, replacing any earlier version atomically.

    The rows become a new table of their own under ``root`` and are counted;
    only then is ``name``, a view, pointed at it. Readers see either the
    previous version or the new one, each with its own columns, never a
    partial write. Re-running with the same input yields the same rows, not
    doubled ones. Earlier versions stay on disk for queries that still read them.
    """
    spark = df.sparkSession
    version = f"{name}_{uuid.uuid4().hex[:16]}"
    writer = df.write.format("parquet").option("path", os.path.join(root, name, version))
    (writer.partitionBy(*partition_by) if partition_by else writer).saveAsTable(version)
    rows = spark.table(version).count()
    if expect_rows is not None and rows != expect_rows:
        raise RuntimeError(f"{name}: stored {rows} rows, expected {expect_rows}")
    spark.sql(f"CREATE OR REPLACE VIEW {_quote(name)} AS SELECT * FROM {_quote(version)}")
    return spark.table(name)


def enrich_table(name: str, spark: SparkSession, root: str, columns: dict) -> DataFrame:
    """Add or refresh derived ``columns`` of stored table ``name``.

    The enriched rows go to a new location, never over the table being read,
    and the table is then repointed to them.
    """
    current = spark.table(name)
    rows = current.count()
    return publish_table(current.withColumns(columns), name, root, expect_rows=rows)


def csv_sink(df: DataFrame, path: str) -> None:
    """Headered CSV files, overwriting earlier output.

    Every value is quoted and quotes are doubled, so commas, quotes, line
    breaks and outer whitespace survive; an empty string and NULL both
    come back as NULL.
    """
    (df.write.mode("overwrite")
     .option("header", True).option("quoteAll", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("encoding", "UTF-8")
     .csv(path))


def csv_scan(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read headered CSV with a declared schema (never inferred).

    ``multiLine`` keeps quoted line breaks inside one record.
    """
    return (spark.read.schema(schema)
            .option("header", True).option("escape", '"').option("multiLine", True)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("encoding", "UTF-8").option("mode", "FAILFAST")
            .csv(path))


def jdbc_scan(spark: SparkSession, url: str, table: str, partition_column: str,
              lower: int, upper: int, num_partitions: int, properties: dict | None = None) -> DataFrame:
    """Read a database table in ``num_partitions`` parallel ranges of a numeric column."""
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                           numPartitions=num_partitions, properties=properties or {})


def stream_source(data_dir: str, name: str) -> str:
    """Path a file stream can read for table ``name``: its folder, or, for a
    single-file table, a pattern matching exactly that file (a stream source
    must list a folder or pattern)."""
    path = table_path(data_dir, name)
    if os.path.isdir(path):
        return path
    return path[:-1] + "[" + path[-1] + "]"
