"""A stored table with one row per key that takes in landed files as they arrive.

Rows lie in buckets by a hash of their key, one folder per bucket and version.
New files are merged only with the buckets their keys fall into; all other
buckets keep their files. A log beside the data names the valid folder of every
bucket and the files already taken in. It gets one file per merge, which
appears at once or not at all, so readers and later sessions see whole merges
only, and a merge that failed is simply made again.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from math import ceil

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKET_BYTES = 256 << 20  # landed bytes per bucket when the table is made
FILE_BYTES = 8 << 20  # landed bytes behind one file of a bucket, each written by a task of its own
LOG = "generation int, buckets int, bucket int, folder string, path string, length long, modified timestamp, made timestamp"


class UpsertedTable:
    """The table under ``root``, keyed by ``key``."""

    def __init__(self, spark: SparkSession, root: str, key: str, min_buckets: int = 8):
        self.spark, self.root, self.key, self.min_buckets = spark, root, key, min_buckets

    def _log(self) -> DataFrame:
        """Log entries of the newest generation."""
        try:
            log = self.spark.read.schema(LOG).parquet(f"{self.root}/log")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            log = self.spark.createDataFrame([], LOG)
        newest = log.agg(F.max("generation").alias("generation"))
        return log.join(F.broadcast(newest), "generation")

    def folders(self) -> dict[int, str]:
        """The valid folder of every bucket that has rows."""
        rows = (self._log().where("bucket IS NOT NULL").groupBy("bucket")
                .agg(F.max_by("folder", "made").alias("folder")).collect())
        return {r["bucket"]: r["folder"] for r in rows}

    def read(self) -> DataFrame:
        return self.spark.read.parquet(*self.folders().values())

    def refresh(self, source: str, prepare: Callable[[DataFrame], DataFrame],
                merge: Callable[[DataFrame | None, DataFrame], DataFrame]) -> set[int]:
        """Take in the Parquet files of ``source`` that are new since the last call.

        ``prepare`` turns landed rows into rows to merge; ``merge(stored, new)`` returns one row
        per key, ``stored`` being None for the first files. If a file taken in earlier has
        changed or gone, the table is built anew. Returns the buckets that were rewritten.
        """
        log = self._log()
        landed = (self.spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet")
                  .option("recursiveFileLookup", True).load(source)
                  .select("path", "length", F.col("modificationTime").alias("modified")))
        # names and sizes of files only, compared on Spark; what comes back are the new ones
        state = ["path", "length", "modified"]
        known = log.where("path IS NOT NULL").select(*state)
        gone = bool(known.join(landed, state, "left_anti").head(1))
        new = (landed if gone else landed.join(known, state, "left_anti")).collect()
        if not new:
            return set()
        last = log.agg(F.max("generation"), F.max("buckets"), F.sum("length")).first()
        first = gone or last[0] is None
        generation = (last[0] or 0) + 1 if first else last[0]
        size = sum(f["length"] for f in new) + (0 if first else last[2])
        buckets = max(self.min_buckets, ceil(size / BUCKET_BYTES)) if first else last[1]
        files = max(1, ceil(size / buckets / FILE_BYTES))

        bucket = F.pmod(F.xxhash64(self.key), F.lit(buckets)).cast("int")
        batch = prepare(self.spark.read.parquet(*[f["path"] for f in new]))
        stored = None
        if not first:
            touched, folders = {r[0] for r in batch.select(bucket).distinct().collect()}, self.folders()
            paths = [folders[b] for b in touched if b in folders]
            stored = self.spark.read.parquet(*paths) if paths else None
        version = os.path.join(self.root, "data", uuid.uuid4().hex[:16])
        task = F.col("bucket") * files + F.pmod(F.hash(self.key), F.lit(files))
        (merge(stored, batch).withColumn("bucket", bucket).repartitionById(buckets * files, task)
         .write.partitionBy("bucket").parquet(version))
        return self._commit(generation, buckets, version, new)

    def _commit(self, generation: int, buckets: int, version: str, files: list) -> set[int]:
        written = [r[0] for r in self.spark.read.parquet(version).select("bucket").distinct().collect()]
        rows = [(generation, buckets, b, f"{version}/bucket={b}", None, None, None) for b in written]
        rows += [(generation, buckets, None, None, f["path"], f["length"], f["modified"]) for f in files]
        log = self.spark.createDataFrame(rows, LOG.rsplit(", ", 1)[0]).withColumn("made", F.current_timestamp())
        log.coalesce(1).write.mode("append").parquet(f"{self.root}/log")
        return set(written)
