"""Streaming jobs: continuous claim validation and the continuous lockout rule."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..session import job_dir
from ..sources.tables import read_table, stream_source
from ..streaming.incremental import incremental_validate
from ..streaming.lockout_stream import lockout_stream_to_end
from .cleaning import VALIDATE_CLAIMS_SQL

INCREMENTAL_CLAIMS_LOAD_SQL = VALIDATE_CLAIMS_SQL


def incremental_claims_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the landed claim records as a stream into the valid table and
    the review queue, then read both back. A later run over the same folder
    resumes from its checkpoint and takes only new files."""
    run = job_dir(spark, "claims-stream", data_dir)
    return incremental_validate(spark, stream_source(data_dir, "claims_raw"), os.path.join(run, "out"),
                                os.path.join(run, "checkpoint"))


def lockout_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the lockout rule to login attempts as a stream, with per-user
    state in the checkpoint, and return every emitted outcome."""
    run = job_dir(spark, "lockout-stream", data_dir)
    accounts = read_table(spark, data_dir, "accounts", ["username"])
    return lockout_stream_to_end(spark, stream_source(data_dir, "login_attempts"), accounts,
                                 os.path.join(run, "out"), os.path.join(run, "checkpoint"))
