"""The lockout rule over a stream of login attempts, with per-user state.

Attempts arrive in delivery order (``received_at``) but the rule runs in
event-time order (``ts``, then ``event_id``). An attempt delivered more than
``delay`` seconds after its ``ts`` is late: it gets no outcome and changes no
state. Every other attempt has ``ts >= received_at - delay``, so once the
watermark on ``received_at`` (delay behind the newest delivery) passes an
attempt's ``ts``, nothing earlier can still arrive and the attempt is final.

Per user, the state holds the failure count, the lock expiry and the attempts
not yet final; each batch (or an event-time timeout) applies the final ones
in order. Re-delivered attempts are dropped within the watermark. Outcomes go
to one folder per batch with overwrite, so a replayed batch never doubles
them. At the end of the input, attempts still waiting for the watermark are
applied from each user's last emitted state.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from ..operators.lockout import replay_rows
from ..presets import LOCKOUT_SECONDS, LOCKOUT_THRESHOLD
from ..schemas import LOCKOUT_RESULT_SCHEMA, LOGIN_ATTEMPT_SCHEMA
from ..session import ship_library

_STATE_SCHEMA = T.StructType([
    T.StructField("count", T.LongType()),
    T.StructField("locked_until_us", T.LongType()),
    T.StructField("pending_ts", T.ArrayType(T.LongType())),
    T.StructField("pending_id", T.ArrayType(T.LongType())),
    T.StructField("pending_ok", T.ArrayType(T.BooleanType())),
])

_OUT_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("ts_us", T.LongType()),
    T.StructField("success", T.BooleanType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("failed_count", T.IntegerType()),
    T.StructField("locked_until_us", T.LongType()),
    T.StructField("seconds_left", T.IntegerType()),
    T.StructField("attempts_left", T.IntegerType()),
])


def _rows(user, ts, ids, ok, outcome, counts, until, secs, left) -> pd.DataFrame:
    return pd.DataFrame({
        "event_id": np.asarray(ids, dtype="int64"), "username": user,
        "ts_us": np.asarray(ts, dtype="int64"), "success": np.asarray(ok, dtype=bool),
        "outcome": outcome, "failed_count": counts.astype("int32"),
        "locked_until_us": pd.array(until, dtype="Int64"), "seconds_left": pd.array(secs, dtype="Int32"),
        "attempts_left": pd.array(left, dtype="Int32"),
    })


def _stateful(threshold: int, lock_us: int):
    def step(key, batches, state):
        user = key[0]
        if state.exists:
            count, lock, p_ts, p_id, p_ok = state.get
            p_ts, p_id, p_ok = list(p_ts or []), list(p_id or []), list(p_ok or [])
        else:
            count, lock, p_ts, p_id, p_ok = 0, None, [], [], []
        if not state.hasTimedOut:
            for pdf in batches:
                p_ts += pdf["ts_us"].astype("int64").tolist()
                p_id += pdf["event_id"].astype("int64").tolist()
                p_ok += pdf["success"].astype(bool).tolist()
        horizon_us = state.getCurrentWatermarkMs() * 1000
        order = sorted(range(len(p_ts)), key=lambda i: (p_ts[i], p_id[i]))
        ready = [i for i in order if p_ts[i] < horizon_us]
        waiting = [i for i in order if p_ts[i] >= horizon_us]
        if ready:
            ts = np.array([p_ts[i] for i in ready], dtype="int64")
            ok = np.array([p_ok[i] for i in ready], dtype=bool)
            outcome, counts, until, secs, left, (count, lock) = replay_rows(ts, ok, threshold, lock_us, count, lock)
            yield _rows(user, ts, [p_id[i] for i in ready], ok, outcome, counts, until, secs, left)
        p_ts, p_id, p_ok = [p_ts[i] for i in waiting], [p_id[i] for i in waiting], [p_ok[i] for i in waiting]
        if p_ts or count or lock is not None:
            state.update((int(count), None if lock is None else int(lock), p_ts, p_id, p_ok))
            if p_ts:
                state.setTimeoutTimestamp(max(min(p_ts) // 1000 + 1, state.getCurrentWatermarkMs() + 1))
        else:
            state.remove()
    return step


def start_lockout_stream(attempts: DataFrame, accounts: DataFrame, out_dir: str, checkpoint: str,
                         threshold: int = LOCKOUT_THRESHOLD, lock_seconds: int = LOCKOUT_SECONDS,
                         delay_seconds: int = 600):
    """Start the stateful stream; returns the running query."""
    ship_library(accounts.sparkSession)
    users = accounts.select("username").filter(F.col("username").isNotNull()).distinct()
    timely = (attempts.filter(F.col("received_at") <= F.col("ts") + F.expr(f"INTERVAL {delay_seconds} SECONDS"))
              .withWatermark("received_at", f"{delay_seconds} seconds")
              .dropDuplicatesWithinWatermark(["event_id"]))
    known = timely.join(users, "username", "left_semi").select(
        "username", "event_id", F.unix_micros("ts").alias("ts_us"), "success", "received_at")
    unknown = timely.join(users, "username", "left_anti").select(
        "event_id", "username", F.unix_micros("ts").alias("ts_us"), "success", F.lit("unknown").alias("outcome"),
        F.lit(None).cast("int").alias("failed_count"), F.lit(None).cast("long").alias("locked_until_us"),
        F.lit(None).cast("int").alias("seconds_left"), F.lit(None).cast("int").alias("attempts_left"))
    decided = known.groupBy("username").applyInPandasWithState(
        _stateful(threshold, lock_seconds * 1_000_000), _OUT_SCHEMA, _STATE_SCHEMA, "append",
        GroupStateTimeout.EventTimeTimeout)
    out = decided.unionByName(unknown)

    def write_batch(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(out_dir, f"epoch={epoch}"))

    return (out.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def _as_result(df: DataFrame) -> DataFrame:
    return df.select("event_id", "username", F.timestamp_micros("ts_us").alias("ts"), "success", "outcome",
                     "failed_count", F.timestamp_micros("locked_until_us").alias("locked_until"),
                     "seconds_left", "attempts_left")


def drain_pending(attempts: DataFrame, accounts: DataFrame, emitted: DataFrame, threshold: int,
                  lock_seconds: int, delay_seconds: int) -> DataFrame:
    """Outcomes of timely attempts not yet emitted, applied per user from the
    state after that user's last emitted attempt (end of input)."""
    users = accounts.select("username").filter(F.col("username").isNotNull()).distinct()
    timely = (attempts.filter(F.col("received_at") <= F.col("ts") + F.expr(f"INTERVAL {delay_seconds} SECONDS"))
              .dropDuplicates(["event_id"]).join(users, "username", "left_semi")
              .join(emitted.select("event_id"), "event_id", "left_anti")
              .select("username", "event_id", F.unix_micros("ts").alias("ts_us"), "success"))
    last = (emitted.filter(F.col("outcome") != "unknown").groupBy("username")
            .agg(F.max(F.struct("ts_us", "event_id", "failed_count", "locked_until_us")).alias("s"))
            .select("username", F.col("s.failed_count").alias("start_count"),
                    F.col("s.locked_until_us").alias("start_lock")))
    lock_us = lock_seconds * 1_000_000

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["ts_us", "event_id"], kind="mergesort")
        count = pdf["start_count"].iloc[0]
        lock = pdf["start_lock"].iloc[0]
        count = 0 if pd.isna(count) else int(count)
        lock = None if pd.isna(lock) else int(lock)
        outcome, counts, until, secs, left, _ = replay_rows(
            pdf["ts_us"].to_numpy(), pdf["success"].to_numpy(dtype=bool), threshold, lock_us, count, lock)
        return _rows(pdf["username"].iloc[0], pdf["ts_us"], pdf["event_id"], pdf["success"], outcome, counts,
                     until, secs, left)

    return timely.join(last, "username", "left").groupBy("username").applyInPandas(run, _OUT_SCHEMA)


def lockout_stream_to_end(spark: SparkSession, source: str, accounts: DataFrame, out_dir: str, checkpoint: str,
                          threshold: int = LOCKOUT_THRESHOLD, lock_seconds: int = LOCKOUT_SECONDS,
                          delay_seconds: int = 600, files_per_batch: int | None = None) -> DataFrame:
    """Run the stream over everything delivered so far, then settle the
    attempts still waiting at the end of the input; returns all outcomes."""
    reader = spark.readStream.schema(LOGIN_ATTEMPT_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(source)
    query = start_lockout_stream(stream, accounts, out_dir, checkpoint, threshold, lock_seconds, delay_seconds)
    query.awaitTermination()
    emitted = spark.read.parquet(out_dir).select(*_OUT_SCHEMA.fieldNames())
    batch = spark.read.schema(LOGIN_ATTEMPT_SCHEMA).parquet(source)
    rest = drain_pending(batch, accounts, emitted, threshold, lock_seconds, delay_seconds)
    return _as_result(emitted.unionByName(rest)).select(*[f.name for f in LOCKOUT_RESULT_SCHEMA.fields])
