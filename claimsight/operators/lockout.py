"""Login lockout replay: five failures lock an account for 120 seconds.

The rule is a per-user state machine (failure count, lock expiry) applied in
(ts, event_id) order:

* locked and ts < locked_until: 'refused', state unchanged;
* success: 'ok', count 0, lock cleared;
* failure: count + 1, and 'locked' until ts + 120 s once the count reaches 5,
  else 'failed'. An expired lock does not reset the count.

Sequential per user, but not across all of a user's history: a success with
no failure of the same user in the preceding lock window can never be
refused, so it always resets the state. Those anchor events cut each user's
attempts into independent segments that replay in parallel; a heavily used
shared account is spread over many tasks instead of one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..presets import LOCKOUT_SECONDS, LOCKOUT_THRESHOLD
from ..session import ship_library

_SEGMENT_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("failed_count", T.IntegerType()),
    T.StructField("locked_until_us", T.LongType()),
    T.StructField("seconds_left", T.IntegerType()),
    T.StructField("attempts_left", T.IntegerType()),
])


def replay_rows(ts_us: np.ndarray, success: np.ndarray, threshold: int, lock_us: int,
                count: int = 0, locked_until: int | None = None):
    """Apply the rule to one user's attempts, already in (ts, event_id) order.

    Returns outcome, failed_count, locked_until (µs or None), seconds_left,
    attempts_left per row, and the final state.
    """
    n = len(ts_us)
    outcome = np.empty(n, dtype=object)
    counts = np.zeros(n, dtype=np.int64)
    until = np.full(n, None, dtype=object)
    secs = np.full(n, None, dtype=object)
    left = np.full(n, None, dtype=object)
    for i in range(n):
        t = int(ts_us[i])
        if locked_until is not None and t < locked_until:
            outcome[i] = "refused"
            secs[i] = (locked_until - t) // 1_000_000
        elif success[i]:
            outcome[i] = "ok"
            count, locked_until = 0, None
        else:
            count += 1
            if count >= threshold:
                outcome[i] = "locked"
                locked_until = t + lock_us
            else:
                outcome[i] = "failed"
                left[i] = threshold - count
        counts[i] = count
        until[i] = locked_until
    return outcome, counts, until, secs, left, (count, locked_until)


def _replay_segments(threshold: int, lock_us: int):
    """Replay every segment in a batch of segments; each starts from a clean state."""
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["username", "seg_ts", "seg_id", "ts_us", "event_id"], kind="mergesort",
                              na_position="first")
        keys = pdf[["username", "seg_ts", "seg_id"]].astype(str).agg("|".join, axis=1).to_numpy()
        starts = np.r_[0, np.nonzero(keys[1:] != keys[:-1])[0] + 1, len(pdf)]
        ts = pdf["ts_us"].to_numpy()
        ok = pdf["success"].to_numpy(dtype=bool)
        parts = [replay_rows(ts[a:b], ok[a:b], threshold, lock_us)[:5] for a, b in zip(starts[:-1], starts[1:])]
        if not parts:
            return pd.DataFrame(columns=[f.name for f in _SEGMENT_SCHEMA.fields])
        outcome, counts, until, secs, left = (np.concatenate([p[i] for p in parts]) for i in range(5))
        return pd.DataFrame({
            "event_id": pdf["event_id"].to_numpy(),
            "outcome": outcome,
            "failed_count": counts.astype("int32"),
            "locked_until_us": pd.array(until, dtype="Int64"),
            "seconds_left": pd.array(secs, dtype="Int32"),
            "attempts_left": pd.array(left, dtype="Int32"),
        })
    return run


def anchor_segments(known: DataFrame, lock_seconds: int) -> DataFrame:
    """Add ``segment``: the (ts_us, event_id) of the latest anchor at or before
    each attempt of its user (NULL before the first anchor).

    A success is an anchor when the user's latest failure before it (in
    (ts, event_id) order) is more than the lock length earlier. That latest
    failure comes from running maxima over (user, lock-length time bucket)
    plus a carry of the previous bucket's last failure; segment numbers come
    the same way over (user, day). No window spans a user's whole history and
    no (success, failure) pairs are formed.
    """
    lock_us = lock_seconds * 1_000_000
    order = ["ts_us", "event_id"]
    fail_key = F.when(~F.col("success"), F.struct(F.col("ts_us").alias("f_ts"), F.col("event_id").alias("f_id")))
    marked = known.withColumn("fbucket", F.floor(F.col("ts_us") / lock_us)).withColumn("fkey", fail_key)
    upto = Window.partitionBy("username", "fbucket").orderBy(*order).rowsBetween(Window.unboundedPreceding,
                                                                                   Window.currentRow)
    marked = marked.withColumn("last_fail_here", F.max("fkey").over(upto))
    prev = (marked.groupBy("username", "fbucket").agg(F.max("fkey").alias("prev_fail"))
            .withColumn("fbucket", F.col("fbucket") + 1))
    marked = marked.join(prev, ["username", "fbucket"], "left")
    last_fail = F.coalesce(F.col("last_fail_here.f_ts"), F.col("prev_fail.f_ts"))
    is_anchor = F.col("success") & (last_fail.isNull() | (last_fail < F.col("ts_us") - lock_us))
    key = F.when(is_anchor, F.struct(F.col("ts_us").alias("a_ts"), F.col("event_id").alias("a_id")))
    day = F.floor(F.col("ts_us") / 86_400_000_000)
    marked = (marked.withColumn("day", day).withColumn("akey", key)
              .drop("fbucket", "fkey", "last_fail_here", "prev_fail"))
    in_day = Window.partitionBy("username", "day").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    marked = marked.withColumn("day_anchor", F.max("akey").over(in_day))
    per_day = marked.groupBy("username", "day").agg(F.max("akey").alias("last_anchor"))
    before = Window.partitionBy("username").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_day.withColumn("carry", F.max("last_anchor").over(before)).select("username", "day", "carry")
    return (marked.join(carry, ["username", "day"], "left")
            .withColumn("segment", F.coalesce("day_anchor", "carry"))
            .drop("akey", "day_anchor", "carry", "day"))


def lockout_replay(attempts: DataFrame, accounts: DataFrame, threshold: int = LOCKOUT_THRESHOLD,
                   lock_seconds: int = LOCKOUT_SECONDS) -> DataFrame:
    """Outcome and resulting state of every attempt (one row per event_id)."""
    once = attempts.select("event_id", "username", "ts", "success").dropDuplicates(["event_id"])
    users = accounts.select("username").filter(F.col("username").isNotNull()).distinct()
    known = once.join(users, "username", "left_semi").withColumn("ts_us", F.unix_micros("ts"))
    unknown = once.join(users, "username", "left_anti").select(
        "event_id", "username", "ts", "success", F.lit("unknown").alias("outcome"),
        F.lit(None).cast("int").alias("failed_count"), F.lit(None).cast("timestamp").alias("locked_until"),
        F.lit(None).cast("int").alias("seconds_left"), F.lit(None).cast("int").alias("attempts_left"))
    segmented = anchor_segments(known, lock_seconds)
    ship_library(attempts.sparkSession)
    # Segments are independent, so many go to one pandas call: grouped by a hash
    # bucket of (user, segment), a hot user's segments still spread out.
    buckets = int(attempts.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 4
    bucket = F.pmod(F.xxhash64("username", "segment.a_ts", "segment.a_id"), F.lit(buckets))
    replayed = (segmented.select("username", F.col("segment.a_ts").alias("seg_ts"),
                                 F.col("segment.a_id").alias("seg_id"), "event_id", "ts_us", "success",
                                 bucket.alias("bucket"))
                .groupBy("bucket")
                .applyInPandas(_replay_segments(threshold, lock_seconds * 1_000_000), _SEGMENT_SCHEMA))
    result = known.select("event_id", "username", "ts", "success").join(replayed, "event_id").select(
        "event_id", "username", "ts", "success", "outcome", "failed_count",
        F.timestamp_micros("locked_until_us").alias("locked_until"), "seconds_left", "attempts_left")
    return result.unionByName(unknown)


def lockout_summary(replayed: DataFrame) -> DataFrame:
    """Per known user: attempts, failures, locks, refusals and the last outcome."""
    known = replayed.filter(F.col("outcome") != "unknown")
    return (known.groupBy("username")
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.count(F.when(~F.col("success"), 1)).alias("failures"),
                 F.count(F.when(F.col("outcome") == "locked", 1)).alias("locks"),
                 F.count(F.when(F.col("outcome") == "refused", 1)).alias("refused"),
                 F.max(F.struct("ts", "event_id", "outcome")).alias("last"))
            .select("username", "attempts", "failures", "locks", "refused",
                    F.col("last.outcome").alias("last_outcome")))
