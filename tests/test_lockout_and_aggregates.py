"""Lockout sequences, segment replay against straight replay, and exact selection."""

import datetime as dt
import random

import numpy as np
import pandas as pd

from claimsight.operators.aggregates import exact_median
from claimsight.operators.lockout import lockout_replay, replay_rows

T0 = dt.datetime(2024, 1, 1)


def attempts_df(spark, rows):
    return spark.createDataFrame(rows, "event_id long, username string, ts timestamp, success boolean")


def test_lockout_sequence(spark):
    # A made-up account and attempt history.
    secs = [(0, False), (1, False), (2, False), (3, False), (4, False), (60, True), (124, False), (244, True)]
    rows = [(i + 1, "u", T0 + dt.timedelta(seconds=s), ok) for i, (s, ok) in enumerate(secs)]
    rows.append((100, "ghost", T0, True))
    rows.append((1, "u", T0, False))  # delivered twice
    accounts = spark.createDataFrame([("u",)], "username string")
    got = {r.event_id: r for r in lockout_replay(attempts_df(spark, rows), accounts).collect()}
    assert [got[i].outcome for i in range(1, 9)] == [
        "failed", "failed", "failed", "failed", "locked", "refused", "locked", "ok"]
    assert [got[i].attempts_left for i in range(1, 5)] == [4, 3, 2, 1]
    assert got[6].seconds_left == 64 and got[6].failed_count == 5
    assert got[7].failed_count == 6 and got[7].locked_until == T0 + dt.timedelta(seconds=244)
    assert got[8].failed_count == 0 and got[8].locked_until is None
    assert got[100].outcome == "unknown" and got[100].failed_count is None
    assert len(got) == 9


def test_segmented_replay_equals_sequential(spark):
    rng = random.Random(11)
    rows, eid = [], 0
    for user in ["a", "b", "c"]:
        t = 0.0
        for _ in range(400):
            t += rng.choice([0.0, 0.5, 1, 3, 30, 90, 200])
            eid += 1
            rows.append((eid, user, T0 + dt.timedelta(seconds=t), rng.random() < 0.35))
    accounts = spark.createDataFrame([("a",), ("b",), ("c",)], "username string")
    got = {r.event_id: (r.outcome, r.failed_count) for r in lockout_replay(attempts_df(spark, rows), accounts).collect()}
    pdf = pd.DataFrame(rows, columns=["event_id", "username", "ts", "success"])
    for _, g in pdf.groupby("username"):
        g = g.sort_values(["ts", "event_id"])
        ts_us = ((g["ts"] - pd.Timestamp(T0)).dt.total_seconds() * 1e6).round().astype("int64").to_numpy()
        outcome, counts, *_ = replay_rows(ts_us, g["success"].to_numpy(), 5, 120_000_000)
        for e, o, c in zip(g["event_id"], outcome, counts):
            assert got[e] == (o, c)


def test_exact_median(spark):
    rng = np.random.default_rng(2)
    spread = np.concatenate([rng.normal(size=501), np.full(300, 0.25)])
    for values in ([1.0, 2.0, 3.0, 10.0], [5.0], [1.0, 1.0, 1.0, 9.0], spread.tolist(), spread.tolist()[1:]):
        df = spark.createDataFrame([(v,) for v in [*values, None]], "x double").repartition(4)
        assert exact_median(df, "x") == float(np.median(values))
    assert exact_median(df.where("x IS NULL"), "x") is None
