"""Login lockout jobs over the portal's login attempts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.lockout import lockout_replay as replay
from ..operators.lockout import lockout_summary as summary
from ..presets import LOCKOUT_SECONDS, LOCKOUT_THRESHOLD
from ..sources.tables import read_table


def _replay_sql(threshold: int = LOCKOUT_THRESHOLD, lock_seconds: int = LOCKOUT_SECONDS,
                source: str = "login_attempts") -> str:
    step = (
        "CASE WHEN lu IS NOT NULL AND k.ts < lu THEN 'refused' WHEN k.success THEN 'ok' "
        f"WHEN cnt + 1 >= {threshold} THEN 'locked' ELSE 'failed' END"
    )
    new_cnt = "CASE WHEN lu IS NOT NULL AND k.ts < lu THEN cnt WHEN k.success THEN 0 ELSE cnt + 1 END"
    new_lu = (f"CASE WHEN lu IS NOT NULL AND k.ts < lu THEN lu WHEN k.success THEN NULL "
              f"WHEN cnt + 1 >= {threshold} THEN k.ts + INTERVAL {lock_seconds} SECOND ELSE lu END")
    secs = ("CASE WHEN lu IS NOT NULL AND k.ts < lu THEN CAST(floor((epoch_us(lu) - epoch_us(k.ts)) / 1000000) "
            "AS INTEGER) END")
    left = (f"CASE WHEN NOT (lu IS NOT NULL AND k.ts < lu) AND NOT k.success AND cnt + 1 < {threshold} "
            f"THEN {threshold} - (cnt + 1) END")

    def row(src):
        return (f"SELECT k.username, k.rn, k.event_id, k.ts, k.success, {step} AS outcome, {new_cnt} AS cnt, "
                f"{new_lu} AS lu, {secs} AS secs, {left} AS att FROM {src}")
    return (
        f"WITH RECURSIVE a AS (SELECT DISTINCT event_id, username, ts, success FROM {source}), "
        "k AS (SELECT *, row_number() OVER (PARTITION BY username ORDER BY ts, event_id) AS rn FROM a "
        "WHERE username IN (SELECT username FROM accounts WHERE username IS NOT NULL)), "
        f"r AS ({row('k, (SELECT 0 AS cnt, NULL::TIMESTAMPTZ AS lu) s0 WHERE k.rn = 1')} "
        f"UNION ALL {row('r JOIN k ON k.username = r.username AND k.rn = r.rn + 1')}) "
        "SELECT event_id, username, ts, success, outcome, CAST(cnt AS INTEGER) AS failed_count, lu AS locked_until, "
        "secs AS seconds_left, CAST(att AS INTEGER) AS attempts_left FROM r UNION ALL "
        "SELECT event_id, username, ts, success, 'unknown', NULL, NULL, NULL, NULL FROM a "
        "WHERE username IS NULL OR username NOT IN (SELECT username FROM accounts WHERE username IS NOT NULL)"
    )


LOCKOUT_REPLAY_SQL = _replay_sql()

# The streaming rule equals the replay over attempts delivered at most 600 s after their time.
LOCKOUT_STREAM_SQL = _replay_sql(
    source="(SELECT * FROM login_attempts WHERE received_at <= ts + INTERVAL 600 SECOND) timely")

LOCKOUT_SUMMARY_SQL = (
    f"WITH x AS ({LOCKOUT_REPLAY_SQL}) SELECT username, count(*)::BIGINT AS attempts, "
    "count(*) FILTER (WHERE NOT success)::BIGINT AS failures, count(*) FILTER (WHERE outcome = 'locked')::BIGINT "
    "AS locks, count(*) FILTER (WHERE outcome = 'refused')::BIGINT AS refused, "
    "arg_max(outcome, (epoch_us(ts), event_id)) AS last_outcome FROM x WHERE outcome <> 'unknown' GROUP BY username"
)


def lockout_replay(spark: SparkSession, data_dir: str, threshold: int = LOCKOUT_THRESHOLD,
                   lock_seconds: int = LOCKOUT_SECONDS) -> DataFrame:
    """Each login attempt's outcome under the lockout rule, with the state after it."""
    attempts = read_table(spark, data_dir, "login_attempts", ["event_id", "username", "ts", "success"])
    accounts = read_table(spark, data_dir, "accounts", ["username"])
    return replay(attempts, accounts, threshold, lock_seconds)


def lockout_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per known user: attempts, failures, locks, refusals and the last outcome."""
    return summary(lockout_replay(spark, data_dir))
