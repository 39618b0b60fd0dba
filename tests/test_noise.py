"""Laws of the seeded noise jobs on built rows."""

from collections import Counter

from claimsight.operators.noise import inject_missing, inject_typos


def _rows(spark, n):
    data = [(f"K{i:06d}", "Cardiac condition" if i % 3 else "HTN", None if i % 11 == 0 else f"note number {i}")
            for i in range(n)]
    return spark.createDataFrame(data, "claim_id string, diagnosis string, notes string")


def test_missing_cells_share_and_partition_independence(spark):
    df = _rows(spark, 100_000)
    out = inject_missing(df, "claim_id", ["diagnosis"], p=0.007, seed=3)
    joined = out.withColumnRenamed("diagnosis", "d2").join(df, "claim_id")
    changed = joined.filter("NOT (d2 <=> diagnosis)").count()
    assert abs(changed / 100_000 - 0.00525) <= 0.002
    assert joined.filter("NOT (d2 <=> diagnosis) AND d2 IS NOT NULL AND d2 NOT IN ('', 'N/A')").count() == 0
    again = inject_missing(df.repartition(7), "claim_id", ["diagnosis"], p=0.007, seed=3)
    assert sorted(map(tuple, out.collect()), key=str) == sorted(map(tuple, again.collect()), key=str)


def test_typos_swap_one_adjacent_pair(spark):
    df = _rows(spark, 100_000)
    out = inject_typos(df, "claim_id", ["diagnosis", "notes"], p=0.05, seed=9)
    pairs = out.withColumnRenamed("diagnosis", "d2").withColumnRenamed("notes", "n2").join(df, "claim_id").collect()
    chosen = 0
    for r in pairs:
        for before, after in ((r.diagnosis, r.d2), (r.notes, r.n2)):
            if before is None or len(before) < 4:
                assert after == before
                continue
            assert len(after) == len(before) and Counter(after) == Counter(before)
            diff = [i for i, (a, b) in enumerate(zip(before, after)) if a != b]
            assert diff == [] or (len(diff) == 2 and diff[1] == diff[0] + 1)
            chosen += bool(diff)
    eligible = sum(1 for r in pairs for v in (r.diagnosis, r.notes) if v is not None and len(v) >= 4)
    assert abs(chosen / eligible - 0.05) <= 0.005
