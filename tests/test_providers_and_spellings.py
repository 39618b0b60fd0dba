"""Rolling figures against exact ones, and spelling proposals against plain edit distance."""

import collections
import datetime as dt
import math
import random

from claimsight.operators import periods, spelling
from claimsight.plans import providers, sqltext


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def test_proposals_match_plain_edit_distance(spark):
    vocabularies = {"f": {"asthma": "Asthma", "ästhma": "B", "cad": "Heart", "cat": "Cat", "high bp": "High"}, "g": {"m": "Male", "male": "Male"}}
    rng = random.Random(5)
    values = {("f", ""), ("f", "cab"), ("f", "a" * 3000), ("g", "asthma"), ("g", "n"), ("f", "cac"), ("f", "\U0001f600asthma")}
    for _ in range(300):
        field = rng.choice("fg")
        word = list(rng.choice(list(vocabularies[field])))
        for _ in range(rng.randrange(4)):
            place = rng.randrange(len(word) + 1)
            word[place:place + rng.randrange(2)] = rng.choice(["", "a", "é", "m"])
        values.add((field, "".join(word)))
    rows = spark.createDataFrame([(f, v, 3) for f, v in values], "field string, value string, rows long")
    found = {(r["field"], r["value"]): (r["rows"], r["proposal"], r["edits"]) for r in spelling.propose_labels(rows, vocabularies).collect()}
    expected = {}
    for field, value in values:
        edits, label = min((edit_distance(value, s), label) for s, label in vocabularies[field].items())
        close = edits <= 2 and edits * 2 < len(value)
        expected[field, value] = (3, label, edits) if close else (3, None, None)
    assert found == expected


def check_figures(found, rows):
    """``rows`` of (key, day, person, amount); amounts within 1 % of the middle position, people within 5 %."""
    months = collections.defaultdict(list)
    last = max(r[1] for r in rows if r[1])
    for row in rows:
        for i in range(12 if row[1] else 0):
            year, month = divmod(row[1].year * 12 + row[1].month - 1 + i, 12)
            if (year, month + 1) <= (last.year, last.month):
                months[row[0], dt.date(year, month + 1, 1)].append(row)
    assert found.keys() == months.keys()
    for key, (n, people, amount) in found.items():
        exact = len({r[2] for r in months[key]} - {None})
        assert n == len(months[key]) and abs(people - exact) <= (2 if exact < 40 else 0.05 * exact)
        amounts = sorted(r[3] for r in months[key] if r[3] is not None)
        if not amounts:
            assert amount is None
            continue
        middle, slack = math.ceil(len(amounts) / 2), max(1, 0.01 * len(amounts))
        assert any(a == amount and abs(i - middle) <= slack for i, a in enumerate(amounts, 1))


def test_rolling_months_match_exact_figures(spark):
    rng = random.Random(2)
    day = lambda: dt.date(2022, 1, 1) + dt.timedelta(rng.randrange(900))
    rows = [("big", day(), f"p{rng.randrange(3000)}", rng.lognormvariate(5, 2)) for _ in range(20_000)]
    rows += [(f"k{rng.randrange(30)}", day(), f"p{rng.randrange(9)}", rng.choice([None, 1.0, 2.5, 7.0])) for _ in range(300)]
    rows += [("none", day(), None, None), ("none", None, "p", 1.0), (None, day(), "p", 3.0)]
    frame = spark.createDataFrame(rows, "k string, day date, person string, amount double").repartition(4)
    rolled = periods.rolling_summaries(periods.month_summaries(frame, "k", "day", "person", "amount"), "k")
    found = rolled.select("k", "month", "n", periods.distinct_values("distincts"), periods.median("amounts")).collect()
    check_figures({(r[0], r[1]): tuple(r)[2:] for r in found}, rows)


def test_rolling_year_of_stored_claims(spark, small_dir, duck_small):
    found = providers.provider_rolling_year(spark, small_dir)
    assert found.columns == ["provider_id", "month", "claims", "patients", "median_amount"]
    claims = duck_small.execute(f"WITH {sqltext.current_clean_ctes()} SELECT provider_id, service_date, patient_id, claim_amount FROM cur")
    check_figures({(r[0], r[1]): tuple(r)[2:] for r in found.collect()}, claims.fetchall())
