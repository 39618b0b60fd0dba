"""Statistics of any span of months from one small row per key and month.

Distinct values and quantiles can't be added up, but their sketches can be
merged. A month is summarised once; every longer period is made of months.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Standard errors: 0.8 % of a distinct count, and about 0.1 % of all values in the position of a quantile.
DISTINCT_BITS = 14
QUANTILE_ITEMS = 2048


def month_summaries(rows: DataFrame, key: str, day: str, distinct: str, amount: str) -> DataFrame:
    """(key, month, n, distincts, amounts): count and sketches of every key and calendar month; rows without a day are left out."""
    return (rows.where(F.col(day).isNotNull()).groupBy(key, F.trunc(day, "month").alias("month"))
            .agg(F.count("*").alias("n"), F.hll_sketch_agg(distinct, DISTINCT_BITS).alias("distincts"),
                 F.kll_sketch_agg_double(amount, QUANTILE_ITEMS).alias("amounts")))


def rolling_summaries(months: DataFrame, key: str, length: int = 12) -> DataFrame:
    """The summaries of every key over each month and the ``length - 1`` before it.

    There is one for each window that holds a row of the key, up to the latest month of all keys.
    """
    latest = months.select(F.max("month")).scalar()
    ends = F.transform(F.sequence(F.lit(0), F.lit(length - 1)), lambda i: F.add_months("month", i))
    return (months.withColumn("month", F.explode(ends)).where(F.col("month") <= latest).groupBy(key, "month")
            .agg(F.sum("n").alias("n"), F.hll_union_agg("distincts").alias("distincts"),
                 F.kll_merge_agg_double("amounts", QUANTILE_ITEMS).alias("amounts")))


def distinct_values(sketch: str) -> Column:
    return F.hll_sketch_estimate(sketch)


def median(sketch: str) -> Column:
    """One of the summarised values, from the middle; NULL if there is none."""
    return F.when(F.kll_sketch_get_n_double(sketch) > 0, F.kll_sketch_get_quantile_double(sketch, F.lit(0.5)))
