"""Exact and approximate order statistics, and cent-exact totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize


def cents(c) -> Column:
    """An amount rounded to cents as decimal(18,2), so sums are exact.

    An amount of 10^16 or more can only be a typing error; it counts as missing.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.round(c, 2).try_cast("decimal(18,2)")


def cents_total(c) -> Column:
    return F.sum(cents(c)).cast("decimal(18,2)")


def exact_median(df: DataFrame, column: str) -> float | None:
    """Middle value, or the mean of the two middle values for an even count; None without values.

    Equal values are counted first and the distinct ones dealt out by range.
    The partitions' totals tell which of them hold the middle; only the one or
    two middle values reach the driver.
    """
    value = F.col(column).cast("double")
    counts = df.select(value.alias("v")).where("v IS NOT NULL").groupBy("v").agg(F.count("*").alias("n"))
    counts = materialize(counts.repartitionByRange("v").withColumn("part", F.spark_partition_id()))
    totals = counts.groupBy("part").agg(F.sum("n").alias("n")).withColumn(
        "below", F.sum("n").over(Window.orderBy("part")) - F.col("n"))
    rows = totals.agg(F.sum("n").alias("rows"))
    first, last = F.floor((F.col("rows") + 1) / 2), F.floor(F.col("rows") / 2) + 1
    middle = totals.crossJoin(F.broadcast(rows)).where(
        (F.col("below") < last) & (F.col("below") + F.col("n") >= first)).select("part", "below", first.alias("first"), last.alias("last"))
    upto = F.col("below") + F.sum("n").over(Window.partitionBy("part").orderBy("v"))
    inside = counts.join(middle, "part").withColumn("upto", upto)
    found = inside.where((F.col("upto") >= F.col("first")) & (F.col("upto") - F.col("n") < F.col("last")))
    low, high = found.agg(F.min("v"), F.max("v")).first()
    return None if low is None else (low + high) / 2.0


def fill_median(df: DataFrame, column: str, alias: str | None = None) -> DataFrame:
    """Replace NULLs of ``column`` with its exact median (NULL if all are NULL)."""
    median = exact_median(df, column)
    filled = F.coalesce(F.col(column), F.lit(median).cast("double"))
    return df.withColumn(alias or column, filled)


def approx_quantiles(df: DataFrame, column: str, probs=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """One row per probability with an actual value whose rank is within
    n/accuracy of the exact one (a mergeable sketch, no sort)."""
    est = df.agg(F.percentile_approx(F.col(column), list(probs), accuracy).alias("vals"))
    qs = F.array(*[F.lit(float(p)) for p in probs])
    return (est.select(F.posexplode(qs).alias("i", "q"), "vals")
            .select("q", F.try_element_at("vals", F.col("i") + 1).alias("value")))
