"""Aggregates for large groups: distinct counts, quantiles and heavy hitters.

Distinct counts come from HyperLogLog sketches and quantiles from
Greenwald-Khanna summaries, which trade a bounded error for bounded memory per
group. Both are mergeable, so Spark builds them per partition and merges them
after the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A sketch has 2**16 registers: an error of about 0.4% for large groups, none for small ones.
SKETCH_BITS = 16


def approx_distinct_per(df: DataFrame, keys: Sequence[str], column: str, alias: str,
                        bits: int = SKETCH_BITS) -> DataFrame:
    """Distinct non-null `column` values per `keys`, from one HyperLogLog
    sketch of 2**`bits` registers per group. Small groups are kept as lists of
    hashes within the sketch, so their counts are exact."""
    sketch = F.hll_sketch_estimate(F.hll_sketch_agg(column, F.lit(bits)))
    return df.groupBy(*keys).agg(F.coalesce(sketch, F.lit(0)).cast("bigint").alias(alias))


def approx_quantiles(df: DataFrame, column: str, qs: Sequence[float],
                     accuracy: int = 10_000) -> DataFrame:
    """One row per q: a value of `column` whose rank is within
    1/accuracy of the row count from q times the count."""
    qs = [float(q) for q in qs]
    values = df.agg(F.percentile_approx(column, qs, accuracy).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("value"))
    return values.select(F.inline(pairs)).select(
        F.col("q"), F.col("value").cast("long").alias(f"{column}_q"))


def heavy_hitters(df: DataFrame, column: str, share: float = 0.01) -> DataFrame:
    """Items of `column` (non-null) whose frequency exceeds `share` of all rows.

    Spark combines the counts map-side, so a frequent item costs one row per
    map task in the shuffle, and the total is summed from the counts.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("item")).agg(
        F.count(F.lit(1)).alias("estimate"))
    total = counts.agg(F.sum("estimate")).scalar()
    return counts.where(F.col("estimate") > total * F.lit(share))
