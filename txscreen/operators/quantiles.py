"""Exact nearest-rank quantiles per group, without gathering a group in one task.

For fraction ``q`` over ``n`` values the nearest-rank quantile is the smallest
value ``v`` with at least ``ceil(q * n)`` values ``<= v``.  Values are 64-bit
integers (for example microseconds).  The search narrows the answer digit by
digit (16 bits at a time, a radix select): each round counts the rows of every
candidate bin with an ordinary aggregation, so skewed groups are combined
map-side, and only the small per-group bin tables are ever ordered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_SHIFTS = (48, 32, 16, 0)
# Up to so many groups and quantiles go to where the values are; the values then never move.
_FEW = 100_000


def _unsigned(v):
    """Flip the sign bit so that unsigned order equals signed order."""
    return v.bitwiseXOR(F.lit(-(2**63)))


def exact_quantiles(
    df: DataFrame, group_cols: list[str], value_col: str, quantiles: dict[str, float]
) -> DataFrame:
    """One row per group: ``n``, ``max_value`` and one BIGINT column per quantile name.

    ``value_col`` must be integral; NULL values are ignored and group keys must
    be non-null.  The values are staged once in the checkpoint folder, then read
    once per round (four rounds); the per-round answers are small tables.
    """
    vals = (
        df.select(*group_cols, _unsigned(F.col(value_col).cast("long")).alias("_u"))
        .where(F.col("_u").isNotNull())
        .checkpoint(eager=True)
    )
    counts = vals.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"), F.max(_unsigned(F.col("_u"))).alias("max_value")
    )
    wanted = F.array(
        *[F.struct(F.lit(name).alias("q"), F.lit(float(frac)).alias("frac")) for name, frac in quantiles.items()]
    )
    # Rank still sought inside the bin found so far, per (group, quantile).
    targets = (
        counts.select(*group_cols, "n", "max_value", F.explode(wanted).alias("t"))
        .select(
            *group_cols,
            "n",
            "max_value",
            F.col("t.q").alias("q"),
            F.greatest(F.ceil(F.col("t.frac") * F.col("n") - F.lit(1e-9)), F.lit(1)).cast("long").alias("k"),
            F.lit(0).cast("long").alias("prefix"),
        )
        .checkpoint(eager=True)
    )
    keys = [*group_cols, "q"]
    few = targets.count() <= _FEW
    prev_shift = 64
    for shift in _SHIFTS:
        probe = targets.select(*keys, "k", "prefix")
        probe = F.broadcast(probe) if few else probe
        cand = vals.join(probe, list(group_cols), "inner")
        if prev_shift < 64:
            cand = cand.where(F.shiftrightunsigned(F.col("_u"), prev_shift) == F.col("prefix"))
        bins = (
            cand.withColumn("bin", F.shiftrightunsigned(F.col("_u"), shift))
            .groupBy(*keys, "k", "bin")
            .agg(F.count(F.lit(1)).alias("c"))
        )
        w = Window.partitionBy(*keys).orderBy("bin").rowsBetween(Window.unboundedPreceding, 0)
        ranked = bins.withColumn("cum", F.sum("c").over(w)).withColumn("before", F.col("cum") - F.col("c"))
        hit = ranked.where((F.col("before") < F.col("k")) & (F.col("cum") >= F.col("k"))).select(
            *keys, F.col("bin").alias("prefix"), (F.col("k") - F.col("before")).alias("k")
        )
        targets = targets.select(*group_cols, "n", "max_value", "q").join(hit, keys, "inner").checkpoint(eager=True)
        prev_shift = shift
    answer = targets.select(*group_cols, "n", "max_value", "q", _unsigned(F.col("prefix")).alias("value"))
    return answer.groupBy(*group_cols, "n", "max_value").pivot("q", list(quantiles)).agg(F.first("value"))
