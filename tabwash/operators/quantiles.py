"""Exact, linearly interpolated quantiles that scale past one task's memory.

Spark's ``percentile`` is exact but keeps every distinct value of a group in
one aggregation buffer. Here a bounded-memory sketch (``percentile_approx``)
first brackets each wanted rank; one counting pass then collapses the values
below the bracket into a single count, drops those above it, and ranks only
the distinct values inside it. A bracket holds about ``8 / accuracy`` of a
group's values, so no task ever holds a whole column. Two passes in all.

The q-quantile of sorted values ``v0..v(n-1)`` is at position ``q(n-1)``,
interpolated linearly between the two closest ranks (the pandas, NumPy and
DuckDB ``quantile_cont`` rule).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ACCURACY = 50000


def _keys_join(left: DataFrame, right: DataFrame, keys: Sequence[str], small: bool) -> DataFrame:
    """Join on ``keys`` with NULL equal to NULL; ``right`` keeps ``_k{i}`` copies."""
    renamed = right
    for i, k in enumerate(keys):
        renamed = renamed.withColumnRenamed(k, f"_k{i}")
    if small:
        renamed = F.broadcast(renamed)
    cond = [left[k].eqNullSafe(renamed[f"_k{i}"]) for i, k in enumerate(keys)]
    return left.join(renamed, cond, "inner")


def exact_quantiles(values: DataFrame, keys: Sequence[str], qs: Sequence[float],
                    value: str = "value", names: Sequence[str] | None = None,
                    accuracy: int = DEFAULT_ACCURACY, small_keys: bool = True,
                    extra: dict | None = None) -> DataFrame:
    """Quantiles ``qs`` of ``value`` per group of ``keys``.

    ``values`` holds only present values (no NULL, no NaN). Returns one row per
    group: the keys, ``n`` and one double column per quantile (``names``,
    default ``q0, q1, ...``). ``small_keys`` says the number of groups is
    bounded (for example one group per column of a table), so the per-group
    bracket table may be broadcast; otherwise Spark picks the join.
    ``extra`` maps output names to aggregate functions of the value column
    (e.g. ``{"mean": F.avg}``); they are computed in the same first pass.
    """
    keys = list(keys)
    if not keys:
        raise ValueError("exact_quantiles needs at least one key column")
    names = list(names) if names is not None else [f"q{i}" for i in range(len(qs))]
    margin = 4.0 / accuracy
    pct: list[float] = []
    for q in qs:
        pct += [max(0.0, q - margin), min(1.0, q + margin)]
    vals = values.select(*keys, F.col(value).cast("double").alias("_v"))

    extra = dict(extra or {})
    stats = vals.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("_v").alias("_min"),
        F.max("_v").alias("_max"),
        F.percentile_approx("_v", pct, accuracy).alias("_br"),
        *[fn(F.col("_v")).alias(f"_x{i}") for i, fn in enumerate(extra.values())],
    )
    # The sketch's rank error is at most n/accuracy, so with a margin of
    # 4/accuracy its brackets are sure to span the wanted ranks once n is at
    # least ``small``; smaller groups simply use [min, max] as the bracket.
    small = int(math.ceil(2.0 * accuracy / 3.0)) + 1
    big = F.col("_n") >= small
    per_q = stats.select(
        *keys, "_n",
        F.inline(F.array(*[
            F.struct(F.lit(i).alias("_qi"), F.lit(float(q)).alias("_q"),
                     F.when(big, F.col("_br")[2 * i]).otherwise(F.col("_min")).alias("_a"),
                     F.when(big, F.col("_br")[2 * i + 1]).otherwise(F.col("_max")).alias("_b"))
            for i, q in enumerate(qs)
        ])),
    )
    per_q = (per_q.withColumn("_pos", F.col("_q") * (F.col("_n") - 1))
             .withColumn("_r1", F.floor("_pos"))
             .withColumn("_r2", F.least(F.col("_r1") + 1, F.col("_n") - 1)))

    # One pass: values below the bracket collapse into one NULL-keyed count,
    # values inside it are counted per distinct value, values above are dropped.
    tagged = (_keys_join(vals, per_q, keys, small_keys)
              .where(F.col("_v") <= F.col("_b"))
              .select(*keys, "_qi", "_n", "_pos", "_r1", "_r2",
                      F.when(F.col("_v") >= F.col("_a"), F.col("_v")).alias("_w")))
    counts = (tagged.groupBy(*keys, "_qi", "_n", "_pos", "_r1", "_r2", "_w")
              .agg(F.count(F.lit(1)).alias("_c")))
    w = (Window.partitionBy(*keys, "_qi").orderBy(F.col("_w").asc_nulls_first())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = counts.withColumn("_cum", F.sum("_c").over(w))
    inside = F.col("_w").isNotNull()
    picked = ranked.groupBy(*keys, "_qi", "_n", "_pos", "_r1", "_r2").agg(
        F.coalesce(F.sum(F.when(~inside, F.col("_c"))), F.lit(0)).alias("_below"),
        F.sum("_c").alias("_upto"),
        F.min(F.when(inside & (F.col("_cum") > F.col("_r1")), F.col("_w"))).alias("_v1"),
        F.min(F.when(inside & (F.col("_cum") > F.col("_r2")), F.col("_w"))).alias("_v2"),
    )
    frac = F.col("_pos") - F.col("_r1")
    value = F.when(frac == 0, F.col("_v1")).otherwise(
        F.col("_v1") + frac * (F.col("_v2") - F.col("_v1")))
    covered = (F.col("_below") <= F.col("_r1")) & (F.col("_upto") > F.col("_r2"))
    picked = picked.withColumn(
        "_qv", F.when(covered, value).otherwise(
            F.raise_error(F.lit("quantile sketch bracket missed its rank; raise accuracy"))))
    result = picked.groupBy(*keys).agg(
        F.max("_n").alias("n"),
        *[F.max(F.when(F.col("_qi") == i, F.col("_qv"))).alias(nm) for i, nm in enumerate(names)],
    )
    if not extra:
        return result
    extras = stats.select(*keys, *[F.col(f"_x{i}").alias(nm) for i, nm in enumerate(extra)])
    joined = _keys_join(result, extras, keys, small_keys)
    return joined.select(*[result[k] for k in keys], "n", *names, *extra)
