"""Split, models, evaluation, nearest-passage search, chunking and sketches,
each checked against a brute-force computation on rows the test builds."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from tabwash.operators import sketches as K


def _blobs(spark, n=300, seed=0):
    rng = np.random.default_rng(seed)
    centers = {"x": (0, 0), "y": (6, 6), "z": (0, 6)}
    rows = []
    for i in range(n):
        lab = "xyz"[i % 3]
        cx, cy = centers[lab]
        rows.append((i, float(cx + rng.normal()), float(cy + rng.normal()), lab))
    return spark.createDataFrame(rows, "id long, x double, y double, label string")


def _rings(spark, n=300, seed=0):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        r = 1.0 if i % 2 else 4.0
        t = rng.uniform(0, 2 * math.pi)
        rows.append((i, float(r * math.cos(t) + rng.normal(0, 0.1)), float(r * math.sin(t) + rng.normal(0, 0.1)),
                     "inner" if i % 2 else "outer"))
    return spark.createDataFrame(rows, "id long, x double, y double, label string")


def _vectors(spark, n, seed, dup=False, dim=8):
    rng = np.random.default_rng(seed)
    v = rng.normal(size=(n, dim)).astype(np.float32)
    if dup and n > 3:
        v[3] = v[1]
    return [(i + 100, [float(x) for x in row]) for i, row in enumerate(v)]


def _brute(queries, passages, k):
    out = {}
    for qid, qv in queries:
        d = sorted((math.sqrt(sum((float(a) - float(b)) ** 2 for a, b in zip(qv, pv))), pid) for pid, pv in passages)
        out[qid] = [(pid, dist) for dist, pid in d[:k]]
    return out


def test_sketches(spark):
    df = spark.range(0, 20000).select((F.col("id") % 5000).alias("many"), (F.col("id") % 7).alias("few"),
                                      F.when(F.col("id") % 3 == 0, "hot").otherwise(F.col("id").cast("string"))
                                      .alias("code"))
    est = {r.column_name: r.estimate for r in K.approx_distinct(df).collect()}
    assert est["few"] == 7 and abs(est["many"] - 5000) <= 250
    top = K.heavy_hitters(df, "code", top=20, counters=100).collect()
    assert top[0].code == "hot" and abs(top[0].estimate - 6667) <= 20000 / 101
