"""Small hand-built tables with known answers (values checked against pandas/NumPy)."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabwash.operators import cleaning as C
from tabwash.operators import profile as P
from tabwash.operators.quantiles import exact_quantiles


def one_col(spark, values, dtype="double", name="x"):
    return spark.createDataFrame([(v,) for v in values], f"{name} {dtype}")


def test_skewed_fences_clip_and_drop(spark):
    df = one_col(spark, [1.0, 2.0, 3.0, 4.0, 6.0, 100.0, None])
    q = P.box_stats(df, "x").first()
    assert (q.q1, q.median, q.q3) == (2.25, 3.5, 5.5)
    clipped = sorted((r.x is None, r.x) for r in C.clip_outliers(df, "x").collect())
    assert clipped[-2] == (False, 10.375) and clipped[-1] == (True, None)
    assert C.drop_outliers(df, "x").count() == 6
    assert [r.x for r in C.find_outliers(df, "x").collect()] == [100.0]
    hist = P.histogram(df, "x").collect()
    assert len(hist) == 5 and sum(r["count"] for r in hist) == 6


def test_int_gap_mean_and_median(spark):
    df = one_col(spark, [1, 4, None], "bigint")
    assert sorted(r.x for r in C.impute_mean(df, "x").collect()) == [1.0, 2.5, 4.0]
    assert sorted(r.x for r in C.impute_median(df, "x").collect()) == [1.0, 2.5, 4.0]


def test_mode_tie_goes_to_smallest(spark):
    df = one_col(spark, ["b", "a", "a", "b", None], "string", "s")
    assert sorted(r.s for r in C.impute_mode(df, "s").collect()) == ["a", "a", "a", "b", "b"]


def test_all_missing_stays_missing(spark):
    df = one_col(spark, [None, float("nan")])
    assert P.missing_counts(df).first().missing == 2
    for fill in (C.impute_mean, C.impute_median, C.impute_mode):
        assert [r.x for r in fill(df, "x").collect()] == [None, None]


def test_null_and_nan_are_duplicates(spark):
    df = one_col(spark, [None, float("nan"), 1.0])
    r = C.count_duplicates(df).first()
    assert (r.rows, r.distinct_rows, r.duplicates) == (3, 2, 1)
    assert C.duplicate_rows(df).count() == 2
    assert C.drop_duplicates(df).count() == 2


def test_pairwise_correlation(spark):
    df = spark.createDataFrame([(1.0, 2.0, 1.0), (2.0, None, 1.0), (3.0, 5.0, 1.0), (4.0, 9.0, 1.0)],
                               "x double, y double, k double")
    got = {(r.col_a, r.col_b): r.r for r in P.correlation_matrix(df).collect()}
    assert math.isclose(got[("x", "y")], 0.963123, abs_tol=1e-6)
    assert got[("x", "k")] is None and got[("k", "k")] is None and got[("x", "x")] == 1.0


def test_odd_names_are_quoted(spark):
    df = spark.createDataFrame([(1.0, None, "q"), (None, 2.0, "q")], "`a.b` double, `a b` double, `c``d` string")
    assert [r.missing for r in P.missing_counts(df).collect()] == [1, 1, 0]
    assert C.impute_mean(df, "a.b").where(F.col("`a.b`").isNull()).count() == 0


def test_empty_table(spark):
    df = spark.createDataFrame([], "x double, s string")
    assert P.describe_numeric(df).first()["count"] == 0
    assert C.count_duplicates(df).first().rows == 0
    assert P.histogram(df, "x").count() == 0 and P.kde(df, "x").count() == 0


@pytest.mark.parametrize("seed", [0, 1, 2])
def test_exact_quantiles_match_numpy_on_the_sketch_path(spark, seed):
    rng = np.random.default_rng(seed)
    groups = []
    for g in range(4):
        n = int(rng.integers(1, 400))
        vals = rng.choice([rng.normal(size=n), rng.integers(0, 5, size=n).astype(float)])
        groups += [(f"g{g}", float(v)) for v in vals]
    df = spark.createDataFrame(groups, "k string, value double")
    qs = [0.0, 0.1, 0.25, 0.5, 0.75, 1.0]
    # A tiny accuracy forces the sketch brackets even on a few hundred values.
    got = {r.k: r for r in exact_quantiles(df, ["k"], qs, accuracy=30).collect()}
    for k in {g for g, _ in groups}:
        vals = np.array([v for g, v in groups if g == k])
        for i, q in enumerate(qs):
            assert math.isclose(got[k][f"q{i}"], float(np.quantile(vals, q)), rel_tol=1e-12, abs_tol=1e-12)
