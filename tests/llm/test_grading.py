"""Grades of texts that the model has not seen, and rows without text or rating."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tabwash.llm.grading import grade, ratings
from tests.conftest import tables


def test_held_out_grades(spark):
    folder = tables("sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "source")
    rated = ratings(spark.read.parquet(f"{folder}/labels.parquet"))
    held = F.pmod(F.xxhash64(F.lit("held out"), "doc_id"), F.lit(4)) == 0
    out = grade(docs, rated.where(~held))
    rows = np.array(out.join(rated.where(held), "doc_id").select("expected_grade", "best_probability", "grade").collect(), float)
    assert len(rows) > 800
    good = rows[:, 2] == 2
    assert ((rows[:, 1] >= 0.5) == good).mean() > 0.95
    assert (rows[good, 1] >= 0.5).mean() > 0.98
    assert rows[rows[:, 2] == 0, 0].mean() + 0.5 < rows[rows[:, 2] == 1, 0].mean() + 0.5 < rows[good, 0].mean()


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 0), (2, "", 0), (None, "a b", 0), (2, "a " * 30000, 0), (3, "fine words", 0)], "doc_id long, text string, grade int")
    rated = spark.createDataFrame([(3, 2), (3, 0), (9, 1), (2, None), (None, 1), (2, 0)], "doc_id long, grade int")
    assert grade(docs, rated).count() == 5
    assert {r.kept for r in grade(docs, rated.limit(0)).collect()} == {True}
    assert grade(docs.limit(0), rated).count() == 0
