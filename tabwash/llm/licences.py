"""Licence scan by digests of canonical texts.

Known licences and documents are brought to one canonical form, in which case,
punctuation, white space, copyright lines and equivalent spellings no longer
differ. A whole text, a paragraph or a line is a licence if its digest equals
that of a known one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwash.llm.graph import bounded
from tabwash.llm.licence_texts import TEXTS
from tabwash.session import read_table

# Spellings that mean the same in a licence: the first is replaced by the second.
EQUIVALENT = [
    ("licence", "license"), ("sub license", "sublicense"), ("non infringement", "noninfringement"), ("non commercial", "noncommercial"),
    ("copyright owner", "copyright holder"), ("organisation", "organization"), ("acknowledgement", "acknowledgment"),
    ("authoris", "authoriz"), ("favour", "favor"), ("fulfil ", "fulfill "), ("per cent", "percent"), ("whilst", "while"),
    ("wilful", "willful"), ("https ", "http "),
]
# Lines that only say whose copyright it is.
COPYRIGHT_LINE = r"(?im)^[^\p{L}\p{N}©\n]*(?:(?:copyright\b|©|\(c\)) *(?:(?:copyright\b|©|\(c\)) *)*\p{N}{4}.*|all rights reserved\W*)$"


def canonical(text: Column) -> Column:
    """Canonical form of a text; its lines stay apart, and white space is one space."""
    text = F.lower(F.regexp_replace(text, COPYRIGHT_LINE, ""))
    text = F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " ")
    for one, other in EQUIVALENT:
        text = F.replace(text, F.lit(one), F.lit(other))
    return text


def _digests(text: Column) -> Column:
    """Digest of the whole text, and of its paragraphs and lines where it has several."""
    form = canonical(text)
    parts = [("text", F.array(form)), ("paragraph", F.split(form, r"\n(?: ?\n)+")), ("line", F.split(form, "\n"))]
    digest = lambda scope: lambda part: F.struct(F.lit(scope).alias("scope"), F.sha2(F.trim(F.regexp_replace(part, r"\s+", " ")), 256).alias("digest"))
    return F.concat(*[F.transform(F.filter(p, lambda x: x.rlike(r"[^\s]")), digest(scope)) for scope, p in parts])


def known_licences(spark: SparkSession, texts: list[tuple[str, str]] = TEXTS) -> DataFrame:
    """Table of ``licence`` and ``text`` for the scan."""
    return spark.createDataFrame(texts, "licence string, text string")


def find_licences(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Licences among the texts, paragraphs and lines of ``docs``.

    Takes ``doc_id`` and ``text``, and the known licences' ``licence`` and
    ``text``. Returns ``doc_id``, ``licence``, ``scope`` (the largest part that
    is the licence: text, paragraph or line) and ``n_found`` (how many parts
    of that kind). Null and empty texts hold none; rows that repeat an id count
    together. If several known licences share a canonical form, each is
    returned.
    """
    digests = known.select("licence", F.get(_digests(F.col("text")), 0)["digest"].alias("digest")).where("digest is not null").distinct()
    parts = docs.select("doc_id", F.explode(_digests(F.col("text"))).alias("part")).select("doc_id", "part.*")
    found = parts.join(bounded(digests, "8"), "digest").groupBy("doc_id", "licence", "scope").agg(F.count("*").alias("n_found"))
    rank = F.expr("case scope when 'text' then 0 when 'paragraph' then 1 else 2 end")
    best = found.groupBy("doc_id", "licence").agg(F.min(F.struct(rank, "scope", "n_found")).alias("best"))
    return best.select("doc_id", "licence", "best.scope", "best.n_found")


def licensed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Licences and licence notices in the document table."""
    return find_licences(read_table(spark, tables, "documents"), known_licences(spark))
