"""Quality rules for documents, judged for each document and for its whole host.

A host whose documents mostly break a rule is not worth keeping even where a
single page passes. Small hosts say little about themselves, so each host's
failure rate is shrunk towards all hosts' by a beta prior fitted to the rates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwash.llm.graph import bounded
from tabwash.llm.words import SPACE
from tabwash.session import materialize, read_table

# Documents need this many words, and at most this share of them in repeated 3-word runs.
LEAST_WORDS, MOST_REPEATED = 50, 0.5

# Rules whose failures are counted by host.
RULES = {
    "short": f"n_words < {LEAST_WORDS}",
    "repetitive": f"100 * n_repeat_words > {100 * MOST_REPEATED:g} * n_words",
    "symbols": "n_symbols > 0.5 * n_words",
    "repeated_lines": "n_dup_lines > 0.3 * n_lines",
    "word_length": "n_words > 0 and (word_chars < 2 * n_words or word_chars > 15 * n_words)",
}
# A host is dropped if it breaks any rule in over this share of its documents, after shrinking.
MOST_FAILED = 0.5


def describe(docs: DataFrame) -> DataFrame:
    """Adds the counts that the rules use to ``docs``, from the whole ``text``.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (of
    ``#*$%&|<>``), ``n_lines`` (lines with a word), ``n_dup_lines`` (those
    equal to an earlier one), ``n_repeat_words`` (words in 3-word windows that
    occur twice or more). All are 0 for a null text. Columns of these names
    are replaced.
    """
    lines = F.filter(F.split("text", "\n", -1), lambda x: x.rlike(f"[^{SPACE}]"))
    read = docs.withColumns({
        "_words": F.array_remove(F.split(F.coalesce("text", F.lit("")), f"[{SPACE}]+"), ""),
        "_lines": F.coalesce(lines, F.array().cast("array<string>")),
        "n_symbols": F.coalesce(F.regexp_count("text", F.lit("[#*$%&|<>]")), F.lit(0)).cast("long"),
        "word_chars": F.coalesce(F.char_length("text") - F.regexp_count("text", F.lit(f"[{SPACE}]")), F.lit(0)).cast("long"),
    })
    windows = F.expr("if(size(_words) < 3, cast(array() as array<bigint>), "
                     "transform(sequence(0, size(_words) - 3), i -> xxhash64(_words[i], _words[i + 1], _words[i + 2])))")
    counted = read.withColumns({
        "n_words": F.size("_words").cast("long"), "_windows": windows, "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
    }).drop("_words", "_lines")
    # Windows sorted by hash stand beside their equals; most texts have none and skip the sort.
    ordered = counted.withColumn("_windows", F.expr(
        "if(size(array_distinct(_windows)) = size(_windows), null, array_sort(transform(_windows, (h, i) -> struct(h, i))))"))
    found = F.expr("filter(_windows, (w, k) -> w.h <=> get(_windows, k - 1).h or w.h <=> get(_windows, k + 1).h)")
    covered = F.expr("size(array_distinct(flatten(transform(_found, w -> array(w.i, w.i + 1, w.i + 2)))))")
    return (ordered.withColumn("_found", found).withColumn("n_repeat_words", F.when(F.col("_found").isNull(), 0).otherwise(covered).cast("long"))
            .drop("_windows", "_found"))


def beta_prior(rule: str) -> list:
    """Expressions for the prior's mean and strength, by moments over all hosts.

    The spread of the true rates is the spread of the observed ones less what
    chance adds at each host's number of documents.
    """
    rate = F.col(rule) / F.col("docs")
    mean = F.sum(rule) / F.sum("docs")
    spread = F.var_pop(rate) - F.avg(rate * (1 - rate) / F.col("docs"))
    strength = F.when((spread > 0) & (mean > 0) & (mean < 1), F.greatest(mean * (1 - mean) / spread - 1, F.lit(0.01))).otherwise(1000.0)
    return [mean.alias(f"{rule}_mean"), F.least(strength, F.lit(1000.0)).alias(f"{rule}_strength")]


def host_shares(described: DataFrame) -> DataFrame:
    """Each host's worst failure rate among the rules, after shrinking."""
    fails = {f"_{name}": F.expr(f"coalesce({rule}, false)").cast("long") for name, rule in RULES.items()}
    hosts = materialize(described.where("source is not null").withColumns(fails).groupBy(F.col("source").alias("_host"))
                        .agg(F.count("*").alias("docs"), *[F.sum(c).alias(c) for c in fails]))
    prior = hosts.agg(*[x for c in fails for x in beta_prior(c)]).first()
    shrunk = [(F.col(c) + (prior[f"{c}_mean"] or 0.0) * prior[f"{c}_strength"]) / (F.col("docs") + prior[f"{c}_strength"]) for c in fails]
    return hosts.select("_host", F.greatest(*shrunk).alias("host_failed_share"))


def judge(described: DataFrame, most_failed: float = MOST_FAILED) -> DataFrame:
    """Adds ``base_failed``, ``host_failed_share`` and ``kept`` to described documents.

    ``source`` names the host. A host's share is its worst rule's failure rate
    after shrinking; its documents are dropped where it is above
    ``most_failed``. Documents without a host are judged by themselves. The
    rows are read twice: store narrow ones before.
    """
    rows = described.withColumn("base_failed", F.expr(f"({RULES['short']}) or ({RULES['repetitive']})")).drop("host_failed_share", "kept")
    out = rows.join(bounded(host_shares(described)), F.col("source") == F.col("_host"), "left").drop("_host")
    return out.withColumn("kept", ~F.col("base_failed") & (F.coalesce("host_failed_share", F.lit(0.0)) <= most_failed))


def judged_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and verdict for every document, with its source as host."""
    docs = materialize(describe(read_table(spark, tables, "documents").select("doc_id", "source", "text")).drop("text"))
    return judge(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "host_failed_share")
