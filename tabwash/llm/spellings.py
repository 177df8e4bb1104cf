"""Rare spellings grouped under the frequent word that is one letter away.

The words' prefixes are the nodes of a trie and their suffixes those of a trie
of the reversed words. Both kinds of nodes are numbered. Two words of equal
length differ in one letter if they share the nodes before and behind it; one
has an additional letter if the nodes around that letter are those around a
gap in the other. So neighbours meet by pairs of whole numbers, and a pair of
nodes holds at most one word for each letter of the alphabet.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabwash.llm.words import slices
from tabwash.session import materialize

LETTERS = r"A-Za-zÀ-ÿ"
# How much more frequent a spelling is than those it stands for.
RATIO = 10
PART = 40  # bits of a node number below the number of the task that gave it


def common_prefix(a: str, b: str) -> int:
    n = min(len(a), len(b))
    return next((k for k in range(n) if a[k] != b[k]), n)


def count_words(docs: DataFrame, least_letters: int = 7) -> DataFrame:
    """``word`` and ``n``: runs of at least so many letters in ``text``, A-Z in lower case, and how often they occur."""
    runs = re.compile(f"[{LETTERS}]{{{least_letters},}}")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter[str] = Counter()
        for batch in chain(batches, [None]):
            for text in batch["text"] if batch is not None else []:
                seen.update(runs.findall(text))
            if batch is None or len(seen) > 200_000:
                lower = [word.encode().lower().decode() for word in seen]
                yield pd.DataFrame({"word": lower, "n": list(seen.values())}).astype({"word": object, "n": "int64"})
                seen.clear()

    return docs.where("text <> ''").select("text").mapInPandas(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _number(words: DataFrame, key: Column, name: str) -> DataFrame:
    """Adds the trie nodes of every prefix of ``key``, the empty one first, as array ``name``.

    Words are dealt to tasks in the order of ``key``, and a word's new nodes are
    those beyond the prefix that it shares with the word before. Nodes of the
    first word of a task may have numbers from the task before: see ``_same``.
    """
    rows = words.withColumn("key", key).repartitionByRange("key").sortWithinPartitions("key")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        free = (TaskContext.get().partitionId() + 1) << PART
        before, nodes = "", np.zeros(1, np.int64)
        for batch in slices(batches, 10_000):
            found = []
            for word in batch["key"]:
                shared = common_prefix(before, word)
                nodes = np.concatenate([nodes[: shared + 1], np.arange(free, free + len(word) - shared)])
                before, free = word, free + len(word) - shared
                found.append(nodes)
            yield batch.assign(**{name: found})

    return materialize(rows.mapInPandas(run, rows.withColumn(name, F.array(F.lit(0).cast("long"))).schema))


def _same(words: DataFrame, name: str) -> dict[int, int]:
    """Nodes that have another number in an earlier task, with that number: at most a word's length for each task."""
    word = F.struct("key", F.col(name).alias("nodes"))
    ends = (words.groupBy(F.shiftright(F.element_at(name, -1), PART).alias("task"))
            .agg(F.min_by(word, "key").alias("first"), F.max_by(word, "key").alias("last")).collect())
    same: dict[int, int] = {}
    before, nodes = "", [0]
    for row in sorted(ends, key=lambda row: row["first"]["key"]):
        shared = common_prefix(before, row["first"]["key"])
        same |= zip(row["first"]["nodes"][1 : shared + 1], nodes[1 : shared + 1])
        before, nodes = row["last"]["key"], [same.get(x, x) for x in row["last"]["nodes"]]
    return same


def _places(words: DataFrame, prefixes: dict[int, int], suffixes: dict[int, int]) -> DataFrame:
    """Node pairs of every word: around each letter, and around the gap between two.

    ``member`` is four times the word's rank, plus 2 for a gap, 1 for a letter
    and 0 for a letter that the next one repeats: leaving out either gives the
    same word, which must count once.
    """

    def renumbered(nodes: np.ndarray, same: dict[int, int]) -> np.ndarray:
        # Words that share any such node share the one of the first letter.
        return np.array([same.get(x, x) for x in nodes.tolist()]) if len(nodes) > 1 and int(nodes[1]) in same else nodes

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in slices(batches, 5000):
            before, behind, member = [], [], []
            for word, rank, p, s in zip(batch["word"], batch["rank"], batch["prefixes"], batch["suffixes"]):
                p, s = renumbered(p, prefixes), renumbered(s, suffixes)[::-1]
                letters = np.frombuffer(word.encode("utf-32-le"), np.uint32)
                before += [p[:-1], p]
                behind += [s[1:], s]
                member += [4 * rank + np.append(letters[1:] != letters[:-1], True)[: len(word)], np.full(len(p), 4 * rank + 2)]
            if before:
                yield pd.DataFrame({"before": np.concatenate(before), "behind": np.concatenate(behind), "member": np.concatenate(member)})

    return words.select("word", "rank", "prefixes", "suffixes").mapInPandas(run, "before long, behind long, member long")


def _near(places: DataFrame) -> DataFrame:
    """``rank``, ``n_near`` and ``best`` (least rank of a near word) of every word that has one."""
    # Most pairs of nodes hold one word. They go before any list is built.
    several = places.withColumn("n", F.count("*").over(Window.partitionBy("before", "behind"))).where("n > 1")
    groups = several.groupBy("before", "behind").agg(F.sort_array(F.collect_list("member")).alias("members"))
    # A word meets those with another letter in its place, and the one without that letter.
    meets = "y <> x and if(x % 4 = 2 or y % 4 = 2, x % 4 + y % 4 = 3, true)"
    met = groups.select("members", F.explode("members").alias("x")).select("x", F.expr(f"filter(members, y -> {meets})").alias("near")).where("size(near) > 0")
    return met.groupBy(F.expr("x div 4").alias("rank")).agg(F.sum(F.size("near")).alias("n_near"), F.min(F.expr("near[0] div 4")).alias("best"))


def group_spellings(words: DataFrame, ratio: int = RATIO) -> DataFrame:
    """Frequent neighbours of every word in ``words(word, n)``, whose words are distinct.

    Two words are near if one inserted, deleted or replaced character makes
    one the other. Returns ``word``, ``form`` (the near word of largest ``n``, the
    first in code-point order among equals, if it occurs at least ``ratio`` times
    as often; else null), ``root`` (where following the forms ends; the word itself
    without one), ``n``, ``n_near`` and ``form_n``. Rows without a word or count are
    left out; an empty table gives an empty one.
    """
    if ratio < 2:
        raise ValueError("a form must be more frequent than its variants")
    # Ranks by falling count, then by word: whole numbers in the order of preference.
    ordered = words.where("word is not null and n is not null").select("word", "n").repartitionByRange(F.desc("n"), "word").sortWithinPartitions(F.desc("n"), "word")
    ranked = materialize(ordered.withColumn("rank", F.monotonically_increasing_id()))
    forward = _number(ranked, F.col("word"), "prefixes")
    both = _number(forward.drop("key"), F.reverse("word"), "suffixes")
    near = materialize(_near(_places(both, _same(forward, "prefixes"), _same(both, "suffixes"))))
    found = ranked.join(near, "rank", "left")
    forms = ranked.select(F.col("rank").alias("best"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    linked = materialize(found.join(forms, "best").where(F.col("form_n") >= ratio * F.col("n")).select("rank", "best", "form", "form_n"))

    # Each step multiplies the count, so chains are short; a round doubles the steps taken.
    roots = linked.select("rank", F.col("best").alias("root_rank"))
    most = ranked.agg(F.max("n")).first()[0] or 1
    steps = next(k for k in range(1, 65) if ratio**k > most)
    for _ in range((steps - 1).bit_length()):
        onward = roots.select(F.col("rank").alias("root_rank"), F.col("root_rank").alias("next"))
        roots = materialize(roots.join(onward, "root_rank", "left").select("rank", F.coalesce("next", "root_rank").alias("root_rank")))
    named = roots.join(forms.select(F.col("best").alias("root_rank"), F.col("form").alias("root")), "root_rank")
    return (found.select("rank", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"))
            .join(linked.drop("best").join(named.drop("root_rank"), "rank"), "rank", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def spelling_variants(docs: DataFrame, least_letters: int = 7, ratio: int = RATIO) -> DataFrame:
    """Spellings in the ``text`` of ``docs`` that occur at least twice, grouped as in ``group_spellings``.

    Words are runs of at least ``least_letters`` letters (A-Z, a-z and U+00C0 to
    U+00FF), with only A-Z in lower case. Whole texts count; null and empty
    ones hold no words. Other columns are ignored, and repeated rows count again.
    """
    return group_spellings(count_words(docs, least_letters).where("n >= 2"), ratio)
