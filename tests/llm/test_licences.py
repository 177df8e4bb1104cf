"""Known licences are found in any canonical spelling, and nothing else is."""

from __future__ import annotations

from importlib.resources import files

from tabwash.llm.licence_texts import TEXTS
from tabwash.llm.licences import find_licences, known_licences


def test_spellings(spark):
    mit = TEXTS[0][1]
    rows = [
        (1, mit), (2, "Copyright (c) 2019 A. Person\nAll rights reserved.\n\n" + mit.upper().replace(" ", "  ").replace("SUBLICENSE", "SUB-LICENCE")),
        (3, f"Some text.\n\n{mit}"[:-1]), (4, "one line\n  # released under the MIT licence\nanother\nReleased under the MIT License"),
        (5, mit.replace("free of charge", "for a fee")), (6, None), (7, ""), (8, "\n \n"), (9, "Copyright 2020 X"), (None, "Licensed under CC BY 4.0"),
        (10, "Copyright notices must be kept."),
    ]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, licence string")
    got = {(r.doc_id, r.licence, r.scope, r.n_found) for r in find_licences(docs, known_licences(spark)).collect()}
    assert got == {(1, "MIT", "text", 1), (2, "MIT", "text", 1), (4, "MIT", "line", 2), (None, "CC-BY-4.0", "text", 1)}


def test_every_known_text_finds_itself(spark):
    docs = spark.createDataFrame(list(enumerate(t for _, t in TEXTS)), "doc_id long, text string")
    got = {(r.doc_id, r.licence) for r in find_licences(docs, known_licences(spark)).collect() if r.scope == "text"}
    assert got == {(i, name) for i, (name, _) in enumerate(TEXTS)}


def test_long_licences_are_whole_texts(spark):
    folder = files("tabwash.llm").joinpath("full_licences")
    texts = {name: folder.joinpath(f"{name}.txt").read_text() for name in ("Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "CC0-1.0")}
    rows = [(name, t) for name, text in texts.items() for t in (text, " ".join(text.upper().split(" ")), text.split("END OF TERMS AND CONDITIONS")[0])]
    rows.append(("Apache-2.0", texts["Apache-2.0"].replace("[yyyy] [name of copyright owner]", "2019 A. Person")))
    docs = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(rows)], "doc_id long, text string")
    got = {(r.doc_id, r.licence) for r in find_licences(docs, known_licences(spark)).collect() if r.scope == "text"}
    assert got == {(i, name) for i, (name, _) in enumerate(rows)}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "Released under the MIT License.")], "doc_id long, text string")
    assert find_licences(docs.limit(0), known_licences(spark)).count() == 0
    assert find_licences(docs, known_licences(spark).limit(0)).count() == 0
