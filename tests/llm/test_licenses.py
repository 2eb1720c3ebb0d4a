"""The licence scan on a small tree made up for the test."""

from __future__ import annotations

from pathlib import Path

from cohortcraft.llm import licenses

APACHE, MIT = licenses.TEMPLATES["Apache-2.0"], licenses.TEMPLATES["MIT"]
FILES = [
    ("LICENSE", "Some project\n" + MIT), ("readme.txt", "nothing here"), ("a/b/c.txt", "plain"),
    ("a/LICENSE", APACHE), ("a/LICENSE", APACHE), ("a/b/own.txt", "header\n" + MIT + "\nbody text"),
    ("a/b/GPL.txt", licenses.TEMPLATES["GPL-3.0"]), ("z/none.txt", None), ("z/", ""), (None, MIT),
    ("a/b/talk.txt", "we licensed the released photographs to the museum under an older version of that agreement"),
]


def test_own_licences_and_inheritance(spark):
    filler = [(f"f/{i}.txt", f"filler text number {i}") for i in range(200)]
    files = spark.createDataFrame([(p, t, "x") for p, t in FILES + filler], "path string, text string, licence string")
    got = {r.path: (r.licence, r.inherited_from) for r in licenses.scan(files).collect()}
    assert len(got) == len({p for p, _ in FILES if p}) + 200
    assert got["LICENSE"] == ("MIT", None) and got["a/LICENSE"] == ("Apache-2.0", None)
    assert got["readme.txt"] == ("MIT", "") and got["z/none.txt"] == ("MIT", "") and got["f/7.txt"] == ("MIT", "")
    assert got["a/b/c.txt"] == ("Apache-2.0", "a") and got["a/b/talk.txt"] == ("Apache-2.0", "a")
    assert got["a/b/own.txt"] == ("MIT", None) and got["a/b/GPL.txt"] == ("GPL-3.0", None)
    assert licenses.scan(files.where("false")).count() == 0


def test_a_common_licence_is_found_in_every_file(spark):
    for own, others in ((2, 10), (100, 200)):
        rows = [(f"m/{i}.txt", f"entry {i}\n{MIT}") for i in range(own)] + [(f"f/{i}.txt", f"filler {i}") for i in range(others)]
        got = {r.path: r.licence for r in licenses.scan(spark.createDataFrame(rows, "path string, text string")).collect()}
        assert got == {path: "MIT" if path.startswith("m/") else None for path, _ in rows}


def test_ordinary_words_beside_a_notice_do_not_hide_it(spark):
    plain = "this project is a small example of the text that every file has"
    rows = [(f"f/{i}.txt", f"{plain}\nfiller {i}") for i in range(300)] + [("own.txt", "The text of every small example project is released under the MIT License.")]
    got = {r.path: r.licence for r in licenses.scan(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert got == {path: "MIT" if path == "own.txt" else None for path, _ in rows}


def test_headers_identifiers_and_full_texts_are_found(spark):
    texts = {p.stem: p.read_text() for p in (Path(licenses.__file__).parent / "licence_texts").glob("*.txt")}
    grant = """# tool.py - made up for the test
# Copyright (C) 2020 Nobody
#
# This program is free software; you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation; either version {} of the License, or
# (at your option) any later version.

import os
"""
    mit = texts["MIT"].split("\n", 2)[2].replace("<year> <copyright holders>", "2020 Nobody")
    want = {
        **{f"full/{name}/LICENSE": name for name in texts}, "mit/COPYING": "MIT", "gpl2.py": "GPL-2.0", "gpl3.py": "GPL-3.0",
        "a.c": "MIT", "b.c": "GPL-2.0", "c.c": "MIT", "title.txt": None, "other.txt": None,
    }
    rows = [(f"full/{name}/LICENSE", text) for name, text in texts.items()] + [
        ("mit/COPYING", mit), ("gpl2.py", grant.format(2)), ("gpl3.py", grant.format(3)),
        ("a.c", "// SPDX-License-Identifier: MIT\nint a;"), ("b.c", "/* SPDX-License-Identifier: GPL-2.0-or-later */\nint b;"),
        ("c.c", f"/*\n{mit}*/\nint c;"), ("title.txt", "GNU General Public License"), ("other.txt", "Licensed under CC BY-ND 4.0."),
    ]
    filler = [(f"f/{i}.txt", f"this is the text of a file and you may use it for any work {i}") for i in range(200)]
    got = {r.path: r.licence for r in licenses.scan(spark.createDataFrame(rows + filler, "path string, text string")).collect()}
    assert {path: got[path] for path in want} == want
    assert all(got[path] is None for path, _ in filler)


def test_every_licence_line_of_the_documents_is_found(documents):
    files = documents.selectExpr("concat(source, '/', doc_id) AS path", "text")
    got = {r.path: r.licence for r in licenses.scan(files).where("inherited_from is null").collect()}
    names = {notice: name for name, notice in licenses.TEMPLATES.items()}
    for r in files.collect():
        own = {names[line] for line in r.text.split("\n") if line in names}
        assert got.get(r.path) in own if own else got.get(r.path) is None
