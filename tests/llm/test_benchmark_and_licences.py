"""Benchmark questions in documents, and licences of files."""

from feedworks.llm.benchmark_overlap import find_overlaps, remove_overlaps
from feedworks.llm.license_scan import NOTICES, scan_licenses

# Made up for the test, like all texts below.
QUESTION = "A farmer named Alice sells 12 crates for 40 dollars and then buys 12 more crates. How many crates does Alice have in the end?"
FILLER = "Rain fell on the quiet harbour while boats waited for the morning tide to turn. "


def test_questions_are_found_whatever_their_names_and_numbers(spark):
    docs = {
        1: FILLER + QUESTION + FILLER,
        2: FILLER + QUESTION.replace("Alice", "Boris").replace("12", "35") + FILLER,
        3: FILLER + QUESTION.replace("Alice", "Boris", 1).replace("12", "35", 1) + FILLER,  # one name, two values
        4: FILLER * 5,
        5: None,
        6: "",
    }
    rows = [*docs.items(), (1, docs[1]), (None, docs[1])]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, QUESTION), (8, None), (9, ""), (None, QUESTION)], "item_id long, text string")
    got = {(r["id"], r["item_id"]): r["exact"] for r in find_overlaps(df, benchmark).collect()}
    assert got == {(1, 7): True, (2, 7): False}
    kept = [r["doc_id"] for r in remove_overlaps(df, benchmark).collect()]
    assert sorted(kept, key=str) == [3, 4, 5, 6, None]


def test_longer_numbers_and_names_do_not_hide_a_question(spark):
    docs = {
        1: QUESTION.replace("12", "1,250"),
        2: QUESTION.replace("12", "1,250.75").replace("Alice", "Mary Ann\nSmith-Jones"),
        3: "Example " + QUESTION.replace("40", "3.5"),
        4: QUESTION.replace("12", "1,250", 1).replace("12 more", "3,250 more"),  # one number, two values
    }
    df = spark.createDataFrame([(k, FILLER + v) for k, v in docs.items()], "doc_id long, text string")
    found = find_overlaps(df, spark.createDataFrame([(7, QUESTION)], "item_id long, text string")).collect()
    assert {r["id"]: (r["share"], r["exact"]) for r in found} == {i: (1.0, False) for i in (1, 2, 3)}


def test_small_edits_do_not_hide_a_question(spark):
    docs = {
        1: QUESTION.replace("and then", "and soon then"),
        2: QUESTION.replace("12", "twelve"),
        3: QUESTION.upper(),
        4: QUESTION.lower(),
        5: QUESTION.replace("Alice", "MARY"),
        6: QUESTION.replace("buys 12 more crates", "buys 12 crates"),
        7: QUESTION.replace("and then", "and soon then").replace("12", "35", 1),  # one number, two values
        8: " ".join(sorted(QUESTION.split())),
    }
    df = spark.createDataFrame([(k, FILLER + v + " " + FILLER) for k, v in docs.items()], "doc_id long, text string")
    found = find_overlaps(df, spark.createDataFrame([(7, QUESTION)], "item_id long, text string")).collect()
    assert {r["id"]: r["exact"] for r in found} == {1: False, 2: True, 3: True, 4: True, 5: False, 6: False}


def test_joined_units_do_not_hide_a_question(spark):
    question = "The old ferry crosses 12 km of open water in 40 minutes before it turns back to the harbour. How fast is the ferry?"
    df = spark.createDataFrame([(1, FILLER + question.replace("12 km", "12km").replace("40 minutes", "55min"))], "doc_id long, text string")
    found = find_overlaps(df, spark.createDataFrame([(7, question)], "item_id long, text string")).collect()
    assert [(r["share"], r["exact"]) for r in found] == [(1.0, False)]


def test_a_file_has_its_own_licence_or_that_of_the_nearest_directory(spark):
    files = {
        "LICENSE": NOTICES["MIT"],
        "a/COPYING": "Some project.\n" + NOTICES["Apache-2.0"],
        "a/b/own.py": "# " + NOTICES["GPL-3.0"] + "\ncode",
        "a/b/other.py": FILLER,
        "c/d/e.py": None,
        "c/d/f.py": "",
        "ab/g.py": "We like the version of the terms.",
    }
    rows = [*files.items(), ("a/b/other.py", FILLER), (None, FILLER)]
    got = sorted(map(tuple, scan_licenses(spark.createDataFrame(rows, "path string, text string")).select("path", "license", "from_path").collect()), key=repr)
    want = [
        ("LICENSE", "MIT", "LICENSE"),
        ("a/COPYING", "Apache-2.0", "a/COPYING"),
        ("a/b/own.py", "GPL-3.0", "a/b/own.py"),
        *[("a/b/other.py", "Apache-2.0", "a/COPYING")] * 2,
        ("c/d/e.py", "MIT", "LICENSE"),
        ("c/d/f.py", "MIT", "LICENSE"),
        ("ab/g.py", "MIT", "LICENSE"),
        (None, None, None),
    ]
    assert got == sorted(want, key=repr)


def licences(spark, want):
    files = spark.createDataFrame([(path, text) for path, (text, _) in want.items()], "path string, text string")
    found = {r["path"]: (r["license"], r["from_path"]) for r in scan_licenses(files).collect()}
    return found, {path: (license_, path) for path, (_, license_) in want.items()}


def test_versions_and_variants_of_licences_are_told_apart(spark):
    want = {
        "LICENSE": ("MIT License", "MIT"),
        "a.c": ("// SPDX-License-Identifier: BSD-2-Clause\nint x;", "BSD-2-Clause"),
        "b.md": ("Licensed under the GNU General Public License, version 2.", "GPL-2.0"),
        "c.md": ("Licensed under the GNU Lesser General Public License, version 3.", "LGPL-3.0"),
        "d.md": ("Licensed under CC BY 4.0.", "CC-BY-4.0"),
        "e.md": ("This project is licensed under the MIT License - see the LICENSE file for details", "MIT"),
    }
    got, expected = licences(spark, want)
    assert got == expected


def test_notices_are_found_in_wrapped_headers_and_whole_licence_files(spark):
    # Made-up holders and files; the licence wording is the usual one.
    gnu = (
        "/*\n * Foo, a tool for bars.\n *\n * This program is free software; you can redistribute it and/or modify\n * it under the terms of the GNU "
        "{}General Public License as published by\n * the Free Software Foundation; either version {} of the License, or\n * (at your option) any later version.\n */\nint x;"
    )
    bsd = (
        "Copyright 2021 Jane Roe\n\nRedistribution and use in source and binary forms, with or without modification, are permitted\nprovided that the "
        "following conditions are met:\n\n1. Redistributions of source code must retain the above copyright notice, this list of\nconditions and the "
        "following disclaimer.\n\n2. Redistributions in binary form must reproduce the above copyright notice, this list of\nconditions and the following "
        "disclaimer in the documentation and/or other materials provided with the distribution.\n\nTHIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND "
        'CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED\nWARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A\n'
        "PARTICULAR PURPOSE ARE DISCLAIMED."
    )
    want = {
        "a/LICENSE": (bsd, "BSD-2-Clause"),
        "b.c": (gnu.format("", "2"), "GPL-2.0"),
        "c.c": (gnu.format("Lesser ", "2.1"), "LGPL-2.1"),
        "d.py": ("# Copyright 2020 Foo Authors. Licensed under the Apache License, Version 2.0.\nx = 1", "Apache-2.0"),
        "e.py": ("x = 1\n# Licensed under the Apache\n# License, Version 2.0.\n", "Apache-2.0"),
        "f/COPYING": ("GNU GENERAL PUBLIC LICENSE\nVersion 2, June 1991", "GPL-2.0"),
    }
    got, expected = licences(spark, want)
    assert got == expected


def test_notices_that_do_not_say_license(spark):
    lines = {
        "GPL-3.0": "Distributed under GPLv3.",
        "CC-BY-SA-4.0": "Released under CC BY-SA 4.0.",
        "Apache-2.0": "This crate is dual-licensed under MIT or Apache-2.0",
        None: "GPLv3 came out in 2007, and many read about it under a tree.",
    }
    files = spark.createDataFrame([(f"{i}/README.md", f"# A tool\n\n{text}\n") for i, text in enumerate(lines.values())], "path string, text string")
    got = {r["path"]: r["license"] for r in scan_licenses(files).collect()}
    assert got == {f"{i}/README.md": license_ for i, license_ in enumerate(lines)}
