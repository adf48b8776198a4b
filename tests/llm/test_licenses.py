from logsentry.llm import licenses


def test_notices_are_told_apart(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text")
    model = licenses.train(docs)
    # Made-up documents around real notices.
    said = {1: ("The tool is nice.\nReleased under the MIT License.", "mit", True),
            2: ("Licensed under CC BY-NC 4.0.", "creative-commons", True),
            3: ("x\n\nThis work is licensed under the GNU General Public License, version 3.", "gpl", True),
            4: ("Licensed under the Apache License, Version 2.0. Thanks!", "apache", True),
            8: ("All rights reserved.", "unknown", False),
            9: ("Distributed under the Mulan Permissive Software License.", "unknown", False)}
    rows = [(i, t, "n") for i, (t, *_) in said.items()] + [(5, None, "n"), (6, " \n", "n"), (7, "We went home under the trees.", "n"),
                                                                   (10, "He got his fishing license on Monday.", "n")]
    made = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string, note string"), model)
    assert {r["doc_id"]: (r["family"], r["confirmed"]) for r in made.collect()} == {i: s[1:] for i, s in said.items()}
    found = {(r["doc_id"], r["notice"]) for r in licenses.find_licenses(docs, model).collect()}
    there = {(r["doc_id"], line) for r in docs.collect() for line in (r["text"] or "").split("\n")
             if "Licensed under" in line or "MIT License" in line or "General Public" in line
             or "All rights reserved" in line}
    assert there <= found and len(found) <= 1.02 * len(there) + 2


# Notices in wordings that training has not seen, made up for the test.
UNSEEN = {
    "apache": ["Code in this folder is covered by the Apache License 2.0.", "(c) 2020 Jane Roe, Apache-2.0",
               "You may use it under the conditions of the Apache License, Version 2.0"],
    "bsd": ["The library comes with a BSD 3-Clause License.", "Use is subject to the New BSD License", "BSD-2-Clause; see COPYING"],
    "creative-commons": ["Photos are shared under CC BY-SA 4.0 by the museum.", "Text: Creative Commons Attribution 4.0 International License",
                         "Drawings may be reused, CC0 1.0 Universal"],
    "gpl": ["This module is free software under GPLv3.", "Copying is allowed by the GNU General Public License v2 or later",
            "Part of the kernel tree, GPL-2.0-only", "The server is covered by the AGPLv3"],
    "mit": ["Feel free to reuse this under the MIT License.", "MIT License, copyright 2018 John Doe", "Everything here is open source (MIT License)"],
    "mozilla": ["The add-on is covered by the Mozilla Public License 2.0.", "You can use this file under the MPL 2.0"],
}


def test_unseen_wordings_get_their_family(spark, sf01):
    known = {text for _, text in licenses.wordings()}
    rows = [(f"{family} {i}", text) for family, texts in UNSEEN.items() for i, text in enumerate(texts)]
    assert not known & {text for _, text in rows}
    plain = [(f"none {i}", text) for i, text in enumerate([
        "The train was late again.", "Under the bridge we found a general and his public.", "She has free time on Monday.",
        "Version 2.0 of the plan was better.", "They met at the university.", "Er kam im Mai nach Hause."])]
    model = licenses.train(spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text"))
    found = {r["doc_id"]: r["family"] for r in licenses.find_licenses(spark.createDataFrame(rows + plain, "doc_id string, text string"), model).collect()}
    right = [name for name, _ in rows if found.get(name) == name.split()[0]]
    assert len(right) >= 0.9 * len(rows), {name: found.get(name) for name, _ in rows}
    assert not [name for name, _ in plain if name in found]


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert licenses.find_licenses(docs, licenses.train(docs)).count() == 0
