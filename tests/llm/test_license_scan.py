"""Licence scans against plain searches in lists of words."""

import re

import pytest

from syncframe.llm import license_scan

SCHEMA = "doc_id long, text string, words string, labels int, places int"
GRANT = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
# Invented texts around real licence names.
TEXTS = {
    "plain": "Nothing to see here, by the way: a license.",
    "mit": "x\nReleased under the MIT License.\nMIT license MIT-License; mit licenses",
    "gpl": "This work is licensed under the GNU General Public License, version 3.",
    "split": "gnu general\n\n(public) LICENSE and CC-BY",
    "grant": f"Copyright someone\n{GRANT} and so on",
    "grant, another end": GRANT.replace("to any person", "to all persons") + " cc by nc 4.0",
    "kelvin": "Kİ mitİ license, mité license,  mit license",
    "long": "word by word " * 30_000 + "Apache License " * 500,
    "repeat": "cc by cc by by cc",
}


@pytest.fixture(scope="module")
def found(spark):
    rows = [(i, text, "x", 1, 2) for i, text in enumerate([None, "", " \x00 ", *TEXTS.values()])]
    docs = spark.createDataFrame([*rows, (None, TEXTS["mit"], "x", 1, 2), rows[4]], SCHEMA)
    return license_scan.scan(docs).collect()


def test_names_equal_a_search_in_the_words(found):
    for r in found:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), r.text or ""))
        places = [(i, w.label) for w in license_scan.NAMES for i in range(len(words)) if " ".join(words[i : i + len(w.key.split())]) == w.key]
        starts = [i for i, _ in places]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words), len(places), min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(r.base_labels.split(",")) <= set(r.labels.split(",")) | {""} and 0 <= r.score <= 1
        assert (r.score > 0) == (r.labels != "") and r.words == "x" and r.places == 2
    assert len(found) == 14


def test_notices_need_their_key_phrase(found):
    labels = {r.text: r.labels for r in found}
    assert labels[TEXTS["gpl"]] == "gpl,gpl-3.0" and labels[TEXTS["plain"]] == ""
    assert labels[TEXTS["grant"]] == "mit" and labels[TEXTS["grant, another end"]] == "cc-by,cc-by-nc-4.0,mit"
    score = {r.text: r.score for r in found}
    assert score[TEXTS["grant"]] == 1.0


def test_tables_without_licences(spark):
    docs = spark.createDataFrame([(1, "a b c", "x", 1, 2), (2, None, "x", 1, 2)], SCHEMA)
    assert [(r.n_words, r.n_base, r.labels, r.score) for r in license_scan.scan(docs).orderBy("doc_id").collect()] == [(3, 0, "", 0.0), (0, 0, "", 0.0)]
    assert license_scan.scan(docs.limit(0)).count() == 0


def test_nothing_leaves_the_jvm(spark):
    docs = spark.createDataFrame([(1, TEXTS["mit"], "x", 1, 2)], SCHEMA)
    plan = license_scan.scan(docs)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "MapInArrow" not in plan
