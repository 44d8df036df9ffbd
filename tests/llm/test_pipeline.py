"""The stages of the corpus pipeline, one by one and as a whole."""

import random

import pytest

import corpus_pipeline
from syncframe.llm import language, near_lines

SCHEMA = "doc_id long, text string, lang string, kept string, spans int, line_hash int"


def sentence(rng, words):
    # Invented English-like text; the words themselves mean nothing.
    return " ".join(rng.choice(["the", "river", "house", "wind", "green", "over", "stone", "walked", "slowly", "market", "and", "seven"]) + rng.choice("abcdefgh") for _ in range(words))


@pytest.fixture(scope="module")
def corpus(spark):
    """Documents with copies, near copies, shared lines and passages, a repeated row, and rows without an id or a text."""
    rng = random.Random(4)
    texts = [sentence(rng, 120) for _ in range(30)]
    near = texts[2].split(" ")
    near[60] = "changed"
    line, passage = sentence(rng, 15), sentence(rng, 70)
    texts += [texts[1], " ".join(near), f"{line}\n{sentence(rng, 90)}", f"{line}\n{sentence(rng, 90)}", f"{sentence(rng, 80)} {passage}", f"{passage} {sentence(rng, 80)}"]
    texts += [None, "", "12 !? 34"]
    rows = [(i, text, "en", "x", 1, 2) for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5], (None, sentence(rng, 100), "en", "x", 1, 2), (None, None, None, None, None, None)], SCHEMA)


def stages(spark, docs):
    found = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "")
        found[name] = docs.collect()
        docs = spark.createDataFrame(found[name], docs.schema)
    return found


def test_each_stage_removes_what_it_should(spark, corpus):
    found = stages(spark, corpus)
    columns = SCHEMA.replace(",", "").split(" ")[::2]
    assert all(r.__fields__ == columns for name in found if name != "packing" for r in found[name])
    ids = {name: sorted(r.doc_id for r in rows if r.doc_id is not None) for name, rows in found.items()}
    texts = {name: {r.doc_id: r.text for r in rows} for name, rows in found.items() if name != "packing"}
    assert ids["language"] == sorted([*range(36), 5])
    assert ids["lines"] == sorted([i for i in range(36) if i not in (30, 31)] + [5])  # copies are lines of earlier documents
    assert texts["lines"][32].count("\n") == 1 and texts["lines"][33].count("\n") == 0
    assert ids["near-duplicates"] == sorted(set(ids["lines"]))
    assert None in texts["near-duplicates"] and None in texts["passages"]
    assert ids["passages"] == ids["near-duplicates"]
    first, second = (len(texts["passages"][i].split()) for i in (34, 35))
    assert (first, second) == (150, 80)
    assert set(ids["packing"]) == set(ids["passages"])


def test_near_copies_with_other_lines(spark):
    rng = random.Random(8)
    words = sentence(rng, 120).split(" ")
    texts = [" ".join(words), " ".join(words[:60]) + "\n" + " ".join(words[60:])]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(None, texts[0]), (0, texts[0])], "doc_id long, text string")
    kept = [r.doc_id for r in corpus_pipeline.distinct_documents(spark, docs, "").collect()]
    assert len(kept) == 2 and set(kept) == {None, 0}


def test_an_empty_table_passes_all_stages(spark, corpus):
    assert {name: len(rows) for name, rows in stages(spark, corpus.limit(0)).items()} == dict.fromkeys([n for n, _ in corpus_pipeline.STAGES], 0)


def test_without_known_languages_only_texts_without_letters_are_rejected(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, "12", None), (3, None, None)], "doc_id long, text string, lang string")
    found = {r.doc_id: (r.lang_pred, r.score, r.rejected) for r in language.predict(docs, language.fit(docs)).collect()}
    assert found == {1: ("und", 0.0, False), 2: ("und", 0.0, True), 3: ("und", 0.0, True)}


def test_repeated_rows_name_each_line_once(spark):
    line = sentence(random.Random(1), 12)
    docs = spark.createDataFrame([(1, line), (2, f"own\n{line}"), (2, f"own\n{line}")], "doc_id long, text string")
    assert [(r.doc_id, r.line_numbers) for r in near_lines.repeated_lines(docs).collect()] == [(2, [1])]


def test_lines_are_measured_in_characters(spark):
    # 25 Cyrillic letters are 50 bytes, but too few characters for edits.
    line = "абвгдежзийклмнопрстуфхцчш"
    docs = spark.createDataFrame([(1, line), (2, "ю" + line[1:]), (3, line)], "doc_id long, text string")
    assert [r.doc_id for r in near_lines.repeated_lines(docs).collect()] == [3]
