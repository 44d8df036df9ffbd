"""Fill-in-the-middle texts against plain string handling."""

import hashlib
import re

import pytest

from syncframe.llm import fill_middle

# Invented texts, with clashing column names beside them.
TEXTS = [None, "", "\n", "one line", "one line\n", "a\nb\nc\nd", "a\n\n\nb\n", "é\n日本\n😀 x\n\r\ny", "has <S> in it\nand more", "line\n" * 20_000 + "end"]
SCHEMA = "doc_id long, text string, n string, output int, words int"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "x", 1, 2) for i, text in enumerate(TEXTS * 4)]
    return spark.createDataFrame([*rows, (None, "no id\nat\nall", "x", 1, 2), (5, TEXTS[5], "x", 1, 2)], SCHEMA)


def plain_version(doc_id, text, seed, arranged, suffix_first):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    found = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(found[i : i + 8], 16) for i in (0, 8, 16, 24))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= arranged:
        return len(lines), "plain", None, None, text
    first, second = sorted((h1 % (len(lines) + 1), h2 % (len(lines) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (lines[:first], lines[first:second], lines[second:]))
    if h4 % 100 < suffix_first:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("options", [(7, 100, 50), (1, 60, 0), (2, 100, 100)])
def test_texts_are_arranged_and_restored(docs, options):
    found = fill_middle.restored(fill_middle.transform(docs, *options)).collect()
    assert len(found) == docs.count() and {r.form for r in found} >= {"plain", "spm" if options[2] else "psm"}
    originals = {r.doc_id: r.text for r in docs.collect()}
    for r in found:
        text = originals[r.doc_id]
        want = plain_version(r.doc_id, text, *options)
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == want
        assert r.restored == (text or "") and r.words == 2
        assert r.output_sha256 == hashlib.sha256(r.output.encode()).hexdigest()
        assert r.restored_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_no_documents(docs):
    assert fill_middle.restored(fill_middle.transform(docs.limit(0))).count() == 0
