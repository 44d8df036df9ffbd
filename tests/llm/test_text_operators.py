"""Each operator on small tables against a plain version of what it should return."""

import base64
import hashlib
import os
import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from syncframe.llm import language, merge_replay, near_lines, near_text, near_vectors, packing, piece_counts, quality_rules, queries, sequence_files, shared_passages, textblocks

VOCABULARIES = os.environ["TOKENIZER_DIR"]
SCHEMA = "doc_id long, text string, lang string, n_tokens string, cell int, bucket int, size int"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdeéilnorst") for _ in range(rng.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    """Invented texts: NULL, empty and very long ones, repeats, near-repeats, shared passages, special strings."""
    base, passage = prose(1, 400), prose(2, 70)
    edited = base.split(" ")
    edited[200] = "changed"
    found = [None, "", " \n\t ", "a", base, base, " ".join(edited), base.upper(), prose(3, 60) + " " + passage, passage + "\n" + prose(4, 80)]
    found += ["don't  stop <|endoftext|>\n\n ▁x 日本語 😀 1234 <s>", "line " * 12 + "\nx\n" + "line " * 12, prose(5, 30_000), "one two three", "ONE two three", prose(6, 49), prose(6, 50), prose(6, 50)]
    return found


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with columns whose names the operators use as well."""
    return spark.createDataFrame([(i, t, None, "x", 1, 2, 3) for i, t in enumerate(texts)], SCHEMA)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_sequence_files_hold_the_ids_of_every_text(spark, docs, texts, tmp_path):
    path = f"{VOCABULARIES}/byte_bpe_50k.json"
    placed = sequence_files.write(docs, f"file://{tmp_path}/ids", path, length=16)
    found = by_id(sequence_files.read(placed, lambda ids: ids.tolist(), "ids array<int>"))
    plain, start = Tokenizer.from_file(path), 0
    for i, text in enumerate(texts):
        want = plain.encode(text or "", add_special_tokens=False).ids + [0]
        assert (found[i]["ids"], found[i]["start"], found[i]["n_tokens"]) == (want, start, len(want))
        start += len(want)
    opened = sequence_files.SequenceFile(found[0]["file"])
    ids, mask = opened[len(opened) - 1]
    assert len(ids) == len(mask) == 16


def test_packing_gives_each_token_one_place(docs, texts):
    path = f"{VOCABULARIES}/byte_bpe_50k.json"
    rows = packing.pack(docs, path, capacity=128, with_ids=True).collect()
    plain, pieces, windows = Tokenizer.from_file(path), {}, {}
    for r in rows:
        pieces.setdefault(r["doc_id"], []).append((r["piece_start"], r["piece_ids"]))
        windows.setdefault(r["sequence_id"], []).append((r["offset"], r["piece_length"]))
    for i, text in enumerate(texts):
        assert sum((ids for _, ids in sorted(pieces[i])), []) == plain.encode(text or "", add_special_tokens=False).ids + [0]
    for placed in windows.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= 128


def test_tightest_window_is_found():
    tree = packing.RoomTree(100)
    for window, room in enumerate([7, 30, 31, 100]):
        tree.add(room, window)
    assert [tree.take_tightest(n) for n in (8, 8, 8, 8, 8, 7)] == [(30, 1), (31, 2), (100, 3), None, None, (7, 0)]


def test_byte_bpe_equals_the_library_and_decodes_back(docs, texts):
    path = f"{VOCABULARIES}/byte_bpe_multi_50k.tiktoken"
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    plain = tiktoken.Encoding("plain", pat_str=queries.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = by_id(merge_replay.decode(merge_replay.encode(docs, path, queries.SPLIT_PATTERN), path))
    for i, text in enumerate(texts):
        assert found[i]["token_ids"] == plain.encode_ordinary(text or "")
        assert bytes(found[i]["decoded"]) == (text or "").encode()


def test_piece_counts_equal_the_library(docs, texts):
    path = f"{VOCABULARIES}/piece_bpe_32k.model"
    plain = sentencepiece.SentencePieceProcessor(model_file=path)
    found = by_id(piece_counts.count_tokens(docs, path))
    for i, text in enumerate(texts):
        assert (found[i]["n_bytes"], found[i]["n_tokens"]) == (len((text or "").encode()), len(plain.encode(text or "")))


def _sets(texts):
    for text in texts:
        words = (text or "").translate({c: c + 32 for c in range(65, 91)}).encode().split()
        yield {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicate_texts(docs, texts):
    sets = list(_sets(texts))
    component = list(range(len(sets)))
    for _ in sets:  # links are followed until nothing changes
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    component[i] = component[j] = min(component[i], component[j])
    found = by_id(near_text.link(docs))
    assert [found[i]["component_id"] for i in range(len(sets))] == component
    assert [found[i]["n_shingles"] for i in range(len(sets))] == list(map(len, sets))
    assert [found[i]["kept"] for i in range(len(sets))] == [i == c for i, c in enumerate(component)]


def test_corpus_keeps_one_of_documents_that_share_80_percent(spark):
    words = prose(12, 104).split(" ")
    edited = words[:50] + ["changed"] + words[51:80] + ["changed"] + words[81:]  # 90 of 110 shingles are shared
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(edited)), (3, prose(13, 104))], "doc_id long, text string")
    assert set(by_id(corpus_pipeline.distinct_documents(spark, docs, ""))) == {1, 3}


def test_shared_passages(docs, texts):
    seen: dict = {}
    found = by_id(shared_passages.without_spans(docs, shared_passages.repeated_windows(docs)))
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for start in range(len(words) - 49):
            if seen.setdefault(tuple(words[start : start + 50]), i) < i:
                gone[start : start + 50] = [True] * 50
        left = [w for w, g in zip(words, gone) if not g]
        assert (found[i]["n_words"], found[i]["n_removed"]) == (len(words), sum(gone))
        assert (found[i]["text"] or "").encode().split() == left
        if not sum(gone):
            assert found[i]["text"] == text


def test_repeated_lines(spark):
    long = prose(7, 12)
    lines = [f"{long}\nshort\n{prose(8, 12)}", f"mine\n{long}.\n{long}", "short", long[1:], None, "", long[3:]]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(lines)], "doc_id long, text string, line_hash int")
    repeated = near_lines.repeated_lines(docs)
    assert {i: r["line_numbers"] for i, r in by_id(repeated).items()} == {1: [1, 2], 2: [0], 3: [0]}
    left = by_id(near_lines.without_lines(docs, repeated))
    assert {i: r["text"] for i, r in left.items()} == {0: lines[0], 1: "mine", 4: None, 5: "", 6: long[3:]}


def test_short_lines_repeat_only_if_equal(spark):
    docs = spark.createDataFrame([(1, "All rights reserved.\n}\n\nPage 1"), (2, "new\nAll rights reserved.\n\nPage 2\n}")], "doc_id long, text string")
    assert {i: r["line_numbers"] for i, r in by_id(near_lines.repeated_lines(docs)).items()} == {2: [1, 4]}


def test_long_lines_may_have_more_edits(spark):
    long, accented = prose(9, 50), "é" + prose(10, 10)
    lines = [f"{long} 2019 {long}", f"{long} 2020 {long}", accented, "e" + accented[1:], f"{accented} 2019", f"{accented} 2020"]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    assert {i: r["line_numbers"] for i, r in by_id(near_lines.repeated_lines(docs)).items()} == {1: [0], 3: [0]}


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_close_lines_meet_and_are_confirmed(spark):
    rng, groups = random.Random(11), []
    for length in [45, 79, 81, 82, 120, 161, 163, 330] * 3:
        base = "".join(rng.choice("abcdeé日😀 ") for _ in range(length))
        other = list(base)
        for _ in range(rng.randint(1, 6)):
            place = rng.randrange(len(other))
            other[place : place + rng.randint(0, 1)] = rng.choice(["", "x", "ü"])
        groups.append((base, "".join(other)))
    docs = spark.createDataFrame([(i, line) for i, line in enumerate(x for pair in groups for x in pair)], "doc_id long, text string")
    found = {i // 2 for i in by_id(near_lines.repeated_lines(docs))}
    allowed = [1 + sum(min(len(a), len(b)) >= n for n in (80, 160, 320)) for a, b in groups]
    assert found == {i for i, (a, b) in enumerate(groups) if _edits(a, b) <= allowed[i]}


def test_near_duplicate_vectors(spark):
    rows = [[1.0, 0.0], [1.0, 0.1], [2.0, 0.0], [1.0, 0.0], [0.0, 1.0], [0.0, 0.0], None, [], [1.0, None], [float("nan"), 1.0], [1.0]]
    vectors = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<float>")
    found = {r["vec_id"]: r[1:] for r in near_vectors.link(vectors).collect()}
    assert found == {i: (3, 0, i == 0) if i < 4 else (0, i, True) for i in range(len(rows))}


def test_quality_counts(docs, texts):
    found = by_id(quality_rules.measure(docs))
    for i, text in enumerate(texts):
        text = text or ""
        words, lines = text.encode().split(), [x for x in text.split("\n") if x.encode().split()]
        windows = [tuple(words[j : j + 3]) for j in range(len(words) - 2)]
        count = Counter(windows)
        repeated = {j + k for j, w in enumerate(windows) if count[w] > 1 for k in range(3)}
        want = (len(words), sum(len(w.decode()) for w in words), sum(map(text.count, "#*$%&|<>")), len(lines) - len(set(lines)), len(repeated))
        assert tuple(found[i][c] for c in quality_rules.COUNTS) == want


def test_cutoffs_reject_few_good_documents(spark):
    assert quality_rules.tail(0, 10, 0.1) == pytest.approx(0.9**10)
    assert quality_rules.tail(1, 10, 0.2) == pytest.approx(0.8**10 + 10 * 0.2 * 0.8**9)
    # Invented counts: one of 2000 good documents has many symbols; a second stratum is too small for a proof.
    good = spark.range(2020).select(
        F.col("id").alias("doc_id"),
        F.when(F.col("id") < 2000, "en").otherwise("xx").alias("lang"), F.when(F.col("id") == 0, 90).otherwise(1).alias("n_symbols"),
        *(F.lit(v).alias(n) for n, v in {"word_chars": 100, "n_words": 100, "n_repeat_words": 0, "n_dup_lines": 0, "n_lines": 1, "n_capitals": 0, "n_exclamations": 0}.items()),
    )
    chosen = quality_rules.cutoffs(good, "lang")
    assert chosen[("en", "symbol_share")] == pytest.approx(1 / quality_rules.LEVELS)
    assert not [key for key in chosen if key[0] == "xx"]


def test_all_cutoffs_together_reject_few_good_documents(spark):
    # Invented counts: 0.7 % of the good documents are high in each rule, others in each.
    high = lambda i: F.when(F.floor(F.col("id") % 1000 / 7) == i, 90).otherwise(1)
    counts = {"n_symbols": high(0), "n_repeat_words": high(1), "n_dup_lines": high(2), "n_capitals": high(3), "n_exclamations": high(4)}
    good = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("en").alias("lang"), *(F.lit(100).alias(n) for n in ("word_chars", "n_words", "n_lines")), *(v.alias(n) for n, v in counts.items()))
    chosen = quality_rules.cutoffs(good, "lang")
    failed = " or ".join(f"{quality_rules.RULES[rule]} > {cutoff}" for (_, rule), cutoff in chosen.items())
    assert chosen and good.where(failed).count() <= 200


def test_language_of_held_out_documents(spark, data_dir):
    rows = queries.document_languages(spark, f"{data_dir}/sf0.01").join(spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet"), "doc_id")
    assert rows.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?")], "doc_id long, text string")
    found = language.predict(odd, language.fit(spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet"))).collect()
    assert {(r["lang_pred"], r["score"], r["rejected"]) for r in found} == {("und", 0.0, True)}


def test_empty_tables(docs, spark):
    none = docs.where("false")
    json, pieces, ranks = (f"{VOCABULARIES}/{n}" for n in ("byte_bpe_50k.json", "piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken"))
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    results = [near_text.link(none), near_lines.repeated_lines(none), shared_passages.repeated_windows(none), packing.pack(none, json), piece_counts.count_tokens(none, pieces)]
    results += [merge_replay.encode(none, ranks, queries.SPLIT_PATTERN), near_vectors.link(vectors), quality_rules.judge(none, none.withColumn("quality", F.lit(1)))]
    assert [r.count() for r in results] == [0] * len(results)


def test_digests_of_the_round_trip(docs, texts):
    found = by_id(merge_replay.digests(docs, f"{VOCABULARIES}/byte_bpe_multi_50k.tiktoken", queries.SPLIT_PATTERN))
    assert [found[i]["decoded_sha256"] for i in range(len(texts))] == [hashlib.sha256((t or "").encode()).hexdigest() for t in texts]


def test_hashing_long_texts_leaves_no_memory_held():
    values = np.arange((1 << 22) + 1, dtype=np.uint64)
    tracemalloc.start()
    try:
        sums = textblocks.running_hash(values)
        first, second = np.array([3, 70_000, 1 << 21]), np.array([1 << 17, 200_000, (1 << 22) - 5])
        repeated = np.concatenate([values[a : a + 5] for a in first])
        again = textblocks.span_hashes(textblocks.running_hash(repeated), np.arange(0, 15, 5), np.arange(5, 20, 5))
        assert (textblocks.span_hashes(sums, first, first + 5) == again).all()
        assert (textblocks.span_hashes(sums, second, second + 5) != again).all()
        del sums
        assert tracemalloc.get_traced_memory()[0] < 1 << 20
    finally:
        tracemalloc.stop()
