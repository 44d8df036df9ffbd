"""Quality rules whose cutoffs keep the share of good documents they reject under control.

Each rule is a share between 0 and 1 that is high in poor text.  Documents that people
have labelled good are split: a third of them proposes ever stricter sets of cutoffs, one
for each rule, and the rest tests them.  A set is usable for a stratum (such as a language)
if an exact binomial test shows that at most a set share of its good documents fails any of
its rules.  The tests are corrected for their number, so the guarantee holds for all strata at once.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncframe.llm import textblocks
from syncframe.sources.workspace import new_run_dir, write_table

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
RULES = {
    "symbol_share": "try_divide(n_symbols, word_chars)",
    "repeat_share": "try_divide(n_repeat_words, n_words)",
    "duplicate_line_share": "try_divide(n_dup_lines, n_lines)",
    "capital_share": "try_divide(n_capitals, word_chars)",
    "exclamation_share": "try_divide(n_exclamations, n_words)",
}
#: Cutoffs that are tried: 0, 1/LEVELS, ..., 1.
LEVELS = 50
#: Sets of cutoffs that are tried before, and after, the first documents are above.
STEPS = 10
_BYTES = 3 << 20
_SYMBOL, _CAPITAL, _LETTER_START = np.zeros(256, bool), np.zeros(256, bool), np.ones(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_CAPITAL[65:91] = True
_LETTER_START[0x80:0xC0] = False  # continues a character


def measure(docs: DataFrame) -> DataFrame:
    """``docs`` with the counts of each whole text; all are 0 for an empty or NULL one.

    Words are runs of bytes other than ASCII white space.  ``word_chars`` counts their
    characters, ``n_symbols`` the characters ``#*$%&|<>``, ``n_dup_lines`` the lines with a
    word that are equal to an earlier line, ``n_repeat_words`` the words in three-word
    windows that the text has at least twice.
    """

    def make(block: pa.RecordBatch):
        data, bounds = textblocks.utf8(block.column("text"))
        texts = len(bounds) - 1
        sums = textblocks.running_hash(textblocks.OF_BYTE[data])
        starts, ends, first = textblocks.word_spans(data, bounds)
        between = lambda places, at=bounds: np.diff(np.searchsorted(places, at))

        held = np.append(0, np.cumsum(_LETTER_START[data], dtype=np.int64))
        chars = np.append(0, np.cumsum(held[ends] - held[starts]))

        breaks = np.flatnonzero(data == 10)
        inner = np.unique(bounds[bounds < len(data)])
        line_starts = np.unique(np.append(inner, breaks[breaks + 1 < len(data)] + 1))
        line_ends = np.minimum(np.append(line_starts[1:], len(data)), len(data))
        of_text = np.searchsorted(bounds, line_starts, "right") - 1
        line_ends = line_ends - (data[np.maximum(line_ends - 1, 0)] == 10)
        filled = np.diff(np.searchsorted(starts, np.append(line_starts, len(data)))) > 0
        lines = textblocks.span_hashes(sums, line_starts, np.maximum(line_ends, line_starts))[filled]
        of_text = of_text[filled]
        n_lines = np.bincount(of_text, minlength=texts)
        distinct = np.unique(textblocks.mix(lines) ^ textblocks.mix(of_text.astype(np.uint64)), return_index=True)[1]
        n_dup = n_lines - np.bincount(of_text[distinct], minlength=texts)

        windows, count = textblocks.windows_inside(first, 3)
        hashes = textblocks.window_hashes(textblocks.span_hashes(sums, starts, ends), windows, 3)
        keys = textblocks.mix(hashes) ^ textblocks.mix(np.repeat(np.arange(texts), count).astype(np.uint64))
        order = np.argsort(keys)
        equal = keys[order][1:] == keys[order][:-1]
        again = np.zeros(len(keys) + 1, bool)
        again[order[1:][equal]] = again[order[:-1][equal]] = True
        repeated = np.zeros(len(starts) + 3, bool)
        for i in range(3):
            repeated[windows[again[:-1]] + i] = True

        found = [
            np.diff(first),
            np.diff(chars[first]),
            between(np.flatnonzero(_SYMBOL[data])),
            n_dup,
            between(np.flatnonzero(repeated), first),
            n_lines,
            between(np.flatnonzero(_CAPITAL[data])),
            between(np.flatnonzero(data == 33)),
        ]
        return None, [pa.array(x.astype(np.int64)) for x in found]

    return textblocks.derive(docs, make, ", ".join(f"{c} long" for c in [*COUNTS, "n_lines", "n_capitals", "n_exclamations"]), size=_BYTES)


def tail(above: int, count: int, share: float) -> float:
    """The chance of at most ``above`` cases among ``count`` if each is one with chance ``share``."""
    if above >= share * count:
        return 1.0
    log = math.lgamma(count + 1) - math.lgamma(above + 1) - math.lgamma(count - above + 1)
    term = total = math.exp(log + above * math.log(share) + (count - above) * math.log1p(-share))
    for i in range(above, 0, -1):
        term *= i / (count - i + 1) * (1 - share) / share
        total += term
        if term < 1e-16 * total:
            break
    return min(1.0, total)


def _stricter(count: np.ndarray, rejected: float) -> list[int]:
    """Ever lower cutoffs of a rule, as levels, from the number of documents at each level."""
    above, top = count.sum() - np.cumsum(count), int(np.flatnonzero(count)[-1])
    free = [max(top, top + (LEVELS - 1 - top) * (STEPS - i) // STEPS) for i in range(STEPS)]
    return free + [int(np.argmax(above <= rejected * i / STEPS * count.sum())) for i in range(STEPS + 1)]


def cutoffs(good: DataFrame, stratum: str, rejected: float = 0.01, error: float = 0.05) -> dict[tuple[str, str], float]:
    """The strictest usable cutoff of each stratum and rule, from the measured good documents.

    The sets of cutoffs of a stratum are tested from the mildest on until one fails, so
    their order corrects for their number; the tests of all strata share ``error``.  At
    most ``rejected`` of a stratum's good documents are above any of its cutoffs, with a
    chance of ``error`` that this fails for even one stratum.  Strata with too few good
    documents for such a proof get no cutoff.  ``stratum`` is a column of few values.
    """
    levels = {name: F.ceil(F.least(F.expr(rule), F.lit(1.0)) * LEVELS).cast("int") for name, rule in RULES.items()}
    part = good.select(stratum, (F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0).alias("proposes"), *(F.when(F.expr(RULES[n]).isNotNull(), x).alias(n) for n, x in levels.items()))
    values = part.where("proposes").select(stratum, F.explode(F.create_map(*(x for n in RULES for x in (F.lit(n), F.col(n))))).alias("rule", "level"))
    found: dict[tuple[str, str], np.ndarray] = {}
    for row in values.where("level is not null").groupBy(stratum, "rule", "level").count().collect():
        found.setdefault((row[stratum], row["rule"]), np.zeros(LEVELS + 1, np.int64))[row["level"]] = row["count"]
    if not found:
        return {}
    tried = {key: _stricter(count, rejected) for key, count in found.items()}
    sets = 2 * STEPS + 1
    passed = [F.lit(sets)]  # how many sets of cutoffs a document passes
    for name in RULES:
        own = {key[0]: steps for key, steps in tried.items() if key[1] == name}
        if own:
            steps = F.create_map(*(x for key, limits in own.items() for x in (F.lit(key), F.array(*map(F.lit, limits)))))[F.col(stratum)]
            passed.append(F.when(steps.isNotNull() & F.col(name).isNotNull(), F.size(F.filter(steps, lambda limit: limit >= F.col(name)))))
    failing: dict[str, np.ndarray] = {}
    for row in part.where("not proposes").groupBy(stratum, F.least(*passed, F.lit(sets)).alias("passed")).count().collect():
        failing.setdefault(row[stratum], np.zeros(sets + 1, np.int64))[row["passed"]] = row["count"]
    chosen = {}
    for name, count in failing.items():
        for step in range(sets):
            if tail(int(count[: step + 1].sum()), int(count.sum()), rejected) > error / len(failing):
                break
            chosen |= {key: steps[step] / LEVELS for key, steps in tried.items() if key[0] == name and steps[step] < LEVELS}
    return chosen


def judge(docs: DataFrame, labels: DataFrame, stratum: str = "lang", rejected: float = 0.01, error: float = 0.05) -> DataFrame:
    """Counts of each document, ``failed_rules``, ``base_failed`` and ``kept``.

    ``labels`` (``doc_id``, ``quality``) marks good documents with 1.  A text fails the
    base rule with fewer than 50 words, or if more than half of them are in repeated
    windows.  Others are kept unless they are above a cutoff of their stratum.
    """
    measured = write_table(measure(docs.select("doc_id", F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"), "text")).drop("text"), new_run_dir(docs.sparkSession, "quality"))
    measured = measured.withColumn("base_failed", F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words"))
    good = measured.where("not base_failed").join(labels.where("quality = 1").select("doc_id").distinct(), "doc_id", "left_semi")
    chosen = cutoffs(good, "stratum", rejected, error)
    failed = []
    for name, rule in RULES.items():
        own = {key[0]: cutoff for key, cutoff in chosen.items() if key[1] == name}
        if own:
            limit = F.create_map(*(F.lit(x) for pair in own.items() for x in pair))[F.col("stratum")]
            failed.append(F.when(F.expr(rule) > limit, F.lit(name)))
    failures = F.array_compact(F.array(*failed)) if failed else F.array().cast("array<string>")
    return measured.withColumn("failed_rules", failures).withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
