"""Passages that documents share word for word, found with a full-text index per shard.

Any two equal windows of words hold the same rarest short sequence (by hash) at the same
place, their anchor.  Only around anchors that stand in several texts are words compared:
those stretches are dealt to shards by their anchor, and each shard indexes its stretches
and searches the index for every window in question.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncframe.llm import textblocks
from syncframe.llm.cells import join_split, meet, whole_groups
from syncframe.llm.wordindex import WordIndex
from syncframe.sources.workspace import new_run_dir, write_table

GRAM = 8
#: Stretches of one anchor that are indexed together, and words in a shard.
BLOCK, SHARD_WORDS = 2000, 1_000_000
_BYTES = 3 << 20


def anchors(hashes: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start and text of each stretch of windows that have the same anchor, its number of windows, and the anchor."""
    starts, count = textblocks.windows_inside(first, width)
    if not len(starts):
        return starts, starts, starts, np.zeros(0, np.uint64)
    grams = textblocks.window_hashes(hashes, np.arange(len(hashes) - GRAM + 1), GRAM)
    places = np.uint64((1 << 24) - 1)
    least = (grams & ~places) | np.arange(len(grams), dtype=np.uint64)
    held, span = 1, width - GRAM + 1
    while 2 * held <= span:
        least = np.minimum(least[: len(least) - held], least[held:])
        held *= 2
    anchor = np.minimum(least[starts], least[starts + span - held]) & places
    text = np.repeat(np.arange(len(count)), count)
    begins = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])))
    return starts[begins], text[begins], np.diff(np.append(begins, len(starts))), grams[anchor[begins].astype(np.int64)]


def _describe(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id``, its number of words, a hash of them all, and the anchors of its windows."""

    def make(block: pa.RecordBatch):
        hashes, first = textblocks.word_hashes(block.column("text"))
        whole = textblocks.span_hashes(textblocks.running_hash(hashes), first[:-1], first[1:]).view(np.int64)
        _, text, _, anchor = anchors(hashes, first, width)
        lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(len(first))), pa.int32()), pa.array(anchor.view(np.int64)))
        return None, [pa.array(np.diff(first)), pa.array(whole), lists]

    return textblocks.derive(docs, make, "n_words long, whole long, anchors array<long>", drop=["text"], size=_BYTES)


def _stretches(docs: DataFrame, width: int) -> DataFrame:
    """The words, as 32-bit hashes, of each stretch of windows whose anchor is in ``shared``."""

    def make(block: pa.RecordBatch):
        hashes, first = textblocks.word_hashes(block.column("text"))
        start, text, count, anchor = anchors(hashes, first, width)
        lists = block.column("shared")
        key = lambda texts, values: textblocks.mix(values ^ textblocks.mix(texts.astype(np.uint64)))
        wanted = key(np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy()), lists.flatten().to_numpy().view(np.uint64))
        found = np.isin(key(text, anchor), wanted)
        start, text, count, anchor = start[found], text[found], count[found], anchor[found]
        size = count + width - 1
        ends = np.cumsum(size)
        place = np.repeat(start - (ends - size), size) + np.arange(int(size.sum()))
        whole = textblocks.span_hashes(textblocks.running_hash(hashes), start, start + size)
        words = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array((hashes[place] >> np.uint64(32)).astype(np.uint32).view(np.int32)))
        return text, [pa.array(start - first[text]), pa.array(anchor.view(np.int64)), pa.array(whole.view(np.int64)), words]

    return textblocks.derive(docs, make, "start long, anchor long, stretch long, words array<int>", drop=["text", "shared"], size=_BYTES)


def search(words: list[np.ndarray], owner: np.ndarray, width: int) -> list[np.ndarray]:
    """For each stretch, the places of its windows that also stand in a stretch of a smaller ``owner``."""
    size = np.array([len(w) for w in words])
    # A gap that no window covers follows each stretch.
    text = np.concatenate([x for w in words for x in (w.astype(np.int64), [np.iinfo(np.int64).max])])
    begin = np.cumsum(size + 1) - size - 1
    count = size - width + 1
    stretch = np.repeat(np.arange(len(words)), count)
    starts = np.repeat(begin - (np.cumsum(count) - count), count) + np.arange(int(count.sum()))
    index = WordIndex(text)
    owners = np.repeat(owner, size + 1)[index.order]
    smaller = np.zeros(len(starts), bool)

    def look_up(which: np.ndarray) -> None:
        live, low, high = index.repeats(starts[which], width)
        if len(live):
            ranges, of = np.unique(low, return_inverse=True)
            highest = np.zeros(len(ranges), np.int64)
            highest[of] = high
            edges = np.stack([ranges, np.minimum(highest, len(owners) - 1)], axis=1).reshape(-1)
            least = np.minimum.reduceat(owners, edges)[::2]
            smaller[which[live]] = least[of] < owner[stretch[which[live]]]

    # If its first and its last window are found, they cover a stretch whole.
    last = np.cumsum(count) - 1
    look_up(np.unique(np.append(last - count + 1, last)))
    done = smaller[last - count + 1] & smaller[last]
    rest = np.flatnonzero(~done[stretch])
    look_up(rest[(rest != last[stretch[rest]]) & (rest != (last - count + 1)[stretch[rest]])])
    return [np.flatnonzero(s) for s in np.split(smaller, last[:-1] + 1)]


def _search_shards(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    def found(cells: list[pa.Table]) -> pa.RecordBatch:
        table = pa.concat_tables(cells).combine_chunks()
        lists = table.column("words").combine_chunks()
        bounds = np.append(0, np.cumsum(lists.value_lengths().to_numpy()))
        words = np.split(lists.flatten().to_numpy(), bounds[1:-1])
        places = search(words, table.column("owner").to_numpy(), width)
        offsets = np.append(0, np.cumsum([len(p) for p in places]))
        return pa.RecordBatch.from_arrays(
            [table.column("stretch").combine_chunks(), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(places).astype(np.int64)))], ["stretch", "places"]
        )

    cells, size = [], 0
    for cell in whole_groups(batches, "cell"):
        cells.append(cell)
        size += len(cell.column("words").combine_chunks().flatten())
        if size >= SHARD_WORDS:
            yield found(cells)
            cells, size = [], 0
    if cells:
        yield found(cells)


def repeated_windows(docs: DataFrame, width: int = 50) -> DataFrame:
    """Where each document repeats another: ``doc_id`` and ``spans``, pairs of first word and number of words.

    The spans cover every window of ``width`` words that also stands in a document with a
    smaller ``doc_id``.  Spans may overlap.  Rows without an id are left out.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null and text is not null")
    run = new_run_dir(docs.sparkSession, "passages")
    described = write_table(_describe(docs, width), f"{run}/anchors").where(F.col("n_words") >= width)
    # Of equal texts, only the first is searched; the others repeat it from end to end.
    firsts = described.groupBy("whole").agg(F.min("doc_id").alias("first_id"))
    copies = join_split(described.select("doc_id", "whole", "n_words"), firsts, "whole").where("doc_id != first_id")
    whole = copies.select("doc_id", F.lit(0).cast("long").alias("start"), F.col("n_words").alias("size"))

    single = described.join(firsts.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    posted = single.select("doc_id", F.explode("anchors").alias("anchor"))
    several = posted.groupBy("anchor").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most")).where("least < most").select("anchor")
    shared = join_split(posted, several, "anchor").groupBy("doc_id").agg(F.collect_set("anchor").alias("shared"))
    stretches = write_table(_stretches(docs.join(shared, "doc_id"), width), f"{run}/stretches")

    distinct = stretches.groupBy("stretch").agg(F.min("doc_id").alias("owner"), F.min("anchor").alias("anchor"), F.min("words").alias("words"))
    dealt = meet(distinct, "anchor", "stretch", BLOCK).repartition("cell").sortWithinPartitions("cell")
    found = dealt.select("cell", "stretch", "owner", "words").mapInArrow(lambda batches: _search_shards(batches, width), "stretch long, places array<long>")
    found = found.groupBy("stretch").agg(F.flatten(F.collect_list("places")).alias("places"))
    owners = distinct.select("stretch", "owner").join(found, "stretch", "left")
    parts = join_split(stretches.select("doc_id", "start", "stretch", F.size("words").alias("size")), owners, "stretch")
    again = parts.where("doc_id != owner").select("doc_id", "start", F.col("size").cast("long").alias("size"))
    partly = parts.where("doc_id = owner").select("doc_id", F.explode("places").alias("place"), "start")
    partly = partly.select("doc_id", (F.col("start") + F.col("place")).alias("start"), F.lit(width).cast("long").alias("size"))
    spans = whole.unionByName(again).unionByName(partly)
    return spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "size")).alias("spans"))


def without_spans(docs: DataFrame, repeated: DataFrame) -> DataFrame:
    """``docs`` without the words in ``spans``, and with ``n_words`` and ``n_removed``.

    White space before a removed word stays; a text that loses nothing is unchanged.
    """
    spans = textblocks.free_name(docs, "spans")

    def make(block: pa.RecordBatch):
        data, bounds = textblocks.utf8(block.column("text"))
        starts, _, first = textblocks.word_spans(data, bounds)
        lists = block.column(spans).fill_null([])
        parts = lists.flatten()
        begin = np.repeat(first[:-1], lists.value_lengths().to_numpy()) + parts.field("start").to_numpy()
        change = np.zeros(len(starts) + 1, np.int64)
        np.add.at(change, begin, 1)
        np.add.at(change, begin + parts.field("size").to_numpy(), -1)
        gone = np.cumsum(change)[:-1] > 0
        removed = np.append(0, np.cumsum(gone))[first]
        # A removed word goes with the white space after it.
        ends = np.append(starts[1:], len(data))
        last = first[1:][np.diff(first) > 0]
        ends[last - 1] = bounds[1:][np.diff(first) > 0]
        keep = np.ones(len(data), bool)
        bytes_gone = np.zeros(len(data) + 1, np.int32)
        bytes_gone[starts[gone]] += 1
        np.add.at(bytes_gone, ends[gone], -1)
        keep = np.cumsum(bytes_gone[:-1]) == 0
        offsets = np.append(0, np.cumsum(keep))[bounds].astype(np.int32)
        text = pa.Array.from_buffers(pa.string(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data[keep])])
        text = pa.array(text.to_pandas().where(block.column("text").is_valid().to_pandas(), None), pa.string())
        return None, [text, pa.array(np.diff(first)), pa.array(np.diff(removed))]

    joined = docs.join(repeated.withColumnRenamed("spans", spans), "doc_id", "left")
    return textblocks.derive(joined, make, "text string, n_words long, n_removed long", drop=[spans], size=_BYTES)
