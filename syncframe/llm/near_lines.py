"""Lines that repeat, exactly or but for a few edits, across all documents.

An edit adds, drops or changes one character.  The longer a line, the more edits it may
have.  If two lines are within some edits and the shorter is cut into one segment more than
that, at least one segment stands unchanged in the other, close to its own place.  So each
line is posted under its segments, and looks for those of lines that are as long as it or
shorter by no more than their edits.  In longer lines a segment is known by one of its
parts, the one of the least hash: places next to each other mostly have the same, so a line
looks for few keys however many places a segment can have moved to.  Lines that meet are compared by a bit-parallel edit
distance that keeps to a narrow band around the diagonal.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncframe.llm import textblocks
from syncframe.llm.cells import Sets, join_split, many_groups, meet
from syncframe.llm.components import components
from syncframe.sources.workspace import new_run_dir, write_table

BLOCK = 256
#: Pairs of rows that are looked at side by side.
PAIRS = 1 << 20
#: Pairs that are compared before lines that are joined by now are left out.
STEP = 20_000
#: Characters up to which lines are verified column by column.
LONG = 256
#: Bits of the filter that keeps the text of other lines from being moved; its size is the same for any input.
FILTER_BITS = 1 << 26
_BYTES = 3 << 20


def line_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Where each line that is not empty begins and ends, its text, and its number there, from 0."""
    breaks = np.flatnonzero(data == 10)
    texts = np.arange(len(bounds) - 1)
    starts = np.concatenate([bounds[:-1], breaks + 1])
    of_text = np.concatenate([texts, np.searchsorted(bounds, breaks, "right") - 1])
    order = np.lexsort((starts, of_text))
    starts, of_text = starts[order], of_text[order]
    number = np.arange(len(starts)) - np.searchsorted(of_text, of_text)
    ends = np.append(starts[1:] - 1, len(data))
    last = np.append(of_text[1:] != of_text[:-1], True)
    ends[last] = bounds[of_text[last] + 1]
    filled = ends > starts
    return starts[filled], ends[filled], of_text[filled], number[filled]


def characters(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A number for each character of UTF-8 ``data``, and where it begins; one begins at each of ``starts``."""
    first = (data & 0xC0) != 0x80
    first[starts[starts < len(data)]] = True
    at = np.flatnonzero(first)
    codes, size = data[at].astype(np.uint32), np.diff(at, append=len(data))
    longer = np.flatnonzero(size > 1)
    for i in range(1, 4):
        codes[longer] |= data[at[longer] + i].astype(np.uint32) << np.uint32(8 * i)
        longer = longer[size[longer] > i + 1]
    return codes, at


def allowed_edits(length: np.ndarray, edits: int) -> np.ndarray:
    """Edits that lines of some lengths, in characters, may have: ``edits``, and one more from 80, 160, 320 ... on."""
    return edits + np.searchsorted(80 << np.arange(40), length, "right")


def segments(length: np.ndarray, edits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Start and length of each of the ``edits`` + 1 segments of lines of some lengths; the later ones are longer."""
    parts = edits + 1
    short, extra = length // parts, length % parts
    return [(i * short + np.maximum(0, i - (parts - extra)), short + (i >= parts - extra)) for i in range(parts)]


def _moves(segment: int, shorter: int, edits: int) -> tuple[int, int]:
    """How far a segment can have moved in a longer line: edits before it, and those after it, bound that."""
    return max(-segment, shorter - (edits - segment)), min(segment, shorter + (edits - segment))


def _whole_segments(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray, edits: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Postings for lines of the shortest kind, under hashes of whole segments."""
    size = ends - starts
    for shorter in range(edits + 1):
        some = np.flatnonzero(allowed_edits(size - shorter, edits) == edits)
        for i, (place, length) in enumerate(segments(size[some] - shorter, edits)):
            tag = textblocks.mix(((size[some] - shorter) * 64 + i).astype(np.uint64))
            first, last = _moves(i, shorter, edits)
            for moved in range(first, last + 1):
                begin = starts[some] + place + moved
                fits = np.flatnonzero((begin >= starts[some]) & (begin + length <= ends[some]) & (length > 0))
                keys = textblocks.span_hashes(sums, begin[fits], (begin + length)[fits]) ^ tag[fits]
                yield keys, some[fits], np.full(len(fits), shorter == 0 and moved == 0)


def _least_parts(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray, edits: int, least: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Postings for lines of ``least`` to twice as many characters, under the least hash of the parts that begin each segment."""
    some = np.flatnonzero((ends - starts >= least) & (ends - starts < 2 * least + edits))
    if not len(some):
        return
    starts, ends = starts[some, None], ends[some, None]
    size = (ends - starts)[:, 0]
    reach = least // (edits + 1)
    width = max(1, reach * 3 // 4)
    cut = [segments(size - shorter, edits) for shorter in range(edits + 1)]
    in_range = [(size - shorter >= least) & (size - shorter < 2 * least) for shorter in range(edits + 1)]
    for i in range(edits + 1):
        low, high = size.copy(), np.full(len(size), -edits)
        for shorter in range(edits + 1):
            place, (first, last) = cut[shorter][i][0], _moves(i, shorter, edits)
            low = np.where(in_range[shorter], np.minimum(low, place + first), low)
            high = np.where(in_range[shorter], np.maximum(high, place + last), high)
        spread = int((high - low).max()) + 1
        begin = starts + low[:, None] + np.arange(spread)
        parts = (starts + low[:, None] + np.arange(spread + reach - width)).clip(0, len(sums) - 1 - width)
        hashes = np.lib.stride_tricks.sliding_window_view(textblocks.span_hashes(sums, parts, parts + width), reach - width + 1, axis=1).min(axis=2)
        posted = (begin >= starts) & (begin + reach <= ends) & (begin <= starts + high[:, None])
        posted[:, 1:] &= ~(posted[:, :-1] & (hashes[:, 1:] == hashes[:, :-1]))
        at_home = np.take_along_axis(hashes, (cut[0][i][0] - low).clip(0, spread - 1)[:, None], axis=1)
        own = in_range[0][:, None] & (hashes == at_home)
        row, column = np.nonzero(posted)
        # Lines meet by length as well, in steps of 16; shorter ones can be one step below.
        for step, mine, which in ((size // 16, True, slice(None)), ((size - edits) // 16, False, (size // 16 != (size - edits) // 16)[row])):
            line, found = row[which], hashes[row, column][which]
            tag = textblocks.mix(((step[line] * 64 + edits) * 64 + i).astype(np.uint64))
            yield found ^ tag, some[line], own[row, column][which] & mine


def postings(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray, edits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys under which lines meet, the line of each key, and whether it is one of the line's own segments."""
    found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, bool)), *_whole_segments(sums, starts, ends, edits)]
    for more in range(1, int(allowed_edits((ends - starts).max(initial=0), edits)) - edits + 1):
        found += _least_parts(sums, starts, ends, edits + more, 40 << more)
    return tuple(np.concatenate(x) for x in zip(*found))


def equal_run(sums: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray, back: bool = False) -> np.ndarray:
    """How many characters from ``a`` and ``b`` on (or, going ``back``, before them) are equal, up to ``most``.

    A search by halves over hashes of the stretches, however long they are.
    """
    low, high = np.zeros_like(most), most.copy()
    while (low < high).any():
        half = (low + high + 1) // 2
        shift = half if back else 0
        same = textblocks.span_hashes(sums, a - shift, a - shift + half) == textblocks.span_hashes(sums, b - shift, b - shift + half)
        low, high = np.where(same, half, low), np.where(same, high, np.minimum(half - 1, high))
        high = np.maximum(low, high)
    return low


def _trimmed(sums: np.ndarray, a: np.ndarray, b: np.ndarray, edits: int) -> tuple[np.ndarray, np.ndarray]:
    """The lines of each pair without their common start and end, but with more than ``edits`` characters left."""
    free = np.minimum(a[:, 1], b[:, 1]) - edits - 1
    start = equal_run(sums, a[:, 0], b[:, 0], free)
    end = equal_run(sums, a.sum(axis=1), b.sum(axis=1), free - start, back=True)
    return tuple(np.stack([x[:, 0] + start, x[:, 1] - start - end], axis=1) for x in (a, b))


def _by_runs(sums: np.ndarray, a: np.ndarray, b: np.ndarray, edits: int) -> np.ndarray:
    """Whether ``edits`` edits get to the end of each pair, when every edit leads to the equal run that reaches farthest."""
    rows, columns = a[:, 1], b[:, 1]
    reached = {}
    for used in range(edits + 1):
        now = {}
        for shift in range(-used, used + 1):  # column - row
            before = [reached[s] + step for s, step in ((shift, 1), (shift - 1, 0), (shift + 1, 1)) if s in reached]
            row = np.maximum.reduce(before) if before else np.zeros(len(a), np.int64)
            row = np.minimum(row, np.minimum(rows, columns - shift))
            inside = (row >= 0) & (row + shift >= 0)
            at = np.where(inside, row, 0)
            column = np.where(inside, row + shift, 0)
            run = equal_run(sums, a[:, 0] + at, b[:, 0] + column, np.where(inside, np.minimum(rows - at, columns - column), 0))
            now[shift] = np.where(inside, at + run, -edits - 2)
        reached = now
    done = np.zeros(len(a), bool)
    for shift, row in reached.items():
        done |= (columns - rows == shift) & (row >= rows)
    return done


def within_edits(data: np.ndarray, a: np.ndarray, b: np.ndarray, edits: int, sums: np.ndarray | None = None) -> np.ndarray:
    """Whether the lines of each pair, all longer than ``edits``, are within ``edits`` edits of each other.

    ``a`` and ``b`` hold the start and length of one line per pair, ``sums`` the running
    hash of ``data``.  Only what lies between a pair's common start and end is compared,
    pairs of similar length together.  Beyond LONG characters the equal runs decide.
    """
    sums = textblocks.running_hash(textblocks.mix(data.astype(np.uint64))) if sums is None else sums
    found = np.zeros(len(a), bool)
    close = np.flatnonzero(np.abs(a[:, 1] - b[:, 1]) <= edits)
    a, b = _trimmed(sums, a[close], b[close], edits)
    # Few pairs get beyond a look at their equal runs, which takes as long for any length.
    likely = _by_runs(sums, a, b, edits)
    close, a, b = close[likely], a[likely], b[likely]
    size = np.maximum(a[:, 1], b[:, 1])
    found[close[size > LONG]] = True
    step = np.log2(np.maximum(size, 1)).astype(np.int64)
    for of_step in np.unique(step[size <= LONG]).tolist():
        some = np.flatnonzero((step == of_step) & (size <= LONG))
        found[close[some]] = _banded(data, a[some], b[some], edits)
    return found


def _banded(data: np.ndarray, a: np.ndarray, b: np.ndarray, edits: int) -> np.ndarray:
    """:func:`within_edits`, column by column; a machine word holds the band around the diagonal of each pair.

    Pairs whose whole band is beyond ``edits`` are dropped on the way.
    """
    result = np.zeros(len(a), bool)
    pair = np.arange(len(a))
    swap = a[:, 1] > b[:, 1]
    a, b = np.where(swap[:, None], b, a), np.where(swap[:, None], a, b)
    band = 2 * edits + 1
    one = np.uint64(1)
    full = np.uint64((1 << band) - 1)
    # Bit k stands for row column + k - edits; vertical steps start as +1 below the first row.
    up = np.full(len(a), ((1 << (edits + 1)) - 1) << edits, np.uint64) & full
    down = np.zeros(len(a), np.uint64)
    distance = np.full(len(a), edits, np.int64)  # at the lowest row of the band
    rows, columns = a[:, 1], b[:, 1]
    top = np.uint64(band - 1)
    for column in range(int(columns.max(initial=0))):
        if column % 8 == 7:
            # The least value in the band; the last row of a line may lie inside it.
            least, value = distance.copy(), distance.copy()
            for k in range(band - 1, 0, -1):
                value = value - ((up >> np.uint64(k)) & one).astype(np.int64) + ((down >> np.uint64(k)) & one).astype(np.int64)
                least = np.minimum(least, value)
            ended = column >= columns
            result[pair[ended]] = distance[ended] <= edits
            live = ~ended & ((least <= edits) | (column + edits >= rows))
            if not live.all():
                pair, a, b, up, down, distance, rows, columns = (x[live] for x in (pair, a, b, up, down, distance, rows, columns))
                if not len(pair):
                    return result
        live = column < columns
        char = data[np.minimum(b[:, 0] + column, len(data) - 1)]
        equal = np.zeros(len(a), np.uint64)
        for k in range(band):
            row = column + k - edits
            if row >= 0:
                same = (row < rows) & (data[np.minimum(a[:, 0] + row, len(data) - 1)] == char)
                equal |= same.astype(np.uint64) << np.uint64(k)
        diagonal = ((((equal & up) + up) ^ up) | equal | down) & full
        right_up = down | (~(diagonal | up) & full)
        right_down = diagonal & up
        lowest = column + edits  # row at the top bit
        along = lowest >= rows  # the last row of the line lies inside the band: follow it
        bit = np.where(along, band - 1 - 1 - (lowest - rows), band - 1).clip(0).astype(np.uint64)
        step = np.where(along, ((right_up >> bit) & one).astype(np.int64) - ((right_down >> bit) & one).astype(np.int64), 1 - ((diagonal >> top) & one).astype(np.int64))
        distance += np.where(live, step, 0)
        shifted = diagonal >> one
        up, down = (right_down | (~(shifted | right_up) & full)), shifted & right_up
    result[pair] = distance <= edits
    return result


def line_filter(lines: DataFrame) -> np.ndarray:
    """A bit for each ``line_hash`` in ``lines``, which other lines may share, packed in FILTER_BITS bits."""
    bit = F.pmod("line_hash", F.lit(FILTER_BITS))
    packed = lines.groupBy(F.shiftright(bit, 3).alias("byte")).agg(F.bit_or(F.expr("shiftleft(1, cast(pmod(line_hash, 8) as int))")).alias("bits"))
    found = packed.toArrow()
    held = np.zeros(FILTER_BITS // 8, np.uint8)
    held[found.column("byte").to_numpy()] = found.column("bits").to_numpy()
    return held


def _long_lines(block: pa.RecordBatch, shortest: int):
    """The lines of ``shortest`` characters or more, with the bytes they lie in and their hashes."""
    data, bounds = textblocks.utf8(block.column("text"))
    starts, ends, of_text, number = line_spans(data, bounds)
    long = ends - starts >= shortest
    if shortest > 1:
        before = np.append(0, np.cumsum((data & 0xC0) != 0x80))
        long &= before[ends] - before[starts] >= shortest
    starts, ends, of_text, number = starts[long], ends[long], of_text[long], number[long]
    sums = textblocks.running_hash(textblocks.OF_BYTE[data])
    return data, sums, starts, ends, of_text, number, textblocks.span_hashes(sums, starts, ends).view(np.int64)


def _pairs(cell_bounds: np.ndarray, wanted: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every ``wanted`` row with every row of its cell, about PAIRS at a time."""
    sizes = np.diff(cell_bounds)
    first, others = (np.repeat(x, sizes)[wanted] for x in (cell_bounds[:-1], sizes))
    total = np.append(0, np.cumsum(others))
    start = 0
    while start < len(wanted):
        stop = max(start + 1, int(np.searchsorted(total, total[start] + PAIRS, "right")) - 1)
        count = others[start:stop]
        place = np.arange(count.sum()) - np.repeat(total[start:stop] - total[start], count)
        yield np.repeat(wanted[start:stop], count), np.repeat(first[start:stop], count) + place
        start = stop


def _close_lines(batches: Iterable[pa.RecordBatch], edits: int) -> Iterator[pa.RecordBatch]:
    """Links between lines of one cell that are within the edits allowed."""
    for cells, cell_bounds in many_groups(batches, "cell", "size", _BYTES):
        ids, own, size = (cells.column(c).to_numpy() for c in ("line_hash", "own", "size"))
        found = []
        for left, right in _pairs(cell_bounds, np.flatnonzero(own)):
            longer = size[right] - size[left]
            met = (ids[left] != ids[right]) & (longer >= 0) & (longer <= allowed_edits(size[right], edits))
            found.append(np.stack([left[met], right[met]]))
        left, right = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
        if len(left):
            yield _compare(cells.column("line"), ids, left, right, edits)


def _compare(lines: pa.ChunkedArray, ids: np.ndarray, left: np.ndarray, right: np.ndarray, edits: int) -> pa.RecordBatch:
    """Links between those pairs of lines that are within the edits allowed, less those that only close a circle."""
    ids, first, same = np.unique(ids, return_index=True, return_inverse=True)
    data, bounds = textblocks.utf8(pa.concat_arrays(lines.chunks).take(pa.array(first)))
    data, at = characters(data, bounds)
    bounds = np.searchsorted(at, bounds)
    sums = textblocks.running_hash(textblocks.mix(data.astype(np.uint64)))
    spans = np.stack([bounds[:-1], np.diff(bounds)], axis=1)
    left, right = np.unique(np.stack([same[left], same[right]]), axis=1)
    # An edit changes the counts of characters by two at most.
    bucket = np.repeat(np.arange(len(ids)) * 64, spans[:, 1]) + (textblocks.mix(data.astype(np.uint64)) & np.uint64(63)).astype(np.int64)
    counts = np.bincount(bucket, minlength=len(ids) * 64).reshape(-1, 64).astype(np.int32)
    sets, kept = Sets(len(ids)), []
    while len(left):
        some, others = left[:STEP], right[:STEP]
        likely = np.abs(counts[some] - counts[others]).sum(axis=1) <= 2 * allowed_edits(spans[some, 1], edits)
        some, others = some[likely], others[likely]
        allowed = allowed_edits(spans[some, 1], edits)
        for most in np.unique(allowed).tolist():
            a, b = some[allowed == most], others[allowed == most]
            close = within_edits(data, spans[a], spans[b], most, sums)
            kept += [(x, y) for x, y in zip(a[close].tolist(), b[close].tolist()) if sets.join(x, y)]
        left, right = left[STEP:], right[STEP:]
        if len(left):
            root = np.array([sets.find(i) for i in range(len(ids))])
            apart = root[left] != root[right]
            left, right = left[apart], right[apart]
    found = ids[np.array(kept, np.int64).reshape(-1, 2)]
    return pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])


def close_lines(docs: DataFrame, edits: int = 1, shortest: int = 40) -> DataFrame:
    """Links (``a``, ``b``) between the hashes of different lines that are within the edits allowed, enough to connect all such lines."""

    def post(batches):
        for block in textblocks.blocks(batches, size=_BYTES):
            data, _, starts, ends, _, _, hashes = _long_lines(block, shortest)
            hashes, first = np.unique(hashes, return_index=True)
            codes, at = characters(data, starts)
            sums = textblocks.running_hash(textblocks.mix(codes.astype(np.uint64)))
            keys, line, own = postings(sums, np.searchsorted(at, starts[first]), np.searchsorted(at, ends[first]), edits)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(hashes[line]), pa.array(own)], ["segment", "line_hash", "own"])

    def lines(batches):
        for block in textblocks.blocks(batches, size=_BYTES):
            data, _, starts, ends, _, _, hashes = _long_lines(block, shortest)
            bit = hashes & (FILTER_BITS - 1)
            met_once = np.flatnonzero((held.value[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1)
            hashes, first = np.unique(hashes[met_once], return_index=True)
            first = met_once[first]
            raw = data.tobytes()
            _, at = characters(data, starts)
            size = np.searchsorted(at, ends[first]) - np.searchsorted(at, starts[first])
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes), pa.array([raw[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist())], pa.binary()), pa.array(size)], ["line_hash", "line", "size"]
            )

    texts, run = docs.select("text"), new_run_dir(docs.sparkSession, "line-cells")
    # Written, as it is read twice: to count the lines of a segment, and to bring them together.
    posted = write_table(texts.mapInArrow(post, "segment long, line_hash long, own boolean"), f"{run}/postings")
    met = meet(posted, "segment", "line_hash", BLOCK, wanted="max(own)").groupBy("cell", "line_hash").agg(F.max("own").alias("own"))
    met = write_table(met, f"{run}/cells")
    held = docs.sparkSession.sparkContext.broadcast(line_filter(met))
    text = texts.mapInArrow(lines, "line_hash long, line binary, size long").join(met.select("line_hash").distinct(), "line_hash", "left_semi")
    text = text.groupBy("line_hash").agg(F.first("line").alias("line"), F.max("size").alias("size"))
    cells = join_split(met, text, "line_hash")
    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(lambda batches: _close_lines(batches, edits), "a long, b long")


def repeated_lines(docs: DataFrame, edits: int = 1, shortest: int = 40) -> DataFrame:
    """The lines of each document that repeat an earlier one: ``doc_id`` and ``line_numbers``, from 0.

    Lines are alike if a chain of lines joins them, each within the edits allowed of the
    next: ``edits`` characters, and one more each time that the shorter of the two reaches
    80, 160, 320 ... characters.  Of lines that are alike, the first one of the
    smallest ``doc_id`` stays.  Lines of fewer than ``shortest`` characters are alike only if
    they are equal: an edit there often changes what they say.  Documents without
    repeated lines, and rows without an id, are left out.  A row that is repeated counts
    once; an id names one text.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null and text is not null")
    run = new_run_dir(docs.sparkSession, "lines")

    def read(batches):
        for block in textblocks.blocks(batches, size=_BYTES):
            _, _, _, _, of_text, number, hashes = _long_lines(block, 1)
            yield pa.RecordBatch.from_arrays([pa.array(hashes), block.column("doc_id").take(pa.array(of_text)), pa.array(number)], ["line_hash", "doc_id", "number"])

    places = write_table(docs.mapInArrow(read, "line_hash long, doc_id long, number long"), f"{run}/places")
    alike = components(close_lines(docs, edits, shortest)).withColumnRenamed("id", "line_hash")
    first = places.groupBy("line_hash").agg(F.min(F.struct("doc_id", "number")).alias("first"), F.count("*").alias("copies"))
    known = first.join(alike, "line_hash", "left").withColumn("component_id", F.coalesce("component_id", "line_hash"))
    known = write_table(known.where("copies > 1 or component_id != line_hash").unionByName(known.where("copies = 1 and component_id = line_hash").join(alike.select("component_id").distinct(), "component_id", "left_semi")), f"{run}/repeated")
    stays = known.groupBy("component_id").agg(F.min("first").alias("stays"))
    of_line = known.select("line_hash", "component_id").join(stays, "component_id").select("line_hash", "stays")
    again = join_split(places, of_line, "line_hash").where(F.struct("doc_id", "number") != F.col("stays"))
    return again.groupBy("doc_id").agg(F.array_sort(F.collect_set("number")).alias("line_numbers"))


def without_lines(docs: DataFrame, repeated: DataFrame) -> DataFrame:
    """``docs`` without the lines in ``repeated``; a document that has nothing but white space left is dropped."""
    numbers = textblocks.free_name(docs, "line_numbers")
    joined = docs.join(repeated.select("doc_id", F.col("line_numbers").alias(numbers)), "doc_id", "left")
    left = F.array_join(F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains(numbers, i.cast("long"))), "\n")
    changed = joined.withColumn("text", F.when(F.col(numbers).isNull(), F.col("text")).otherwise(left))
    return changed.where(F.col(numbers).isNull() | F.col("text").rlike("[^ \\t-\\r]")).select(docs.columns)
