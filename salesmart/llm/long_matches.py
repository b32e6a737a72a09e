"""Exact removal of long repeated passages, with a run-length compressed Burrows-Wheeler index.

Equal passages are brought together first: every window of ``length`` bytes has an anchor, its
smallest hashed k-gram, which depends on the window's bytes alone. Stretches of text around
anchors that occur more than once are sent to the anchor's partition.

There, a suffix array and the Burrows-Wheeler transform are built over the stretches that differ.
Repetitive text gives few runs of equal characters, and only at the ends of runs is the common
prefix of neighbouring suffixes measured. Reading the text from left to right then yields the
matching statistics, the longest match of each position with any other: within a run the match
of the next position is one byte shorter. Matches of the full length mark the bytes to remove.

An anchor may stand in any number of different surroundings. If these exceed what one index may
hold, they are split by more of the bytes that equal windows share, in further rounds.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.groups import written
from salesmart.llm.texts import BLOCK_BYTES, RangeHashes, blocks, extended, joined, mixed, text_bytes

#: Bytes of an anchor.
ANCHOR = 32
#: A byte that UTF-8 text never holds; it ends every stretch and sorts last.
STOP = b"\xff"
#: Bits of the filter that tells which anchors occur more than once; false hits cost only time.
FILTER_BITS = 26
#: Bytes that one index covers, unless a single anchor has more.
INDEX_BYTES = 1 << 21
#: Bytes of different stretches with one anchor from which on they are split.
SPLIT_BYTES = 1 << 23
#: A stretch of text ``start``, ``size`` and what it is grouped by. Its windows have ``low`` to
#: ``high`` - 1 bytes before the anchor, which is ``at`` bytes from the start. ``several``: known to
#: be repeated as a whole. Without ``stretch`` the row is a settled span.
STRETCH = ("k0 long, k1 long, start long, size long, anchor long, kind long, several boolean, stretch binary, "
           "at long, low long, high long")


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each run of ``width`` values."""
    done = 1
    while 2 * done <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    return np.minimum(values[:len(values) - (width - done)], values[width - done:]) if done < width else values


def anchored(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Stretches of windows that share an anchor: the data, and for each stretch its text, the start
    in it, its first and end byte in the data, the bytes before the anchor, and the anchor's hash."""
    data, starts, ends = joined(texts, STOP)
    hashes = RangeHashes(data).windows(ANCHOR)
    place = np.arange(len(hashes), dtype=np.uint64)
    hashes = mixed(hashes)
    low = np.uint64(0xFFFFFFFF)
    nearest = _smallest((hashes & ~low) | place, length - ANCHOR + 1) & low if len(data) >= length else place[:0]
    counts = np.maximum(ends - starts - length + 1, 0)  # windows of each text
    text = np.repeat(np.arange(len(texts)), counts)
    window = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts) + starts[text]
    anchor = nearest[window].astype(np.int64)
    fresh = np.ones(len(window), bool)
    fresh[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(fresh)
    last = np.append(first[1:], len(window))[:len(first)] - 1
    return data, text[first], window[first] - starts[text[first]], window[first], window[last] + length, anchor[first] - window[first], hashes[anchor[first]]


def suffix_array(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sorted starts of all suffixes of the stretches in ``data``; ``ends`` gives each byte's stretch end.

    Stretches are followed by at least eight ``STOP`` bytes, which are no suffixes. Equal
    suffixes are ordered by their place.
    """
    padded = np.append(data, np.full(8, 255, np.uint8))
    key = np.zeros(len(data), np.uint64)
    for byte in range(8):
        key = (key << np.uint64(8)) | padded[byte:byte + len(data)]
    own = np.flatnonzero(data != 255)
    order = own[np.argsort(key[own])]
    fresh = np.ones(len(order), bool)
    fresh[1:] = key[order[1:]] != key[order[:-1]]
    rank = np.arange(len(data), dtype=np.uint64) + np.uint64(len(data))  # past the end: by place
    rank[order] = np.maximum.accumulate(np.where(fresh, np.arange(len(order)), 0))
    width = 8
    while True:
        tied = ~fresh
        tied[:-1] |= ~fresh[1:]
        places = np.flatnonzero(tied)
        if not len(places):
            return order
        here = order[places]
        pair = (rank[here] << np.uint64(32)) | rank[np.minimum(here + width, ends[here])]
        again = np.argsort(pair)
        pair, here = pair[again], here[again]
        order[places] = here
        split = np.ones(len(places), bool)
        split[1:] = pair[1:] != pair[:-1]
        fresh[places] = split
        rank[here] = places[np.maximum.accumulate(np.where(split, np.arange(len(places)), 0))]
        width *= 2


def matching_statistics(data: np.ndarray, ends: np.ndarray, longest: int) -> np.ndarray:
    """For each byte the length of the longest match that starts there and at any other place."""
    order = suffix_array(data, ends)
    out = np.zeros(len(data), np.int64)
    if len(order) < 2:
        return out
    before = data[order - 1]  # the Burrows-Wheeler transform; the byte before a stretch is a STOP
    edge = np.flatnonzero((before[1:] != before[:-1]) | (before[1:] == 255))  # between two runs
    upper, lower = order[edge], order[edge + 1]
    hashes, common = RangeHashes(data), np.zeros(len(edge), np.int64)
    limit = np.minimum(ends[upper] - upper, ends[lower] - lower)
    step = 1 << int(longest).bit_length()
    while step:  # common prefixes at the run ends, by bisection over hashes
        tried = common + step
        fits = np.flatnonzero(tried <= limit)
        a, b, size = upper[fits], lower[fits], tried[fits]
        same = fits[hashes.of(a, a + size) == hashes.of(b, b + size)]
        common[same] += step
        step //= 2
    for place in (upper, lower):  # matches with the next and with the previous suffix
        reach = np.zeros(len(data), np.int64)
        reach[place] = place + common
        out = np.maximum(out, np.maximum.accumulate(reach) - np.arange(len(data)))
    return np.where(data != 255, np.maximum(out, 0), 0)


def _text_key(text: str) -> list[Column]:
    value = F.coalesce(F.col(text), F.lit(""))
    return [F.xxhash64(value).alias("k0"), F.xxhash64(value, F.lit(1)).alias("k1")]


def _repeated_anchors(texts: DataFrame, length: int) -> np.ndarray:
    """A filter of fixed size that holds all anchors that occur more than once."""
    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = text_bytes(batch["text"])
            for first, end in blocks(values, 4 * BLOCK_BYTES):
                part = values[first:end]
                found = [anchored(part[a:b], length)[-1] for a, b in blocks(part)]
                keys, counts = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], ["anchor", "n"])

    repeated = (texts.mapInArrow(anchors, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1")
                .select(F.col("anchor").bitwiseAND(F.lit((1 << FILTER_BITS) - 1)).alias("slot")))
    words = (repeated.groupBy(F.shiftright("slot", 6).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits")).toArrow())
    bits = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    bits[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return bits


def _partial_matches(stretches: pa.Table, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Repeated spans inside different stretches: the stretch's row, first and end byte in it."""
    data, first, stop = joined(stretches["stretch"].to_pylist(), STOP * 8)
    ends = np.zeros(len(data), np.int64)
    ends[data != 255] = np.repeat(stop, stop - first)
    hit = matching_statistics(data, ends, int((stop - first).max())) >= length
    edge = np.flatnonzero(np.diff(hit.astype(np.int8), prepend=0, append=0))
    owner = np.searchsorted(first, edge[::2], side="right") - 1
    return owner, edge[::2] - first[owner], edge[1::2] - 1 + length - first[owner]


def _stretch_rows(columns: list) -> pa.RecordBatch:
    """Rows as in ``STRETCH``; columns left out at the end are null."""
    fields = [field.split() for field in STRETCH.split(", ")]
    types = {"long": pa.int64(), "boolean": pa.bool_(), "binary": pa.binary()}
    columns = columns + [None] * (len(fields) - len(columns))
    return pa.RecordBatch.from_arrays([
        pa.nulls(len(columns[0]), types[kind]) if values is None else pa.array(values, types[kind])
        for values, (_, kind) in zip(columns, fields)], [name for name, _ in fields])


def _halves(kinds: pa.Table, length: int) -> Iterator[pa.RecordBatch]:
    """Splits stretches of one anchor by the bytes before it: windows with few and with many of them.

    Each half has more bytes that all its windows hold, and is grouped by these. Equal windows have
    equally many bytes before the anchor, so they meet again.
    """
    data, first, stop = joined(kinds["stretch"].to_pylist(), STOP)
    hashes, raw = RangeHashes(data), data.tobytes()
    k0, k1, start, at, low, high = (kinds[name].to_numpy() for name in ("k0", "k1", "start", "at", "low", "high"))
    several = ~kinds["single"].to_numpy(zero_copy_only=False)
    middle = (low + high) // 2
    for low, high in ((low, middle), (middle, high)):
        least, most = np.maximum(at - (stop - first - length), low), np.minimum(at, high - 1)
        rows = np.flatnonzero(least <= most)
        place = (first + at)[rows]
        begin, end = place - most[rows], place - least[rows] + length
        shared = hashes.of(place - low[rows], place - high[rows] + 1 + length)
        yield _stretch_rows([
            k0[rows], k1[rows], start[rows] + begin - first[rows], end - begin, shared.view(np.int64), hashes.of(begin, end).view(np.int64),
            several[rows], [raw[a:b] for a, b in zip(begin.tolist(), end.tolist())], most[rows], low[rows], high[rows]])


def _repeated_spans(batches: Iterator[pa.RecordBatch], length: int, index_bytes: int, split_bytes: int) -> Iterator[pa.RecordBatch]:
    """Spans of texts that are covered by repeated windows, from stretches sorted by anchor and kind.

    Settled spans pass through. Equal stretches are next to each other and are repeated as a whole.
    One of each kind is kept for the index, which finds shorter matches between stretches that
    differ. Where too many differ, they are returned in halves, for another round.
    """
    def spans(rows: pa.Table, begin: np.ndarray, end: np.ndarray) -> pa.RecordBatch:
        start = rows["start"].to_numpy()
        found = np.stack([rows["k0"].to_numpy(), rows["k1"].to_numpy(), start + begin, end - begin])
        return _stretch_rows(list(np.unique(found, axis=1)))

    def indexed(kinds: pa.Table) -> Iterator[pa.RecordBatch]:
        """Looks into the anchors that have several kinds, one of them found once."""
        single = kinds["single"].to_numpy(zero_copy_only=False)
        _, group, size = np.unique(kinds["anchor"].to_numpy(), return_inverse=True, return_counts=True)
        open_groups = (size > 1) & (np.bincount(group, single) > 0)
        kinds = kinds.filter(pa.array(open_groups[group]))
        if len(kinds):
            row, begin, end = _partial_matches(kinds, length)
            own = kinds["single"].to_numpy(zero_copy_only=False)[row]
            if own.any():
                yield spans(kinds.take(pa.array(row[own])), begin[own], end[own])

    def kinds_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch | None, pa.Table]]:
        """Spans of the equal stretches, and one row of each kind."""
        rest, again = None, False  # the last row so far, and whether it equals the one before
        for batch in batches:
            table = pa.Table.from_batches([batch])
            done = table.filter(pc.is_null(table["stretch"]))
            if len(done):
                yield spans(done, np.zeros(len(done), np.int64), done["size"].to_numpy()), done.slice(0, 0)
            table = table.filter(pc.is_valid(table["stretch"]))
            table = table if rest is None else pa.concat_tables([rest, table])
            if not len(table):
                continue
            anchor, kind = table["anchor"].to_numpy(), table["kind"].to_numpy()
            same = np.concatenate([[again], (anchor[1:] == anchor[:-1]) & (kind[1:] == kind[:-1])])
            yield settled(table.slice(0, len(table) - 1), same[:-1], same[1:])
            rest, again = table.slice(len(table) - 1), bool(same[-1])
        if rest is not None:
            yield settled(rest, np.array([again]), np.array([False]))

    def settled(table: pa.Table, before: np.ndarray, after: np.ndarray) -> tuple[pa.RecordBatch | None, pa.Table]:
        repeated = table.filter(pa.array(before | after))
        single = ~after & ~table["several"].to_numpy(zero_copy_only=False)
        kinds = table.append_column("single", pa.array(single)).filter(pa.array(~before))
        return (spans(repeated, np.zeros(len(repeated), np.int64), repeated["size"].to_numpy()) if len(repeated) else None), kinds

    held: list[pa.Table] = []
    split = None  # the anchor whose stretches are being split
    for whole, kinds in kinds_of(batches):
        if whole is not None:
            yield whole
        if split is not None and len(kinds):
            more = int(np.searchsorted(kinds["anchor"].to_numpy(), split, side="right"))
            if more:
                yield from _halves(kinds.slice(0, more), length)
            kinds = kinds.slice(more)
            split = None if len(kinds) else split
        if not len(kinds):
            continue
        held.append(kinds)
        if sum(table["stretch"].nbytes for table in held) >= index_bytes:
            table = pa.concat_tables(held)
            anchor = table["anchor"].to_numpy()
            cut = int(np.searchsorted(anchor, anchor[-1]))  # the last anchor may go on
            yield from indexed(table.slice(0, cut))
            held = [table.slice(cut)]
            if held[0]["stretch"].nbytes >= split_bytes and pc.min(pc.subtract(held[0]["high"], held[0]["low"])).as_py() > 1:
                yield from _halves(held.pop(), length)
                split = anchor[-1]
    if held:
        yield from indexed(pa.concat_tables(held))


def find_repeated_spans(documents: DataFrame, text: str = "text", length: int = 200) -> DataFrame:
    """For each distinct text (``k0``, ``k1``) the ``spans`` (begin, end) that repeated windows cover.

    A window of ``length`` bytes is repeated if the same bytes also start at any other place of
    the corpus, in the same text or in another.
    """
    if length < 2 * ANCHOR:
        raise ValueError(f"passages need at least {2 * ANCHOR} bytes")
    texts = documents.select(*_text_key(text), F.col(text).alias("text"))
    shared = documents.sparkSession.sparkContext.broadcast(_repeated_anchors(texts, length))

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeated = shared.value
        for batch in batches:
            values, k0, k1 = text_bytes(batch["text"]), batch["k0"].to_numpy(), batch["k1"].to_numpy()
            for a, b in blocks(values):
                data, row, start, first, end, at, anchor = anchored(values[a:b], length)
                slot = anchor & np.uint64((1 << FILTER_BITS) - 1)  # low bits: anchors are small by choice
                keep = np.flatnonzero((repeated[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1))
                kind = RangeHashes(data).of(first[keep], end[keep])
                _, one, same, copies = np.unique(kind, return_index=True, return_inverse=True, return_counts=True)
                # What a block holds twice is settled there; only one of each kind goes to the anchor's partition.
                settled = keep[copies[same] > 1]
                sent, raw = keep[one], data.tobytes()
                rows = np.concatenate([settled, sent])
                texts = [None] * len(settled) + [raw[x:y] for x, y in zip(first[sent].tolist(), end[sent].tolist())]
                key = np.concatenate([k0[row[settled] + a], anchor[sent].view(np.int64)])
                yield _stretch_rows([
                    k0[row[rows] + a], k1[row[rows] + a], start[rows], (end - first)[rows], key,
                    np.concatenate([np.zeros(len(settled), np.int64), kind[one].view(np.int64)]),
                    np.concatenate([np.ones(len(settled), bool), copies > 1]), texts,
                    at[rows], np.zeros(len(rows), np.int64), np.full(len(rows), length - ANCHOR + 1)])

    limits = INDEX_BYTES, SPLIT_BYTES
    rows, settled = texts.mapInArrow(stretches, STRETCH), []
    while not settled or not rows.isEmpty():
        done = written(rows.repartition("anchor").sortWithinPartitions("anchor", "kind")
                       .mapInArrow(lambda batches: _repeated_spans(batches, length, *limits), STRETCH))
        settled.append(done.where("stretch is null").select("k0", "k1", F.col("start").alias("begin"), (F.col("start") + F.col("size")).alias("end")))
        rows = done.where("stretch is not null")
    found = reduce(DataFrame.union, settled)
    return found.groupBy("k0", "k1").agg(F.collect_set(F.struct("begin", "end")).alias("spans"))


def _rest(text: bytes, spans: list[dict] | None, whole_characters: bool = False) -> tuple[bytes, int]:
    """The bytes outside the spans, and how many runs were cut out."""
    kept, at, runs = [], 0, 0
    for begin, end in sorted((span["begin"], span["end"]) for span in spans or []):
        if whole_characters:  # all bytes but the first of a character are 10xxxxxx
            while begin > 0 and text[begin] & 0xC0 == 0x80:
                begin -= 1
            while end < len(text) and text[end] & 0xC0 == 0x80:
                end += 1
        if begin > at or not runs:
            kept.append(text[at:begin])
            runs += 1
        at = max(at, end)
    return b"".join([*kept, text[at:]]), runs


def remove_repeated_passages(documents: DataFrame, text: str = "text", length: int = 200,
                             whole_characters: bool = False) -> DataFrame:
    """Cut every byte out of the texts that a repeated window of ``length`` bytes covers.

    The text is replaced by ``kept`` (the remaining bytes, binary); ``n_bytes``, ``n_removed`` and
    ``n_spans`` are added, and replace columns of these names. All occurrences go, the first
    included, as judged on the input. A null text counts as empty; repeated rows stay. With
    ``whole_characters``, a character that a cut goes through goes as well, so that the rest is text.
    """
    added = ["kept", "n_bytes", "n_removed", "n_spans"]
    k0, k1 = _text_key("_text")
    rows = documents.drop(*[name for name in added if name != text]).withColumnRenamed(text, "_text")
    others = [name for name in rows.columns if name != "_text"]
    spans = written(find_repeated_spans(documents, text, length))
    joined_rows = rows.withColumns({"k0": k0, "k1": k1}).join(spans, ["k0", "k1"], "left").select(*others, "_text", "spans")
    schema = extended(rows.select(*others).schema, "kept binary, n_bytes long, n_removed long, n_spans long")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = text_bytes(batch["_text"])
            found = [_rest(value, spans, whole_characters) for value, spans in zip(texts, batch["spans"].to_pylist())]
            sizes = [len(value) for value in texts]
            yield pa.RecordBatch.from_arrays([
                *batch.columns[:-2], pa.array([rest for rest, _ in found], pa.binary()), pa.array(sizes, pa.int64()),
                pa.array([size - len(rest) for size, (rest, _) in zip(sizes, found)], pa.int64()),
                pa.array([runs for _, runs in found], pa.int64())], schema.names)

    return joined_rows.mapInArrow(cut, schema)
