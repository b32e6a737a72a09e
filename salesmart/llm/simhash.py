"""Near-duplicate texts by SimHash fingerprints, linked with pigeonring filtering.

A fingerprint has 64 bits; two are linked if few bits differ. The bits form a ring of
consecutive segments. If two fingerprints differ in at most ``distance`` bits, some chain of
segments keeps every one of its beginnings within a proportional budget of differing bits. With
one segment more than the distance, the chain's first segment is equal and the second differs in
at most one bit, so that one of its halves is equal too. Fingerprints therefore meet by an equal
segment and half of the next one; longer chains then prune pairs before all bits are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.groups import components, paired_blocks, roots, whole_groups, written
from salesmart.llm.texts import extended, text_bytes

SEED = 42
#: Rows of one key that are compared in one piece.
BLOCK_ROWS = 4_000
_SHINGLES_AT_ONCE = 1 << 15


def simhash(text: bytes, width: int = 4) -> int:
    """The 64-bit fingerprint of a text's word shingles; zero without words.

    A-Z count as lower case. Each shingle (repeats included) votes with its XXH64 hash; a bit is
    set if more than half of the hashes have it. A text of fewer words is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    plain = memoryview(b" ".join(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    begins = np.append(0, ends[:-1])
    count = max(1, len(words) - width + 1)
    spans = zip(begins[:count].tolist(), (ends[-count:] - 1).tolist())
    digest, bits = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    hashes = np.fromiter((digest(plain[a:b], SEED) for a, b in spans), np.uint64, count)
    for at in range(0, count, _SHINGLES_AT_ONCE):
        part = hashes[at:at + _SHINGLES_AT_ONCE].astype(">u8").view(np.uint8).reshape(-1, 8)
        bits += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * bits > count).tobytes(), "big")


def add_fingerprints(documents: DataFrame, text: str = "text", width: int = 4, output: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of every whole text as a signed 64-bit number, replacing such a column."""
    documents = documents.drop(output)

    def printed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([simhash(value, width) for value in text_bytes(batch["_text"])], np.uint64)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(values.view(np.int64))],
                                             [*batch.schema.names[:-1], output])

    return documents.withColumn("_text", F.col(text)).mapInArrow(printed, extended(documents.schema, f"{output} long"))


def _segments(distance: int) -> list[tuple[int, int]]:
    """(first bit, number of bits) of each segment of the ring."""
    edges = [round(64 * i / (distance + 1)) for i in range(distance + 2)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _mask(first: int, bits: int) -> int:
    return ((1 << bits) - 1) << first


def link_fingerprints(prints: DataFrame, distance: int = 4, fingerprint: str = "fingerprint") -> DataFrame:
    """Groups of fingerprints that are linked, directly or through others, by at most ``distance`` bits.

    Returns (``fingerprint``, ``root``) for every distinct fingerprint that has a link.
    """
    segments = _segments(distance)
    keys, chains = [], []
    for at, segment in enumerate(segments):
        first, bits = segments[(at + 1) % len(segments)]
        ring = [_mask(*segments[(at + i) % len(segments)]) for i in range(len(segments))]
        for half in (_mask(first, bits // 2), _mask(first + bits // 2, bits - bits // 2)):
            keys.append(_mask(*segment) | half)
            chains.append([sum(ring[:length]) for length in range(2, len(segments))])
    signed = lambda value: value - (1 << 64) if value >> 63 else value
    distinct = prints.select(F.col(fingerprint).alias("print")).where("print is not null").distinct()
    keyed = distinct.select("print", F.posexplode(F.array(*[F.col("print").bitwiseAND(F.lit(signed(k))) for k in keys])))
    keyed = keyed.select("print", F.col("pos").cast("int").alias("chain"), F.xxhash64("pos", "col").alias("key"))
    masks = np.array(chains, np.uint64).reshape(len(keys), -1)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, ["key", "low", "high"]):
            value = table["print"].to_numpy().view(np.uint64)
            chain, part, crossed = (table[name].to_numpy() for name in ("chain", "part", "low"))
            crossed = crossed != table["high"].to_numpy()
            sizes = np.diff(bounds)
            left, right = [], []

            def compare(a: np.ndarray, b: np.ndarray) -> None:
                fits = ~crossed[a] | (part[a] != part[b])
                a, b = a[fits], b[fits]
                for length in range(masks.shape[1]):  # chains of two, three ... segments
                    within = np.bitwise_count((value[a] ^ value[b]) & masks[chain[a], length]) <= length + 1
                    a, b = a[within], b[within]
                near = np.bitwise_count(value[a] ^ value[b]) <= distance
                left.append(a[near])
                right.append(b[near])

            small = np.repeat(np.where(sizes <= 64, bounds[1:], 0), sizes)  # end of each row's group
            for step in range(1, int(sizes[sizes <= 64].max(initial=0))):
                a = np.flatnonzero(np.arange(len(value)) + step < small)
                compare(a, a + step)
            for begin, end in zip(bounds[:-1][sizes > 64], bounds[1:][sizes > 64]):
                for row in range(begin, end - 1):
                    compare(np.full(end - row - 1, row), np.arange(row + 1, end))
            root = roots(len(value), np.concatenate([*left, np.zeros(0, int)]), np.concatenate([*right, np.zeros(0, int)]))
            linked = np.flatnonzero(root != np.arange(len(value)))
            yield pa.RecordBatch.from_arrays([pa.array(value[linked].view(np.int64)), pa.array(value[root[linked]].view(np.int64))], ["a", "b"])

    met = paired_blocks(keyed, "key", "print", BLOCK_ROWS).mapInArrow(link, "a long, b long")
    return components(met).select(F.col("node").alias(fingerprint), "root")


def group_near_duplicates(documents: DataFrame, id_column: str = "doc_id", text: str = "text",
                          width: int = 4, distance: int = 4) -> DataFrame:
    """One row per document: id, ``fingerprint`` (16 hex digits) and ``component_id``.

    The component id is the smallest id that links reach, the document's own included; null ids
    are passed over. Texts without words share fingerprint zero, which links like any other.
    """
    prints = written(add_fingerprints(documents.select(id_column, F.col(text).alias("_source")), "_source", width).drop("_source"))
    groups = link_fingerprints(prints, distance)
    least = prints.groupBy("fingerprint").agg(F.min(id_column).alias("least"))
    least = written(least.join(groups, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint")))
    lowest = least.groupBy("root").agg(F.min("least").alias("component_id"))
    named = least.join(lowest, "root").select("fingerprint", "component_id")
    return (prints.join(named, "fingerprint")
            .select(id_column, F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"))


def keep_one_of_each(documents: DataFrame, id_column: str = "doc_id", text: str = "text",
                     width: int = 4, distance: int = 4) -> DataFrame:
    """The documents without near-duplicates: of each group the row with the smallest id stays.

    Rows with a null id stay only if their group has no other; of repeated rows one stays.
    """
    columns = documents.columns
    rows = written(add_fingerprints(documents, text, width, "_print").withColumn("_row", F.monotonically_increasing_id()))
    groups = link_fingerprints(rows, distance, "_print")
    first = F.min(F.struct(F.col(id_column).isNull(), F.col(id_column), F.col("_row")))
    least = rows.groupBy("_print").agg(first.alias("first")).join(groups, "_print", "left")
    kept = least.groupBy(F.coalesce("root", "_print").alias("root")).agg(F.min("first")["_row"].alias("_row"))
    return rows.join(kept.select("_row"), "_row", "left_semi").select(*columns)
