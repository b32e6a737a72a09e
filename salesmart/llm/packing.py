"""Packing token sequences by power-of-two decomposition.

The number of tokens of a document is written in binary, and the document is cut into pieces of
those lengths, longest first; what exceeds the longest sequence fills sequences of that length.
Each piece is a sequence of its own: none crosses documents and none is padded. Sequences of
equal length form a bucket, from which training batches are drawn.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How byte-level BPE vocabularies split text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def load_tokenizer(path: str) -> tiktoken.Encoding:
    """A byte-level BPE encoder from a ``tokenizers`` JSON file, several times as fast as that library.

    Works for vocabularies whose merges are ranked by id. Added tokens are found in texts, as that
    library does; those that take white space with them or only match whole words are refused.
    """
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    vocabulary, tokens = content["model"]["vocab"], content.get("added_tokens", [])
    if any(token.get(option) for token in tokens for option in ("single_word", "lstrip", "rstrip")):
        raise ValueError("added tokens with single_word, lstrip or rstrip are not supported")
    added = {token["content"]: token["id"] for token in tokens}
    # Such files write printable Latin-1 bytes as themselves and the others as characters from 256 on.
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in set(plain)]
    to_byte = {chr(byte): byte for byte in plain} | {chr(256 + i): byte for i, byte in enumerate(others)}
    ranks = {bytes(map(to_byte.get, token)): number for token, number in vocabulary.items()
             if token not in added}
    return tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=added)


#: White space of such length, about a quarter of what the fast encoder's pattern can match at once.
LONG_SPACE = 250_000


def token_ids(path: str) -> Callable[[str], list[int]]:
    """The function that turns a text into token ids by the vocabulary in ``path``.

    Texts with extremely long white space are left to the ``tokenizers`` library itself.
    """
    fast = load_tokenizer(path)
    long_space = re.compile(rf"\s{{{LONG_SPACE}}}")
    slow: list[tokenizers.Tokenizer] = []

    def encoded(text: str) -> list[int]:
        if len(text) < LONG_SPACE or not long_space.search(text):
            return fast.encode(text, allowed_special="all")
        if not slow:
            slow.append(tokenizers.Tokenizer.from_file(path))
        return slow[0].encode(text, add_special_tokens=False).ids

    return encoded


def piece_lengths(tokens: int, longest: int) -> list[int]:
    """Full sequences first, then the binary parts of the rest in falling order."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]


def pack(documents: DataFrame, tokenizer: str, id_column: str = "doc_id", text: str = "text",
         longest: int = 2048, end: int = 1, with_ids: bool = True) -> DataFrame:
    """One row per piece: its document's id, ``start``, ``length``, ``doc_tokens``, ``ids_crc32``,
    ``sequence_id`` and ``offset``, with the token ids in ``ids`` unless ``with_ids`` is false.

    Every document ends with the token ``end``, so that an empty or null text has one token.
    ``longest`` must be a power of two. ``ids_crc32`` is over little-endian 32-bit ids. Repeated
    rows are packed as often as they occur; sequence numbers are unique, but not dense.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    with open(tokenizer, encoding="utf-8"):
        pass  # a wrong path fails here, not in the tasks
    rows = documents.select(F.col(id_column).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = token_ids(tokenizer)
        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.slice(first, 500)
                source, starts, lengths, totals, sums, ids = [], [], [], [], [], []
                for row, value in enumerate(part["text"].to_pylist()):
                    tokens = np.array([*encoded(value), end], "<u4")
                    at = 0
                    for length in piece_lengths(len(tokens), longest):
                        piece = tokens[at:at + length]
                        source.append(row)
                        starts.append(at)
                        lengths.append(length)
                        totals.append(len(tokens))
                        sums.append(zlib.crc32(piece.tobytes()))
                        ids.append(piece if with_ids else None)
                        at += length
                columns = [part["id"].take(pa.array(source, pa.int32())), *(pa.array(c, pa.int64()) for c in (starts, lengths, totals, sums))]
                if with_ids:
                    columns.append(pa.array(ids, pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays(columns, names)

    names = ["id", "start", "length", "doc_tokens", "ids_crc32", *["ids"] * with_ids]
    schema = f"id {rows.schema['id'].dataType.simpleString()}, start long, length long, doc_tokens long, ids_crc32 long"
    return (rows.mapInArrow(cut, schema + ", ids array<int>" * with_ids).withColumnRenamed("id", id_column)
            .withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")}))
