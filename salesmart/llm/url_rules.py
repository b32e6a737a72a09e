"""URL filter: wildcard rules matched by one bit-parallel automaton.

All glob rules are packed into multiword Shift-And masks, one bit for each pattern character.
A step of the automaton advances every rule over one character of every URL of a block.

In a pattern, ``*`` stands for any run of characters within the host or within one path part
(it does not cross ``/``), ``**`` for any run at all; other characters stand for themselves.
A pattern describes the whole address ``.host/path``; the leading dot lets ``*.net`` match both
``net`` and its subdomains.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.texts import extended


@dataclass(frozen=True)
class Rule:
    """``name`` is reported (null for none); of several matching rules the one of the highest rank decides."""

    name: str | None
    pattern: str
    verdict: str
    rank: int


def prefix_rule(host: str, path: str, verdict: str) -> Rule:
    """A rule for a host with all its subdomains and for paths that start with ``path``.

    Longer rules outrank shorter ones, and every such rule outranks the general wildcards.
    """
    name = f"{host}{path}"
    return Rule(name, f"*.{host}{path}**", verdict, 1_000 + len(name))


class Automaton:
    """Shift-And masks of the patterns, 64 bits a word; a pattern may span words."""

    def __init__(self, patterns: Sequence[str]):
        symbols: list[int] = []
        loops: list[str] = []
        first, last = [], []
        for pattern in patterns:
            parts = pattern.encode()
            first.append(len(symbols))
            symbols.append(-1)  # the state before the first character
            loops.append("")
            at = 0
            while at < len(parts):
                if parts[at:at + 2] == b"**":
                    loops[-1], at = "all", at + 2
                elif parts[at:at + 1] == b"*":
                    loops[-1], at = loops[-1] or "part", at + 1
                else:
                    symbols.append(parts[at])
                    loops.append("")
                    at += 1
            last.append(len(symbols) - 1)
        self.words = max(1, -(-len(symbols) // 64))
        self.start = self._mask(first)
        self.last = last
        self.accepts = np.stack([self._mask([bit]) for bit in last]) if last else np.zeros((0, self.words), np.uint64)
        self.take = np.stack([self._mask([i for i, s in enumerate(symbols) if s == byte]) for byte in range(256)])
        stay = self._mask([i for i, kind in enumerate(loops) if kind])
        self.stay = np.repeat(stay[None], 256, axis=0)
        self.stay[ord("/")] = self._mask([i for i, kind in enumerate(loops) if kind == "all"])

    def _mask(self, bits: Sequence[int]) -> np.ndarray:
        mask = [0] * self.words
        for bit in bits:
            mask[bit // 64] |= 1 << (bit % 64)
        return np.array(mask, np.uint64)

    def match(self, texts: list[bytes]) -> np.ndarray:
        """For each text and pattern, whether the pattern matches the whole text."""
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        order = np.argsort(-lengths, kind="stable")
        ends = np.cumsum(lengths)
        begins = (ends - lengths)[order]
        data = np.frombuffer(b"".join(texts), np.uint8)
        state = np.repeat(self.start[None], len(texts), axis=0)
        active = np.searchsorted(-lengths[order], -np.arange(1, lengths.max(initial=0) + 1), side="right")
        for step, count in enumerate(active):  # the texts that still have a character
            byte = data[begins[:count] + step]
            now = state[:count]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:count] = (moved & self.take[byte]) | (now & self.stay[byte])
        found = ((state[:, None] & self.accepts[None]) != 0).any(axis=2)
        out = np.empty_like(found)
        out[order] = found
        return out


def judge_urls(pages: DataFrame, rules: Sequence[Rule], default: str = "allow", url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to the rows of ``pages``.

    The host runs from the first ``://`` to the next ``/``, ``?``, ``#`` or the end, with A-Z in
    lower case; the path follows it up to ``?``, ``#`` or the end. A null URL and one without
    ``://`` have an empty host and path, match no rule and get the default verdict. Of equally
    ranked rules the first given decides. Input columns of the added names are replaced; rows
    are judged one by one, so repeated rows stay.
    """
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    address = F.coalesce(F.col(url).cast("string"), F.lit(""))
    known = pages.withColumns({
        "path": F.regexp_extract(address, pattern, 2),
        "host": F.translate(F.regexp_extract(address, pattern, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
    }).drop("rule", "verdict")
    ranked = sorted(rules, key=lambda rule: -rule.rank)
    automaton = Automaton([rule.pattern for rule in ranked])
    names = pa.array([rule.name for rule in ranked] + [None], pa.string())
    verdicts = pa.array([rule.verdict for rule in ranked] + [default], pa.string())

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch["host"].to_pylist(), batch["path"].to_pylist())
            found = automaton.match([f".{host}{path}".encode() if host else b"" for host, path in pairs])
            choice = np.where(found.any(axis=1), found.argmax(axis=1) if found.shape[1] else 0, len(ranked))
            columns = [*batch.columns, names.take(pa.array(choice)), verdicts.take(pa.array(choice))]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "rule", "verdict"])

    schema = extended(known.schema, "rule string, verdict string")
    return known.mapInArrow(judged, schema)
