"""Quality rules: counts of words, symbols and repeats, and a suffix array of each text.

The suffix array is built over the words of a text by prefix doubling. Longest common prefixes
of neighbouring suffixes give the maximal repeated word sequences. The union of their spans and
the longest of them decide whether a text repeats itself too much.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from salesmart.llm.texts import IS_SPACE, RangeHashes, blocks, extended, joined, text_bytes, word_ranges

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_spanned_words", "longest_repeat"]
_IS_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_IS_CHARACTER = ((np.arange(256) & 0xC0) != 0x80) & ~IS_SPACE  # first bytes of code points


def repeat_lengths(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """For each word, the length of the longest sequence from it on that its text holds twice.

    ``words`` are word codes and ``text`` the text number of each, in order.
    """
    count = len(words)
    if not count:
        return np.zeros(0, np.int64)
    ends = np.searchsorted(text, text, side="right")
    order = np.lexsort((words, text))
    fresh = np.ones(count, bool)
    fresh[1:] = (words[order][1:] != words[order][:-1]) | (text[order][1:] != text[order][:-1])
    rank = np.empty(count, np.int64)
    rank[order] = np.maximum.accumulate(np.where(fresh, np.arange(count), 0))  # first place of the group
    levels, width = [rank.copy()], 1
    tied = ~fresh
    tied[:-1] |= ~fresh[1:]
    while tied.any():  # only suffixes that still equal a neighbour are sorted again
        places = np.flatnonzero(tied)
        here = order[places]
        after = np.where(here + width < ends[here], rank[np.minimum(here + width, count - 1)], -1)
        group = rank[here]
        again = np.lexsort((after, group))
        order[places] = here = here[again]
        after, group = after[again], group[again]
        split = np.ones(len(places), bool)
        split[1:] = (group[1:] != group[:-1]) | (after[1:] != after[:-1])
        rank[here] = places[np.maximum.accumulate(np.where(split, np.arange(len(places)), 0))]
        fresh[places] = split
        tied = ~fresh
        tied[:-1] |= ~fresh[1:]
        levels.append(rank.copy())
        width *= 2
    # Common prefix of neighbours in the suffix array, from the longest power of two down.
    left, right = order[:-1].copy(), order[1:].copy()
    common = np.zeros(count - 1, np.int64)
    live = np.flatnonzero(text[left] == text[right])
    for level in range(len(levels) - 1, -1, -1):
        a, b = left[live] + common[live], right[live] + common[live]
        inside = (a < ends[left[live]]) & (b < ends[right[live]])
        same = inside & (levels[level][np.minimum(a, count - 1)] == levels[level][np.minimum(b, count - 1)])
        common[live[same]] += 1 << level
    longest = np.zeros(count, np.int64)
    longest[order[:-1]] = common
    longest[order[1:]] = np.maximum(longest[order[1:]], common)
    return longest


def _spanned(lengths: np.ndarray, least: int) -> np.ndarray:
    """Words inside a repeated sequence of at least ``least`` words, given the repeats' lengths."""
    reach = np.where(lengths >= least, np.arange(len(lengths)) + lengths, 0)
    return np.maximum.accumulate(reach) > np.arange(len(lengths)) if len(lengths) else np.zeros(0, bool)


def _windows(lengths: np.ndarray, width: int) -> np.ndarray:
    """Words inside a window of ``width`` words that its text holds twice."""
    return _spanned(np.where(lengths >= width, width, 0), width)


def _repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def measure(texts: list[bytes], span_words: int) -> np.ndarray:
    """One row of ``MEASURES`` for each text."""
    out = np.zeros((len(texts), len(MEASURES)), np.int64)
    for first, end in blocks(texts):
        data, starts, ends = joined(texts[first:end], b"\n")
        begins, stops = word_ranges(data)
        bounds = np.searchsorted(begins, np.append(starts, ends[-1]))
        sizes = np.diff(bounds)
        codes = RangeHashes(data).of(begins, stops)
        lengths = repeat_lengths(codes, np.repeat(np.arange(end - first), sizes))

        def total(flags: np.ndarray, edges: np.ndarray) -> np.ndarray:
            return np.diff(np.append(0, np.cumsum(flags))[edges])

        edges = np.append(starts, len(data))
        out[first:end, 0] = sizes
        out[first:end, 1] = total(_IS_CHARACTER[data], edges)
        out[first:end, 2] = total(_IS_SYMBOL[data], edges)
        out[first:end, 3] = [_repeated_lines(text) for text in texts[first:end]]
        out[first:end, 4] = total(_windows(lengths, 3), bounds)
        out[first:end, 5] = total(_spanned(lengths, span_words), bounds)
        full = np.flatnonzero(sizes)
        if len(full):
            out[first + full, 6] = np.maximum.reduceat(lengths, bounds[:-1][full])
    return out


def check_repetition(documents: DataFrame, text: str = "text", least_words: int = 50, repeat_percent: int = 50,
                     span_words: int = 8, span_percent: int = 30, longest_percent: int = 10) -> DataFrame:
    """Measure every whole text and decide whether it is kept.

    ``base_failed``: fewer than ``least_words`` words, or more than ``repeat_percent`` of them in
    3-word windows found twice. ``kept``: not so, and at most ``span_percent`` of the words lie in
    repeated sequences of ``span_words`` words or more, and none of these sequences is longer than
    ``longest_percent`` of the text. The two copies of a sequence cover twice its length, so this
    limit decides only below half of ``span_percent``: it finds the one long passage that a text
    holds twice. Columns of the same names are replaced. A null text has no words. Repeated rows stay.
    """
    documents = documents.drop(*MEASURES, "base_failed", "kept")

    def checked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = measure(text_bytes(batch[text]), span_words)
            words, repeats, spanned, longest = (found[:, i] for i in (0, 4, 5, 6))
            failed = (words < least_words) | (100 * repeats > repeat_percent * words)
            kept = ~failed & (100 * spanned <= span_percent * words) & ((longest < span_words) | (100 * longest <= longest_percent * words))
            columns = [*map(pa.array, found.T.copy()), pa.array(failed), pa.array(kept)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns],
                                             [*batch.schema.names, *MEASURES, "base_failed", "kept"])

    measures = "".join(f"{name} long, " for name in MEASURES)
    schema = extended(documents.schema, measures + "base_failed boolean, kept boolean")
    return documents.mapInArrow(checked, schema)
