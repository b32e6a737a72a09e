"""Near-duplicate vectors by cosine similarity, found through an inverted multi-index.

The halves of all unit vectors have independent codebooks; the product of both is a grid of
cells, and every vector is filed in its own cell. A query visits cells in the order of their
distance, as the multi-sequence algorithm merges the two sorted codebooks. How many cells it
visits is measured beforehand: enough to find the target share of vectors that are only just
similar enough. Candidates are then verified in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.groups import components, paired_blocks, roots, whole_groups, written

#: Rows of one cell that are compared in one piece.
BLOCK_ROWS = 2_000
#: Vectors whose cells are sought in one go.
FILED_AT_ONCE = 1_000
#: Codewords of a half at most, and the bits that number the cells of an index with as many.
MOST_CODEWORDS, CELL_BITS = 2_048, 22
#: Vectors are indexed for so many lengths at most.
MOST_LENGTHS = 200


@dataclass(frozen=True)
class MultiIndex:
    """Two codebooks, and the number of cells that a query visits."""

    books: tuple[np.ndarray, np.ndarray]
    visits: int

    def cells(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` nearest cells of each vector, nearest first."""
        halves = np.split(vectors, [self.books[0].shape[1]], axis=1)
        distances = [_distances(half, book) for half, book in zip(halves, self.books)]
        orders = [np.argsort(d, axis=1)[:, :count] for d in distances]
        first, second = (np.take_along_axis(d, o, axis=1) for d, o in zip(distances, orders))
        # The n nearest cells pair an i-th with a j-th codeword, where i * j <= n.
        i, j = np.nonzero(np.outer(np.arange(1, first.shape[1] + 1), np.arange(1, second.shape[1] + 1)) <= count)
        nearest = np.argsort(first[:, i] + second[:, j], axis=1, kind="stable")[:, :count]
        return (np.take_along_axis(orders[0], i[nearest], axis=1) * len(self.books[1])
                + np.take_along_axis(orders[1], j[nearest], axis=1)).astype(np.int32)

    def place(self, vector: np.ndarray, cell: int) -> int:
        """How many cells a vector visits until it comes to this one."""
        halves = np.split(vector[None], [self.books[0].shape[1]], axis=1)
        first, second = (_distances(half, book)[0] for half, book in zip(halves, self.books))
        row, column = divmod(int(cell), len(second))
        nearer = np.searchsorted(np.sort(second), first[row] + second[column] - first)
        return int(nearer.sum()) + 1


def _distances(vectors: np.ndarray, book: np.ndarray) -> np.ndarray:
    return (vectors**2).sum(axis=1)[:, None] - 2 * vectors @ book.T + (book**2).sum(axis=1)


def _codebook(vectors: np.ndarray, size: int, rng: np.random.Generator, rounds: int = 10) -> np.ndarray:
    """k-means centres."""
    book = vectors[rng.choice(len(vectors), size, replace=False)]
    for _ in range(rounds):
        nearest = _distances(vectors, book).argmin(axis=1)
        sums = np.zeros_like(book)
        np.add.at(sums, nearest, vectors)
        counts = np.bincount(nearest, minlength=size)[:, None]
        book = np.where(counts > 0, sums / np.maximum(counts, 1), book)
    return book


def fit_index(sample: np.ndarray, rows: int, similarity: float, recall: float, seed: int = 3) -> MultiIndex:
    """Codebooks for ``rows`` vectors from a sample of unit vectors, and the visits that ``recall`` needs.

    The visits are counted on partners drawn at exactly the least similarity, the hardest case.
    """
    rng = np.random.default_rng(seed)
    size = int(np.clip(np.sqrt(rows / 30), 1, min(MOST_CODEWORDS, max(len(sample) // 4, 1))))
    middle = sample.shape[1] // 2
    index = MultiIndex((_codebook(sample[:, :middle], size, rng), _codebook(sample[:, middle:], size, rng)), 1)
    queries = sample[:1_000]
    noise = rng.standard_normal(queries.shape)
    noise -= (noise * queries).sum(axis=1, keepdims=True) * queries
    noise /= np.maximum(np.linalg.norm(noise, axis=1, keepdims=True), 1e-12)
    partners = similarity * queries + np.sqrt(1 - similarity**2) * noise
    visits = [index.place(*pair) for pair in zip(queries, index.cells(partners, 1)[:, 0])]
    return MultiIndex(index.books, int(np.quantile(visits, recall, method="higher")))


def _vectors(values: list[bytes], kind: type = np.float64) -> np.ndarray:
    return np.frombuffer(b"".join(values), kind).reshape(len(values), -1)


def _unit_vectors(rows: DataFrame) -> DataFrame:
    """``vector``: the embedding as a unit vector in bytes, or null where it can't be compared."""
    def scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[bytes | None] = []
            for values in batch["embedding"]:
                vector = np.array(values.as_py() or [], np.float64)  # null components become NaN
                scale = np.abs(vector).max(initial=0)
                good = np.isfinite(vector).all() and scale > 0
                vector = vector / scale if good else vector
                out.append((vector / np.linalg.norm(vector)).tobytes() if good else None)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(out, pa.binary())], ["id", "vector"])

    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(scaled, f"id {id_type}, vector binary")


def _link_cells(similarity: float):
    """Compares each cell's own vectors with each other and with the queries that visit the cell."""
    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, ["cell", "low", "high"]):
            row, home, cell, part, weight = (table[n].to_numpy() for n in ("row", "home", "cell", "part", "copies"))
            low, high = table["low"].to_numpy(), table["high"].to_numpy()
            all_vectors, all_visited = table["vector"].to_pylist(), table["visited"].to_pylist()
            left, right = [np.zeros(0, int)], [np.zeros(0, int)]

            def compare(a: np.ndarray, b: np.ndarray, same: bool = False) -> None:
                """Links of residents ``b`` with ``a``; ``same``: each pair of one set once."""
                if not len(a) or not len(b):
                    return
                i, j = np.nonzero(vectors[a - begin] @ vectors[b - begin].T >= similarity)
                i, j = (i[i < j], j[i < j]) if same else (i, j)
                i, j = a[i], b[j]
                # A visitor whose own cell the resident visits as well meets it there, too.
                once = (home[i] == home[j]) | (home[i] > home[j])
                rest = np.flatnonzero(~once)
                once[rest] = (visited[j[rest] - begin] != home[i[rest]][:, None]).all(axis=1)
                left.append(i[once])
                right.append(j[once])

            for begin, end in zip(bounds[:-1], bounds[1:]):
                here = np.arange(begin, end)
                vectors, visited = _vectors(all_vectors[begin:end]), _vectors(all_visited[begin:end], np.int32)
                resident = home[here] == cell[here]
                own, guests = here[resident], here[~resident]
                if low[begin] == high[begin]:
                    compare(own, own, same=True)
                    compare(guests, own)
                else:
                    one, two = part[own] == low[begin], part[own] == high[begin]
                    compare(own[one], own[two])
                    compare(guests[part[guests] == low[begin]], own[two])
                    compare(guests[part[guests] == high[begin]], own[one])
            a, b = np.concatenate(left), np.concatenate(right)
            links = np.bincount(a, weight[b], len(row)) + np.bincount(b, weight[a], len(row))
            root = roots(len(row), a, b)
            found = np.flatnonzero(links)
            yield pa.RecordBatch.from_arrays([pa.array(row[found]), pa.array(row[root[found]]), pa.array(links[found].astype(np.int64))], ["a", "b", "links"])

    return linked


def link_vectors(embeddings: DataFrame, id_column: str = "vec_id", vector: str = "embedding",
                 similarity: float = 0.95, recall: float = 0.98, sample: int = 10_000) -> DataFrame:
    """One row per vector: id, ``n_links``, ``component_id`` and ``kept``.

    Two vectors are linked if their cosine is at least ``similarity``. ``component_id`` is the
    smallest id that links reach; a vector is kept if that is its own. Vectors that are null,
    empty, zero or hold null or non-finite components link with nothing, others only with vectors
    of their length. Equal vectors are compared once and counted as often as they occur. Each
    length has its own index, with codebooks fitted on at most ``sample`` vectors; all vectors are
    indexed and all are queries. Lengths of few vectors are a single cell.
    """
    given = embeddings.select(F.col(id_column).alias("id"), F.col(vector).cast("array<double>").alias("embedding"))
    rows = written(_unit_vectors(given))
    # ``row`` names a distinct vector; the tables hold each of them once, with its number of copies.
    distinct = written(rows.where("vector is not null").groupBy("vector")
                       .agg(F.count(F.lit(1)).alias("copies"), F.min("id").alias("least"))
                       .withColumn("row", F.monotonically_increasing_id()))
    width = F.octet_length("vector")
    lengths = distinct.groupBy(width.alias("width")).count().orderBy(F.desc("count"), "width").limit(MOST_LENGTHS).collect()
    indexes: dict[int, tuple[int, MultiIndex]] = {}
    for number, length in enumerate(lengths):
        if number == 0 or length["count"] > BLOCK_ROWS:
            chosen = distinct.select("vector").where(width == length["width"]).orderBy(F.xxhash64("vector")).limit(sample).toArrow()
            index = fit_index(_vectors(chosen["vector"].to_pylist()), length["count"], similarity, recall)
            indexes[length["width"]] = number << CELL_BITS, index

    def filed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = pc.binary_length(batch["vector"]).to_numpy()
            for width in np.unique(widths):
                same = batch.filter(pa.array(widths == width))
                for begin in range(0, len(same), FILED_AT_ONCE):
                    part = same.slice(begin, FILED_AT_ONCE)
                    cells = np.full((len(part), 1), -width, np.int32)
                    if width in indexes:
                        first, index = indexes[width]
                        cells = first + index.cells(_vectors(part["vector"].to_pylist()), index.visits)
                    yield pa.RecordBatch.from_arrays([
                        part["row"], part["vector"], part["copies"], pa.array(cells[:, 0]),
                        pa.array([line.tobytes() for line in cells], pa.binary()), pa.array(list(cells), pa.list_(pa.int32())),
                    ], ["row", "vector", "copies", "home", "visited", "cells"])

    visits = (distinct.select("row", "vector", "copies")
              .mapInArrow(filed, "row long, vector binary, copies long, home int, visited binary, cells array<int>")
              .withColumn("cell", F.explode("cells")).drop("cells"))
    found = written(paired_blocks(visits, "cell", "row", BLOCK_ROWS)
                    .mapInArrow(_link_cells(similarity), "a long, b long, links long"))
    links = found.groupBy(F.col("a").alias("row")).agg(F.sum("links").alias("links"))
    classes = (distinct.join(links, "row", "left").join(components(found).withColumnRenamed("node", "row"), "row", "left")
               .withColumn("root", F.coalesce("root", "row")))
    classes = written(classes.select("vector", "root", "least", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    lowest = classes.groupBy("root").agg(F.min("least").alias("component_id"))
    named = classes.join(lowest, "root").select("vector", "n_links", "component_id")
    return rows.join(named, "vector", "left").select(
        F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.when(F.col("vector").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"),
    ).withColumn("kept", F.col(id_column).eqNullSafe(F.col("component_id")))
