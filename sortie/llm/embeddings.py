"""Near-duplicate embedding vectors by exact cosine similarity.

Vectors are turned so that the directions in which they differ most come first.
Near vectors then lie in equal or neighbouring cells of a coarse grid over the
leading directions, and only tiles of such cells are compared. Inside a tile the
products of the leading dimensions are summed first; the norms of what is left
bound the rest, and pairs that cannot reach the threshold any more are dropped.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortie.llm.components import components
from sortie.llm.storage import stored, table

THRESHOLD = 0.95
# Vectors the directions are taken from, drawn by a hash of their ids. They only
# order the work: any directions give the same links.
SAMPLE = 20_000
GRID_DIMENSIONS = 3
TILE = 4_096
ROWS = 512
_SLACK = 1e-9


def _directions(classes: DataFrame) -> np.ndarray:
    """Orthonormal directions, those of the greatest variance first."""
    sample = classes.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).select("embedding").toArrow()["embedding"].to_pylist()
    x = np.array(sample, float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    return np.linalg.eigh(np.cov(x.T, bias=True).reshape(x.shape[1], x.shape[1]))[1][:, ::-1]


def _unit(vectors: pa.Array) -> np.ndarray:
    x = np.asarray(vectors.flatten(), float).reshape(len(vectors), -1)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _cells(x: np.ndarray, directions: np.ndarray, width: float) -> np.ndarray:
    return np.floor(x @ directions[:, :GRID_DIMENSIONS] / width).astype(np.int64)


def _linked(a: np.ndarray, b: np.ndarray, directions: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(rows, columns, matrix): which of ``a`` and ``b`` are linked at all, and
    the links between them."""
    rows, columns = np.arange(len(a)), np.arange(len(b))
    turned_a, turned_b = a @ directions, b @ directions
    done, total = 0, np.zeros((len(a), len(b)))
    for until in (8, 16, 32):
        if until >= a.shape[1] or not len(rows) or not len(columns):
            break
        total += turned_a[rows, done:until] @ turned_b[columns, done:until].T
        rest = np.outer(np.linalg.norm(turned_a[rows, until:], axis=1), np.linalg.norm(turned_b[columns, until:], axis=1))
        open_ = total + rest >= threshold - _SLACK
        keep_rows, keep_columns = open_.any(1), open_.any(0)
        rows, columns, total, done = rows[keep_rows], columns[keep_columns], total[np.ix_(keep_rows, keep_columns)], until
    return rows, columns, a[rows] @ b[columns].T >= threshold


def _ties(links: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> list[tuple[int, int]]:
    """Edges that connect what the links connect, at most one a node."""
    label = np.minimum(rows, np.where(links, columns, np.iinfo(np.int64).max).min(1, initial=np.iinfo(np.int64).max))
    while True:
        other = np.where(links, label[:, None], np.iinfo(np.int64).max).min(0, initial=np.iinfo(np.int64).max)
        new = np.minimum(label, np.where(links, other, np.iinfo(np.int64).max).min(1, initial=np.iinfo(np.int64).max))
        if (new == label).all():
            break
        label = new
    return [*zip(rows.tolist(), label.tolist()), *((c, o) for c, o in zip(columns.tolist(), other.tolist()) if o != np.iinfo(np.int64).max)]


def near_duplicates(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Links between ``vectors`` (vec_id, embedding) of cosine ``threshold`` or more.

    Returns per row ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest vec_id reachable) and ``kept`` (it is the smallest
    itself). Vectors that are null, empty, zero, or hold null or non-finite
    components link with nothing; vectors of different lengths never link.
    """
    vectors = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    usable = F.expr("coalesce(size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) <= 1e150) and exists(embedding, x -> abs(x) >= 1e-150), false)")
    vectors = vectors.withColumn("class", F.when(usable, F.sha2(F.array_join(F.expr("transform(embedding, x -> x + 0D)"), ","), 256)))
    classes = stored(
        vectors.where("class is not null").groupBy("class").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), F.first("embedding").alias("embedding")), "embeddings"
    )
    found = None
    for r in classes.select(F.size("embedding").alias("n")).distinct().orderBy("n").collect():
        part = _links_of_one_length(classes.where(F.size("embedding") == r["n"]), threshold)
        found = part if found is None else found.union(part)
    own = vectors.select("vec_id", "class")
    if found is None:
        return own.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    found = stored(found, "embeddings")
    # Links of a class with itself are its copies.
    counts = found.where("tie is null").groupBy("vec_id").agg(F.sum("links").alias("links"))
    component = components(found.where("tie is not null").select("vec_id", "tie")).select(F.col("node").alias("vec_id"), "component")
    classes = classes.join(counts, "vec_id", "left").join(component, "vec_id", "left").select(
        "class", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "vec_id").alias("component")
    )
    return own.join(classes, "class", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id")
    ).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def _links_of_one_length(classes: DataFrame, threshold: float) -> DataFrame:
    """Rows (vec_id, links, null) with parts of link counts and (vec_id, null,
    tie) with edges between linked classes."""
    directions = _directions(classes)
    # Unit vectors of this cosine lie at most so far apart in any direction.
    width = float(np.sqrt(max(2 - 2 * threshold, 0)) + 1e-6)

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                found = _cells(_unit(batch.column("embedding")), directions, width)
                yield pa.RecordBatch.from_arrays([pa.array(found.tolist(), pa.list_(pa.int64()))], ["cell"])

    # The grid over unit vectors has a fixed number of cells, whatever the input.
    grid = classes.select("embedding").mapInArrow(cells, "cell array<long>").groupBy("cell").count().orderBy("cell").collect()
    tiles = {tuple(r["cell"]): -(-r["count"] // TILE) for r in grid}
    first = dict(zip(tiles, np.concatenate([[0], np.cumsum(list(tiles.values()))]).tolist()))

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each vector once for every pair of tiles it has part in."""
        for batch in batches:
            if not len(batch):
                continue
            cell = _cells(_unit(batch.column("embedding")), directions, width)
            ids = np.asarray(batch.column("vec_id"))
            for at in np.unique(cell, axis=0):
                mine = np.flatnonzero((cell == at).all(1))
                key = tuple(at.tolist())
                tile = first[key] + (ids[mine] * 0x9E3779B1 >> 16) % tiles[key]
                for step in product((-1, 0, 1), repeat=len(key)):
                    near = tuple(a + b for a, b in zip(key, step))
                    for other in range(first.get(near, 0), first.get(near, 0) + tiles.get(near, 0)):
                        part = batch.take(pa.array(mine))
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.minimum(tile, other)), pa.array(np.maximum(tile, other)), pa.array(tile), *part.columns], ["a", "b", "tile", *part.schema.names]
                        )

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(a: int, b: int, parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows = pa.Table.from_batches(parts).combine_chunks()
            ids, copies, tile, x = np.asarray(rows["vec_id"]), np.asarray(rows["copies"]), np.asarray(rows["tile"]), _unit(rows["embedding"].combine_chunks())
            left, right = np.flatnonzero(tile == a), np.flatnonzero(tile == b)
            counts, ties = np.zeros(len(ids), np.int64), []
            for start in range(0, len(left), ROWS):
                some = left[start : start + ROWS]
                r, c, linked = _linked(x[some], x[right], directions, threshold)
                r, c = some[r], right[c]
                if a == b:
                    linked &= r[:, None] != c[None, :]
                if linked.any():
                    counts[r] += linked @ copies[c]
                    if a != b:
                        counts[c] += copies[r] @ linked
                    ties += _ties(linked, ids[r], ids[c])
            some = np.flatnonzero(counts)
            ties = np.array([t for t in ties if t[0] != t[1]], np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([ids[some], ties[:, 0]])), pa.array([*counts[some].tolist(), *[None] * len(ties)], pa.int64()), pa.array([*[None] * len(some), *ties[:, 1].tolist()], pa.int64())],
                ["vec_id", "links", "tie"],
            )

        key, parts = None, []
        for batch in batches:
            if not len(batch):
                continue
            pair = np.stack([np.asarray(batch.column("a")), np.asarray(batch.column("b"))], 1)
            cuts = [0, *(np.flatnonzero((pair[1:] != pair[:-1]).any(1)) + 1).tolist(), len(pair)]
            for x, y in zip(cuts[:-1], cuts[1:]):
                now = tuple(pair[x].tolist())
                if now != key and parts:
                    yield from links(*key, parts)
                    parts = []
                key = now
                parts.append(batch.slice(x, y - x))
        if parts:
            yield from links(*key, parts)

    return (
        classes.select("vec_id", "copies", "embedding")
        .mapInArrow(dealt, "a long, b long, tile long, vec_id long, copies long, embedding array<double>")
        .repartition("a", "b").sortWithinPartitions("a", "b").mapInArrow(compared, "vec_id long, links long, tie long")
    )


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near duplicates among all vectors of the ``embeddings`` table."""
    return near_duplicates(table(spark, folder, "embeddings"))
