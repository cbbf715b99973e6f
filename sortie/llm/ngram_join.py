"""Similarity join of documents on word n-grams: all documents whose shingle
sets have a Jaccard similarity of at least a threshold, as components.

The join is exact. Documents with equal sets are one class from the start. A
global order, rare shingles first, gives each set a short prefix such that two
similar sets always share a prefix shingle. Classes that share one and whose
sketches do not rule out that they are similar are brought together, and inside
those groups candidates pass a length, a positional and a suffix filter before one
verification on the whole sets. Pairs whose documents
are already connected are not looked at again, so a large group of near copies
costs links in proportion to its size, not to its square.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortie.llm import counters, scan
from sortie.llm.components import components
from sortie.llm.storage import stored, table

SHINGLE_WORDS = 5
# Similarity as a fraction, so that sizes are compared as whole numbers.
THRESHOLD = (80, 100)

# The global order of shingles, rare ones first, goes by counts of their hashes'
# first bits. The join is exact whatever the order; hashes that share a counter only
# look more frequent than they are.
COUNTER_BITS = 21
# Groups with more shingles than this are cut into blocks compared pair by pair.
BLOCK_SHINGLES = 1 << 21
SUFFIX_BINS = 16
# A sketch has about a bit for each shingle, within these bounds.
SKETCH_BITS = (1 << 6, 1 << 13)
# Sketches are compared in batches of about so many bytes.
SKETCH_BATCH = 1 << 24


def _signed(h: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(h).view(np.int64)


def _sets(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for _, data, offsets in scan.text_runs(batch.column("text")):
        yield from scan.shingles(scan.Words(data, offsets), SHINGLE_WORDS)


def _set_id(s: np.ndarray) -> np.ndarray:
    return _signed(scan.mix(scan.mix(s ^ np.uint64(0x5851F42D4C957F2D)).sum(keepdims=True, dtype=np.uint64) + np.uint64(len(s))))


def _prefix_size(n: np.ndarray | int) -> np.ndarray | int:
    """Similar sets of which one has ``n`` shingles share one of its first so many."""
    a, b = THRESHOLD
    return n - (a * n + b - 1) // b + 1


def _sketch(s: np.ndarray) -> bytes:
    """For each bit, whether an odd number of shingles falls on it. Two sketches
    differ in no more bits than there are shingles in only one of the sets."""
    bits = min(max(1 << (len(s).bit_length() - 1), SKETCH_BITS[0]), SKETCH_BITS[1])
    odd = np.bincount((s & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's set size, set hash and sketch."""
    for batch in batches:
        rows = [(len(s), int(_set_id(s)[0]), _sketch(s)) if len(s) else (0, None, None) for s in _sets(batch)]
        sizes, ids, sketches = zip(*rows) if rows else ((), (), ())
        columns = [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()), pa.array(sketches, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_id", "sketch"])


def _described(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each document's set, and the distinct sets with their first document."""
    sizes = stored(docs.mapInArrow(_describe, "doc_id long, n_shingles long, set_id long, sketch binary"), "ngram_join")
    first = [F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch")]
    return sizes, stored(sizes.where("set_id is not null").groupBy("set_id").agg(*first), "ngram_join")


def _counter(s: np.ndarray) -> np.ndarray:
    return (s >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    """How many sets have the shingles of each counter."""
    counts = np.zeros(1 << COUNTER_BITS, np.int64)
    for batch in batches:
        for s in _sets(batch):
            np.add.at(counts, _counter(s), 1)
    return counts


def _prefixes(docs: DataFrame) -> DataFrame:
    """(shingle, set_id) of the rarest shingles of each set, so many that similar
    sets share one. Equal sets come once a task."""
    # Ranks instead of counts: they take half the room on their way to the tasks.
    rank = np.unique(counters.summed(docs, _count, 1 << COUNTER_BITS), return_inverse=True)[1].astype(np.int32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            new = {}
            for s in _sets(batch):
                if len(s) and (set_id := int(_set_id(s)[0])) not in seen:
                    seen.add(set_id)
                    new[set_id] = s[np.argsort(rank[_counter(s)], kind="stable")[: _prefix_size(len(s))]]
            if new:
                owners = np.repeat(np.array(list(new), np.int64), [len(p) for p in new.values()])
                yield pa.RecordBatch.from_arrays([pa.array(_signed(np.concatenate(list(new.values())))), pa.array(owners)], ["shingle", "set_id"])

    return docs.mapInArrow(run, "shingle long, set_id long")


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct (shingle, set_id) whose shingle several sets have. Rows come in
    order, so that only the last one has to wait for the next batch."""
    last, returned = np.zeros((2, 0), np.int64), False
    for batch in batches:
        rows = np.concatenate([last, [np.asarray(batch.column(c)) for c in ("shingle", "set_id")]], axis=1)
        if not rows.shape[1]:
            continue
        rows = rows[:, np.append(True, (rows[:, 1:] != rows[:, :-1]).any(0))]
        alike = rows[0, 1:] == rows[0, :-1]
        shared = np.append(alike, False) | np.append(False, alike)
        found = rows[:, returned:][:, shared[returned:]]
        yield pa.RecordBatch.from_arrays([pa.array(found[0]), pa.array(found[1])], ["shingle", "set_id"])
        last, returned = rows[:, -1:], bool(shared[-1]) or (returned and len(shared) == 1)


def _chains(group: np.ndarray, size: np.ndarray, sketch: np.ndarray, folded: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows that connect, inside each run of equal ``group``, exactly those
    rows which a chain of possibly similar pairs connects, leaving out pairs of two
    ``folded`` sketches. All groups go on at the same time: each compares one row with
    those that it has not reached yet."""
    a, b = THRESHOLD
    row, new = np.arange(len(group)), np.ones(len(group), bool)
    while len(row):
        starts = np.flatnonzero(np.diff(group[row], prepend=-1))
        lengths = np.diff(starts, append=len(row))
        # A row that was reached comes before new ones.
        place = np.arange(len(row))
        chosen = np.minimum.reduceat(place + new * len(row), starts) % len(row)
        new[chosen] = False
        other = np.flatnonzero(new)
        x, y = row[np.repeat(chosen, lengths)[other]], row[other]
        both = size[x] + size[y]
        near = (b * np.minimum(size[x], size[y]) >= a * np.maximum(size[x], size[y])) & ~(folded[x] & folded[y])
        near[near] = (a + b) * np.bitwise_count(sketch[x[near]] ^ sketch[y[near]]).sum(1, dtype=np.int64) <= (b - a) * both[near]
        yield x[near], y[near]
        new[other[near]] = False
        goes_on = np.repeat(np.logical_or.reduceat(new, starts), lengths)
        goes_on[chosen] = False
        row, new = row[goes_on], new[goes_on]


def possible_links(group: np.ndarray, size: np.ndarray, sketches: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of the same group, by which all rows are connected that may be
    similar by their sizes and sketches. Rows of a group are together."""
    length = np.array([len(s) for s in sketches])
    found = [(np.zeros(0, np.int64),) * 2]
    for n in np.unique(length).tolist():
        # Sizes of similar sets are so close that one sketch is at most twice as long
        # as the other. The longer one is folded.
        rows = np.flatnonzero((length == n) | (length == 2 * n))
        sketch = np.zeros((len(rows), n // 8), np.uint64)
        for times in (1, 2):
            at = np.flatnonzero(length[rows] == times * n)
            parts = np.frombuffer(b"".join([sketches[i] for i in rows[at]]), np.uint64).reshape(len(at), times, n // 8)
            sketch[at] = np.bitwise_xor.reduce(parts, axis=1)
        of_rows = np.cumsum(np.diff(group[rows], prepend=group[rows[0]]) != 0)
        found += [(rows[x], rows[y]) for x, y in _chains(of_rows, size[rows], sketch, length[rows] > n)]
    return tuple(np.concatenate(c) for c in zip(*found))


def _link_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between possibly similar sets; those that share a shingle arrive together."""

    def links(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(held)
        ids = np.asarray(rows["set_id"])
        x, y = possible_links(np.asarray(rows["shingle"]), np.asarray(rows["n_shingles"]), rows["sketch"].to_pylist())
        ends = np.unique(np.stack([ids[x], ids[y]]), axis=1)
        return pa.RecordBatch.from_arrays([pa.array(ends[0]), pa.array(ends[1])], ["a", "b"])

    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        if not len(batch):
            continue
        shingle = np.asarray(batch.column("shingle"))
        cut = int(np.argmax(shingle == shingle[-1]))  # the last group may go on
        if size + batch.nbytes >= SKETCH_BATCH and (cut or (held and held[-1].column("shingle")[-1].as_py() != shingle[0])):
            yield links([*held, batch.slice(0, cut)])
            held, size, batch = [], 0, batch.slice(cut)
        held.append(batch)
        size += batch.nbytes
    if held:
        yield links(held)


def candidate_groups(docs: DataFrame, classes: DataFrame | None = None) -> DataFrame:
    """(set_id, candidates): sets that share a prefix shingle and may be similar by
    their sketches, directly or through others, have the same ``candidates``. Sets
    without such another are left out. ``classes`` are the distinct sets of ``docs``."""
    classes = _described(docs)[1] if classes is None else classes
    prefixes = _prefixes(docs).repartition("shingle").sortWithinPartitions("shingle", "set_id")
    owners = stored(prefixes.mapInArrow(_shared, "shingle long, set_id long"), "ngram_join")
    # Near copies share many shingles: of those with the same owners one is enough.
    # Set ids are hashes, and the sums of their halves tell owners apart.
    halves = [F.sum(F.shiftright("set_id", 32)).alias("high"), F.sum(F.col("set_id").bitwiseAND(0xFFFFFFFF)).alias("low")]
    alike = owners.groupBy("shingle").agg(F.count("*").alias("n"), F.min("set_id").alias("first"), *halves)
    one = alike.groupBy("n", "first", "high", "low").agg(F.min("shingle").alias("shingle")).select("shingle")
    links = (
        owners.join(one, "shingle").join(classes.select("set_id", "n_shingles", "sketch"), "set_id")
        .repartition("shingle").sortWithinPartitions("shingle").mapInArrow(_link_candidates, "a long, b long")
    )
    return components(links).select(F.col("node").alias("set_id"), F.col("component").alias("candidates"))


def similar_links(sets: list[np.ndarray], side: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links between positions of ``sets`` that connect exactly those sets which
    a chain of similar pairs connects. With ``side``, only pairs from different
    sides are compared. Sets are sorted arrays of distinct hashes, none empty."""
    a, b = THRESHOLD
    m = len(sets)
    sizes = np.array([len(s) for s in sets])
    if m == 2:
        if a * sizes.max() > b * sizes.min():
            return []
        common = len(np.intersect1d(sets[0], sets[1], assume_unique=True))
        return [(0, 1)] if b * common >= a * (sizes.sum() - common) else []
    order = np.argsort(sizes, kind="stable")
    sizes = sizes[order]
    owner = np.repeat(np.arange(m), sizes)
    _, token, frequency = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True, return_counts=True)
    rank = np.empty(len(frequency), np.int64)
    rank[np.argsort(frequency, kind="stable")] = np.arange(len(frequency))
    rare = rank[token]
    by = np.argsort(owner * len(frequency) + rare)  # by owner, then rarity
    rare = rare[by]
    start = np.concatenate([[0], np.cumsum(sizes)])
    place = np.arange(len(rare)) - start[owner]
    prefix = _prefix_size(sizes)
    in_prefix = place < prefix[owner]
    # Prefix postings by shingle, each in order of size.
    p_token, p_owner, p_place = rare[in_prefix], owner[in_prefix], place[in_prefix]
    by_token = np.argsort(p_token, kind="stable")
    p_token, p_owner, p_place = p_token[by_token], p_owner[by_token], p_place[by_token]
    first = np.searchsorted(p_token, np.arange(len(frequency) + 1))
    bins = np.zeros((m, SUFFIX_BINS), np.int32)
    np.add.at(bins, (owner[~in_prefix], rare[~in_prefix] % SUFFIX_BINS), 1)
    sides = None if side is None else side[order]
    root = np.arange(m)
    marked = np.zeros(len(frequency), bool)
    links = []
    for i in range(1, m):
        mine = rare[start[i] : start[i + 1]]
        head = mine[: prefix[i]]
        spans = [(x, y) for x, y in zip(first[head].tolist(), first[head + 1].tolist()) if y - x > 1]
        if not spans:
            continue
        found = np.concatenate([p_owner[x:y] for x, y in spans])
        shared = np.bincount(found[found < i], minlength=i)
        other = np.flatnonzero(shared)
        other = other[root[other] != root[i]]
        if sides is not None:
            other = other[sides[other] != sides[i]]
        other = other[b * sizes[other] >= a * sizes[i]]  # length
        if not len(other):
            continue
        # Least overlap of a similar pair: a / (a + b) of both sizes together.
        least = -(-a * (sizes[i] + sizes[other]) // (a + b))
        # Positional: the prefix that ends first shares no more than counted, so
        # only what follows it can add to the overlap.
        keep = shared[other] + np.maximum(sizes[i] - prefix[i], sizes[other] - prefix[other]) >= least
        other, least = other[keep], least[keep]
        # Suffix: bin by bin, no more shingles in common than the smaller count.
        bound = np.minimum(bins[i], bins[other]).sum(1) + np.maximum(prefix[i], prefix[other])
        other, least = other[bound >= least], least[bound >= least]
        if not len(other):
            continue
        marked[mine] = True
        while len(other):
            # A few at a time: a link makes the rest of its component needless.
            now, other = other[:32], other[32:]
            lengths = sizes[now]
            at = np.repeat(start[now] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
            common = np.add.reduceat(marked[rare[at]].astype(np.int64), np.cumsum(lengths) - lengths)
            for j in now[b * common >= a * (sizes[i] + lengths - common)].tolist():
                if root[j] != root[i]:
                    links.append((int(order[j]), int(order[i])))
                    root[root == root[i]] = root[j]
            other = other[root[other] != root[i]]
        marked[mine] = False
    return links


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of each group; its rows arrive together."""

    def links(rows: list[tuple]) -> pa.RecordBatch:
        ids = [r[0] for r in rows]
        side = np.array([r[1] for r in rows])
        found = similar_links([r[2] for r in rows], side if rows[0][3] else None) if len(rows) > 1 else []
        return pa.RecordBatch.from_arrays([pa.array([ids[i] for i, _ in found], pa.int64()), pa.array([ids[j] for _, j in found], pa.int64())], ["a", "b"])

    key, rows = None, []
    for batch in batches:
        # Texts travel instead of their shingles, which take twice the room.
        shingles = list(_sets(batch))
        columns = [batch.column(c).to_pylist() for c in ("candidates", "first_block", "second_block", "doc_id", "block")]
        for group, x, y, doc, block, mine in zip(*columns, shingles):
            if (group, x, y) != key:
                if len(rows) > 1:
                    yield links(rows)
                key, rows = (group, x, y), []
            rows.append((doc, block, mine.copy(), x != y))
    if len(rows) > 1:
        yield links(rows)


def similar_documents(docs: DataFrame) -> DataFrame:
    """Components of documents with similar word shingles.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    per document ``doc_id``, ``n_shingles`` (size of its shingle set) and
    ``component_id`` (smallest document id reachable over similar pairs, itself
    included). A text with fewer than five words is one shingle; a null or
    empty text or one without words has no shingle and links with nothing.
    Rows without an id are left out, since nothing could refer to them.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id is not null")
    sizes, classes = _described(docs)
    members = classes.join(candidate_groups(docs, classes), "set_id")
    volume = members.groupBy("candidates").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks"))
    members = members.join(volume, "candidates").select("doc_id", "candidates", "blocks", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int").alias("block"))
    others = F.explode(F.expr("transform(sequence(0, cast(blocks as int) - 1), i -> struct(least(i, block) as first_block, greatest(i, block) as second_block))"))
    links = (
        docs.join(members, "doc_id")
        .select("doc_id", "candidates", "block", "text", others.alias("pair")).select("doc_id", "candidates", "block", "text", "pair.*")
        .repartition("candidates", "first_block", "second_block").sortWithinPartitions("candidates", "first_block", "second_block")
        .mapInArrow(_verify, "a long, b long")
    )
    linked = components(links).select(F.col("node").alias("doc_id"), "component")
    component = classes.join(linked, "doc_id", "left").select("set_id", F.coalesce("component", "doc_id").alias("component"))
    return sizes.join(component, "set_id", "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of the whole ``documents`` table."""
    return similar_documents(table(spark, folder, "documents"))
