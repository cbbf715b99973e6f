"""Scores texts with a hierarchical Pitman-Yor language model.

Words are customers of restaurants, one for each preceding word, and tables of
these are customers of one shared parent restaurant. Seating is sampled by Gibbs
sweeps that reseat all customers of a dish given everybody else; predictive
probabilities are averaged over the sweeps. Only a word after one that training
has not seen is predicted by the parent alone.

Documents are dealt into blocks. Words are numbered by frequency, so that a
number and a short list tell how often a word occurs. Each block sends its
distinct word pairs to the tasks that seat their words and gets the model's
values back, so no task needs the whole vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sortie.llm import scan
from sortie.llm.storage import discard, stored, stored_through, table

DISCOUNT = 0.75
STRENGTH = 1.0
SWEEPS = 12
BURN_IN = 4
BLOCK_BYTES = 8 << 20
BATCH_ROWS = 1 << 20
# A more frequent word is seated in parts of about so many customers, dealt by
# the word before, so that no task holds all its pairs.
PART_CUSTOMERS = 1 << 16
# A word's number and that of its part go in one column; the part takes so many bits.
SEAT_BITS = 24
ALONE = 1 - DISCOUNT
# Customers that a restaurant's own share of tables must outweigh.
PRIOR_CUSTOMERS = 10
END = np.uint64(0x00C0FFEE)


def _tokens(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, rows, text, word): each text's words, then one end."""
    for row, data, offsets in scan.text_runs(texts):
        words = scan.Words(data, offsets)
        n = len(offsets) - 1
        counts = np.diff(words.first)
        owner = np.repeat(np.arange(n), counts + 1)
        token = np.empty(len(owner), np.uint64)
        ends = np.cumsum(counts + 1) - 1
        inner = np.ones(len(owner), bool)
        inner[ends] = False
        token[inner], token[ends] = words.hash, END
        yield row, n, owner, token.view(np.int64)


def _block_tokens(texts: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """All tokens of a block's texts, and 1 for each that is learned from."""
    learned = np.asarray(texts["learned"]).astype(np.int64)
    parts = [(token, learned[row + owner]) for row, _, owner, token in _tokens(texts["text"])]
    return tuple(np.concatenate(c) for c in zip(*parts)) if parts else (np.zeros(0, np.int64), np.zeros(0, np.int64))


def _count_words(key: tuple, texts: pa.Table) -> pa.Table:
    token, learned = _block_tokens(texts)
    word, which = np.unique(token, return_inverse=True)
    count = np.bincount(which, learned, len(word)).astype(np.int64)
    return pa.table({"block": np.full(len(word), key[0].as_py(), np.int32), "word": word, "count": count})


def _ordered(words: DataFrame) -> DataFrame:
    """``words`` (word, count), the most frequent first, with the ``row`` of each:
    its partition, and 33 bits for its place there."""
    return stored(words.orderBy(F.desc("count"), "word").select("word", "count", F.monotonically_increasing_id().alias("row")), "language_model")


def _numbered(placed: DataFrame) -> DataFrame:
    """(word, number) of :func:`_ordered` words: the place of each, from 0."""
    sizes = placed.groupBy(F.shiftright("row", 33).cast("int").alias("part")).agg(F.count("*").alias("n")).orderBy("part").collect()
    starts, n = [0] * (sizes[-1]["part"] + 1 if sizes else 1), 0
    for r in sizes:
        starts[r["part"]], n = n, n + r["n"]
    start = F.get(F.lit(starts).cast("array<bigint>"), F.shiftright("row", 33).cast("int"))
    return placed.select("word", (start + F.col("row").bitwiseAND((1 << 33) - 1)).alias("number"))


class Frequencies:
    """How often the word of each number occurs in training: (count, words that
    occur so often), the highest count first."""

    def __init__(self, counts: list[tuple[int, int]]):
        self.counts = np.array([*(c for c, _ in counts), 0], np.int64)
        self.ends = np.cumsum([n for _, n in counts], dtype=np.int64)

    def of(self, number: np.ndarray) -> np.ndarray:
        """Counts of the words with these numbers; -1 is an unknown word."""
        return np.where(number < 0, 0, self.counts[np.searchsorted(self.ends, number, side="right")])

    def parts(self, number: np.ndarray) -> np.ndarray:
        """In how many parts each word is seated."""
        return 1 + self.of(number) // PART_CUSTOMERS


def _pair_key(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    return scan.mix(word.astype(np.uint64) + scan.mix(context.astype(np.uint64)))


def _look_up(token: np.ndarray, word: np.ndarray, value: np.ndarray) -> np.ndarray:
    """The value of each token's word, or -1; ``word`` is sorted as unsigned."""
    return np.append(value, -1)[scan.Sorted(word.view(np.uint64)).find(token.view(np.uint64))]


def _count_pairs(frequencies: Frequencies, vocabulary: int):
    """Distinct pairs of known words in a block with their training counts."""

    def run(key: tuple, texts: pa.Table, words: pa.Table) -> pa.Table:
        token, learned = _block_tokens(texts)
        names = np.asarray(words["word"]).view(np.uint64)
        order = np.argsort(names)
        # The end stands first, so that the first text's first token follows one.
        word = _look_up(np.append(END.astype(np.int64), token), names[order], np.asarray(words["number"])[order])
        context, word = word[:-1], word[1:]
        known = (context >= 0) & (word >= 0)
        context, word, learned = context[known], word[known], learned[known]
        # In the order of words and contexts, which compresses well.
        pair, which = np.unique(word * vocabulary + context, return_inverse=True)
        count = np.bincount(which, learned, len(pair)).astype(np.int32)
        word, context = np.divmod(pair, max(vocabulary, 1))
        part = scan.mix(context.astype(np.uint64)) % frequencies.parts(word).astype(np.uint64)
        seat = (word << SEAT_BITS) + part.view(np.int64)
        return pa.table({"block": np.full(len(pair), key[0].as_py(), np.int32), "seat": seat, "context": context, "count": count})

    return run


def seat(customers: np.ndarray, opening: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Tables that so many customers of one dish take, seated one after the
    other; a new table has weight ``opening``, a taken one its customers less the
    discount. Beyond the first few, customers come in small parties."""
    tables = (customers > 0).astype(float)
    seated = np.ones(len(customers), np.int64)
    rows = np.flatnonzero(customers > 1)
    while len(rows):
        party = np.minimum(np.maximum(seated[rows] // 8, 1), customers[rows] - seated[rows])
        taken = np.maximum(seated[rows] - DISCOUNT * tables[rows], 0)
        tables[rows] += rng.binomial(party, opening[rows] / (opening[rows] + taken))
        seated[rows] += party
        rows = rows[seated[rows] < customers[rows]]
    return tables


def _packed(pair: np.ndarray, value: np.ndarray) -> bytes:
    """Ascending pairs and their values as compressed planes of like bytes."""
    planes = (np.ascontiguousarray(c).view(np.uint8).reshape(len(pair), -1).T.tobytes() for c in (np.diff(pair, prepend=0), value.astype(np.float32)))
    return pa.compress(b"".join(planes), "zstd", asbytes=True)


def _unpacked(data: bytes, n: int) -> tuple[np.ndarray, np.ndarray]:
    planes = np.frombuffer(pa.decompress(data, 12 * n, "zstd", asbytes=True), np.uint8)
    read = lambda part, kind: np.ascontiguousarray(part.reshape(-1, n).T).view(kind).ravel()
    return np.cumsum(read(planes[: 8 * n], np.int64)), read(planes[8 * n :], np.float32)


def _sample(frequencies: Frequencies, total: int, vocabulary: int):
    """Gibbs sweeps over words; all rows of a word's part arrive together, in an
    order that mixes frequent and rare words. A task sees a random part of each
    restaurant and estimates the tables in the rest of it.

    Returns what each pair keeps in its restaurant, for every block that has it,
    except to the block that has a pair's only customer: that keeps ALONE. The
    pairs of one block travel packed, ``context`` telling how many they are.
    Rows of block -1 tell the tables of a context (word -1) and what a word keeps
    in the parent restaurant (context -1), to be summed up over all tasks.
    """

    def sweeps(block: np.ndarray, place: np.ndarray, context: np.ndarray, count: np.ndarray) -> pa.RecordBatch:
        word = place >> SEAT_BITS
        rng = np.random.default_rng(int(word[0]))
        begins = np.concatenate([[True], place[1:] != place[:-1]])
        at_word, words = np.cumsum(begins) - 1, word[begins]
        _, first, pair = np.unique(_pair_key(context, at_word), return_index=True, return_inverse=True)
        pair_word = at_word[first]
        contexts, at = np.unique(context[first], return_inverse=True)
        customers = np.bincount(pair, count, len(first)).astype(np.int64)
        parts, here = frequencies.parts(words), np.bincount(at, customers, len(contexts))
        elsewhere = np.maximum(frequencies.of(contexts) - here, 0)
        # Restaurants of like size fill like shares of tables.
        like = np.log2(np.maximum(here + elsewhere, 1)).astype(np.int64)
        like_customers = np.maximum(np.bincount(like, here), 1)
        seen = max(customers.sum() / max(total, 1), 1e-12)
        parent = (frequencies.of(words) + 1 / (vocabulary + 1)) / (total + 1)
        tables, parent_tables = (customers > 0).astype(float), np.ones(len(words))
        kept, kept_parent, mean_tables = np.zeros(len(first)), np.zeros(len(words)), np.zeros(len(first))
        for sweep in range(SWEEPS):
            taken = np.bincount(at, tables, len(contexts))
            usual = (np.bincount(like, taken) / like_customers)[like]
            restaurant = taken + elsewhere * (taken + PRIOR_CUSTOMERS * usual) / (here + PRIOR_CUSTOMERS)
            tables = seat(customers, (STRENGTH + DISCOUNT * restaurant[at]) * parent[pair_word], rng)
            guests = np.bincount(pair_word, tables, len(words)) * parts
            weight = (STRENGTH + DISCOUNT * (parent_tables / parts).sum() / seen) / (vocabulary + 1)
            parent_tables = seat(guests.astype(np.int64), np.full(len(words), weight), rng)
            parent = (guests - DISCOUNT * parent_tables + weight) / (STRENGTH + (guests / parts).sum() / seen)
            if sweep >= BURN_IN:
                n = SWEEPS - BURN_IN
                kept += (customers - DISCOUNT * tables) / n
                kept_parent += (guests - DISCOUNT * parent_tables) / parts / n
                mean_tables += tables / n
        told = (customers[pair] > 0) & ((customers[pair] > 1) | (count == 0))
        none = lambda rows: np.full(len(rows), -1, np.int64)
        rows = [none(contexts), none(words)], [contexts, none(words)], [none(contexts), words], [np.bincount(at, mean_tables, len(contexts)), kept_parent]
        columns = [pa.array(np.concatenate(c)) for c in rows] + [pa.nulls(len(contexts) + len(words), pa.binary())]
        block, pairs, value = block[told], word[told] * max(vocabulary, 1) + context[told], kept[pair][told]
        order = np.lexsort((pairs, block))
        block, pairs, value = block[order], pairs[order], value[order]
        cuts = np.flatnonzero(np.diff(block, prepend=-1))
        ends = np.append(cuts[1:], len(block))
        packed = [_packed(pairs[a:b], value[a:b]) for a, b in zip(cuts.tolist(), ends.tolist())]
        more = [block[cuts].astype(np.int64), ends - cuts, none(cuts), np.zeros(len(cuts)), pa.array(packed, pa.binary())]
        columns = [pa.concat_arrays([a, pa.array(b)]) for a, b in zip(columns, more)]
        return pa.RecordBatch.from_arrays([columns[0].cast(pa.int32()), *columns[1:]], ["block", "context", "word", "value", "pairs"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for batch in batches:
            if not len(batch):
                continue
            held.append(tuple(np.asarray(c) for c in batch.columns))
            if sum(len(h[0]) for h in held) >= BATCH_ROWS:
                columns = [np.concatenate(c) for c in zip(*held)]
                cut = int(np.argmax(columns[1] == columns[1][-1]))  # the last part may go on
                if cut:
                    yield sweeps(*(c[:cut] for c in columns))
                held = [tuple(c[cut:] for c in columns)]
        if held:
            yield sweeps(*(np.concatenate(c) for c in zip(*held)))

    return run


def score_texts(docs: DataFrame, learned: Column) -> DataFrame:
    """Log10 probabilities of ``docs`` (doc_id, text) under a model of those rows
    for which ``learned`` holds.

    Returns ``doc_id``, ``learned``, ``n_tokens`` (words and one end),
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (an
    add-0.1 unigram model) and ``score`` (the Pitman-Yor model). A null or empty
    text is an end alone. Perplexity is ``10 ** (-score / n_tokens)``.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"), F.coalesce(learned, F.lit(True)).alias("learned"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // BLOCK_BYTES))
    dealt = docs.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int"))

    found = stored(dealt.select("block", "text", "learned").groupBy("block").applyInArrow(_count_words, "block int, word long, count long"), "language_model")
    counts = stored(found.groupBy("word").agg(F.sum("count").alias("count")).where("count > 0"), "language_model")
    # With n tokens there are no more than sqrt(2 n) different counts.
    frequencies = Frequencies([tuple(r) for r in counts.groupBy("count").agg(F.count("*")).orderBy(F.desc("count")).collect()])
    total, vocabulary = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    placed = _ordered(counts)
    words = stored(found.select("block", "word").join(_numbered(placed), "word"), "language_model")
    discard(found, counts, placed)

    pairs = dealt.select("block", "text", "learned").groupBy("block").cogroup(words.groupBy("block")).applyInArrow(
        _count_pairs(frequencies, vocabulary), "block int, seat long, context long, count int"
    )
    seated = lambda pairs: pairs.repartition("seat").sortWithinPartitions(F.xxhash64("seat")).mapInArrow(
        _sample(frequencies, total, vocabulary), "block int, context long, word long, value double, pairs binary"
    )
    model = stored_through(pairs, seated, "language_model")
    told = lambda column: F.coalesce(F.sum(F.when(F.col(column) >= 0, F.col("value"))), F.lit(0.0))
    known = stored(model.where("block < 0").groupBy(F.greatest("context", "word").alias("number")).agg(told("word").alias("value"), told("context").alias("tables")), "language_model")
    # Every table is a customer of the parent restaurant.
    customers, kept_parents = (x or 0.0 for x in known.agg(F.sum("tables"), F.sum("value")).first())
    unseen = (STRENGTH + customers - kept_parents) / (vocabulary + 1)

    def score(key: tuple, texts: pa.Table, values: pa.Table) -> pa.Table:
        packed = values["pairs"].is_valid()
        single = values.filter(pc.invert(packed))
        names = np.asarray(single["name"]).view(np.uint64)
        order = np.argsort(names)
        names = scan.Sorted(names[order])
        # What an unknown word has comes last.
        numbers, kept_parent, tables = (np.append(np.asarray(single[c])[order], last) for c, last in (("word", -1), ("value", 0), ("tables", 0)))
        counts = frequencies.of(numbers)
        packs = values.filter(packed)
        pairs = [_unpacked(data, n) for data, n in zip(packs["pairs"].to_pylist(), packs["word"].to_pylist())]
        pair, kept = (np.concatenate(c) for c in zip(*pairs)) if pairs else (np.zeros(0, np.int64), np.zeros(0))
        keys = _pair_key(*np.divmod(pair, max(vocabulary, 1))[::-1])
        order = np.argsort(keys)
        keys, kept = scan.Sorted(keys[order]), np.append(kept[order], np.nan)

        # Pairs of learned texts that the model has not told of have one customer.
        learned, alone, runs = np.asarray(texts["learned"]), [np.zeros(0, np.uint64)], []
        for row, n, owner, token in _tokens(texts["text"]):
            at = names.find(np.append(END, token.view(np.uint64))).astype(np.int32)
            pair = _pair_key(numbers[at[:-1]], numbers[at[1:]])
            own = kept[keys.find(pair)]
            untold = np.flatnonzero(np.isnan(own))
            pair = pair[untold]
            alone.append(pair[learned[row + owner[untold]]])
            runs.append((row, n, owner.astype(np.int32), at, own, untold, pair))
        alone = scan.Sorted(np.unique(np.concatenate(alone)))
        parts = []
        for row, n, owner, at, own, untold, pair in runs:
            own[untold] = np.where(alone.find(pair) < len(alone.hashes) - 1, ALONE, 0)
            before, at = at[:-1], at[1:]
            parent = (kept_parent[at] + unseen) / (STRENGTH + customers)
            own = (own + (STRENGTH + DISCOUNT * tables[before]) * parent) / (STRENGTH + counts[before])
            base = np.log10((counts[at] + 0.1) / (total + 0.1 * (vocabulary + 1)))
            columns = [np.bincount(owner, minlength=n), np.bincount(owner, numbers[at] >= 0, n).astype(np.int64), np.bincount(owner, base, n), np.bincount(owner, np.log10(own), n)]
            parts.append(pa.Table.from_arrays([texts["doc_id"].slice(row, n), texts["learned"].slice(row, n), *map(pa.array, columns)], ["doc_id", "learned", "n_tokens", "n_known", "base_score", "score"]))
        return pa.concat_tables(parts)

    singles = words.join(known, "number").select("block", F.col("word").alias("name"), F.col("number").alias("word"), "value", "tables", F.lit(None).cast("binary").alias("pairs"))
    values = singles.union(model.where("block >= 0").select("block", F.lit(0).cast("long"), "context", "value", "value", "pairs"))
    scored = dealt.groupBy("block").cogroup(values.groupBy("block")).applyInArrow(
        score, "doc_id long, learned boolean, n_tokens long, n_known long, base_score double, score double"
    )
    return scored.select("doc_id", "learned", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores all documents; a tenth of the ids, drawn by hash, is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    return score_texts(table(spark, folder, "documents"), ~held_out).select(
        "doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
