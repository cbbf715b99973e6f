"""Fast exact encoding of many texts with a ``tokenizers`` vocabulary file.

Texts are cut only where no token can cross: before white space, and between
an ASCII letter and a following ASCII character that is no letter. Texts that
hold one of the vocabulary's added tokens, such as an end mark, are encoded
whole, because these cuts would go through it. Equal
chunks encode equally, so each distinct chunk goes through the tokenizer once
per worker and all others are looked up by hash.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

from sortie.llm import scan

# White space outside ASCII, which the cuts do not look for; texts with any of
# it are encoded whole.
_RARE_SPACE = re.compile("[\x85\xa0  -     　]")
_RARE_SPACE_BYTES = re.compile(rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80")
_LETTER = np.zeros(256, bool)
_LETTER[ord("A") : ord("Z") + 1] = _LETTER[ord("a") : ord("z") + 1] = True
_OTHER_ASCII = np.zeros(256, bool)
_OTHER_ASCII[:128] = ~_LETTER[:128]
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_PLAIN = re.compile(r" ?[^\s|]+\Z")
MAX_CHUNKS = 1_000_000


class Encoder:
    """Encodes texts to ids without special tokens. Chunks kept in memory stay
    under MAX_CHUNKS; beyond that the store starts anew."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        added = [re.escape(t.content.encode()) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = re.compile(b"|".join(added) or b"(?!)")
        # New chunks are encoded together, joined by a separator that stays a
        # token of its own.
        self.separator = next(
            (s for s in ("\n", " | ") if len(self._one(s)) == 1 and self._one(f"a{s} b{s}c").count(self._one(s)[0]) == 2), None
        )
        self._clear()

    def _one(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _clear(self) -> None:
        self.place: dict[int, int] = {}
        self.lengths = np.zeros(0, np.int64)
        self.starts = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _encode_new(self, chunks: list[str]) -> list[np.ndarray]:
        out: list[np.ndarray | None] = [None] * len(chunks)
        plain = [i for i, c in enumerate(chunks) if _PLAIN.match(c)] if self.separator else []
        if plain:
            sep = self._one(self.separator)[0]
            ids = np.array(self._one(self.separator.join(chunks[i] for i in plain)), np.uint32)
            parts = np.split(ids, np.flatnonzero(ids == sep))
            if len(parts) == len(plain):
                for k, i in enumerate(plain):
                    out[i] = parts[k][1:] if k else parts[k]
        return [np.array(self._one(c), np.uint32) if o is None else o for o, c in zip(out, chunks)]

    def _add(self, hashes: list[int], chunks: list[str]) -> None:
        new = self._encode_new(chunks)
        lengths = np.array([len(x) for x in new], np.int64)
        for k, h in enumerate(hashes, len(self.lengths)):
            self.place[h] = k
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.ids = np.concatenate([self.ids, *new])

    def _run(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a run of documents, and where each document's begin."""
        n = len(data)
        if not n:
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        cut = np.zeros(n, bool)
        before, here = data[:-1], data[1:]
        cut[1:] = (_LETTER[before] & _OTHER_ASCII[here]) | (~_SPACE[before] & _SPACE[here])
        cut[offsets[offsets < n]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], n)
        sums = scan.byte_sums(data)
        hashes = scan.mix((sums[ends] - sums[starts]) * scan.powers(n + 1)[1][starts])
        distinct, example, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.place) + len(distinct) > MAX_CHUNKS:
            self._clear()
        keys = distinct.tolist()
        new = [i for i, h in enumerate(keys) if h not in self.place]
        if new:
            raw = data.tobytes()
            at = example[new]
            self._add([keys[i] for i in new], [raw[a:b].decode() for a, b in zip(starts[at].tolist(), ends[at].tolist())])
        slot = np.fromiter(map(self.place.__getitem__, keys), np.int64, len(keys))[which]
        lengths = self.lengths[slot]
        until = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.ids[np.repeat(self.starts[slot] - until[:-1], lengths) + np.arange(until[-1])]
        return ids, until[np.searchsorted(starts, offsets)]

    def documents(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Each text's ids, in order; a null text counts as empty."""
        for _, data, offsets in scan.text_runs(texts):
            ids, at = self._run(data, offsets)
            rare = {int(np.searchsorted(offsets, m.start(), side="right")) - 1 for m in _RARE_SPACE_BYTES.finditer(data)}
            added = {int(np.searchsorted(offsets, m.start(), side="right")) - 1 for m in self.added.finditer(data)}
            for i in range(len(offsets) - 1):
                if i in rare or i in added:
                    text = data[offsets[i] : offsets[i + 1]].tobytes().decode()
                    if i in added or _RARE_SPACE.search(text):
                        yield np.array(self._one(text), np.uint32)
                        continue
                yield ids[at[i] : at[i + 1]]


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder per worker process and vocabulary file."""
    return Encoder(path)
