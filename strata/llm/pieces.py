"""SentencePiece encoding with seeded merge-dropout, and its exact decoding.

Merges of a BPE model are applied best first from an agenda. Every candidate merge is
skipped with a given probability, decided by a hash keyed by seed, document and copy, so
that a word comes in varied pieces from one document to the next, yet always the same for
one seed. Pieces never span a word, so a word is cut once for each document.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from operator import add

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MARK = "▁"
DROPOUT = 0.1
#: Words that a worker remembers, and the longest of them.
REMEMBERED, LONGEST = 300_000, 48
DOCUMENTS = 512
#: Words that are cut together.
TOGETHER = 4096
#: Comes after every symbol and rank.
UNKNOWN = (1 << 20) - 1
RUNS = re.compile("\n| *[^ \n]+| +")


def default_model() -> str:
    """The model file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class Pieces:
    """A BPE model with byte fallback, identity normalisation and a leading space."""

    def __init__(self, model: bytes):
        model = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [model.id_to_piece(i) for i in range(model.vocab_size())]
        plain = [i for i in range(len(names)) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        self.ids = {names[i]: i for i in plain}
        self.ranks = {names[i]: int(-model.get_score(i)) for i in plain}
        ordered = sorted(self.ids, key=self.ranks.get)
        places = {name: i for i, name in enumerate(ordered)}
        self.ordered_ids, self.ordered_ranks = (np.array([by[name] for name in ordered]) for by in (self.ids, self.ranks))
        self.chars = np.full(0x110000, UNKNOWN, np.int32)
        self.chars[[ord(name) for name in ordered if len(name) == 1]] = [places[name] for name in ordered if len(name) == 1]
        self.chars[[0, ord(" "), ord(MARK)]] = [UNKNOWN - 1, places[MARK], UNKNOWN]
        pairs = sorted((places[name[:i]] << 20 | places[name[i:]], places[name]) for name in ordered
                       for i in range(1, len(name)) if name[:i] in places and name[i:] in places)
        self.pairs, self.joined = np.array(pairs, np.int64).T
        self.bytes = [0] * 256
        self.text = [b""] * len(names)
        for i, name in enumerate(names):
            if model.is_byte(i):
                self.bytes[int(name[3:5], 16)] = i
                self.text[i] = bytes([int(name[3:5], 16)])
            elif name in self.ids:
                self.text[i] = name.replace(MARK, " ").encode()

    def cut(self, word: str, key: int = 0, dropout: float = 0.0) -> list[int]:
        """Ids of a word (spaces before it included); a mark in the text itself becomes bytes."""
        parts = [*word.replace(" ", MARK)] if MARK not in word else [MARK if c == " " else "\0" + c if c == MARK else c for c in word]
        rank_of, floor, end = self.ranks.get, int(dropout * (1 << 32)), len(parts)
        # an entry of the agenda is a rank and a place in one number
        agenda = [r << 32 | i for i, r in enumerate(map(rank_of, map(add, parts, parts[1:]))) if r is not None]
        if agenda:
            key = zlib.crc32(word.encode(), key)
            before, after = [*range(-1, end)], [*range(1, end + 1)]
            heapify(agenda)
        while agenda:
            entry = heappop(agenda)
            i = entry & 0xFFFFFFFF
            left, j = parts[i], after[i]
            if left is None or j == end or rank_of(piece := left + parts[j]) != entry >> 32:
                continue
            if floor and ((key ^ entry * 0x85EBCA6B) * 0xC2B2AE35 >> 24) & 0xFFFFFFFF < floor:
                continue
            parts[i], parts[j] = piece, None
            after[i] = j = after[j]
            before[j] = i
            if j != end and (r := rank_of(piece + parts[j])) is not None:
                heappush(agenda, r << 32 | i)
            j = before[i]
            if j >= 0 and (r := rank_of(parts[j] + piece)) is not None:
                heappush(agenda, r << 32 | j)
        ids, out = self.ids, []
        for p in parts:
            if p in ids:
                out.append(ids[p])
            elif p is not None:
                out += [self.bytes[b] for b in p.removeprefix("\0" if len(p) > 1 else "").encode()]
        return out

    def _merge_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Places of the pieces that two symbols make, ``UNKNOWN`` if none."""
        keys = left.astype(np.int64) << 20 | right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[at] == keys, self.joined[at], UNKNOWN).astype(np.int32)

    def cut_many(self, words: list[str], keys: list[int], dropout: float = 0.0) -> list[bytes]:
        """What :meth:`cut` says about many short words, as bytes: the best merge of every word at a time."""
        out = [b""] * len(words)
        codes = np.array(words, f"<U{max(map(len, words)) + 1}").view(np.uint32).reshape(len(words), -1)
        symbols = self.chars[codes]
        odd = ((symbols == UNKNOWN) | (np.roll(codes, 1, 1) == 32) & (codes == 32)).any(1)
        for i in np.flatnonzero(odd):
            out[i] = array("i", self.cut(words[i], keys[i], dropout)).tobytes()
        rows, symbols = np.flatnonzero(~odd), symbols[~odd]
        keys = np.array([zlib.crc32(words[i].encode(), keys[i]) for i in rows], np.uint64)
        ranks = np.append(self._merge_ranks(symbols[:, :-1], symbols[:, 1:]), np.full((len(rows), 1), UNKNOWN, np.int32), 1)
        places, columns, floor = np.arange(symbols.shape[1], dtype=np.int32) + np.zeros_like(symbols), np.arange(symbols.shape[1]), int(dropout * (1 << 32))
        while len(rows):
            every, j = np.arange(len(rows)), ranks.argmin(1)
            best = ranks[every, j]
            if (done := best == UNKNOWN).any():
                ids = self.ordered_ids.astype(np.int32)[np.minimum(symbols[done], len(self.ordered_ids) - 1)]
                for i, row, n in zip(rows[done].tolist(), ids, (symbols[done] < UNKNOWN - 1).sum(1).tolist(), strict=True):
                    out[i] = row[:n].tobytes()
                rows, keys, symbols, ranks, places = (x[~done] for x in (rows, keys, symbols, ranks, places))
                continue
            entry = self.ordered_ranks[best].astype(np.uint64) << np.uint64(32) | places[every, j].astype(np.uint64)
            skipped = ((keys ^ entry * np.uint64(0x85EBCA6B)) * np.uint64(0xC2B2AE35) >> np.uint64(24)) & np.uint64(0xFFFFFFFF) < floor
            ranks[every[skipped], j[skipped]] = UNKNOWN
            i, j, best = every[~skipped], j[~skipped], best[~skipped]
            source = np.minimum(columns + (columns > j[:, None]), len(columns) - 1)
            for x in (symbols, ranks, places):
                x[i] = np.take_along_axis(x[i], source, 1)
            symbols[i, j] = best
            ranks[i, j] = self._merge_ranks(best, symbols[i, j + 1])
            inner = j > 0
            i, j = i[inner], j[inner]
            ranks[i, j - 1] = self._merge_ranks(symbols[i, j - 1], symbols[i, j])
        return out

    def decode(self, ids: list[int]) -> str:
        return b"".join([self.text[i] for i in ids]).decode(errors="replace")[1:]


class Encoder:
    """Encodes texts; remembers the words that it has cut without dropout."""

    def __init__(self, model: bytes, dropout: float = DROPOUT):
        self.pieces, self.dropout = Pieces(model), dropout
        self.words: dict[str, bytes] = {}

    def encode(self, texts: list[str], keys: list[int]) -> list[np.ndarray]:
        """The ids of every text, with merges dropped by its key."""
        split = [RUNS.findall(" " + text) if text else [] for text in texts]
        if self.dropout:
            known = [{} for _ in texts]
            new = [(w, i) for i, words in enumerate(split) for w in set(words)]
        else:
            if len(self.words) > REMEMBERED:
                self.words.clear()
            known = [self.words] * len(texts)
            new = [(w, 0) for w in set().union(*split).difference(self.words)]
        short = []
        for w, i in new:
            if len(w) > LONGEST or "\0" in w:
                known[i][w] = array("i", self.pieces.cut(w, keys[i], self.dropout)).tobytes()
            else:
                short.append((w, i))
        short.sort(key=lambda x: len(x[0]))
        for start in range(0, len(short), TOGETHER):
            part = short[start : start + TOGETHER]
            ids = self.pieces.cut_many([w for w, _ in part], [keys[i] for _, i in part], self.dropout)
            for (w, i), found in zip(part, ids, strict=True):
                known[i][w] = found
        return [np.frombuffer(b"".join(map(own.__getitem__, words)), np.int32) for own, words in zip(known, split, strict=True)]


_ENCODERS: dict[tuple, Encoder] = {}


def encode_documents(documents: DataFrame, model: str | None = None, seed: int = 0, dropout: float = DROPOUT,
                     copy: str | None = None) -> DataFrame:
    """Add ``piece_ids``, ``n_pieces`` and ``lossless`` (the ids decode to the very text) to every document.

    ``model`` is the path of a SentencePiece BPE model, read once by the caller and sent
    to the tasks. A null text gives null ids and counts as lossless; an empty one gives no
    ids. Other columns pass through, apart from older ones with these three names.
    ``copy`` names a column that numbers the copies of a document, so that each is cut in its
    own way; it is left out of the result.
    """
    with open(model or default_model(), "rb") as file:
        shared = documents.sparkSession.sparkContext.broadcast(file.read())
    added = {"piece_ids": pa.list_(pa.int32()), "n_pieces": pa.int32(), "lossless": pa.bool_()}
    kept = documents.drop(*added, *([copy] if copy else []))
    number = F.col(copy).cast("int") if copy else F.lit(1)
    key = F.pmod(F.xxhash64(F.col("doc_id"), F.lit(seed), number), F.lit(1 << 32))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = (zlib.crc32(shared.value), dropout)
        if name not in _ENCODERS:
            _ENCODERS.clear()
            _ENCODERS[name] = Encoder(shared.value, dropout)
        encoder = _ENCODERS[name]
        for whole in batches:
            for start in range(0, whole.num_rows, DOCUMENTS):
                batch = whole.slice(start, DOCUMENTS)
                texts = batch.column("text").to_pylist()
                ids = encoder.encode([t or "" for t in texts], batch.column(batch.num_columns - 1).to_pylist())
                lossless = [encoder.pieces.decode(x.tolist()) == (t or "") for t, x in zip(texts, ids, strict=True)]
                sizes = np.array([len(x) for x in ids], np.int32)
                missing = np.append([t is None for t in texts], False)
                ends = pa.array(np.concatenate(([0], np.cumsum(sizes))).astype(np.int32), mask=missing)
                lists = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(ids) if ids else [], pa.int32()))
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], lists, pa.array(sizes), pa.array(lossless)],
                                                 [*batch.schema.names[:-1], *added])

    types = (T.ArrayType(T.IntegerType()), T.IntegerType(), T.BooleanType())
    schema = T.StructType([*kept.schema, *map(T.StructField, added, types)])
    return documents.select(*kept.columns, key.alias("__key")).mapInArrow(run, schema)
