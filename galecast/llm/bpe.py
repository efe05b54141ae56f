"""Byte-level BPE: texts to token ids and back, by a table of ranked byte strings.

A text is cut by a split pattern, and each piece is merged on its own. Pieces lie
in padded integer matrices, one for each range of lengths. In each round every
row merges its leftmost pair of lowest rank; rows that have no pair left are taken
out. Pair ranks come from a hash table. Distinct pieces are merged once and kept.
"""

from __future__ import annotations

import base64
import heapq
import re
from functools import cached_property
from itertools import count, islice, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import SparkSession
from pyspark.sql.functions import arrow_udf

from galecast.llm.texts import gather, joined, offsets_of, sizes, slices, texts_of, values_of
from galecast.session import ship_package

SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# An empty part stands between two spaces, or between a space and the end.
WHITES = {"", *re.findall(f"[{WHITE}]", "".join(map(chr, range(0x3001))))}
CHUNK = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")

NO_RANK = np.int32(2**31 - 1)
EMPTY = np.uint64(2**64 - 1)
# Rows of a matrix are at most this wide; longer pieces are merged with a heap,
# whose time does not grow with the square of the length.
WIDEST = 128
MATRIX_CELLS = 1 << 20


class PairRanks:
    """Hash table from a pair of token ids to the rank of the joined bytes."""

    def __init__(self, tokens: list[bytes]):
        ids = {token: i for i, token in enumerate(tokens)}
        self.size = np.uint64(len(tokens))
        pairs = [(ids[t[:k]] * len(tokens) + ids[t[k:]], rank) for t, rank in ids.items()
                 for k in range(1, len(t)) if t[:k] in ids and t[k:] in ids]
        keys, ranks = np.array(pairs, np.uint64).reshape(-1, 2).T
        self.bits = np.uint64(64 - max(4, int(2 * len(keys)).bit_length()))
        self.keys = np.full(1 << (64 - int(self.bits)), EMPTY)
        self.ranks = np.full(len(self.keys), NO_RANK)
        slots = self._slot(keys)
        while len(keys):
            free = self.keys[slots] == EMPTY
            self.keys[slots[free]] = keys[free]
            placed = self.keys[slots] == keys
            self.ranks[slots[placed]] = ranks[placed]
            keys, ranks = keys[~placed], ranks[~placed]
            slots = (slots[~placed] + 1) % len(self.keys)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> self.bits).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, NO_RANK where it has none; a negative id pads."""
        keys = left.astype(np.uint64) * self.size + right.astype(np.uint64)
        slots = self._slot(keys)
        held = self.keys[slots]
        found = np.where(held == keys, self.ranks[slots], NO_RANK)
        todo = np.flatnonzero((held != keys) & (held != EMPTY))
        slots = slots[todo]
        while len(todo):
            slots = (slots + 1) % len(self.keys)
            held, wanted = self.keys[slots], keys[todo]
            found[todo] = np.where(held == wanted, self.ranks[slots], NO_RANK)
            more = (held != wanted) & (held != EMPTY)
            todo, slots = todo[more], slots[more]
        found[(left < 0) | (right < 0)] = NO_RANK
        return found


class Vocabulary:
    """Ranked byte strings with the tables that encoding and decoding need."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN):
        ranked = {int(rank): base64.b64decode(token)
                  for token, rank in (line.split() for line in rank_file.splitlines() if line)}
        self.tokens = [ranked[i] for i in range(len(ranked))]
        self.pattern = pattern
        self.pairs = PairRanks(self.tokens)
        ids = {token: i for i, token in enumerate(self.tokens)}
        self.byte_ids = np.array([ids[bytes([b])] for b in range(256)], np.int32)
        self.text = np.frombuffer(b"".join(self.tokens), np.uint8)
        self.lengths = np.array([len(t) for t in self.tokens], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths

    def merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Token ids of all pieces in one array, and where those of each start and how many they are."""
        done: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        narrower = 0
        for width in (2**k for k in range(WIDEST.bit_length())):
            rows = np.flatnonzero((lengths > narrower) & (lengths <= width))
            for some in np.array_split(rows, -(-len(rows) * width // MATRIX_CELLS) or 1):
                self._merge_rows([pieces[i] for i in some.tolist()], some, width, done)
            narrower = width
        for i in np.flatnonzero(lengths > WIDEST):
            ids = self._merge_long(pieces[i])
            done.append((np.array([i]), np.array([len(ids)]), ids))
        starts, counts = np.zeros(len(pieces), np.int64), np.zeros(len(pieces), np.int64)
        used = 0
        for rows, own, ids in done:
            counts[rows], starts[rows] = own, used + np.cumsum(own) - own
            used += len(ids)
        return np.concatenate([self.byte_ids[:0], *(ids for _, _, ids in done)]), starts, counts

    def _merge_rows(self, pieces: list[bytes], rows: np.ndarray, width: int, done: list) -> None:
        if not pieces:
            return
        raw = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8)
        ids = self.byte_ids[raw].reshape(-1, width)
        left = np.fromiter(map(len, pieces), np.int64, len(pieces))
        ids[np.arange(width) >= left[:, None]] = -1
        ranks = self.pairs.find(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(ids), -1)
        while len(ids):
            every = np.arange(len(ids))
            best = ranks.argmin(1) if ranks.shape[1] else every * 0
            rank = ranks[every, best] if ranks.shape[1] else np.full(len(ids), NO_RANK)
            merged = rank != NO_RANK
            ended = ids[~merged]
            done.append((rows[~merged], left[~merged], ended[ended >= 0]))
            ids, ranks, rows, left = ids[merged], ranks[merged], rows[merged], left[merged] - 1
            best, every = best[merged], every[:len(ids)]
            if not len(ids):
                return
            ids[every, best] = rank[merged]
            keep = np.ones(ids.shape, bool)
            keep[every, best + 1] = False
            ids = ids[keep].reshape(len(ids), -1)
            ranks = ranks[keep[:, 1:]].reshape(len(ids), -1)
            for at, on in ((best - 1, best > 0), (best, best < ranks.shape[1])) if ranks.shape[1] else ():
                row, at = every[on], at[on]
                ranks[row, at] = self.pairs.find(ids[row, at], ids[row, at + 1])

    def _merge_long(self, piece: bytes) -> np.ndarray:
        ids = self.byte_ids[np.frombuffer(piece, np.uint8)].tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        first = self.pairs.find(np.array(ids[:-1], np.int32), np.array(ids[1:], np.int32))
        heap = [(rank, i, ids[i], ids[i + 1]) for i, rank in enumerate(first.tolist()) if rank != NO_RANK]
        heapq.heapify(heap)
        while heap:
            rank, i, a, b = heapq.heappop(heap)
            j = after[i] if ids[i] == a else len(ids)
            if j >= len(ids) or ids[j] != b:
                continue
            ids[i], ids[j], after[i] = rank, -1, after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] < len(ids):
                    pair = ids[k], ids[after[k]]
                    rank = int(self.pairs.find(*np.array(pair, np.int32).reshape(2, 1))[0])
                    if rank != NO_RANK:
                        heapq.heappush(heap, (rank, k, *pair))
        return np.array([i for i in ids if i >= 0], np.int32)

    def encode_chunks(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all chunks in a row, and how many each has."""
        return encode_pieces(chunks, self.pattern, self.merge)

    @cached_property
    def chunk_ids(self) -> ChunkIds:
        """Chunks that this process has encoded, for all tasks that it runs."""
        return ChunkIds(self.encode_chunks)


def encode_pieces(chunks: list[str], pattern: str, merge) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all chunks in a row, and how many each has.

    ``merge`` gets the distinct matches of the pattern as bytes and returns what
    ``Vocabulary.merge`` does.
    """
    find = regex.compile(pattern).findall
    # One flat list: many small ones would keep the garbage collector busy.
    cut, bounds = [], [0]
    for chunk in chunks:
        cut += find(chunk)
        bounds.append(len(cut))
    coded = pa.array(cut, pa.string()).dictionary_encode()
    every = coded.indices.to_numpy()
    ids, starts, counts = merge(values_of(coded.dictionary.cast(pa.binary())))
    ends = np.concatenate(([0], np.cumsum(counts[every])))
    return gather(ids, starts[every], counts[every]), np.diff(ends[bounds])


class ChunkIds:
    """Token ids of texts, put together from those of their distinct chunks.

    No token of the split pattern holds white space after other characters, so a
    text may be cut before every run of white space. Chunks repeat far more often
    than texts do. A plain split at spaces gives such chunks unless a space lies
    between two white characters; such texts are cut by ``CHUNK``.
    """

    def __init__(self, encode, most_ids: int = 4_000_000):
        self.encode, self.most_ids = encode, most_ids
        self._clear()

    def _clear(self) -> None:
        self.index, self.known = {}, 0
        self.ids = np.empty(1 << 16, np.int32)
        self.used = 0
        self.starts = np.empty(1 << 12, np.int64)
        self.lengths = np.empty(1 << 12, np.int64)
        self.white = np.empty((1 << 12, 2), bool)

    def _learn(self) -> None:
        """Encode the chunks that were numbered since the last call."""
        keys = list(islice(reversed(self.index), len(self.index) - self.known))[::-1]
        if not keys:
            return
        words = [k if type(k) is str else k[0] for k in keys]
        white = np.array([(w[:1] in WHITES, w[-1:] in WHITES) for w in words])
        found, lengths = self.encode([" " + k if type(k) is str else k[0] for k in keys])
        total, known = self.used + int(lengths.sum()), self.known + len(keys)
        if total > len(self.ids):
            self.ids = np.resize(self.ids, 2 * total)
        if known > len(self.starts):
            self.starts, self.lengths = np.resize(self.starts, 2 * known), np.resize(self.lengths, 2 * known)
            self.white = np.resize(self.white, (2 * known, 2))
        self.ids[self.used:total] = found
        self.lengths[self.known:known] = lengths
        self.starts[self.known:known] = self.used + np.cumsum(lengths) - lengths
        self.white[self.known:known] = white
        self.known, self.used = known, total

    def _number(self, chunks: list) -> np.ndarray:
        """The number of each chunk; new ones get the next numbers."""
        found = np.fromiter(map(self.index.get, chunks, repeat(-1)), np.int64, len(chunks))
        new = np.flatnonzero(found < 0)
        if len(new):
            keys = [chunks[i] for i in new.tolist()]
            self.index.update(zip(dict.fromkeys(keys), count(len(self.index))))
            found[new] = np.fromiter(map(self.index.__getitem__, keys), np.int64, len(keys))
        return found

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and how many each text has."""
        if self.used > self.most_ids:
            self._clear()
        if not texts:
            return self.ids[:0], np.empty(0, np.int64)
        split = pc.split_pattern(pa.array(texts, pa.string()), " ")
        bounds, words = split.offsets.to_numpy().astype(np.int64), split.flatten()
        first = bounds[:-1]
        later = np.ones(len(words), bool)
        later[first] = False
        # Each distinct word is looked up once.
        coded = words.filter(pa.array(later)).dictionary_encode()
        every = np.empty(len(words), np.int64)
        every[later] = self._number(values_of(coded.dictionary))[coded.indices.to_numpy()]
        every[first] = self._number([(word,) for word in values_of(words.take(pa.array(first)))])
        self._learn()
        double = np.flatnonzero(self.white[every[:-1], 1] & self.white[every[1:], 0] & later[1:])
        if len(double):
            cut = np.split(every, first[1:])
            for i in np.unique(np.searchsorted(first, double, "right") - 1).tolist():
                cut[i] = self._number([(chunk,) for chunk in CHUNK.findall(texts[i])])
            self._learn()
            every, bounds = np.concatenate(cut), np.concatenate(([0], np.cumsum([len(at) for at in cut])))
        lengths = self.lengths[every]
        return gather(self.ids, self.starts[every], lengths), np.diff(np.concatenate(([0], np.cumsum(lengths)))[bounds])


def encoder(spark: SparkSession, rank_file: bytes, pattern: str = SPLIT_PATTERN):
    """Function from a text column to a column of its token ids, ``array<int>``.

    Special tokens are ordinary text. Null gives null, an empty text no ids.
    """
    ship_package(spark)
    shared = spark.sparkContext.broadcast(Vocabulary(rank_file, pattern))

    @arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        find, parts = shared.value.chunk_ids, []
        for start, stop in slices(texts):
            ids, counts = find([t.decode() for t in texts_of(texts, start, stop)])
            parts.append(pa.ListArray.from_arrays(offsets_of(counts), pa.array(ids, pa.int32()),
                                                  mask=texts.slice(start, stop - start).is_null()))
        return joined(parts, pa.list_(pa.int32()))

    return encode


def decoder(spark: SparkSession, rank_file: bytes):
    """Function from a column of token ids to the bytes they stand for.

    Null gives null. An id outside the vocabulary, or a null id, is an error.
    """
    ship_package(spark)
    shared = spark.sparkContext.broadcast(Vocabulary(rank_file))

    @arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        tokens, parts = shared.value, []
        for start, stop in slices(ids, 1 << 20):
            some = ids.slice(start, stop - start)
            flat = some.flatten().to_numpy(zero_copy_only=True)
            if len(flat) and not 0 <= flat.min() <= flat.max() < len(tokens.tokens):
                raise ValueError(f"token ids must lie between 0 and {len(tokens.tokens) - 1}")
            data = gather(tokens.text, tokens.starts[flat], tokens.lengths[flat])
            ends = np.concatenate(([0], np.cumsum(tokens.lengths[flat])))
            bounds = ends[np.concatenate(([0], np.cumsum(np.where(some.is_null(), 0, sizes(some)))))]
            present = pa.array(~some.is_null().to_numpy(zero_copy_only=False)).buffers()[1]
            parts.append(pa.Array.from_buffers(pa.binary(), len(some),
                                               [present, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]))
        return joined(parts, pa.binary())

    return decode
