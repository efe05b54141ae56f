"""Token ids of a corpus as compact binary blocks, and back.

A block holds whole texts and is coded by itself: a range coder writes each id with the
chance that a mix of three models gives it. Orders 2 and 1 each predict the id that last
followed the same two ids or the same one, and order 0 knows how often each id occurred.
How much the predictions are trusted is learnt from how often they were right. The ids of
a block are dealt out to many lanes that share the models and move on together, so one
numpy call codes an id of every lane. Models start anew with each block.
"""

from __future__ import annotations

import zlib
from functools import lru_cache
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from galecast.llm.bpe import SPLIT_PATTERN, ChunkIds, encode_pieces
from galecast.llm.texts import slices, texts_of
from galecast.session import ship_package

BLOCK_IDS = 1 << 20
LANES = 4096
LEAST_STEPS = 64
CONTEXT_BITS = 18
TRUST_BITS = 3
MOST_TRUST = (1 << TRUST_BITS) - 1
ESCAPE = 2
ALL = slice(None)

# Byte-level models write each byte as a visible character: itself, or one from 256 on.
BYTE_LETTERS = np.arange(256, dtype="<u2")
_unseen = np.r_[0:33, 127:161, 173]
BYTE_LETTERS[_unseen] = 256 + np.arange(len(_unseen))

WORD, FULL = np.uint64(32), np.uint64(1 << 32)
SHARE_BITS = 16
# The coder's range is never below 2**32, so every counted id keeps a part of it.
MOST_COUNTED = 1 << 30

BLOCKS = "part int, block long, keys array<{key}>, lengths array<int>, lanes int, checksum long, words binary, ends array<int>"


class _Models:
    """Predictions for the next id of every lane; coder and decoder keep the same ones."""

    def __init__(self, alphabet: int, lanes: int):
        self.counts = np.ones(alphabet, np.int64)
        # Orders 1 and 2: the id that followed, and in the lowest bits how far it is trusted.
        self.followed = [np.zeros(size, np.int32) for size in (alphabet, 1 << CONTEXT_BITS)]
        self.last = self.older = np.zeros(lanes, np.int64)
        # For each pair of trusts: how often order 2, order 1 or neither was right.
        self.right = np.tile(np.array([1, 1, 4], np.int64), ((MOST_TRUST + 1) ** 2, 1))
        self.steps, self.places, self.rare = 0, [self.last[:0]], [self.last[:0]]
        self._refresh()

    def _refresh(self) -> None:
        """Work out all chances anew from what was counted."""
        self.right += np.bincount(np.concatenate(self.places), minlength=self.right.size).reshape(-1, 3)
        self.counts += 16 * np.bincount(np.concatenate(self.rare), minlength=len(self.counts))
        self.places, self.rare = [], []
        if self.counts.sum() >= MOST_COUNTED:
            self.counts = (self.counts + 1) >> 1
        # Every outcome keeps at least one part of all.
        ends = np.cumsum(self.right, axis=1)
        ends = ends * ((1 << SHARE_BITS) - 3) // ends[:, 2:] + np.arange(1, 4)
        self.shares = np.diff(ends, axis=1, prepend=0).ravel().astype(np.uint64)
        self.starts = ends.ravel().astype(np.uint64) - self.shares
        self.sizes = self.counts.astype(np.uint64)
        self.sums = np.concatenate(([0], np.cumsum(self.counts))).astype(np.uint64)
        self.nearest = None

    def predict(self) -> tuple[np.ndarray, np.ndarray]:
        """What orders 2 and 1 expect; from ``case`` on, ``starts`` and ``shares`` have the three outcomes."""
        self.at = self.last, (self.last * 40_503 + self.older * 30_011 >> 2) & ((1 << CONTEXT_BITS) - 1)
        self.held = one, two = [followed.take(at) for followed, at in zip(self.followed, self.at)]
        self.case = np.multiply(((two & MOST_TRUST) << TRUST_BITS) + (one & MOST_TRUST), 3, dtype=np.int64)
        return two >> TRUST_BITS, one >> TRUST_BITS

    def find(self, place: np.ndarray) -> np.ndarray:
        """The ids whose parts of order 0 hold these places."""
        if self.nearest is None:
            # The id at the start of each of many equal stretches; most places lie in the same id.
            self.width = np.uint64(max(0, int(self.sums[-1]).bit_length() - 16))
            first = (self.sums[1:-1] + (np.uint64(1) << self.width) - np.uint64(1)) >> self.width
            self.nearest = np.cumsum(np.bincount(first.astype(np.int64), minlength=(1 << 16) + 1))
        ids = self.nearest.take((place >> self.width).astype(np.int64))
        other = np.flatnonzero(self.sums.take(ids + 1) <= place)
        ids[other] = np.searchsorted(self.sums, place[other], "right") - 1
        return ids

    def learn(self, ids: np.ndarray, place: np.ndarray, rare: np.ndarray) -> None:
        """Take in the ids of a step, their outcomes, and the ids that neither order expected."""
        new = (ids << TRUST_BITS).astype(np.int32)
        for followed, at, held in zip(self.followed, self.at, self.held):
            trust = held & MOST_TRUST
            guess = held - trust
            followed[at] = np.where(guess == new, guess + np.minimum(trust + 1, MOST_TRUST),
                                    np.where(trust > 1, guess + (trust >> 1), new))
        self.last, self.older = ids, self.last
        self.places.append(place)
        self.rare.append(rare)
        self.steps += 1
        # Often at first, then each time that an eighth has come on top.
        if 8 * len(self.rare) >= self.steps:
            self._refresh()


class _Coder:
    """Range coder of all lanes, with 64-bit bounds and 32-bit output."""

    def __init__(self, lanes: int):
        self.low = np.zeros(lanes, np.uint64)
        self.range = np.full(lanes, np.uint64(2**64 - 1))
        self.latest, self.count = np.zeros(lanes, np.int64), 0
        self.lanes: list[np.ndarray] = []
        self.words: list[np.ndarray] = []
        self.carries = [self.latest[:0]]

    def narrow(self, lanes: np.ndarray, part: np.ndarray, start: np.ndarray, share: np.ndarray) -> None:
        """Keep the part of the range that stands for a symbol, and put out its upper word once it is small."""
        before, size = self.low.take(lanes), part * share
        low = before + part * start
        over = np.flatnonzero(low < before)
        if len(over):
            self.carries.append(self.latest[lanes[over]])
        self.low[lanes], self.range[lanes] = low, size
        go = np.flatnonzero(size < FULL)
        self._put(lanes[go], low[go])
        self.range[lanes[go]] = size[go] << WORD

    def _put(self, lanes: np.ndarray, low: np.ndarray) -> None:
        self.lanes.append(lanes)
        self.words.append(low >> WORD)
        self.low[lanes] = low << WORD
        self.latest[lanes] = np.arange(self.count, self.count + len(lanes))
        self.count += len(lanes)

    def finish(self) -> tuple[np.ndarray, np.ndarray]:
        """The words of all lanes in a row, and where each lane ends."""
        every = np.arange(len(self.low))
        for _ in range(2):
            self._put(every, self.low.copy())
        lanes = np.concatenate(self.lanes).astype(np.int16)
        carried = np.bincount(np.concatenate(self.carries), minlength=self.count).astype(np.uint64)
        words = (np.concatenate(self.words) + carried)[np.argsort(lanes, kind="stable")]
        while len(over := np.flatnonzero(words >= FULL)):
            words[over] -= FULL
            words[over - 1] += np.uint64(1)
        return words.astype("<u4"), np.cumsum(np.bincount(lanes))


def _steps(count: int, lanes: int) -> int:
    return -(-count // lanes)


def encode_block(ids: np.ndarray, alphabet: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of lanes, the words of all lanes in a row as 16-bit halves, and after how many words each lane ends."""
    lanes = int(min(LANES, max(1, len(ids) // LEAST_STEPS)))
    steps = _steps(len(ids), lanes)
    table = np.zeros(steps * lanes, np.int64)
    table[:len(ids)] = ids
    table = np.ascontiguousarray(table.reshape(lanes, steps).T)
    models, coder, every = _Models(alphabet, lanes), _Coder(lanes), np.arange(lanes)
    for now in table:
        two, one = models.predict()
        outcome = np.where(now == two, 0, np.where(now == one, 1, ESCAPE))
        place = models.case + outcome
        coder.narrow(every, coder.range >> np.uint64(SHARE_BITS), models.starts.take(place), models.shares.take(place))
        rare = np.flatnonzero(outcome == ESCAPE)
        own = now[rare]
        coder.narrow(rare, coder.range[rare] // models.sums[-1], models.sums.take(own), models.sizes.take(own))
        models.learn(now, place, own)
    words, ends = coder.finish()
    return lanes, words.view("<u2"), ends


def decode_block(count: int, alphabet: int, lanes: int, words: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The ids that ``encode_block`` was given."""
    steps = _steps(count, lanes)
    models, words = _Models(alphabet, lanes), words.view("<u4")
    at = np.concatenate(([0], ends[:-1])).astype(np.int64)
    # How far each lane's code lies above the lower bound of its range.
    code = (words[at].astype(np.uint64) << WORD) | words[at + 1]
    at += 2
    size = np.full(lanes, np.uint64(2**64 - 1))
    table = np.empty((steps, lanes), np.int32)

    def refill(code: np.ndarray, size: np.ndarray, lanes: np.ndarray | slice) -> None:
        go = np.flatnonzero(size < FULL)
        own = go if lanes is ALL else lanes[go]
        place = at[own]
        code[go] = (code[go] << WORD) | words.take(place)
        size[go] <<= WORD
        at[own] = place + 1

    for step in range(steps):
        two, one = models.predict()
        part = size >> np.uint64(SHARE_BITS)
        place = models.case + (code >= part * models.starts.take(models.case + 1))
        place += code >= part * models.starts.take(models.case + 2)
        code -= part * models.starts.take(place)
        size = part * models.shares.take(place)
        refill(code, size, ALL)
        outcome = place - models.case
        now = np.where(outcome == 0, two, one).astype(np.int64)
        rare = np.flatnonzero(outcome == ESCAPE)
        ahead, part = code[rare], size[rare] // models.sums[-1]
        own = models.find(ahead // part)
        ahead -= part * models.sums.take(own)
        part *= models.sizes.take(own)
        refill(ahead, part, rare)
        code[rare], size[rare], now[rare] = ahead, part, own
        models.learn(now, place, own)
        table[step] = now
    return table.T.reshape(-1)[:count]


def _checksum(ids: np.ndarray) -> int:
    return zlib.crc32(np.ascontiguousarray(ids, "<u4"))


@lru_cache(maxsize=1)
def _encoder(tokenizer: bytes) -> tuple[int, ChunkIds]:
    """Number of ids, and the encoder that all tasks of this process share."""
    known = Tokenizer.from_str(tokenizer.decode())
    tokenize = known.model.tokenize
    sizes = np.zeros(known.get_vocab_size(), np.int64)
    for token, number in known.get_vocab().items():
        sizes[number] = len(token)

    def merge(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        letters = BYTE_LETTERS[np.frombuffer(b"".join(pieces), np.uint8)].tobytes().decode("utf-16-le")
        ends = [0, *accumulate(map(len, pieces))]
        ids = np.array([token.id for start, end in pairwise(ends) for token in tokenize(letters[start:end])], np.int32)
        # The tokens of a piece are as long as the piece.
        bounds = np.searchsorted(np.concatenate(([0], np.cumsum(sizes[ids]))), ends)
        return ids, bounds[:-1], np.diff(bounds)

    return known.get_vocab_size(), ChunkIds(lambda chunks: encode_pieces(chunks, SPLIT_PATTERN, merge))


def _write(tokenizer: bytes, end_id: int, schema: pa.Schema):
    def run(batches):
        alphabet, find = _encoder(tokenizer)
        part, block = TaskContext.get().partitionId(), 0
        keys, lengths, held, size = [], [], [], 0

        def coded() -> pa.RecordBatch:
            ids = np.concatenate(held)
            lanes, words, ends = encode_block(ids, alphabet)
            row = {"part": part, "block": block, "keys": keys, "lengths": lengths, "lanes": lanes, "checksum": _checksum(ids),
                   "words": words.astype("<u2").tobytes(), "ends": ends}
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in batches:
            for start, stop in slices(batch.column(1), 1 << 20):
                ids, counts = find([t.decode() for t in texts_of(batch.column(1), start, stop)])
                own = np.insert(ids, np.cumsum(counts), end_id)
                keys += batch.column(0).slice(start, stop - start).to_pylist()
                lengths += (counts + 1).tolist()
                held.append(own)
                size += len(own)
                if size >= BLOCK_IDS:
                    yield coded()
                    keys, lengths, held, size, block = [], [], [], 0, block + 1
        if held:
            yield coded()

    return run


def write_token_files(texts: DataFrame, path: str, tokenizer: bytes, end_id: int = 0, key: str = "doc_id", text: str = "text") -> None:
    """Encode all texts in the order of their keys and write the blocks to a new folder.

    Texts under the same key stand in their own order, null first.

    ``tokenizer`` is the content of a tokenizers JSON file with byte-level BPE; its added
    tokens are ordinary text. Each text ends with ``end_id``; a null text counts as empty. Each row of the Parquet files is one
    block. Other columns are dropped.
    """
    ship_package(texts.sparkSession)
    kind = texts.schema[key].dataType
    columns = BLOCKS.format(key=kind.simpleString())
    schema = to_arrow_schema(StructType.fromDDL(columns))
    ordered = (texts.select(F.col(key).alias("key"), F.col(text).alias("text"))
               .repartitionByRange("key").sortWithinPartitions("key", "text"))
    ordered.mapInArrow(_write(tokenizer, end_id, schema), columns).write.option("compression", "none").parquet(path)


def _read(alphabet: int):
    def run(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                start, lengths, lanes, checksum, words, ends = (batch.column(i)[row] for i in range(1, 7))
                lengths = lengths.values.to_numpy().astype(np.int64)
                ids = decode_block(int(lengths.sum()), alphabet, lanes.as_py(), np.frombuffer(words.as_py(), "<u2"), ends.values.to_numpy())
                if _checksum(ids) != checksum.as_py():
                    raise ValueError("a block of token ids does not match its checksum")
                bounds = np.concatenate(([0], np.cumsum(lengths)))
                data = pa.py_buffer(np.ascontiguousarray(ids, "<u4"))
                raw = pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer((4 * bounds).astype(np.int32)), data])
                yield pa.RecordBatch.from_arrays([batch.column(0)[row].values, pa.array(start.as_py() + bounds[:-1]), raw],
                                                 ["key", "start", "ids"])

    return run


def _ahead(order):
    return order.rowsBetween(Window.unboundedPreceding, -1)


def read_token_files(spark: SparkSession, path: str, tokenizer: bytes, key: str = "doc_id") -> DataFrame:
    """``key, start, ids`` of each text: the number of ids before it, and its own as
    little-endian unsigned 32-bit integers. A damaged block is an error."""
    ship_package(spark)
    blocks = spark.read.parquet(path)
    size = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)
    counts = blocks.select("part", "block", size.alias("size"))
    parts = counts.groupBy("part").agg(F.sum("size").alias("total"))
    before = parts.select("part", F.coalesce(F.sum("total").over(_ahead(Window.orderBy("part"))), F.lit(0)).alias("before"))
    starts = (counts.withColumn("inner", F.coalesce(F.sum("size").over(_ahead(Window.partitionBy("part").orderBy("block"))), F.lit(0)))
              .join(before, "part").select("part", "block", (F.col("before") + F.col("inner")).alias("start")))
    kind = blocks.schema["keys"].dataType.elementType.simpleString()
    return (blocks.join(starts, ["part", "block"]).select("keys", "start", "lengths", "lanes", "checksum", "words", "ends")
            .mapInArrow(_read(Tokenizer.from_str(tokenizer.decode()).get_vocab_size()), f"key {kind}, start long, ids binary")
            .withColumnRenamed("key", key))
