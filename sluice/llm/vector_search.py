"""Exact nearest vectors by inner product over a bit-sliced index.

Vectors are quantised to whole numbers and stored in blocks: for each attribute
and bit, a bitmap of the block's rows.  A query's score is a weighted sum of
attributes.  Adding their bitmaps with carries gives the scores of all rows as
slices again, and the best rows are picked from the most significant slice
down: a slice either rules out the open rows without its bit or makes sure of
those that have it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from sluice.llm.components import saved

BLOCK_ROWS, BLOCK_QUERIES = 16_384, 256

# Groups that the blocks of the index are dealt to; each query is sent to a group once.
MOST_GROUPS = 4096

INDEX = StructType([StructField("ids", BinaryType()), StructField("low", BinaryType()), StructField("slices", BinaryType())])
QUERIES = StructType([StructField("query_ids", BinaryType()), StructField("weights", BinaryType())])
HIT = StructType([StructField(name, LongType()) for name in ("query_row", "query_id", "own_score", "vec_id", "score")])


def quantised(vectors: pa.Array, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """``floor(scale * x)`` of all usable vectors, shorter ones filled with zeros, and their places."""
    rows = [None if v is None or None in v else np.asarray(v, float) for v in vectors.to_pylist()]
    used = [i for i, v in enumerate(rows) if v is not None and np.isfinite(v).all()]
    out = np.zeros((len(used), max((len(rows[i]) for i in used), default=0)), np.int64)
    for place, i in enumerate(used):
        out[place, : len(rows[i])] = np.floor(scale * rows[i])
    return out, np.array(used, np.int64)


def _read(scale: float, rows: int, pack):
    """Task that packs up to ``rows`` quantised vectors at a time, in the order of their ids."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                part = batch.slice(start, rows)
                x, used = quantised(part.column(1), scale)
                if len(used):
                    ids = part.column(0).to_numpy(zero_copy_only=False)[used].astype(np.int64)
                    order = np.argsort(ids, kind="stable")
                    yield pack(ids[order], x[order])
    return build


def _pack_index(ids: np.ndarray, x: np.ndarray) -> pa.RecordBatch:
    block = Block.of(ids, x)
    return pa.RecordBatch.from_arrays([pa.array([v.tobytes()]) for v in (block.ids, block.low, block.slices)], names=INDEX.names)


def _pack_queries(ids: np.ndarray, x: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([ids.tobytes()]), pa.array([x.tobytes()])], names=QUERIES.names)


class Block:
    """Rows of the index: ids in order, the lowest value of each attribute, and what is above it as ``slices[bit, attribute]``, bitmaps of 64 rows to a word."""

    def __init__(self, ids: np.ndarray, low: np.ndarray, slices: np.ndarray):
        self.ids, self.low = ids, low
        words = -(-len(ids) // 64)
        self.slices = slices.reshape(len(slices) // max(len(low) * words, 1), len(low), words)

    @classmethod
    def of(cls, ids: np.ndarray, x: np.ndarray) -> Block:
        low = x.min(0)
        above = np.zeros((x.shape[1], -(-len(ids) // 64) * 64), np.int64)
        above[:, : len(ids)] = (x - low).T
        slices = [np.packbits((above >> bit & 1).astype(bool), axis=1, bitorder="little") for bit in range(int(above.max(initial=0)).bit_length())]
        return cls(ids, low, np.frombuffer(b"".join(s.tobytes() for s in slices), np.uint64))

    def best(self, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` rows with the largest weighted sums, ties to smaller ids."""
        weights = np.pad(weights, (0, max(len(self.low) - len(weights), 0)))[: len(self.low)]
        bits = len(self.slices)
        # A negative weight counts what an attribute lacks to its highest value, so that all bitmaps are added.
        base = sum(w * (low + (2 ** bits - 1 if w < 0 else 0)) for w, low in zip(weights.tolist(), self.low.tolist()))
        counted = self.slices ^ np.where(weights < 0, ~np.uint64(0), np.uint64(0))[None, :, None]
        size, places = np.abs(weights), {}
        for place in range(int(size.max(initial=0)).bit_length()):
            chosen = np.flatnonzero(size >> place & 1)
            for bit in range(bits):
                places.setdefault(bit + place, []).append(counted[bit, chosen])
        total = added(places, self.slices.shape[2])
        rows = largest(total, len(self.ids), k)
        bit_of = total[:64, rows // 64] >> (rows % 64).astype(np.uint64) & np.uint64(1)
        score = (bit_of << np.arange(len(bit_of), dtype=np.uint64)[:, None]).sum(0, dtype=np.uint64) + np.uint64(base % 2 ** 64)
        return self.ids[rows], score.view(np.int64)


def added(places: dict[int, list[np.ndarray]], words: int) -> np.ndarray:
    """Slices, lowest first, of the sum of bitmaps; each of those at place ``p`` counts ``2 ** p``."""
    out, place = [], 0
    while places:
        maps = np.concatenate([np.zeros((1, words), np.uint64), *places.pop(place, [])])
        while len(maps) > 1:
            if len(maps) == 2:
                maps = np.concatenate([maps, np.zeros((1, words), np.uint64)])
            third = len(maps) // 3
            a, b, c = maps[:third], maps[third: 2 * third], maps[2 * third: 3 * third]
            one = a ^ b
            carry = a & b | one & c
            if carry.any():
                places.setdefault(place + 1, []).append(carry)
            maps = np.concatenate([one ^ c, maps[3 * third:]])
        out.append(maps[0])
        place += 1
    return np.array(out, np.uint64).reshape(-1, words)


def largest(slices: np.ndarray, rows: int, k: int) -> np.ndarray:
    """The ``k`` rows with the largest numbers; of rows with equal numbers at the boundary, the first ones."""
    listed = lambda bitmap: np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))
    sure = np.zeros(slices.shape[1], np.uint64)
    unsure = np.packbits(np.arange(len(sure) * 64) < rows, bitorder="little").view(np.uint64)
    for one in slices[::-1]:
        high = unsure & one
        if np.bitwise_count(sure | high).sum() > k:
            unsure = high
        else:
            sure, unsure = sure | high, unsure & ~one
    first = listed(sure)
    return np.concatenate([first, listed(unsure)[: k - len(first)]])


def _best_of_blocks(k: int):
    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                cell = batch.slice(row, 1).to_pylist()[0]
                block = Block(*(np.frombuffer(cell[c], t) for c, t in (("ids", np.int64), ("low", np.int64), ("slices", np.uint64))))
                ids = np.frombuffer(cell["query_ids"], np.int64)
                found = []
                for i, weights in enumerate(np.frombuffer(cell["weights"], np.int64).reshape(len(ids), -1)):
                    near, score = block.best(weights, k)
                    same = lambda value: np.full(len(near), value, np.int64)
                    found.append((same(cell["asked"] * BLOCK_QUERIES + i), same(ids[i]), same(weights @ weights), near, score))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], names=HIT.names)
    return best


def search(vectors: DataFrame, is_query: Column, k: int = 20, key: str = "vec_id", vector: str = "embedding", scale: float = 64.0) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's best ``k`` other rows.

    The score is the inner product of ``floor(scale * x)`` and must fit a long.
    Equal scores rank the smaller id first.  Vectors that are null or hold a
    null or non-finite component, and rows without an id, take no part; a
    shorter vector counts as filled up with zeros.  Every query row gets its
    own result, also where ids repeat; other rows of its id are candidates.
    """
    known = vectors.where(F.col(key).isNotNull())
    pair = [F.col(key).cast("long").alias("id"), F.col(vector).alias("vector")]
    number = F.monotonically_increasing_id()
    index = saved(known.select(*pair).mapInArrow(_read(scale, BLOCK_ROWS, _pack_index), INDEX).withColumn("block", number), "vector_index")
    asked = saved(known.where(is_query).select(*pair).mapInArrow(_read(scale, BLOCK_QUERIES, _pack_queries), QUERIES).withColumn("asked", number), "vector_queries")

    # Every query meets every block; queries travel once to each group of blocks, which take turns.
    size = index.agg(F.count("*").alias("blocks"), F.coalesce(F.max(F.shiftright("block", 33)), F.lit(0)).alias("last_task")).first()
    groups = max(1, min(size.blocks, MOST_GROUPS))
    turn = F.col("block").bitwiseAND(2 ** 33 - 1) * (size.last_task + 1) + F.shiftright("block", 33)
    dealt = index.withColumn("group", F.pmod(turn, F.lit(groups)).cast("int"))
    sent = asked.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))).repartition(groups, "group")
    # As files the queries look small enough to broadcast, but by now there is a copy for each group.
    cells = sent.join(dealt.hint("merge"), "group").select("asked", "query_ids", "weights", "ids", "low", "slices")

    # A row's own place in its result is that of a row with its id and score; one such row goes.
    result = Window.partitionBy("query_row")
    ranked = (cells.mapInArrow(_best_of_blocks(k + 1), HIT).withColumn("place", F.row_number().over(result.orderBy(F.desc("score"), "vec_id"))).where(F.col("place") <= k + 1)
              .withColumn("own", F.min(F.when((F.col("vec_id") == F.col("query_id")) & (F.col("score") == F.col("own_score")), F.col("place"))).over(result)))
    rank = F.col("place") - F.when(F.col("own") < F.col("place"), 1).otherwise(0)
    return ranked.where(~F.col("place").eqNullSafe(F.col("own"))).withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
