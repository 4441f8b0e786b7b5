"""Packing tokenised documents into training sequences of one length.

Documents become token ids with an end mark and are cut at the sequence
length.  The pieces are dealt at random into groups, and each group fills its
sequences first-fit decreasing; a tournament tree over the free room finds the
first sequence that still has enough of it.
"""

from __future__ import annotations

import json
import re
import unicodedata
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from sluice.llm.text_arrays import LOWER, SPACE, _BYTE, _range_hashes, release_memory, slices, text_bytes

# Words whose ids a task remembers; it starts anew when they are more.
REMEMBERED = 400_000

LETTER, SIGN = np.zeros(256, bool), np.zeros(256, bool)
LETTER[65:91] = LETTER[97:123] = True
SIGN[33:128] = ~LETTER[33:128]
SIGN[39] = False

# The byte alphabet of byte-level vocabularies: printable Latin-1 characters stand for themselves, the rest follow from 256 on.
PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
ALPHABET = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in PRINTABLE)}

PIECE = StructType([
    StructField("start", LongType()), StructField("length", LongType()), StructField("ids_crc32", LongType()),
    StructField("ids", ArrayType(IntegerType())),
])


class Tokens:
    """Token ids of texts by a byte-level vocabulary that lower-cases and never joins words across blanks.

    Texts are cut at blanks and between ASCII letters and signs, where such a
    vocabulary always cuts; each different part is tokenised once.  Only the
    vocabulary's added tokens, such as end marks, reach across these cuts, so
    texts that quote one are tokenised whole.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.added = "|".join(re.escape(x["content"]) for x in json.loads(definition).get("added_tokens") or [])
        self.forget()

    def forget(self) -> None:
        self.slot, self.ids = {}, []
        self.lengths, self.flat = np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def _part(self, part: str) -> list[int] | None:
        """Ids of a word of letters only, or None if the whole tokenizer has to look at it."""
        low = part.lower()
        if low.isalpha() and "σ" not in low and "ς" not in low and len(low) == len(part) and (low.isascii() or unicodedata.is_normalized("NFC", low)):
            return [x.id for x in self.tokenizer.model.tokenize(low.encode().decode("latin-1").translate(ALPHABET))]
        return None

    def of(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and the range of each text."""
        ids, bounds = self._by_parts(strings)
        quoting = pc.match_substring_regex(strings, self.added, ignore_case=True).fill_null(False) if self.added else None
        if quoting is None or not quoting.true_count:
            return ids, bounds
        each = np.split(ids, bounds[1:-1])
        rows = np.flatnonzero(quoting.to_numpy(zero_copy_only=False))
        for i, x in zip(rows, self.tokenizer.encode_batch_fast([strings[i].as_py() for i in rows], add_special_tokens=False)):
            each[i] = np.array(x.ids, ids.dtype)
        return np.concatenate(each), np.concatenate([[0], np.cumsum([len(x) for x in each])])

    def _by_parts(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = text_bytes(strings)
        data = LOWER[data]
        letter, sign, inside = LETTER[data], SIGN[data], ~SPACE[data]
        begins = np.zeros(len(data) + 1, bool)
        begins[offsets] = True
        begins[1:-1] |= ~inside[:-1] | letter[:-1] & sign[1:] | sign[:-1] & letter[1:]
        starts = np.flatnonzero(inside & begins[:-1])
        begins[:-1] |= ~inside
        ends = np.flatnonzero(inside & begins[1:]) + 1
        parts, at, which = np.unique(_range_hashes(_BYTE[data], starts, ends), return_index=True, return_inverse=True)
        if len(self.slot) + len(parts) > REMEMBERED:
            self.forget()
        keys = parts.tolist()
        new = [i for i, key in enumerate(keys) if key not in self.slot]
        texts = [data[starts[at[i]]: ends[at[i]]].tobytes().decode() for i in new]
        ids = [self._part(x) for x in texts]
        rest = [i for i, x in enumerate(ids) if x is None]
        for i, x in zip(rest, self.tokenizer.encode_batch_fast([texts[i] for i in rest], add_special_tokens=False)):
            ids[i] = x.ids
        self.slot.update(zip((keys[i] for i in new), range(len(self.slot), len(self.slot) + len(new))))
        self.lengths = np.concatenate([self.lengths, np.fromiter(map(len, ids), np.int64, len(ids))])
        self.flat = np.concatenate([self.flat, np.fromiter((y for x in ids for y in x), np.uint32)])
        slots = np.fromiter((self.slot[x] for x in keys), np.int64, len(keys))[which]
        first = np.concatenate([[0], np.cumsum(self.lengths)])
        lengths = self.lengths[slots]
        total = np.concatenate([[0], np.cumsum(lengths)])
        out = self.flat[np.arange(total[-1]) + np.repeat(first[slots] - total[:-1], lengths)]
        return out, total[np.searchsorted(starts, offsets)]


class Cutter:
    """Adds pieces and the dealing key to batches of documents."""

    def __init__(self, definition: str, text: str, kept: list[str], room: int, end_id: int, with_ids: bool):
        self.definition, self.text, self.kept = definition, text, kept
        self.room, self.end_id, self.with_ids = room, end_id, with_ids

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, part, row = Tokens(self.definition), TaskContext.get().partitionId(), 0
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index(self.text))
            for at, strings in slices(texts):
                ids, bounds = tokens.of(strings)
                own = np.insert(ids, bounds[1:], self.end_id).astype("<u4")
                bounds = bounds + np.arange(len(bounds))
                total = np.diff(bounds)
                pieces = -(-total // self.room)
                rows = np.repeat(np.arange(len(strings)), pieces)
                start = (np.arange(len(rows)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * self.room
                length = np.minimum(total[rows] - start, self.room)
                first = bounds[rows] + start
                cut = [own[i: i + n] for i, n in zip(first, length)]
                picked = [batch.column(batch.schema.get_field_index(c)).take(pa.array(at + rows)) for c in self.kept]
                yield pa.RecordBatch.from_arrays(
                    [*picked, pa.array(start), pa.array(length), pa.array([zlib.crc32(x.tobytes()) for x in cut], pa.int64()),
                     pa.array([x.astype(np.int32) if self.with_ids else None for x in cut], pa.list_(pa.int32())),
                     pa.array(total[rows]), pa.array((part << 40) + row + np.arange(len(rows)))],
                    names=[*self.kept, *PIECE.names, "doc_tokens", "_deal"])
                row += len(rows)
        del tokens
        release_memory()


def first_fit_decreasing(lengths: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence of each piece and its offset there."""
    leaves = 1 << max(len(lengths) - 1, 0).bit_length()
    free = [room] * (2 * leaves)  # each inner node holds the most room below it
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for piece in np.argsort(-lengths, kind="stable").tolist():
        need, node = int(lengths[piece]), 1
        while node < leaves:
            node *= 2
            if free[node] < need:
                node += 1
        sequence[piece], offset[piece] = node - leaves, room - free[node]
        free[node] -= need
        while node > 1:
            node //= 2
            free[node] = max(free[2 * node], free[2 * node + 1])
    return sequence, offset


def pack(documents: DataFrame, definition: str, text: str = "text", keep: tuple[str, ...] = ("doc_id",), room: int = 4096,
         end_id: int = 2, group_size: int = 8192, with_ids: bool = False) -> DataFrame:
    """One row per piece: ``keep``, ``start``, ``length``, ``ids_crc32``, ``ids``, ``doc_tokens``, ``sequence_id``, ``offset``.

    ``definition`` is the tokenizer's JSON text.  Every document ends with
    ``end_id``, so null and empty texts make a piece of that id alone.  Some
    ``group_size`` documents form a group; they are dealt by their position in
    the input, so rows that repeat spread like any others.  ``ids`` is null
    unless ``with_ids``.
    """
    spark = documents.sparkSession
    groups = max(1, -(-documents.count() // group_size))
    kept = documents.select(*keep).schema.fields
    pieces = StructType([*kept, *PIECE.fields, StructField("doc_tokens", LongType()), StructField("_deal", LongType())])
    cut = documents.select(*dict.fromkeys([*keep, text])).mapInArrow(Cutter(definition, text, list(keep), room, end_id, with_ids), pieces)
    cut = cut.select("*", F.pmod(F.xxhash64("_deal"), F.lit(groups)).alias("_group")).drop("_deal")
    placed = StructType([*kept, *PIECE.fields, StructField("doc_tokens", LongType()), StructField("sequence_id", LongType()), StructField("offset", LongType())])
    names = placed.names[:-2]

    def place(group: pa.Table) -> pa.Table:
        sequence, offset = first_fit_decreasing(group["length"].to_numpy(), room)
        ids = (group["_group"][0].as_py() << 32) + sequence
        return group.select(names).append_column("sequence_id", pa.array(ids)).append_column("offset", pa.array(offset))

    return cut.groupBy("_group").applyInArrow(place, placed)
