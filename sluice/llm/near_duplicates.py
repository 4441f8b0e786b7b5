"""Near-duplicate documents by the Jaccard similarity of their five-word shingles.

An exact similarity join with PartEnum signatures.  The range of shingle hashes
is partitioned; what a document has in one partition, taken together, is a
signature.  Two sets that are similar enough differ in so few shingles that
most partitions agree, so a third of a document's signatures, the first in an
order common to all documents, already holds one that both share.  The number
of partitions follows the size of the sets, in bands; a set that may have a
partner in the next band has signatures there too.

Documents with the same set are one class from the start.  Within the group of
a signature every class is compared with the least one, then each that is still
alone with the one most like it, and at last those that aren't connected yet
with each other.  Large groups of copies so cost about one comparison each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, LongType, StructField, StructType

from sluice.llm.components import components, saved
from sluice.llm.text_arrays import Words, _range_hashes, mix, slices, text_column

SHINGLE = 5
LEAST_SIMILARITY = (3, 4)

# Sets below SMALL shingles have a partition for each hash; each later band spans a factor of BAND.
SMALL, BAND = 64, 8

# Shingles seen in this many of a sample of documents are common and give signatures only if others run out.
SAMPLE_DOCUMENTS, COMMON = 10_000, 5

# Classes of one group that a task compares with each other; larger groups are split into pairs of blocks.
BLOCK = 2048

# Parts of the hash range in which a class counts its shingles, to rule out pairs without their texts.
# Sets of over DENSE shingles to a part are also counted in finer parts, which hold half as many to as many.
PARTS, DENSE = 512, 4

# Document ids that may be broadcast to pick their texts.
BROADCAST_IDS = 1_000_000

PROFILE = StructType([StructField("n_shingles", LongType()), StructField("set_id", LongType()), StructField("counts", BinaryType()),
                      StructField("signatures", ArrayType(LongType()))])


def shingle_sets(strings: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; ASCII letters count as lower case."""
    words = Words(strings, lower=True)
    hashes, bounds = words.windows(SHINGLE)
    few = np.flatnonzero((words.counts > 0) & (words.counts < SHINGLE))
    whole = dict(zip(few.tolist(), _range_hashes(words.hashes, words.bounds[few], words.bounds[few + 1])))
    for i in range(len(strings)):
        yield np.array([whole[i]], np.uint64) if i in whole else np.unique(hashes[bounds[i]: bounds[i + 1]])


def bands(size: int) -> list[int]:
    """The band of a set, and the next one if a larger partner may be there."""
    band, top = 0, SMALL
    while size >= top:
        band, top = band + 1, top * BAND
    return [band, band + 1] if 4 * size >= 3 * top else [band]


def signatures(shingles: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Enough signatures that any set of at least three quarters similarity shares one.

    Such sets differ in a third of this one's shingles at most, and each of
    those spoils one partition.
    """
    need = len(shingles) // 3 + 1
    at = np.minimum(np.searchsorted(common, shingles), max(len(common) - 1, 0))
    usual = common[at] == shingles if len(common) else np.zeros(len(shingles), bool)
    out = []
    for band in bands(len(shingles)):
        marks, plain = mix(shingles + np.uint64(band)), ~usual
        if band:
            part = (shingles % np.uint64(SMALL * BAND ** band)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            first = np.flatnonzero(np.diff(part[order], prepend=-1))
            marks = mix(np.add.reduceat(marks[order], first) + part[order][first].astype(np.uint64))
            plain = np.logical_or.reduceat(plain[order], first)
        ranked = np.sort((marks >> np.uint64(1)) | (~plain).astype(np.uint64) << np.uint64(63))
        out.append(ranked[:need])
    return np.concatenate(out)


def part_counts(shingles: np.ndarray) -> bytes:
    """How many shingles fall in each of PARTS equal parts of the hash range, followed by the finer counts of large sets."""
    count = lambda bits: np.minimum(np.bincount((shingles >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits), 255).astype(np.uint8).tobytes()
    bits, finer = PARTS.bit_length() - 1, (len(shingles) // (DENSE * PARTS)).bit_length()
    return count(bits) + (count(bits + finer) if finer else b"")


class Profiler:
    def __init__(self, common: np.ndarray):
        self.common = common

    def __call__(self, strings: pa.Array) -> pa.Array:
        size, ids, counts, marks = [], [], [], []
        for one in shingle_sets(strings):
            size.append(len(one))
            ids.append(int(mix(one).sum(dtype=np.uint64).astype(np.int64)))
            counts.append(part_counts(one))
            marks.append(signatures(one, self.common).astype(np.int64) if len(one) else np.zeros(0, np.int64))
        bounds = np.concatenate([[0], np.cumsum([len(x) for x in marks])]).astype(np.int32)
        flat = pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(marks) if marks else np.zeros(0, np.int64)))
        return pa.StructArray.from_arrays([pa.array(size, pa.int64()), pa.array(ids, pa.int64()), pa.array(counts, pa.binary()), flat], names=PROFILE.names)


def possible(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether sets with so many shingles in each part of the hash range can be similar enough; 255 means any number."""
    most = np.minimum(a, b).sum(-1, dtype=np.int64)
    enough = 7 * most >= 3 * (a.sum(-1, dtype=np.int64) + b.sum(-1, dtype=np.int64))
    return enough | (a == 255).any(-1) | (b == 255).any(-1)


def possible_in_fine(a: bytes, b: bytes) -> bool:
    """The same by the finer counts of two large sets, in the parts of the smaller one."""
    fine = [np.frombuffer(x, np.uint8)[PARTS:] for x in (a, b)]
    parts = min(map(len, fine))
    if not parts:
        return True
    wide = [x.reshape(parts, -1) for x in fine]
    return bool(possible(*(np.where((x == 255).any(1), 255, np.minimum(x.sum(1, dtype=np.int64), 255)) for x in wide)))


def similar(a: pa.Array, b: pa.Array) -> pa.Array:
    """Whether each two texts share three quarters of their shingles."""
    most, of = LEAST_SIMILARITY
    out = []
    for x, y in zip(shingle_sets(a), shingle_sets(b)):
        common = len(np.intersect1d(x, y, assume_unique=True))
        out.append(of * common >= most * (len(x) + len(y) - common))
    return pa.array(out, pa.bool_())


def common_shingles(documents: DataFrame, text: str) -> np.ndarray:
    """Hashes of the shingles in at least COMMON of about SAMPLE_DOCUMENTS documents.

    They only order the signatures, so the sample has no influence on results.
    """
    share = min(1.0, SAMPLE_DOCUMENTS / max(documents.count(), 1))
    drawn = documents.select(text).where((F.pmod(F.xxhash64(text), F.lit(1_000_000)) / 1e6 < share)).distinct().limit(2 * SAMPLE_DOCUMENTS)
    listed = text_column(lambda s: pa.array([x.view(np.int64) for x in shingle_sets(s)], pa.list_(pa.int64())), ArrayType(LongType()))
    counts = drawn.select(F.explode(listed(F.col(text))).alias("shingle")).groupBy("shingle").count().where(F.col("count") >= COMMON)
    return np.sort(counts.select("shingle").toArrow()["shingle"].to_numpy().astype(np.int64).view(np.uint64))


def _verified(pairs: DataFrame, documents: DataFrame) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``: document ids) that are similar by the texts themselves."""
    pairs = saved(pairs, "pairs")
    needed = saved(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "ids")
    if needed.count() <= BROADCAST_IDS:
        needed = F.broadcast(needed)
    texts = saved(documents.join(needed, "doc_id").dropDuplicates(["doc_id"]), "texts")
    side = lambda name: texts.select(F.col("doc_id").alias(name), F.col("text").alias(f"text_{name}"))
    check = F.arrow_udf(_compare, BooleanType())
    return saved(pairs.join(side("a"), "a").join(side("b"), "b").where(check("text_a", "text_b")).select("a", "b"), "links")


def _compare(a: pa.Array, b: pa.Array) -> pa.Array:
    out = [pa.array([], pa.bool_())]
    for start, left in slices(a):  # neither side of a step is larger than a slice
        for at, right in slices(b.slice(start, len(left))):
            out.append(similar(left.slice(at, len(right)), right))
    return pa.concat_arrays(out)


def _open_pairs(pairs: DataFrame, groups: DataFrame, nearest: bool) -> DataFrame:
    """Pairs of classes that met the same hub, can be similar and aren't in one of ``groups`` yet.

    With ``nearest``, only the pair that looks most alike for each class that
    is still alone.
    """
    known = groups.withColumnRenamed("node", "id")
    members = pairs.join(known, "id", "left").withColumn("component", F.coalesce("component", "id"))
    sizes = members.groupBy("hub").agg(F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    blocks = F.ceil(F.col("n") / BLOCK).cast("long")
    dealt = (members.join(sizes, "hub").withColumn("own", F.pmod(F.xxhash64("id"), blocks))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
             .select("hub", "id", "component", "counts", "own", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))

    def compare(group: pa.Table) -> pa.Table:
        ids, component, own = (group[c].to_numpy() for c in ("id", "component", "own"))
        packed = group["counts"].to_pylist()
        counts = np.stack([np.frombuffer(x, np.uint8, PARTS) for x in packed])
        i, j = group["i"][0].as_py(), group["j"][0].as_py()
        a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for row in np.flatnonzero((own == i) | nearest):
            mates = np.flatnonzero((own == j if own[row] == i else own == i) & (component != component[row]))
            if not nearest and i == j:
                mates = mates[ids[mates] > ids[row]]
            elif nearest and component[row] != ids[row]:
                continue
            mates = mates[possible(counts[row][None], counts[mates])]
            if nearest and len(mates):
                mates = mates[[np.minimum(counts[row], counts[mates]).sum(-1, dtype=np.int64).argmax()]]
            mates = np.array([m for m in mates if possible_in_fine(packed[row], packed[m])], np.int64)
            a.append(np.full(len(mates), ids[row]))
            b.append(ids[mates])
        a, b = np.concatenate(a), np.concatenate(b)
        return pa.table({"a": np.maximum(a, b), "b": np.minimum(a, b)})

    return dealt.groupBy("hub", "i", "j").applyInArrow(compare, "a long, b long").distinct()


def near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` for every document.

    Documents are linked at a similarity of three quarters or more;
    ``component_id`` is the least key that links lead to.  Null texts and texts
    without words have no shingles and are linked with nothing.  Rows that
    repeat a key are one document in the links of its first text; a null key
    can't be a component.
    """
    rows = documents.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    profile = text_column(Profiler(common_shingles(rows, "text")), PROFILE)
    profiles = saved(rows.select("doc_id", profile("text").alias("p")).select("doc_id", "p.*"), "profiles")
    # A set without an id can't be looked up; its documents stay alone.
    classes = saved(profiles.where("n_shingles > 0 and doc_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("id"), F.min_by("counts", "doc_id").alias("counts")), "classes")

    marks = profiles.select("set_id", F.explode("signatures").alias("mark"))
    hubs = F.min("set_id").over(Window.partitionBy("mark"))
    met = marks.select("set_id", hubs.alias("hub_set")).where("set_id != hub_set").distinct()
    named = lambda prefix: classes.select(F.col("set_id").alias(f"{prefix}_set"), F.col("id").alias(prefix), F.col("counts").alias(f"{prefix}_counts"))
    pairs = saved(met.withColumnRenamed("set_id", "id_set").join(named("id"), "id_set").join(named("hub"), "hub_set")
                  .select("id", "hub", F.col("id_counts").alias("counts"), _can_match("id_counts", "hub_counts").alias("possible")), "pairs")
    links = _verified(pairs.where("possible").select(F.col("id").alias("a"), F.col("hub").alias("b")), rows)
    groups = components(links)
    for nearest in (True, False):
        links = links.unionByName(_verified(_open_pairs(pairs, groups, nearest), rows))
        groups = components(links)

    named = classes.select("set_id", "id").join(groups.withColumnRenamed("node", "id"), "id").select("set_id", "component")
    known = classes.select("set_id", "id").join(named, "set_id", "left").select("set_id", F.coalesce("component", "id").alias("component"))
    return (profiles.select("doc_id", "n_shingles", "set_id").join(known, "set_id", "left")
            .select(F.col("doc_id").alias(key), "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("component", "doc_id")).otherwise(F.col("doc_id")).alias("component_id")))


def _can_match(a: str, b: str):
    def check(x: pa.Array, y: pa.Array) -> pa.Array:
        left, right = x.to_pylist(), y.to_pylist()
        read = lambda v: np.frombuffer(b"".join(c[:PARTS] for c in v), np.uint8).reshape(-1, PARTS)
        return pa.array([bool(rough) and possible_in_fine(a, b) for rough, a, b in zip(possible(read(left), read(right)), left, right)], pa.bool_())

    check.__annotations__ = {"x": pa.Array, "y": pa.Array, "return": pa.Array}
    return F.arrow_udf(check, BooleanType())(a, b)


def without_near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents but for those that link to one of a smaller key; rows without a key stay."""
    found = near_duplicates(documents, key, text).where(F.col("component_id") != F.col(key)).select(key).distinct()
    found = saved(found, "copies")
    return documents.join(F.broadcast(found) if found.count() <= BROADCAST_IDS else found, key, "left_anti").select(documents.columns)
