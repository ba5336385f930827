"""Find near-duplicate documents by an exact Jaccard join of their word n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.components import connected
from tidemark.llm.prefix_tree import group_similar, overlap_needed
from tidemark.llm.tables import broadcast_upto, written
from tidemark.llm.tokens import by_bytes
from tidemark.llm.wordhash import mix, shingle_sets
from tidemark.sources.tables import read_table

_SMALL = 24  # sets below this size are looked up by single members
_GROWTH = 1.5  # from one size class to the next
_MOST = 48  # bands of a set that are looked up
_BLOCK = 4096  # sets joined in one task, or of each of two kinds that must meet
_SHARED = 32  # sets of a large family that all its blocks hold


def lookup_keys(members: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which two sets of ``percent`` Jaccard similarity have one in common.

    ``members`` are sorted hashes.  Small sets are looked up by as many of their smallest members as two similar
    sets cannot both do without.  For others the hash range is cut into more bands than similar
    sets of that size can differ in members, so some bands hold the same members in both; a key
    stands for all members of a band.  Of many bands the first 48 are looked up.  Two sets at the
    threshold differ in all of them, and so miss each other, about 4 times in a million at 80 percent and less
    than once in a billion at 85.
    """
    size = len(members)
    keys = [np.zeros(0, dtype=np.uint64)]
    if 0 < size and percent * size < 100 * _SMALL:
        keys.append(members[: size - overlap_needed(size, percent) + 1])
    if size >= _SMALL:
        own = int(np.log(size / _SMALL) / np.log(_GROWTH) + 1e-9)
        low = int(np.log(max(overlap_needed(size, percent), _SMALL) / _SMALL) / np.log(_GROWTH) + 1e-9)
        for size_class in range(low, own + 1):  # a similar set may be smaller and of the class below
            upto = _SMALL * _GROWTH ** (size_class + 1)
            bands = int(upto * (100 / percent - 1)) + 8
            edges = np.arange(min(bands, _MOST) + 1, dtype=np.float64) * (2.0**64 / bands)
            edges = np.minimum(edges, np.nextafter(2.0**64, 0)).astype(np.uint64)
            at = np.searchsorted(members, edges)
            if bands <= _MOST:
                at[-1] = size
            upto_sum = np.zeros(at[-1] + 1, dtype=np.uint64)
            np.cumsum(members[: at[-1]], out=upto_sum[1:])
            full = np.diff(at) >= min(3, max(1, bands // 16))  # a band of one or two common phrases says little
            band = np.arange(len(at) - 1, dtype=np.uint64) + np.uint64(size_class * 1000 + 1)
            keys.append(mix(upto_sum[at[1:]] - upto_sum[at[:-1]] + mix(band))[full])
    return np.concatenate(keys).view(np.int64)


def _sets(documents: DataFrame, width: int, percent: int) -> DataFrame:
    """Size, fingerprint and lookup keys of every document's shingle set."""

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in by_bytes(batch["text"]):
                sizes, prints, keys = [], [], []
                for members in shingle_sets(texts, width):
                    sizes.append(len(members))
                    prints.append(int(mix(members).sum(dtype=np.uint64).view(np.int64)))
                    keys.append(lookup_keys(members, percent))
                ends = np.concatenate([[0], np.cumsum([len(k) for k in keys])])
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(keys)))
                ids = batch["doc_id"].slice(at, len(texts))
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(sizes, pa.int64()), pa.array(prints, pa.int64()), lists],
                    ["doc_id", "n_shingles", "print", "keys"],
                )
                at += len(texts)

    schema = "doc_id bigint, n_shingles bigint, print bigint, keys array<bigint>"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(described, schema)


def _joined(members: DataFrame, documents: DataFrame, width: int, percent: int) -> DataFrame:
    """Join the sets of each block: every member with the first member of its group there."""

    def with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in by_bytes(batch["text"]):
                sets = pa.array([s.tobytes() for s in shingle_sets(texts, width)], pa.binary())
                own = [batch[c].slice(at, len(texts)) for c in ("node", "family", "block")]
                yield pa.RecordBatch.from_arrays([*own, sets], ["node", "family", "block", "members"])
                at += len(texts)

    def grouped(block: pa.Table) -> pa.Table:
        block = block.sort_by("node")
        sets = [np.frombuffer(s, dtype=np.uint64) for s in block["members"].to_pylist()]
        first = block["node"].take(pa.array(group_similar(sets, percent), pa.int64()))
        return pa.table({"node": block["node"], "first": first, "family": block["family"]})

    texts = documents.select(F.col("doc_id").cast("long").alias("node"), "text")
    sets = texts.join(broadcast_upto(members), "node").select("node", "family", "block", "text")
    sets = sets.mapInArrow(with_sets, "node bigint, family bigint, block int, members binary")
    return sets.groupBy("family", "block").applyInArrow(grouped, "node bigint, first bigint, family bigint")


def _tied(large: DataFrame, documents: DataFrame, width: int, percent: int) -> DataFrame:
    """Split large families into sets that rare shingles tie together, as (``node``, ``family``).

    With the shingles of all sets in one order, the rarest first, two similar sets share one of the first of each: of
    the larger set those that leave less than ``percent`` of it, of the smaller one even fewer, as the two
    must share more of that.  What a passage found in many sets has in common is thus no reason to compare
    them.  Sets that are tied to no other are left out.
    """

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in by_bytes(batch["text"]):
                sets = list(shingle_sets(texts, width))
                sizes = np.array([len(s) for s in sets], dtype=np.int64)
                row = pa.array(np.repeat(np.arange(len(sets)), sizes))
                own = [batch[c].slice(at, len(texts)).take(row) for c in ("nth", "node", "family")]
                shingle = pa.array(np.concatenate(sets).view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [*own, pa.array(np.repeat(sizes, sizes)), shingle], ["nth", "node", "family", "size", "shingle"]
                )
                at += len(texts)

    texts = documents.select(F.col("doc_id").cast("long").alias("node"), "text").join(broadcast_upto(large), "node")
    texts = texts.select(F.monotonically_increasing_id().alias("nth"), "node", "family", "text")
    shingles = written(texts.mapInArrow(listed, "nth bigint, node bigint, family bigint, size bigint, shingle bigint"), "shingles")
    key = ["family", "shingle"]
    times = written(shingles.groupBy(key).agg(F.count("*").alias("times")).where("times > 1"), "shingle-counts")
    rank = F.row_number().over(Window.partitionBy("nth").orderBy(F.desc("times"), F.desc("shingle")))
    rare = shingles.join(broadcast_upto(times), key).withColumn("rank", rank).where(F.col("rank") * 100 >= F.col("size") * percent)
    of_smaller = F.col("rank") * (100 + percent) >= F.col("size") * 2 * percent
    rare = written(rare.select("node", *key, of_smaller.alias("of_smaller")), "rare-shingles")
    first = rare.groupBy(key).agg(F.min(F.when(F.col("of_smaller"), F.col("node"))).alias("first")).where("first is not null")
    ties = rare.join(broadcast_upto(written(first, "ties")), key).select("node", "first")
    return connected(ties).withColumnRenamed("component", "family")


def _sized(families: DataFrame) -> DataFrame:
    """Each set with the number of sets in its family and of blocks they fill, and its own block."""
    sizes = families.groupBy("family").agg(F.count("*").alias("sets"))
    sizes = written(sizes.withColumn("blocks", F.ceil(F.col("sets") / _BLOCK).cast("int")), "family-sizes")
    members = families.join(broadcast_upto(sizes), "family").withColumn("block", F.pmod(F.hash("node"), "blocks"))
    return written(members.select("node", "family", "sets", "blocks", "block"), "families")


def _each(count: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), count - 1))


def _unmet(large: DataFrame, links: DataFrame) -> DataFrame:
    """Blocks in which the sets outside the largest group of their family meet all others of it.

    Those sets are dealt into parts of their own, and each part meets each block of the family.
    """
    reached = large.join(connected(links.select("node", "first")), "node", "left")
    reached = written(reached.withColumn("component", F.coalesce("component", "node")), "reached")
    groups = reached.groupBy("family", "component").agg(F.count("*").alias("n"))
    largest = groups.groupBy("family").agg(F.max_by("component", F.struct("n", "component")).alias("largest"))
    rest = reached.join(broadcast_upto(written(largest, "largest")), "family").where("component != largest")
    parts = rest.groupBy("family").agg(F.ceil(F.count("*") / _BLOCK).cast("int").alias("parts"))
    parts = broadcast_upto(written(parts, "parts"))
    moved = rest.join(parts, "family").withColumn("part", F.pmod(F.xxhash64("node"), "parts").cast("int"))
    moved = moved.select("node", "family", "parts", "part", _each(F.col("blocks")).alias("block"))
    stay = large.join(parts, "family").select("node", "family", "parts", _each(F.col("parts")).alias("part"), "block")
    block = (F.col("block") * F.col("parts") + F.col("part")).alias("block")
    return written(moved.select("node", "family", block).union(stay.select("node", "family", block)).distinct(), "unmet")


def similar_documents(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by word n-gram sets of at least ``percent`` Jaccard similarity.

    Equal sets count once.  The others meet by keys that similar sets share (``lookup_keys``), which gives
    families; a family's sets are then compared exactly in a prefix tree.  A family too large for one
    task is first split by its rare shingles (``_tied``).  What is still too large, as many copies of one text
    are, is dealt into blocks that have some sets in common, which joins the groups found in them;
    only sets outside the largest group then meet the other blocks.  The split loses no link, and no task holds more
    than about two blocks.

    Returns ``doc_id``, ``n_shingles`` (distinct n-grams; a text with fewer words is one) and
    ``component_id``, the smallest ``doc_id`` that can be reached by links.  Texts without words link with
    nothing.  Rows without an id, if any, are returned without a component.
    """
    described = written(_sets(documents, width, percent), "sets")
    same = ["print", "n_shingles"]
    classes = described.where("doc_id is not null and n_shingles > 0").groupBy(same).agg(
        F.min("doc_id").alias("node"), F.any_value("keys").alias("keys")
    )
    classes = written(classes, "classes")
    keyed = classes.select("node", F.explode("keys").alias("key"))
    met = keyed.groupBy("key").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first != last")
    met = keyed.join(met.select("key", "first"), "key").select("node", "first").where("node != first")
    members = _sized(connected(met).withColumnRenamed("component", "family"))
    large = members.where("blocks > 1").select("node", "family")
    if not large.isEmpty():
        tied = _tied(large, documents, width, percent)
        members = _sized(members.where("blocks = 1").select("node", "family").union(tied.select("node", "family")))
    large = members.where("blocks > 1")
    shared = large.where(F.pmod(F.xxhash64("node"), "sets") < _SHARED)
    shared = shared.select("node", "family", _each(F.col("blocks")).alias("block"))
    own = members.select("node", "family", "block")
    links = written(_joined(own.union(shared).distinct(), documents, width, percent), "links")
    if not large.isEmpty():
        unmet = _unmet(large, links)
        if not unmet.isEmpty():
            links = links.union(written(_joined(unmet, documents, width, percent), "links"))
    reached = connected(links.select("node", "first"))
    classes = classes.drop("keys").join(reached, "node", "left").select(*same, F.coalesce("component", "node").alias("component_id"))
    result = described.drop("keys").join(classes, same, "left")
    return result.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def without_near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id.

    Rows without an id are all kept, and so are all rows of a kept id.
    """
    groups = similar_documents(documents, width, percent).where("doc_id is not null")
    copies = written(groups.where("doc_id != component_id").select("doc_id").distinct(), "copies")
    return documents.join(broadcast_upto(copies), "doc_id", "left_anti").select(*documents.columns)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: 85% of their four-word shingles in common."""
    return similar_documents(read_table(spark, folder, "documents"), width=4, percent=85)
