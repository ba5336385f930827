"""Find near-duplicate embeddings by an exact metric range join."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.components import connected
from tidemark.llm.tables import broadcast_upto, written
from tidemark.sources.tables import read_table

_CELL = 20_000  # vectors for each pivot
_PIVOTS = 2_000  # pivots at most
_BLOCK = 4_096  # vectors of a cell compared at once


def unit_vectors(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length, in double precision and scaled to length 1."""
    matrix = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)  # so that squares neither vanish nor overflow
    return matrix / np.sqrt((matrix * matrix).sum(axis=1, keepdims=True))


def nearby(pivots: np.ndarray, vectors: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """The nearest pivot of each vector, and which pivots may have a vector within ``reach`` of it.

    A vector nearer to another pivot lies beyond the plane halfway between the two.  By the triangle inequality it is out
    of reach if that plane is.
    """
    near = vectors @ pivots.T
    home = near.argmax(axis=1)
    apart = np.sqrt(np.maximum(2 - 2 * pivots @ pivots.T, 0))
    return home, near[np.arange(len(home)), home][:, None] - near <= (reach + 1e-6) * apart[home] + 1e-12


def joined(homes: np.ndarray, others: np.ndarray, same: np.ndarray, copies: np.ndarray, least: float) -> tuple[np.ndarray, ...]:
    """Links between two blocks: how many each home vector has, and the first home vector each one reaches.

    ``same[k]`` is the place of home vector k among the others, or -1.
    """
    linked = np.concatenate([homes[at : at + 512] @ others.T >= least for at in range(0, len(homes), 512)])
    own = np.flatnonzero(same >= 0)
    linked[own, same[own]] = True
    counts = linked @ copies - np.where(same >= 0, copies[same], 0)
    first, before = np.arange(len(homes)), None
    while before is None or (first != before).any():
        before = first
        reached = np.where(linked, first[:, None], len(homes)).min(axis=0)
        first = np.minimum(first, np.where(linked, reached, len(homes)).min(axis=1))
    return counts, first, reached


def similar_vectors(embeddings: DataFrame, least: float = 0.98) -> DataFrame:
    """Link vectors with equal labels and a cosine of at least ``least``, comparing all of them exactly.

    Equal vectors are compared once.  Each vector belongs to the cell of its nearest pivot and is copied to the
    cells where a vector in reach may live; each cell is then joined on its own, a large one in
    blocks.  The pivots are drawn by a hash, one for every 20,000 vectors.

    ``embeddings`` has ``vec_id``, ``embedding`` and ``label``.  Returns for each row ``vec_id``, ``n_links`` (other vectors
    linked directly), ``component_id`` (the smallest ``vec_id`` reachable by links) and ``kept``, whether that is its own.
    Vectors that are null, zero or hold a null or non-finite number, and those with a null label or
    id, link with nothing; neither do vectors of different lengths.
    """
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = F.coalesce(
        finite & F.exists(vector, lambda x: x != 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull(), F.lit(False)
    )
    key = ["label", "print", "check"]
    rows = embeddings.select(
        "vec_id", "label", vector.alias("vector"), F.xxhash64(vector).alias("print"), F.hash(vector, F.size(vector)).alias("check"), usable.alias("usable")
    )
    classes = rows.where("usable").groupBy(*key).agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.any_value("vector").alias("vector")
    )
    classes = written(classes.withColumn("size", F.size("vector")), "vectors")
    sizes = [row["size"] for row in classes.groupBy("size").count().orderBy(F.desc("count"), "size").limit(16).collect()]
    wanted = min(_PIVOTS, classes.count() // _CELL + 1)
    drawn = classes.where(F.col("size").isin(sizes)).select("size", "vector", F.xxhash64("node").alias("draw"))
    pivots = {}
    for size in sizes:
        chosen = drawn.where(F.col("size") == size).orderBy("draw").limit(wanted).select("vector").toArrow()["vector"]
        pivots[size] = unit_vectors(chosen.combine_chunks())
    reach = (2 - 2 * least) ** 0.5

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size in np.unique(batch["size"].to_numpy()).tolist():
                part = batch.filter(pa.array(batch["size"].to_numpy() == size))
                if size in pivots:
                    home, cells = nearby(pivots[size], unit_vectors(part["vector"]), reach)
                else:  # one cell for each rare length
                    home, cells = np.zeros(len(part), np.int64), np.ones((len(part), 1), dtype=bool)
                row, cell = np.nonzero(cells)
                part = part.take(pa.array(row))
                columns = [part[c] for c in ("label", "size", "node", "copies", "vector")]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(cell, pa.int32()), pa.array(home[row] == cell)],
                    ["label", "size", "node", "copies", "vector", "cell", "home"],
                )

    kind = embeddings.schema["label"].dataType.simpleString()
    schema = f"label {kind}, size int, node bigint, copies bigint, vector array<double>, cell int, home boolean"
    source = classes.select("label", "size", F.col("node").cast("long"), "copies", "vector")
    cells = written(source.mapInArrow(placed, schema), "cells")
    blocks = cells.groupBy("label", "size", "cell").agg(F.ceil(F.count("*") / _BLOCK).cast("int").alias("blocks"))
    cells = cells.join(broadcast_upto(blocks), ["label", "size", "cell"])
    own, every = F.pmod(F.hash("node"), "blocks"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    kept = ["label", "size", "cell", "node", "copies", "vector"]
    homes = cells.where("home").select(*kept, F.lit(True).alias("home"), own.alias("a"), every.alias("b"))
    others = cells.select(*kept, F.lit(False).alias("home"), every.alias("a"), own.alias("b"))

    def compared(block: pa.Table) -> pa.Table:
        block = block.sort_by("node").combine_chunks()
        is_home = block["home"].combine_chunks().to_numpy(zero_copy_only=False)
        home, other = block.filter(pa.array(is_home)), block.filter(pa.array(~is_home))
        if not len(home) or not len(other):
            return pa.table({"node": pa.array([], pa.int64()), "links": pa.array([], pa.int64()), "first": pa.array([], pa.int64())})
        ids, other_ids = home["node"].to_numpy(), other["node"].to_numpy()
        same = np.minimum(np.searchsorted(other_ids, ids), len(other_ids) - 1)
        same = np.where(other_ids[same] == ids, same, -1)
        vectors = [unit_vectors(t["vector"].combine_chunks()) for t in (home, other)]
        links, first, reached = joined(*vectors, same, other["copies"].to_numpy(), least)
        met = reached < len(ids)
        return pa.table(
            {
                "node": np.append(ids, other_ids[met]),
                "links": np.append(links, np.zeros(met.sum(), np.int64)),
                "first": np.append(ids[first], ids[reached[met]]),
            }
        )

    links = homes.union(others).groupBy("label", "size", "cell", "a", "b").applyInArrow(compared, "node bigint, links bigint, first bigint")
    links = written(links, "links")
    reached = connected(links.select("node", "first"))
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    classes = classes.select(*key, "node", "copies").join(counts, "node", "left").join(reached, "node", "left")
    classes = classes.select(
        *key, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id")
    )
    valid = rows.select("vec_id", F.when(F.col("usable"), F.col("label")).alias("label"), "print", "check").join(classes, key, "left")
    component = F.coalesce("component_id", "vec_id")
    return valid.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept")
    )


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return similar_vectors(read_table(spark, folder, "embeddings"))
