"""Link near-duplicate vectors by an epsilon grid order join.

Vectors are sorted by the cells of a grid laid over their leading principal directions. The sequence is cut
into blocks, blocks are gathered into ever longer intervals, and pairs of intervals are followed from the
longest down to the blocks unless the boxes around them are too far apart to hold a link. The blocks that
remain are compared by matrix products.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cdmforge.llm.components import connected_components
from cdmforge.llm.workspace import Workspace

#: Vectors in a block, and intervals joined into one of the next level.
BLOCK, FANOUT = 4096, 8
#: Principal directions of the grid, and vectors from which they are fitted. Both only affect speed.
DIRECTIONS, SAMPLE = 6, 10_000
#: Rows of a block compared at once.
SLICE = 512


def _unit(vectors: list[bytes]) -> np.ndarray:
    out = np.stack([np.frombuffer(v, dtype=np.float64) for v in vectors])
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def _valid_vectors(rows: DataFrame) -> DataFrame:
    """``id, vector`` of rows that can link, the vector as bytes of doubles scaled to a largest part of 1."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out, at = [], []
            for i, vector in enumerate(batch.column(1)):
                if vector.is_valid and len(vector.values) and not vector.values.null_count:
                    own = vector.values.to_numpy(zero_copy_only=False).astype(np.float64)
                    if np.isfinite(own).all() and (most := np.abs(own).max()) > 0:
                        out.append((own / most).tobytes())
                        at.append(i)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(at, pa.int64())), pa.array(out, pa.binary())],
                                             ["id", "vector"])

    id_type = rows.schema["id"].dataType.simpleString()
    return rows.where(F.col("id").isNotNull()).mapInArrow(read, f"id {id_type}, vector binary")


def _blocks(vectors: DataFrame, cell: float) -> DataFrame:
    """The vectors in grid order, packed into blocks with the box around each."""
    share = min(1.0, SAMPLE / max(1, vectors.count()))
    sample = [r.vector for r in vectors.where(F.pmod(F.xxhash64("id"), F.lit(10_000)) < math.ceil(share * 10_000))
              .select("vector").collect()]
    axes: dict[int, np.ndarray] = {}
    for size in {len(v) for v in sample}:
        own = _unit([v for v in sample if len(v) == size])
        axes[size] = np.linalg.svd(own.T @ own)[0][:, :DIRECTIONS]
    shared = vectors.sparkSession.sparkContext.broadcast(axes)

    def project(own: np.ndarray) -> np.ndarray:
        axis = shared.value.get(own.shape[1] * 8)
        out = np.zeros((len(own), DIRECTIONS))
        if axis is not None:
            out[:, :axis.shape[1]] = own @ axis
        return out

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = [np.floor(project(_unit([v]))[0] / cell).astype(np.int32) for v in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells, pa.list_(pa.int32()))],
                                             [*batch.schema.names, "cells"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []

        def packed() -> pa.RecordBatch:
            ids, own, copies = zip(*held)
            at = project(_unit(list(own)))
            return pa.RecordBatch.from_pylist([{
                "ids": np.array(ids, dtype=np.int64).tobytes(), "copies": np.array(copies, dtype=np.int64).tobytes(),
                "vectors": b"".join(own), "size": len(own[0]), "low": at.min(axis=0).tolist(), "high": at.max(axis=0).tolist()}],
                schema)

        for batch in batches:
            for row in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if held and (len(held) == BLOCK or len(held[0][1]) != len(row[1])):
                    yield packed()
                    held.clear()
                held.append(row)
        if held:
            yield packed()

    schema = pa.schema([("ids", pa.binary()), ("copies", pa.binary()), ("vectors", pa.binary()), ("size", pa.int32()),
                        ("low", pa.list_(pa.float64())), ("high", pa.list_(pa.float64()))])
    order = [F.octet_length("vector"), "cells", "id"]
    parts = max(1, math.ceil(vectors.count() / BLOCK / 4))
    return (vectors.mapInArrow(place, "id long, vector binary, copies long, cells array<int>")
            # Neighbouring partitions are joined until they fill whole blocks.
            .repartitionByRange(*order).sortWithinPartitions(*order).coalesce(parts)
            .mapInArrow(pack, "ids binary, copies binary, vectors binary, size int, low array<double>, high array<double>")
            .withColumn("block", F.monotonically_increasing_id()))


def _near_blocks(boxes: DataFrame, reach: float) -> DataFrame:
    """Pairs of blocks ``a <= b`` whose boxes are at most ``reach`` apart; ``boxes`` holds ``n, size, low, high``."""
    def at_level(level: int) -> DataFrame:
        edges = [f(F.col(c)[i]).alias(f"{c}{i}") for c, f in (("low", F.min), ("high", F.max)) for i in range(DIRECTIONS)]
        return (boxes.groupBy(F.floor(F.col("n") / FANOUT**level).alias("n"))
                .agg(*edges, F.min("size").alias("size0"), F.max("size").alias("size1")))

    top = math.ceil(math.log(max(2, boxes.count()), FANOUT))
    pairs = boxes.sparkSession.range(1).select(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))
    for level in range(top - 1, -1, -1):
        children = F.array(*[F.lit(i) for i in range(FANOUT)])
        pairs = (pairs.select((F.col("a") * FANOUT).alias("a"), "b", F.explode(children).alias("i"))
                 .select((F.col("a") + F.col("i")).alias("a"), (F.col("b") * FANOUT).alias("b"), F.explode(children).alias("i"))
                 .select("a", (F.col("b") + F.col("i")).alias("b")).where(F.col("a") <= F.col("b")))
        left, right = at_level(level).alias("l"), at_level(level).alias("r")
        gaps = [F.greatest(F.lit(0.0), F.col(f"l.low{i}") - F.col(f"r.high{i}"), F.col(f"r.low{i}") - F.col(f"l.high{i}"))
                for i in range(DIRECTIONS)]
        pairs = (pairs.join(left, F.col("a") == F.col("l.n")).join(right, F.col("b") == F.col("r.n"))
                 .where((sum(g * g for g in gaps) <= reach * reach)
                        & (F.col("l.size0") <= F.col("r.size1")) & (F.col("r.size0") <= F.col("l.size1")))
                 .select("a", "b"))
    return pairs


def _compare(a: dict, b: dict, same: bool, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of two blocks: ids that link, the vectors each links with, and the smallest id each is tied to."""
    ids = [np.frombuffer(x["ids"], dtype=np.int64) for x in (a, b)]
    copies = [np.frombuffer(x["copies"], dtype=np.int64) for x in (a, b)]
    own = [np.frombuffer(x["vectors"], dtype=np.float64).reshape(len(i), -1) for x, i in zip((a, b), ids)]
    own = [x / np.linalg.norm(x, axis=1, keepdims=True) for x in own]
    rough = [x.astype(np.float32) for x in own]
    links = []
    for at in range(0, len(ids[0]), SLICE):
        # Single precision finds all candidates, double precision decides.
        i, j = np.nonzero(rough[0][at:at + SLICE] @ rough[1].T >= threshold - 1e-4)
        i += at
        if same:
            i, j = i[i < j], j[i < j]
        for k in range(0, len(i), 1 << 16):
            p, q = i[k:k + (1 << 16)], j[k:k + (1 << 16)]
            close = np.einsum("ij,ij->i", own[0][p], own[1][q]) >= threshold
            links.append(np.stack([p[close], q[close]]))
    i, j = np.concatenate(links, axis=1) if links else np.zeros((2, 0), dtype=np.int64)
    names = ids[0] if same else np.concatenate(ids)
    right = j if same else j + len(ids[0])
    count, tied = np.zeros(len(names), dtype=np.int64), names.copy()
    np.add.at(count, i, copies[1][j])
    np.add.at(count, right, copies[0][i])
    while True:
        low = np.minimum(tied[i], tied[right])
        before = tied.copy()
        np.minimum.at(tied, i, low)
        np.minimum.at(tied, right, low)
        if (tied == before).all():
            break
    linked = np.flatnonzero(count)
    return names[linked], count[linked], tied[linked]


def link_near_vectors(vectors: DataFrame, threshold: float = 0.95, id_col: str = "vec_id",
                      vector_col: str = "embedding") -> DataFrame:
    """Links of each vector with all others whose cosine is at least ``threshold``.

    Returns one row per input row: the id, ``n_links``, ``component_id`` (the smallest id reachable by links,
    its own included) and ``kept``, true for the row that names its component. Ids are integers.

    Vectors that are null, empty, zero or have null or non-finite parts link with nothing; vectors of different
    lengths do not link. Equal vectors are compared once and all counted. Repeated rows are vectors of
    their own. Rows without an id link with nothing. Other columns are ignored.
    """
    space = Workspace(vectors.sparkSession, "vectors")
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    known = space.save("known", _valid_vectors(rows).withColumn("key", F.md5("vector")))
    distinct = space.save("distinct", known.groupBy("key").agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("vector").alias("vector")))
    # Unit vectors at this cosine are so far apart.
    reach = math.sqrt(max(0.0, 2 - 2 * threshold)) + 1e-9
    blocks = space.save("blocks", _blocks(distinct.select("id", "vector", "copies"), reach))
    numbers = blocks.select("block", "low", "high", "size", (F.row_number().over(Window.orderBy("block")) - 1).alias("n"))
    numbers = space.save("numbers", numbers)
    parts = ["ids", "copies", "vectors"]
    numbered = blocks.select("block", F.struct(*parts).alias("rows")).join(numbers.select("block", "n"), "block")
    pairs = (_near_blocks(numbers, reach)
             .join(numbered.select(F.col("n").alias("a"), F.col("rows").alias("left")), "a")
             .join(numbered.select(F.col("n").alias("b"), F.col("rows").alias("right")), "b"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = {name: batch.column(name)[i].as_py() for name in ("a", "b", "left", "right")}
                found = _compare(row["left"], row["right"], row["a"] == row["b"], threshold)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["id", "n", "tied"])

    links = space.save("links", pairs.mapInArrow(compare, "id long, n long, tied long"))
    totals = links.groupBy("id").agg(F.sum("n").alias("n"))
    named = connected_components(links.select(F.col("id").alias("a"), F.col("tied").alias("b")))
    result = (distinct.select("key", "id", "copies").join(totals, "id", "left")
              .join(named.withColumnRenamed("node", "id"), "id", "left")
              .select("key", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "id").alias("component_id")))
    # One row per id and vector: repeated ids must not multiply.
    linked = known.select("id", "key").join(result, "key")
    rest = rows.select("id").exceptAll(known.select("id"))
    out = linked.select("id", "n_links", "component_id").unionByName(
        rest.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id")))
    return out.withColumn("kept", F.col("id").eqNullSafe(F.col("component_id"))).withColumnRenamed("id", id_col)
