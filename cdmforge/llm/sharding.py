"""Balanced output shards through fixed virtual slots.

Each record hashes to one of a fixed number of slots. A small, versioned map assigns slots to shards;
rebalancing edits the map and never rehashes records. A slot with very many records or bytes, as when one
text makes up a third of the corpus, is split into parts by record id.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SLOTS = 4096
#: Parts of a heavy slot. Slots and parts bound the map, whatever the size of the corpus.
PARTS = 64
MAP_COLUMNS = "virtual_slot int, part int, shard int, bytes long, rows long"


@dataclass(frozen=True)
class SlotMap:
    """Shard of each slot part; ``part`` is null where the slot is whole."""

    version: int
    n_shards: int
    entries: tuple[tuple[int, int | None, int, int, int], ...]

    def frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(list(self.entries), MAP_COLUMNS)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Add this version to ``folder``; an existing version is never replaced."""
        (self.frame(spark).withColumn("n_shards", F.lit(self.n_shards)).coalesce(1)
         .write.parquet(f"{folder}/version={self.version}"))

    @staticmethod
    def load(spark: SparkSession, folder: str, version: int) -> "SlotMap":
        rows = spark.read.parquet(f"{folder}/version={version}").collect()
        return SlotMap(version, rows[0].n_shards if rows else 0,
                       tuple(sorted((tuple(r)[:5] for r in rows), key=_place)))


def text_size(text: Column) -> Column:
    """Bytes that a text takes in a file: its UTF-8 length and a line end."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def _slots(docs: DataFrame, id_col: str, text_col: str, slots: int) -> DataFrame:
    """Equal texts share a slot; the part is used only where the slot is split."""
    return docs.withColumns({
        "virtual_slot": F.pmod(F.xxhash64(F.coalesce(text_col, F.lit(""))), F.lit(slots)).cast("int"),
        "part": F.pmod(F.xxhash64(F.lit("part"), id_col), F.lit(PARTS)).cast("int"),
        "size": text_size(F.col(text_col))})


def plan_slot_map(docs: DataFrame, n_shards: int, id_col: str = "doc_id", text_col: str = "text",
                  slots: int = SLOTS) -> SlotMap:
    """Assign slots to shards so that the shards' bytes are nearly equal.

    Spark sums bytes and rows per slot, and per part of the slots that hold over a 256th of all rows or of
    all bytes. Only these sums reach the driver: at most ``slots + 512 * PARTS`` of them. The parts of a slot stay
    together unless the slot holds over half a shard's share.
    """
    sized = _slots(docs, id_col, text_col, slots).select("virtual_slot", "part", "size")
    sums = F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows")
    totals = sized.groupBy("virtual_slot").agg(*sums).collect()
    total, most = sum(r.bytes for r in totals), sum(r.rows for r in totals) / 256
    share = total / n_shards
    heavy = {r.virtual_slot for r in totals if r.rows > 1 and (r.rows > most or r.bytes > total / 256)}
    units = [[(r.virtual_slot, None, r.bytes, r.rows)] for r in totals if r.virtual_slot not in heavy]
    if heavy:
        parts: dict[int, list] = {slot: [] for slot in heavy}
        for r in (sized.where(F.col("virtual_slot").isin(sorted(heavy))).groupBy("virtual_slot", "part").agg(*sums)
                  .collect()):
            parts[r.virtual_slot].append((r.virtual_slot, r.part, r.bytes, r.rows))
        for own in parts.values():
            units += [[part] for part in own] if sum(part[2] for part in own) > share / 2 else [own]
    # The largest unit goes first, always into the emptiest shard.
    shards, entries = [(0, shard) for shard in range(n_shards)], []
    for size, unit in sorted(((sum(part[2] for part in unit), sorted(unit)) for unit in units), reverse=True):
        filled, shard = heapq.heappop(shards)
        entries += [(slot, part, shard, bytes_, rows) for slot, part, bytes_, rows in unit]
        heapq.heappush(shards, (filled + size, shard))
    return SlotMap(1, n_shards, tuple(sorted(entries, key=_place)))


def _place(entry: tuple) -> tuple[int, int]:
    return entry[0], -1 if entry[1] is None else entry[1]


def add_shard(current: SlotMap) -> SlotMap:
    """The next version, with one more shard: slots move into it only, until it holds its share."""
    new, target = current.n_shards, sum(e[3] for e in current.entries) / (current.n_shards + 1)
    filled = {shard: 0 for shard in range(new)}
    for _, _, shard, size, _ in current.entries:
        filled[shard] += size
    moved, held = set(), 0
    for entry in sorted(current.entries, key=lambda e: (-e[3], *_place(e))):
        shard, size = entry[2:4]
        if held + size <= target and filled[shard] - size >= 0.99 * target:
            moved.add(entry)
            held += size
            filled[shard] -= size
    return SlotMap(current.version + 1, new + 1,
                   tuple(e[:2] + (new,) + e[3:] if e in moved else e for e in current.entries))


def assign_shards(docs: DataFrame, slot_map: SlotMap, id_col: str = "doc_id", text_col: str = "text",
                  slots: int = SLOTS) -> DataFrame:
    """Add ``size``, ``virtual_slot``, ``shard`` and ``slot`` to each row, replacing columns so named.

    ``slot`` is the row's place in its shard, from 0 without gaps: rows are numbered inside their
    slot part, and each part begins where the one before it ends. A null text counts as empty. Rows
    without an id are placed like others. Repeated rows each get a place of their own.
    """
    own = {"virtual_slot", "part", "size", "shard", "slot", "first_place"} - {id_col, text_col}
    rows = _slots(docs.drop(*own), id_col, text_col, slots)
    places, at = [], {}
    for slot, part, shard, _, n in slot_map.entries:
        places.append((slot, part, shard, at.get(shard, 0)))
        at[shard] = at.get(shard, 0) + n
    places = F.broadcast(docs.sparkSession.createDataFrame(
        places, "map_slot int, map_part int, shard int, first_place long"))
    split = sorted({slot for slot, part, *_ in slot_map.entries if part is not None})
    rows = rows.withColumn("part", F.when(F.col("virtual_slot").isin(split), F.col("part")))
    order = Window.partitionBy("virtual_slot", "part").orderBy(id_col, "size")
    return (rows.withColumn("slot", F.row_number().over(order) - 1)
            .join(places, (F.col("virtual_slot") == F.col("map_slot")) & F.col("part").eqNullSafe(F.col("map_part")))
            .withColumn("slot", F.col("slot") + F.col("first_place"))
            .drop("map_slot", "map_part", "first_place", "part"))
