"""Find passages that repeat across documents, by MinHash bands over short paragraphs.

A repeated passage can begin anywhere in a line, so paragraphs are not taken from the layout: one of
``WORDS`` words begins at each place where the words themselves mark a start. A passage that two documents
share thus has its paragraphs at the same places in both. Paragraphs with an equal band are compared by their
exact Jaccard similarity, and components of similar paragraphs form clusters. A paragraph then grows on both
sides by the words that another document of its cluster has there too.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cdmforge.llm.components import connected_components
from cdmforge.llm.words import NOT_SPACE, grams, hashed_words, mix, sliding_min
from cdmforge.llm.workspace import Workspace

#: Words in a paragraph and in a shingle.
WORDS, SHINGLE = 25, 5
#: Two documents that share so many words in a row have a paragraph there in common.
PASSAGE = 50
#: MinHashes in a band. With one alone, all paragraphs with a common phrase would meet.
HASHES = 2


def bands_for(similarity: float, recall: float) -> int:
    """Bands that let two paragraphs of this similarity meet with this probability."""
    return max(1, math.ceil(math.log(1 - recall) / math.log(1 - similarity ** HASHES) - 1e-9))


def _starts(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each paragraph's first word, and the text it is in.

    Of the paragraphs inside each run of ``PASSAGE`` words, that whose first three words have the smallest hash
    is taken, so equal runs have equal starts.
    """
    marks = grams(words, 3) >> np.uint64(32) << np.uint64(32)
    lowest = sliding_min(marks | np.arange(len(marks), dtype=np.uint64), PASSAGE - WORDS + 1)
    runs = np.arange(len(lowest))
    whole = runs + PASSAGE <= bounds[np.searchsorted(bounds, runs, side="right").clip(max=len(bounds) - 1)]
    # Each text also begins with a paragraph.
    places = np.union1d(bounds[:-1], (lowest[whole] & np.uint64(2**32 - 1)).astype(np.int64))
    places = places[places < len(words)]
    text = np.searchsorted(bounds, places, side="right") - 1
    whole = places + WORDS <= bounds[text + 1]
    return places[whole], text[whole]


def _alike(names: np.ndarray, sets: np.ndarray, similarity: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links among paragraphs that met in a band; ``sets`` has a sorted row of shingles for each.

    Any two that are similar enough come into one component. Each paragraph that has no link yet becomes a centre and is
    compared with all others. Two that link to different centres may still be similar. Jaccard distance keeps to the
    triangle inequality, so the second is then at most twice as far from the first one's centre as a link reaches. Only
    paragraphs within that distance are compared with those around a centre, until one is similar.
    """
    new = np.ones(sets.shape, dtype=bool)
    new[:, 1:] = sets[:, 1:] != sets[:, :-1]
    sizes, free = new.sum(axis=1), np.ones(len(names), dtype=bool)

    def similar(at: int, others: np.ndarray | slice, *least: float) -> list[np.ndarray]:
        """For each least similarity, which of ``others`` have it to the paragraph ``at``."""
        both = (np.isin(sets[others], sets[at]) & new[others]).sum(axis=1)
        return [both >= bound * (sizes[others] + sizes[at] - both) - 1e-9 for bound in least]

    for at in range(len(names)):
        if free[at]:
            alike, near = similar(at, slice(None), similarity, 2 * similarity - 1)
            alike[at] = free[at] = False
            around = np.flatnonzero(alike & free)
            free[alike] = False
            yield np.full(alike.sum(), names[at]), names[alike]
            for other in np.flatnonzero(near & free) if len(around) else ():
                for part in np.split(around, range(64, len(around), 1024)):
                    found = part[similar(other, part, similarity)[0]]
                    if len(found):
                        yield names[found[:1]], names[[other]]
                        break


def _side_key(cluster: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The key that runs of words on the left (``n`` below zero) or right of a cluster's paragraphs begin with."""
    return mix(cluster.view(np.uint64) + (n > 0).astype(np.uint64))


def _lengthen(key: np.ndarray, words: np.ndarray, start: np.ndarray, n: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Add the words beside the paragraphs at ``start`` to ``key``, one at a time and up to ``n`` for each.

    Yields each length with the places in ``key`` that have reached it.
    """
    step, length, live = np.sign(n), 0, np.flatnonzero(n)
    at = np.where(n > 0, start + WORDS, start - 1)
    while len(live):
        key[live] = mix(key[live] + words[at[live] + step[live] * length])
        length += 1
        yield length, live
        live = live[np.abs(n[live]) > length]


def find_repeated_passages(docs: DataFrame, similarity: float = 0.8, recall: float = 0.95, id_col: str = "doc_id",
                           text_col: str = "text") -> DataFrame:
    """Stretches of each document that also occur, alike or nearly alike, in another document.

    Returns one row per document with such a stretch: the id, ``n_repeated`` and ``n_removable`` (words in
    repeated stretches, and those of them that can go because an earlier document keeps the passage) and
    ``passages``, each with its first word's place ``start``, ``length`` in words, ``cluster`` and ``kept``. Words are
    runs of anything but ASCII white space; A-Z count as small letters.

    Equal stretches of ``PASSAGE`` words or more are found whole. A stretch that only some documents of a cluster
    share is kept in the one of them with the smallest id.

    Texts under ``WORDS`` words, empty and null ones among them, have no passages. Of repeated rows and rows
    with one id, only passages that another id shares count. Rows without an id are left out. Other columns
    are ignored.
    """
    space = Workspace(docs.sparkSession, "passages")
    rows = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    bands = bands_for(similarity, recall)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, words, bounds in hashed_words(batch.column(1), NOT_SPACE):
                places, text = _starts(words, bounds)
                names, shingles = grams(words, WORDS), grams(words, SHINGLE)
                for band in range(bands):
                    key = np.full(len(places), band, dtype=np.uint64)
                    for seed in range(HASHES * band + 1, HASHES * (band + 1) + 1):
                        key = mix(key + sliding_min(mix(shingles + np.uint64(seed)), WORDS - SHINGLE + 1)[places])
                    key = key << np.uint64(1) | np.uint64(band == 0)  # keys of the first band are odd
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(row + text)), pa.array((places - bounds[text]).astype(np.int32)),
                         pa.array(names[places].view(np.int64)), pa.array(key.view(np.int64))],
                        ["id", "start", "name", "band"])

    # Paragraphs that meet another document's in a band. The band is kept where unlike ones meet. Equal ones meet in
    # every band, so the first is enough for them.
    band = Window.partitionBy("band")
    met = space.save("met", rows.mapInArrow(read, f"id {id_type}, start int, name long, band long")
                     .withColumns({"first": F.min("id").over(band), "last": F.max("id").over(band),
                                   "unlike": F.min("name").over(band) != F.max("name").over(band)})
                     .where((F.col("first") != F.col("last")) & (F.col("unlike") | (F.col("band").bitwiseAND(1) == 1)))
                     .select("id", "start", "name", F.when(F.col("unlike"), F.col("band")).alias("band")))
    unlike = met.where(F.col("band").isNotNull())
    places = (unlike.groupBy("name").agg(F.min(F.struct("id", "start")).alias("at"))
              .groupBy("at.id").agg(F.collect_list(F.struct("at.start", "name")).alias("wanted")))

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, words, bounds in hashed_words(batch.column(0), NOT_SPACE):
                shingles = grams(words, SHINGLE).view(np.int64)
                found = [(want["name"], np.sort(shingles[at:at + WORDS - SHINGLE + 1])) for i in range(len(bounds) - 1)
                         for want in batch.column(1)[row + i].as_py() if (at := bounds[i] + want["start"]) + WORDS <= bounds[i + 1]]
                yield pa.RecordBatch.from_arrays([pa.array([name for name, _ in found], pa.int64()),
                                                  pa.array([own for _, own in found], pa.list_(pa.int64()))], ["name", "shingles"])

    sets = space.save("sets", rows.join(places, "id").select("text", "wanted").mapInArrow(fetch, "name long, shingles array<long>")
                      .dropDuplicates(["name"]))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in chain(batches, (None,)):
            if batch is not None:
                own = [batch.column(0).to_numpy(), batch.column(1).to_numpy(),
                       batch.column(2).flatten().to_numpy().reshape(-1, WORDS - SHINGLE + 1)]
                held = [np.concatenate(both) for both in zip(held, own)] if held else own
            if not held:
                continue
            ends = np.flatnonzero(held[0][1:] != held[0][:-1]) + 1
            ends = [0, *ends, *([len(held[0])] if batch is None else [])]
            links = [pair for at, end in pairwise(ends) for pair in _alike(held[1][at:end], held[2][at:end], similarity)]
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(side)) for side in zip(*links)], ["a", "b"])
            held = [column[ends[-1]:] for column in held]

    links = (unlike.select("band", "name").distinct().join(sets, "name").select("band", "name", "shingles")
             .repartition("band").sortWithinPartitions("band").mapInArrow(link, "a long, b long"))
    clusters = connected_components(links)
    name = Window.partitionBy("name")
    placed = (met.select("id", "start", "name").distinct().join(clusters.withColumnRenamed("node", "name"), "name", "left")
              .select("id", "start", F.coalesce("component", "name").alias("cluster"),
                      (F.min("id").over(name) != F.max("id").over(name)).alias("exact")))
    owners = (placed.groupBy("cluster").agg(F.min("id").alias("owner"), F.max("id").alias("last"))
              .where(F.col("owner") != F.col("last")).select("cluster", "owner"))
    found = space.save("found", placed.join(owners, "cluster").select(
        "id", "start", "cluster", "exact", (F.col("id") == F.col("owner")).alias("kept")))
    space.drop("met", "sets")

    # Words to try on either side: as many as lie between two paragraphs in any document of the cluster. Only those
    # with an equal copy count as neighbours, since alike ones can begin at other words of the stretch.
    most = F.lit(PASSAGE - WORDS)
    equal = F.when(F.col("exact"), F.col("start"))
    before, after = (F.last(equal, ignorenulls=True).over(
        Window.partitionBy("id").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)) for order in (F.asc("start"), F.desc("start")))
    gaps = (found.withColumns({"left": F.least(most, F.coalesce(F.col("start") - before - WORDS, "start")),
                               "right": F.least(most, F.coalesce(after - F.col("start") - WORDS, most))})
            .groupBy("cluster").agg(F.max("left").alias("left"), F.max("right").alias("right"))
            .where((F.col("left") > 0) | (F.col("right") > 0)))
    edges = found.join(gaps, "cluster").groupBy("id").agg(
        F.collect_list(F.struct("start", "cluster", "left", "right")).alias("edges"))

    def beside(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The run of words to try on each side of a paragraph; ``n`` counts them, below zero on the left."""
        for batch in batches:
            for row, words, bounds in hashed_words(batch.column(1), NOT_SPACE):
                own = batch.column(2).slice(row, len(bounds) - 1)
                start, cluster, *most = (part.to_numpy() for part in own.flatten().flatten())
                text = np.repeat(np.arange(len(own)), own.value_lengths().to_numpy())
                room = start, bounds[text + 1] - bounds[text] - start - WORDS
                for side in (0, 1):
                    n = np.minimum(most[side], room[side]).clip(min=0) * (1 if side else -1)  # paragraphs may overlap
                    run = _side_key(cluster, n)
                    for _ in _lengthen(run, words, bounds[text] + start, n):
                        pass
                    some = np.flatnonzero(n)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(row + text[some])), pa.array(start[some]), pa.array(cluster[some]),
                         pa.array(n[some].astype(np.int32)), pa.array(run[some].view(np.int64))],
                        ["id", "start", "cluster", "n", "run"])

    # Most runs are the same in all copies of a passage. Only one copy of each is tried at every length.
    sides = space.save("sides", rows.join(edges, "id").select("id", "text", "edges").mapInArrow(
        beside, f"id {id_type}, start int, cluster long, n int, run long"))
    runs = space.save("runs", sides.groupBy("run").agg(
        F.min(F.struct("id", "start", "cluster", "n")).alias("at"), F.max("id").alias("last")))
    tried = runs.groupBy("at.id").agg(F.collect_list(F.struct("at.start", "at.cluster", "at.n", "run", "last")).alias("runs"))

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A key for every length of a run; equal words on one side of a cluster have equal keys."""
        for batch in batches:
            for row, words, bounds in hashed_words(batch.column(1), NOT_SPACE):
                own = batch.column(2).slice(row, len(bounds) - 1)
                start, cluster, most, run, last = own.flatten().flatten()
                start, cluster, most = start.to_numpy(), cluster.to_numpy(), most.to_numpy()
                text = np.repeat(np.arange(len(own)), own.value_lengths().to_numpy())
                key = _side_key(cluster, most)
                for n, live in _lengthen(key, words, bounds[text] + start, most):
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(row + text[live])), last.take(pa.array(live)), run.take(pa.array(live)),
                         pa.array(np.full(len(live), n, dtype=np.int32)), pa.array(key[live].view(np.int64))],
                        ["id", "last", "run", "n", "key"])

    same = Window.partitionBy("key")
    partly = (rows.join(tried, "id").select("id", "text", "runs")
              .mapInArrow(shorten, f"id {id_type}, last {id_type}, run long, n int, key long")
              .withColumns({"first": F.min("id").over(same), "last": F.max("last").over(same)})
              .where(F.col("first") != F.col("last")).groupBy("run")
              .agg(F.max("n").alias("shared"), F.max(F.when(F.col("id") != F.col("first"), F.col("n"))).alias("gone")))
    known = space.save("known", runs.select("run", F.col("at.id").alias("first"), "last").join(partly, "run", "left"))
    whole, left = F.abs("n"), F.col("n") < 0
    grown = (sides.join(known, "run")
             .select("id", "start", left.alias("on_left"),
                     F.when(F.col("first") != F.col("last"), whole).otherwise(F.coalesce("shared", F.lit(0))).alias("shared"),
                     F.when(F.col("id") != F.col("first"), whole).otherwise(F.coalesce("gone", F.lit(0))).alias("gone"))
             .groupBy("id", "start").agg(*(F.max(F.when(F.col("on_left") == (side == "left"), F.col(of))).alias(name)
                                           for side in ("left", "right") for of, name in (("shared", side), ("gone", f"{side}_gone")))))

    def passage(start, length, kept):
        return F.struct(start.cast("int").alias("start"), length.cast("int").alias("length"), "cluster", kept.alias("kept"))

    # What can go on either side goes with the paragraph; the rest there is kept.
    lengths = {side: F.coalesce(side, F.lit(0)) for side in ("left", "right")}
    lengths |= {f"{side}_gone": F.when(F.col("kept"), lengths[side]).otherwise(F.coalesce(f"{side}_gone", F.lit(0)))
              for side in ("left", "right")}
    start, before, after = F.col("start"), F.col("left_gone"), F.col("right_gone")
    parts = F.array(passage(start - before, before + WORDS + after, F.col("kept")),
                    passage(start - F.col("left"), F.col("left") - before, F.lit(True)),
                    passage(start + WORDS + after, F.col("right") - after, F.lit(True)))
    passages = F.array_sort(F.flatten(F.collect_list(F.filter(parts, lambda p: p["length"] > 0))))

    def covered(of):
        """Words inside passages, which are sorted and may overlap."""
        return F.aggregate(of, F.struct(F.lit(0).alias("words"), F.lit(0).alias("end")), lambda done, p: F.struct(
            (done["words"] + F.greatest(F.lit(0), p["start"] + p["length"] - F.greatest(done["end"], p["start"]))).alias("words"),
            F.greatest(done["end"], p["start"] + p["length"]).alias("end")), lambda done: done["words"].cast("long"))

    return found.join(grown, ["id", "start"], "left").withColumns(lengths).groupBy("id").agg(passages.alias("passages")).select(
        F.col("id").alias(id_col), covered(F.col("passages")).alias("n_repeated"),
        covered(F.filter("passages", lambda p: ~p["kept"])).alias("n_removable"), "passages")
