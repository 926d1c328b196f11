"""Link documents whose word shingles overlap, by a matrix of shingles and groups.

Documents found to be similar form groups. For each group the union of its members' shingles is stored. A
document can only link to a member of a group if it shares enough shingles with that union, so all other
groups stay closed, and only the members of open groups are compared one by one.

Only the rarest shingles of each document are stored and joined: of two documents with the required
similarity, these few must have ``OVERLAP`` in common. So no link is lost, and passages that very many
documents share bring no pairs together by themselves.

Shingles that no other document has limit what a document can link to. An edited copy with much text of its
own is therefore kept from the many other copies of the same original that it cannot be similar to. Of two
groups, the members of the smaller one look for the larger one, so a large group is met as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cdmforge.llm.components import connected_components
from cdmforge.llm.words import NOT_SPACE, grams, hashed_words
from cdmforge.llm.workspace import Workspace
from cdmforge.operators.dedupe import likely_in

#: Rare shingles that two similar documents must share, and so must a document and the union of a group.
OVERLAP = 3
#: Common shingles come last in the order of rarity. Each run of COMMON_WORDS words reports those that it has in
#: two texts or more, and about COMMON_MOST are kept, the most frequent. Any order gives the same links; these
#: numbers only affect speed.
COMMON_WORDS, COMMON_MOST = 4_000_000, 1_000_000
#: Rounds in which each document meets one member of another group, and members of each group that are compared
#: before all others. Documents that link early need no further comparisons.
GROUPING_ROUNDS, FIRST_MEMBERS = 1, 64


def _shingles(texts: pa.Array, words_each: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row and sorted distinct shingles of each text; a shorter text is one shingle, an empty one none."""
    for row, words, bounds in hashed_words(texts, NOT_SPACE):
        hashes = grams(words, words_each)
        for i in range(len(bounds) - 1):
            start, end = bounds[i], bounds[i + 1]
            if end - start >= words_each:
                yield row + i, np.unique(hashes[start:end - words_each + 1])
            else:
                yield row + i, grams(words[start:end], max(1, int(end - start)))


def _name(shingles: np.ndarray) -> int:
    """One number for a set of shingles."""
    places = np.arange(1, 2 * len(shingles), 2, dtype=np.uint64)
    return int((shingles * (places * np.uint64(0x9E3779B97F4A7C15) | np.uint64(1))).sum(dtype=np.uint64).view(np.int64))


def _common_shingles(rows: DataFrame, words_each: int) -> np.ndarray:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, np.ndarray] = {}  # copies of a text count once

        def frequent() -> pa.RecordBatch:
            found, times = np.unique(np.concatenate([*held.values()]), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(found[times > 1].view(np.int64)), pa.array(times[times > 1])],
                                              ["shingle", "times"])

        size = 0
        for batch in batches:
            for _, own in _shingles(batch.column(0), words_each):
                if (name := _name(own)) not in held:
                    held[name] = own
                    size += len(own)
                if size >= COMMON_WORDS:
                    yield frequent()
                    held, size = {}, 0
        if held:
            yield frequent()

    space = Workspace(rows.sparkSession, "common")
    counts = space.save("counts", rows.select("text").mapInArrow(count, "shingle long, times long")
                        .groupBy("shingle").agg(F.sum("times").alias("times")))
    # The histogram of counts, cut at 1000, tells which are frequent enough.
    steps = counts.groupBy(F.least("times", F.lit(1000)).alias("times")).agg(F.count(F.lit(1)).alias("n")).collect()
    least, kept = 1000, 0
    for step in sorted(steps, reverse=True):
        if (kept := kept + step.n) > COMMON_MOST:
            break
        least = step.times
    top = counts.where(F.col("times") >= least).select("shingle").toArrow()
    space.drop("counts")
    return np.sort(top["shingle"].to_numpy().view(np.uint64))


def _least_common(size: int, similarity: int) -> int:
    """Shingles that a set of this size shares, at least, with any set of the given percentage of similarity."""
    return -(-size * similarity // 100)


def _shared_with_groups(grouped: DataFrame, similarity: int) -> DataFrame:
    """A row for each shingle that a document shares with the union of a larger group, if it can link to a member at all."""
    # The matrix: each shingle with the groups whose union holds it, and the limits of the members that do.
    matrix = grouped.groupBy("shingle", "group").agg(
        F.max("members").alias("others"), F.min("size").alias("least"), F.max("size").alias("most"), F.max("reach").alias("farthest"))
    return (grouped.withColumnRenamed("group", "own").join(matrix, "shingle")
            .where((F.struct("members", "own") < F.struct("others", "group"))
                   & (F.col("most") * 100 >= F.col("size") * similarity) & (F.col("size") * 100 >= F.col("least") * similarity)
                   & (~F.col("common") | ((F.col("size") <= F.col("farthest")) & (F.col("least") <= F.col("reach"))))))


def link_similar_documents(docs: DataFrame, similarity: int = 80, words_each: int = 5, id_col: str = "doc_id",
                           text_col: str = "text") -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least ``similarity`` percent.

    A document's set holds its distinct runs of ``words_each`` words (runs of anything but ASCII white space,
    A-Z in lower case); a shorter text is one run as a whole. Returns one row per input row: the id,
    ``n_shingles`` and ``component_id``, the smallest id reachable by links, its own included.

    Texts that are null or have no words have an empty set and link with nothing. Equal sets are compared
    once. Repeated rows link with each other. A row without an id can link others but never names a
    component; alone, its ``component_id`` is null. Other columns are ignored. Sets and shingles are compared by
    64-bit hashes.
    """
    space = Workspace(docs.sparkSession, "shingles")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    common = docs.sparkSession.sparkContext.broadcast(_common_shingles(rows, words_each))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Size and name of each set."""
        for batch in batches:
            own = [(len(s), _name(s) if len(s) else None) for _, s in _shingles(batch.column(1), words_each)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([n for n, _ in own], pa.int64()),
                                              pa.array([name for _, name in own], pa.int64())], ["id", "size", "name"])

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The shingles of each set that are stored, a row for each."""
        hot = common.value
        for batch in batches:
            names, sizes, plain, rare, is_late = [], [], [], [], []
            for _, own in _shingles(batch.column(0), words_each):
                names.append(_name(own))
                sizes.append(len(own))
                plain.append(len(own))
                if len(hot):
                    is_common = hot[np.minimum(np.searchsorted(hot, own), len(hot) - 1)] == own
                    own = np.concatenate([own[~is_common], own[is_common]])
                    plain[-1] -= int(is_common.sum())
                rare.append(own[:sizes[-1] - _least_common(sizes[-1], similarity) + OVERLAP] if sizes[-1] else own)
                is_late.append(np.arange(len(rare[-1])) >= plain[-1])
            times = [len(own) for own in rare]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(np.array(names, dtype=np.int64), times)), pa.array(np.repeat(np.array(sizes, dtype=np.int32), times)),
                 pa.array(np.repeat(np.array(plain, dtype=np.int32), times)),
                 pa.array(np.concatenate([np.zeros(0, np.uint64), *rare]).view(np.int64)),
                 pa.array(np.concatenate([np.zeros(0, bool), *is_late]))], ["name", "size", "plain", "shingle", "common"])

    sets = space.save("sets", rows.mapInArrow(measure, f"id {id_type}, size long, name long"))
    # Only shingles found in more than one set can lead to a link.
    by_shingle, by_name = Window.partitionBy("shingle"), Window.partitionBy("name")
    shared = (rows.select("text").mapInArrow(rarest, "name long, size int, plain int, shingle long, common boolean")
              .withColumns({"low": F.min("name").over(by_shingle), "high": F.max("name").over(by_shingle)})
              .where(F.col("low") != F.col("high")).drop("low", "high").dropDuplicates(["shingle", "name"]))
    # A set with a common shingle among its rarest has stored all others. Between two such sets, those of the others
    # that only one set has count against it: ``reach`` is the largest size of a set that it can still link to.
    found = F.count(F.when(~F.col("common"), 1)).over(by_name)
    reach = F.floor((F.col("size").cast("long") - F.col("plain") + found) * (100 + similarity) / similarity) - F.col("size")
    shared = space.save("shared", shared.withColumn("reach", F.when(F.max("common").over(by_name), reach))
                        .where(~F.col("common") | (F.col("reach") * 100 >= F.col("size") * similarity)).drop("plain"))
    needed = F.least(F.lit(OVERLAP), F.ceil(F.col("size") * similarity / 100))
    able = shared.groupBy("name", "size").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= needed)
    owners = sets.join(able.select("name"), "name").groupBy("name").agg(F.min("id").alias("id"))

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each text with the name of its set."""
        for batch in batches:
            names = [_name(own) for _, own in _shingles(batch.column(0), words_each)]
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.int64()), batch.column(0)], ["name", "text"])

    # A few other texts come along. No pair names them, or they have the same set as one that is named.
    texts = space.save("texts", likely_in(rows.where(F.col("id").isNotNull()), "id", owners.select("id")).select("text")
                       .mapInArrow(named, "name long, text string"))

    def verify(pairs: DataFrame) -> DataFrame:
        """The pairs ``a, b`` whose whole texts are similar enough."""
        def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = []
                left, right = (_shingles(batch.column(i), words_each) for i in (2, 3))
                for (_, a), (_, b) in zip(left, right):
                    both = len(np.intersect1d(a, b, assume_unique=True))
                    keep.append(100 * both >= similarity * (len(a) + len(b) - both))
                yield pa.RecordBatch.from_arrays(batch.columns[:2], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

        paired = likely_in(texts, "name", pairs.select("a").union(pairs.select("b"))).dropDuplicates(["name"])
        return (pairs.join(paired.select(F.col("name").alias("a"), F.col("text").alias("text_a")), "a")
                .join(paired.select(F.col("name").alias("b"), F.col("text").alias("text_b")), "b")
                .select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long"))

    def similar_size(a: str, b: str):
        return (F.col(a) * 100 >= F.col(b) * similarity) & (F.col(b) * 100 >= F.col(a) * similarity)

    def within_reach(a: str, b: str, reach_a: str, reach_b: str):
        """Whether neither set has too much of its own; a set without ``reach`` sets no limit, nor do others for it."""
        return (F.col(reach_a).isNull() | F.col(reach_b).isNull()
                | ((F.col(a) <= F.col(reach_b)) & (F.col(b) <= F.col(reach_a))))

    def enough_shared(n: str, a: str, b: str):
        """Whether two sets with ``n`` rare shingles in common can be similar at all.

        What else they share lies behind the rare shingles of one of them.
        """
        overlap = F.ceil((F.col(a) + F.col(b)) * similarity / (100 + similarity))
        behind = F.greatest(F.lit(0), F.ceil(F.greatest(a, b) * similarity / 100) - OVERLAP)
        return F.col(n) + behind >= overlap

    def meet_one(grouped: DataFrame, turn: int) -> DataFrame:
        """For each shingle, every document that has it meets the one that shares most of its text, if in another group."""
        first = grouped.groupBy("shingle").agg(
            F.min(F.struct((F.col("size") - F.col("reach")).alias("alone"), F.xxhash64("name", F.lit(turn)).alias("turn"),
                           "group", "name", "size", "reach")).alias("first"))
        return (grouped.join(first, "shingle").where(F.col("group") != F.col("first.group"))
                .where(similar_size("size", "first.size") & within_reach("size", "first.size", "reach", "first.reach"))
                .groupBy("name", "size", F.col("first.group").alias("other"), F.col("first.name").alias("b"),
                         F.col("first.size").alias("size_b"))
                .agg(F.count(F.lit(1)).alias("n")).where(enough_shared("n", "size", "size_b"))
                .groupBy(F.col("name").alias("a"), "other").agg(F.max(F.struct("n", "b")).alias("best"))
                .select("a", "best.b"))

    def open_groups(grouped: DataFrame, some: bool) -> DataFrame:
        """Each document with the members of the groups whose union it shares enough with.

        With ``some``, only the first members of each group take part, on both sides.
        """
        if some:
            sizes = (grouped.select("name", "group").distinct().groupBy("group")
                     .agg(F.ceil(F.count(F.lit(1)) / FIRST_MEMBERS).alias("parts")))
            grouped = grouped.join(sizes, "group").where(F.pmod(F.xxhash64("name"), "parts") == 0).drop("parts")
        opened = (_shared_with_groups(grouped, similarity)
                  .groupBy("name", "size", "reach", "group").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= needed))
        members = grouped.select(F.col("name").alias("b"), F.col("size").alias("size_b"), F.col("reach").alias("reach_b"), "group").distinct()
        return (opened.join(members, "group")
                .where(similar_size("size", "size_b") & within_reach("size", "size_b", "reach", "reach_b") & enough_shared("n", "size", "size_b"))
                .select(F.col("name").alias("a"), "b"))

    steps = [lambda grouped, turn=turn: meet_one(grouped, turn) for turn in range(GROUPING_ROUNDS)]
    steps += [lambda grouped: open_groups(grouped, some=True), lambda grouped: open_groups(grouped, some=False)]
    links, grouped = None, shared.withColumns({"group": F.col("name"), "members": F.lit(1).cast("long")})
    for number, step in enumerate(steps):
        found = space.save(f"links{number}", verify(space.save(f"pairs{number}", step(grouped))))
        links = found if links is None else links.union(found)
        groups = connected_components(links)
        sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("members"))
        grouped = (shared.join(groups.join(sizes, "component").withColumnRenamed("node", "name"), "name", "left")
                   .select(*shared.columns, F.coalesce("component", "name").alias("group"), F.coalesce("members", F.lit(1)).alias("members")))
    named = (sets.select("id", "size", "name").join(groups.withColumnRenamed("node", "name"), "name", "left")
             .withColumn("component", F.coalesce("component", "name")))
    smallest = named.where(F.col("component").isNotNull()).groupBy("component").agg(F.min("id").alias("component_id"))
    return named.join(smallest, "component", "left").select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"), F.when(F.col("name").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"))
