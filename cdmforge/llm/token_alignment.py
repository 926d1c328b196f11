"""Align the tokens that two tokenizers make of the same texts.

All documents of a batch are merged in lockstep: one numpy vector holds each document's place in its tokens of both
kinds, and every step moves the side that lags behind. Where both sides end a token at the same byte, the texts are cut
into groups. Tokens of one group are linked, and links are weighed by the number of documents that hold them anywhere.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdmforge.llm.workspace import Workspace

#: Bytes of text that are merged at once; a longer text is merged alone.
PIECE = 1 << 20
#: Tokens after which a long document gets a further place of its own in the vector.
STRIDE = 512
#: Links up to which a group's tokens are paired one by one; equal ids are counted first in larger groups.
PAIRED = 1 << 10
#: Id pairs whose counts every task gets. Counts of rarer pairs are joined.
FREQUENT = 1 << 19
#: Characters of words whose tokens a task remembers, and words that it encodes at once.
REMEMBERED = 1 << 21
LEARNED = 20_000

#: A space that is not between two other characters. No token reaches over any other space.
_WIDE_SPACE = re.compile(r"(?:\A|\s) | (?:\s|\Z)")


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers ``start, start + 1, ...`` of each range, one range after the other."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(sizes.sum())


def _byte_of_symbol() -> dict[str, int]:
    """The byte that each symbol of a byte-level vocabulary stands for: itself if it can be printed."""
    printed = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [byte for byte in range(256) if byte not in printed]
    return {chr(byte): byte for byte in printed} | {chr(256 + i): byte for i, byte in enumerate(others)}


class TokenPair:
    """Both tokenizers, given as the contents of their files, and what they made of the words seen lately."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        import sentencepiece
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks use all cores already
        self.a = Tokenizer.from_buffer(byte_level)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        symbols = _byte_of_symbol()
        self.bytes_a = [b""] * self.a.get_vocab_size()
        for token, name in self.a.get_vocab().items():
            self.bytes_a[name] = bytes(map(symbols.get, token)) if set(token) <= symbols.keys() else token.encode()
        self.bytes_b = [bytes([int(self.b.id_to_piece(i)[3:-1], 16)]) if self.b.is_byte(i)
                        else self.b.id_to_piece(i).replace("▁", " ").encode() for i in range(self.b.get_piece_size())]
        self._forget()

    def _forget(self) -> None:
        self.place: dict[str, int] = {}
        self.size = 0
        self.exact = np.zeros(0, dtype=bool)
        self.ids = [np.zeros(0, dtype=np.int64)] * 2
        self.counts = [np.zeros(0, dtype=np.int64)] * 2

    def _learn(self, words: list[str]) -> None:
        written = [b" " + word.encode() for word in words]
        sides = ([e.ids for e in self.a.encode_batch_fast([" " + word for word in words], add_special_tokens=False)],
                 self.b.encode(words, num_threads=1))
        exact = np.ones(len(words), dtype=bool)
        for side, (found, table) in enumerate(zip(sides, (self.bytes_a, self.bytes_b))):
            counts = np.fromiter(map(len, found), np.int64, len(words))
            ids = np.fromiter(chain.from_iterable(found), np.int64, int(counts.sum()))
            if b"".join(map(table.__getitem__, ids.tolist())) != b"".join(written):
                exact &= [b"".join(map(table.__getitem__, own)) == word for own, word in zip(found, written)]
            self.ids[side] = np.concatenate([self.ids[side], ids])
            self.counts[side] = np.concatenate([self.counts[side], counts])
        self.exact = np.concatenate([self.exact, exact])
        self.place.update(zip(words, range(len(self.place), len(self.place) + len(words))))
        self.size += sum(map(len, words))

    def encode(self, texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per tokenizer: the ids of all texts, and the number of ids of each text.

        Texts are taken with a space in front. An empty one, and one whose tokens don't give back its bytes, has no ids.
        """
        if self.size > REMEMBERED:
            self._forget()
        words = [[] if not text else [text] if _WIDE_SPACE.search(text) else text.split(" ") for text in texts]
        new = sorted({word for own in words for word in own if word not in self.place})
        for start in range(0, len(new), LEARNED):
            self._learn(new[start:start + LEARNED])
        sizes = np.array([len(own) for own in words], dtype=np.int64)
        places = np.fromiter((self.place[word] for own in words for word in own), np.int64, int(sizes.sum()))
        of = np.repeat(np.arange(len(texts)), sizes)
        usable = np.bincount(of, ~self.exact[places], len(texts)) == 0
        places, of = places[usable[of]], of[usable[of]]
        out = []
        for ids, counts in zip(self.ids, self.counts):
            starts = np.cumsum(counts) - counts
            out.append((ids[_ranges(starts[places], counts[places])],
                        np.bincount(of, counts[places], len(texts)).astype(np.int64)))
        return out


@lru_cache(maxsize=1)
def _tokens(files: tuple[bytes, bytes]) -> TokenPair:
    """One pair for all tasks that a Python worker runs."""
    return TokenPair(*files)


def shared_ends(ends_a: np.ndarray, ends_b: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which tokens of both sides end where one of the other side ends.

    ``ends_*`` are byte ends counted on over all documents; ``firsts`` is each document's first token on side A.
    """
    # A long document gets several places, each beginning after a cut that is found by a look into side B.
    ahead = np.arange(STRIDE, len(ends_a), STRIDE)
    at = np.minimum(np.searchsorted(ends_b, ends_a[ahead - 1]), len(ends_b) - 1)
    a = np.unique(np.concatenate([firsts, ahead[ends_b[at] == ends_a[ahead - 1]]]))
    stop = np.append(a[1:], len(ends_a))
    b = np.searchsorted(ends_b, np.where(a > 0, ends_a[a - 1], 0), side="right")
    cut_a, cut_b = np.zeros(len(ends_a), dtype=bool), np.zeros(len(ends_b), dtype=bool)
    while len(a):
        end_a, end_b = ends_a[a], ends_b[b]
        cut = end_a == end_b
        cut_a[a[cut]] = True
        cut_b[b[cut]] = True
        a = a + (end_a <= end_b)
        b = b + (end_b <= end_a)
        live = a < stop
        if not live.all():
            a, b, stop = a[live], b[live], stop[live]
    return cut_a, cut_b


@dataclass
class Groups:
    """Groups of all documents: the first token and the number of tokens on both sides, and the document."""

    start_a: np.ndarray
    size_a: np.ndarray
    start_b: np.ndarray
    size_b: np.ndarray
    document: np.ndarray


def group_tokens(ends_a: np.ndarray, ends_b: np.ndarray, n_a: np.ndarray) -> Groups:
    """Cut documents with ``n_a`` tokens each into the smallest groups that end together on both sides."""
    filled = np.flatnonzero(n_a)
    firsts = (np.cumsum(n_a) - n_a)[filled]
    cuts = shared_ends(ends_a, ends_b, firsts)
    stops = [np.flatnonzero(cut) + 1 for cut in cuts]
    starts = [np.concatenate([[0], stop[:-1]]) for stop in stops]
    document = filled[np.searchsorted(firsts, starts[0], side="right") - 1]
    return Groups(starts[0], stops[0] - starts[0], starts[1], stops[1] - starts[1], document)


def linked_ids(a: np.ndarray, b: np.ndarray, groups: Groups, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, id pair (``a * width + b``) and number of links, for each id pair of each document."""
    links = groups.size_a * groups.size_b
    small = np.flatnonzero(links <= PAIRED)
    of = np.repeat(small, links[small])
    place = _ranges(np.zeros(len(small), dtype=np.int64), links[small])
    found = [(groups.document[of], a[groups.start_a[of] + place // groups.size_b[of]] * width
              + b[groups.start_b[of] + place % groups.size_b[of]], np.ones(len(of), dtype=np.int64))]
    for g in np.flatnonzero(links > PAIRED):
        (ids_a, times_a), (ids_b, times_b) = (
            np.unique(ids[start:start + size], return_counts=True)
            for ids, start, size in ((a, groups.start_a[g], groups.size_a[g]), (b, groups.start_b[g], groups.size_b[g])))
        pairs = (ids_a[:, None] * width + ids_b).ravel()
        found.append((np.full(len(pairs), groups.document[g]), pairs, np.outer(times_a, times_b).ravel()))
    document, pair, times = (np.concatenate(column) for column in zip(*found))
    order = np.lexsort((pair, document))
    document, pair, times = document[order], pair[order], times[order]
    new = np.flatnonzero(np.diff(document, prepend=-1).astype(bool) | np.diff(pair, prepend=-1).astype(bool))
    return document[new], pair[new], np.add.reduceat(times, new) if len(new) else times


def written_groups(a: np.ndarray, b: np.ndarray, groups: Groups, n_documents: int) -> list[bytes]:
    """Each document's groups as ``a1,a2|b1;a3|b2,b3``."""
    # All ids in the order of writing: those of side A, then those of side B, group by group.
    sizes = np.stack([groups.size_a, groups.size_b], axis=1).ravel()
    starts = np.stack([groups.start_a, groups.start_b + len(a)], axis=1).ravel()
    ids = np.concatenate([a, b])[_ranges(starts, sizes)]
    digits = len(str(int(ids.max(initial=0))))
    text = np.empty((len(ids), digits + 1), dtype=np.uint8)
    for i in range(digits):
        text[:, i] = ids // 10 ** (digits - 1 - i) % 10 + ord("0")
    text[:, digits] = ord(",")
    ends = np.cumsum(sizes) - 1
    text[ends[::2], digits] = ord("|")
    text[ends[1::2], digits] = ord(";")
    shown = np.ones(text.shape, dtype=bool)
    for i in range(digits - 1):
        shown[:, i] = ids >= 10 ** (digits - 1 - i)
    lengths = np.add.reduceat(shown.sum(axis=1), np.cumsum(sizes)[1::2] - sizes[::2] - sizes[1::2]) if len(ids) else sizes
    stops = np.cumsum(np.bincount(groups.document, lengths, n_documents).astype(np.int64))
    written = text[shown].tobytes()
    return [written[start:max(start, stop - 1)] for start, stop in zip([0, *stops[:-1].tolist()], stops.tolist())]


def _pieces(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Runs of texts of about ``PIECE`` bytes."""
    start, size = 0, 0
    for i, length in enumerate(pc.binary_length(texts).fill_null(0).to_pylist()):
        if size and size + length > PIECE:
            yield start, i
            start, size = i, 0
        size += length
    if start < len(texts):
        yield start, len(texts)


_ALIGNED = ("n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
            "pairs array<long>, times array<long>")


def _align(tokens: TokenPair, texts: list[str | None]) -> list[pa.Array]:
    """Columns of ``_ALIGNED`` for some texts."""
    (a, n_a), (b, n_b) = tokens.encode(texts)
    length_a, length_b = (np.array([len(token) for token in table]) for table in (tokens.bytes_a, tokens.bytes_b))
    n = len(texts)
    if not len(a):
        nothing = pa.array(np.zeros(n, dtype=np.int64))
        empty = pa.array([[]] * n, pa.list_(pa.int64()))
        return [nothing, nothing, nothing, nothing, pa.array([""] * n), empty, empty]
    groups = group_tokens(np.cumsum(length_a[a]), np.cumsum(length_b[b]), n_a)
    document, pairs, times = linked_ids(a, b, groups, len(tokens.bytes_b))
    bounds = pa.array(np.searchsorted(document, np.arange(n + 1)).astype(np.int32))
    digests = [hashlib.sha256(text).hexdigest() if text else "" for text in written_groups(a, b, groups, n)]
    links = np.bincount(document, times, n).astype(np.int64)
    return [pa.array(n_a), pa.array(n_b), pa.array(np.bincount(groups.document, minlength=n).astype(np.int64)),
            pa.array(links), pa.array(digests), pa.ListArray.from_arrays(bounds, pa.array(pairs)),
            pa.ListArray.from_arrays(bounds, pa.array(times))]


def align_tokens(docs: DataFrame, byte_level_file: str, piece_file: str, id_col: str = "doc_id",
                 text_col: str = "text", frequent: int = FREQUENT) -> DataFrame:
    """Compare two tokenizations of each document: a byte-level one (A) and one by pieces with byte fallback (B).

    The driver reads both files, in the formats of ``tokenizers`` and ``sentencepiece``. Each text gets a space in front.
    Tokens of both kinds lie in one group if no byte between them ends a token on both sides; all pairs of an A and a
    B token of a group are links. A link's count is the number of documents in which its two ids are linked.

    Returns one row per input row: the id; the tokens ``n_a`` and ``n_b``; ``n_groups``; ``n_links``; ``n_best``, links
    with the highest count of all links of their A id; ``count_sum``, the sum of the links' counts; and a digest of the
    groups. Null and empty texts, and texts that a tokenizer changes, have no tokens and an empty digest. Repeated rows
    are documents of their own; rows without an id stay. Other columns are ignored.
    """
    spark = docs.sparkSession
    with open(byte_level_file, "rb") as a, open(piece_file, "rb") as b:
        files = spark.sparkContext.broadcast((a.read(), b.read()))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _tokens(files.value)
        for batch in batches:
            for start, stop in _pieces(batch.column(1)):
                ids, texts = (column.slice(start, stop - start) for column in batch.columns)
                yield pa.RecordBatch.from_arrays(
                    [ids, *_align(tokens, texts.to_pylist())],
                    ["id", *(column.split()[0] for column in _ALIGNED.split(", "))])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    space = Workspace(spark, "token_alignment")
    aligned = space.save("aligned", rows.mapInArrow(align, f"id {id_type}, {_ALIGNED}")
                         .withColumn("row", F.monotonically_increasing_id()))
    return _with_counts(space, aligned, _tokens(files.value).b.get_piece_size(), frequent).withColumnRenamed("id", id_col)


def _with_counts(space: Workspace, aligned: DataFrame, width: int, frequent: int) -> DataFrame:
    """Add ``n_best`` and ``count_sum`` to aligned documents."""
    spark = aligned.sparkSession
    counts = space.save("counts", aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(
        F.count(F.lit(1)).alias("n")))
    # One row for each id of vocabulary A.
    best = counts.groupBy(F.floor(F.col("pair") / width).alias("a")).agg(F.max("n").alias("most")).toArrow()
    most = np.zeros(int(max(best["a"].to_numpy(), default=0)) + 1, dtype=np.int64)
    most[best["a"].to_numpy()] = best["most"].to_numpy()
    top = counts.orderBy(F.desc("n"), "pair").limit(frequent).toArrow()
    order = np.argsort(top["pair"].to_numpy())
    known = spark.sparkContext.broadcast((top["pair"].to_numpy()[order], top["n"].to_numpy()[order], most))

    def looked_up(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        """Row, id pair, links, count of the pair (0 if it is not among the frequent ones), and whether it is the best."""
        pairs, times = batch.column("pairs"), batch.column("times").flatten().to_numpy()
        sizes = np.diff(pairs.offsets.to_numpy())
        of, pair = np.repeat(np.arange(len(batch)), sizes), pairs.flatten().to_numpy()
        keys, n, most = known.value
        if not len(keys):
            return of, pair, times, np.zeros(len(pair), dtype=np.int64), np.zeros(len(pair), dtype=bool)
        at = np.minimum(np.searchsorted(keys, pair), len(keys) - 1)
        count = np.where(keys[at] == pair, n[at], 0)
        return of, pair, times, count, count == most[pair // width]

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            of, _, times, count, is_best = looked_up(batch)
            sums = [np.zeros(len(batch), dtype=np.int64) for _ in range(2)]
            for out, values in zip(sums, (times * is_best, times * count)):
                np.add.at(out, of, values)
            yield pa.RecordBatch.from_arrays([batch.column(name) for name in kept] + [pa.array(x) for x in sums],
                                             [*kept, "n_best", "count_sum"])

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            of, pair, times, count, _ = looked_up(batch)
            missing = count == 0
            yield pa.RecordBatch.from_arrays(
                [batch.column("row").take(pa.array(of[missing])), pa.array(pair[missing]), pa.array(times[missing]),
                 pa.array(known.value[2][pair[missing] // width])], ["of", "pair", "times", "most"])

    kept = ["row", "id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
    layout = ", ".join(f"{name} {aligned.schema[name].dataType.simpleString()}" for name in kept)
    summed = aligned.mapInArrow(total, f"{layout}, n_best long, count_sum long")
    if top.num_rows == frequent:
        rest = (aligned.select("row", "pairs", "times").mapInArrow(rare, "of long, pair long, times long, most long")
                .join(counts, "pair").groupBy("of").agg(
                    F.sum(F.when(F.col("n") == F.col("most"), F.col("times")).otherwise(0)).alias("more_best"),
                    F.sum(F.col("times") * F.col("n")).alias("more_count")))
        summed = summed.join(rest, F.col("row") == F.col("of"), "left").withColumns({
            "n_best": F.col("n_best") + F.coalesce("more_best", F.lit(0)),
            "count_sum": F.col("count_sum") + F.coalesce("more_count", F.lit(0))})
    return summed.select("id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
