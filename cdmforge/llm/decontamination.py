"""Find benchmark passages in documents by winnowing.

A text's fingerprints are the smallest hash of each run of overlapping word groups. Any passage of
``window`` words that two texts share gives both the same fingerprint, so joining fingerprints finds every
document that may hold a benchmark passage. Those documents are then compared with the passages' words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdmforge.llm.words import ALPHANUMERIC, grams, hashed_words, sliding_min

#: Words in a group whose hash can be a fingerprint.
GROUP = 5
#: Fingerprints of the benchmark are first looked up in a bit map of this many bits, whatever their number.
BITS = 20
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def _fingerprints(words: np.ndarray, window: int) -> np.ndarray:
    """Smallest group hash of each run of ``window`` words."""
    return sliding_min(grams(words, GROUP), window - GROUP + 1)


def _benchmark_fingerprints(benchmark: DataFrame, window: int) -> DataFrame:
    """``item, n_words, fingerprint``: of items under ``window`` words, the hash of the whole item."""
    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, words, bounds in hashed_words(batch.column(1), ALPHANUMERIC):
                for i in range(len(bounds) - 1):
                    own = words[bounds[i]:bounds[i + 1]]
                    found = np.unique(_fingerprints(own, window) if len(own) >= window else grams(own, max(1, len(own))))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(np.full(len(found), row + i))),
                         pa.array(np.full(len(found), min(len(own), window), dtype=np.int32)),
                         pa.array(found.view(np.int64))], ["item", "n_words", "fingerprint"])

    item_type = benchmark.schema["item"].dataType.simpleString()
    return benchmark.mapInArrow(prints, f"item {item_type}, n_words int, fingerprint long")


def _candidates(docs: DataFrame, benchmark: DataFrame, window: int) -> DataFrame:
    """``id, items``: the benchmark items that share a fingerprint with a document."""
    items = _benchmark_fingerprints(benchmark, window)
    bits = (items.select("n_words", F.shiftrightunsigned("fingerprint", 64 - BITS).cast("int").alias("bit"))
            .distinct().toArrow())
    lengths, places = (bits[name].to_numpy() for name in ("n_words", "bit"))
    maps = {}
    for n in np.unique(lengths):
        maps[int(n)] = np.zeros(1 << BITS, dtype=bool)
        maps[int(n)][places[lengths == n]] = True
    maps = docs.sparkSession.sparkContext.broadcast(maps)

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, words, bounds in hashed_words(batch.column(1), ALPHANUMERIC):
                for n, known in maps.value.items():
                    found = _fingerprints(words, n) if n == window else grams(words, n)
                    at = np.flatnonzero(known[found >> np.uint64(64 - BITS)])
                    of = np.searchsorted(bounds, at, side="right") - 1
                    inside = at + n <= bounds[of + 1]  # not across two texts
                    pairs = np.unique(np.stack([row + of[inside], found[at[inside]].view(np.int64)]), axis=1)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(pairs[0])), pa.array(np.full(pairs.shape[1], n, dtype=np.int32)),
                         pa.array(pairs[1])], ["id", "n_words", "fingerprint"])

    id_type = docs.schema["id"].dataType.simpleString()
    return (docs.mapInArrow(prints, f"id {id_type}, n_words int, fingerprint long")
            .join(items, ["n_words", "fingerprint"]).select("id", "item").distinct()
            .join(benchmark.withColumnRenamed("item", "of"), F.col("item").eqNullSafe(F.col("of")))
            .groupBy("id").agg(F.collect_set(F.struct("item", "text")).alias("items")))


def _words(text: str | None) -> list[bytes]:
    return _WORD.findall((text or "").encode().lower())


def mark_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 13, id_col: str = "doc_id",
                            text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Words of each document that lie in a passage of a benchmark item.

    A passage is any ``window`` consecutive words of an item, or a shorter item as a whole. Words are runs
    of ASCII letters and digits and of all non-ASCII characters, A-Z in lower case. Returns one row per
    input row: the id, ``n_words``, ``n_hit`` (words inside passages), ``hits`` (each stretch of such words as
    ``start`` and ``length`` in words) and ``items``, the ids of the items found, as sorted strings.

    Null and empty texts, and items without words, match nothing. Repeated rows and rows without an id
    are each judged by their own text. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    tests = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text"))
    found = _candidates(rows, tests, window).withColumnRenamed("id", "of")
    id_type = rows.schema["id"].dataType.simpleString()

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_hit, hits, items = [], [], []
            n_words = np.zeros(len(batch), dtype=np.int64)
            for row, _, bounds in hashed_words(batch.column(1), ALPHANUMERIC):
                n_words[row:row + len(bounds) - 1] = np.diff(bounds)
            for text, own in zip(batch.column(1), batch.column(2)):
                spans, names = _compare(text.as_py(), own.as_py(), window) if own.is_valid else ([], [])
                hits.append(spans)
                n_hit.append(sum(span["length"] for span in spans))
                items.append(names)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_words), pa.array(n_hit, pa.int64()),
                 pa.array(hits, pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))),
                 pa.array(items, pa.list_(pa.string()))], ["id", "n_words", "n_hit", "hits", "items"])

    return (rows.join(found, F.col("id").eqNullSafe(F.col("of")), "left").select("id", "text", "items")
            .mapInArrow(mark, f"id {id_type}, n_words long, n_hit long, "
                              "hits array<struct<start:long,length:long>>, items array<string>")
            .withColumnRenamed("id", id_col))


def _compare(text: str, items: list[dict], window: int) -> tuple[list[dict], list[str]]:
    """Stretches of the text's words that lie in a passage of an item, and the items found."""
    passages: dict[tuple, set[str]] = {}
    for item in items:
        words = _words(item["text"])
        n = min(window, len(words))
        for at in range(len(words) - n + 1):
            passages.setdefault(tuple(words[at:at + n]), set()).add(str(item["item"]))
    starts: dict[bytes, set[int]] = {}
    for passage in passages:
        starts.setdefault(passage[0], set()).add(len(passage))
    words, spans, names = _words(text), [], set()
    found = []
    for at, word in enumerate(words):
        for n in starts.get(word, ()):
            # At the end of the text a window would be cut short and could equal a shorter item.
            if at + n <= len(words) and (own := passages.get(tuple(words[at:at + n]))):
                names |= own
                found.append((at, at + n))
    for start, end in sorted(found):
        if spans and start <= spans[-1]["start"] + spans[-1]["length"]:
            spans[-1]["length"] = max(spans[-1]["length"], end - spans[-1]["start"])
        else:
            spans.append({"start": start, "length": end - start})
    return spans, sorted(names)
