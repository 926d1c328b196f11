"""Language identification by words, with character groups for unknown words.

A known word adds its log frequency in each language. An unknown word is scored by its longest
character groups that the model knows: groups of four characters, else three, two or one.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cdmforge.llm.workspace import Workspace

WORD = re.compile(r"[^\W\d_]+")
#: Length of the character groups of unknown words, in the order in which they are tried.
GROUPS = (4, 3, 2, 1)
UNKNOWN = "und"
#: Words scored at once, and scores of unknown words kept for reuse.
SLICE, CACHE = 100_000, 400_000


def _groups(word: str, n: int) -> list[str]:
    padded = f" {word} " if n > 1 else word
    return [padded[i:i + n] for i in range(len(padded) - n + 1)]


@dataclass(frozen=True)
class Parts:
    """Words or character groups: the row of each in a table of log frequencies, one column per language."""

    rows: dict[str, int]
    table: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """Log frequencies per language: ``words`` of whole words, ``groups[n]`` of character groups."""

    languages: tuple[str, ...]
    words: Parts
    groups: dict[int, Parts]
    prior: np.ndarray


def fit_language_model(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
                       max_docs: int = 10_000, max_words: int = 100_000, max_groups: int = 50_000) -> LanguageModel:
    """Learn from about ``max_docs`` labelled documents, drawn by a hash of their ids.

    The model keeps the ``max_words`` most frequent words and, of each length, the ``max_groups`` most
    frequent character groups; words beyond are scored like unknown ones. Rows without a text or label
    teach nothing.
    """
    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.xxhash64(id_col).alias("draw"))
    share = min(1.0, max_docs / max(1, labelled.count()))
    sample = labelled.where(F.col("draw").cast("double") / 2.0**64 + 0.5 <= share).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words: dict[str, Counter] = {}
            for lang, text in zip(batch.column(0), batch.column(1)):
                words.setdefault(lang.as_py(), Counter()).update(WORD.findall(text.as_py().lower()))
            for lang, own in words.items():
                for n in (0, *GROUPS):
                    found = own
                    if n:
                        found = Counter()
                        for word, times in own.items():
                            for group in _groups(word, n):
                                found[group] += times
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(found), pa.string()), pa.array([n] * len(found), pa.int32()),
                         pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())],
                        ["lang", "n", "part", "times"])

    space = Workspace(docs.sparkSession, "language")
    counts = space.save("counts", sample.mapInArrow(count, "lang string, n int, part string, times long")
                        .groupBy("lang", "n", "part").agg(F.sum("times").alias("times")))
    totals = {(r.lang, r.n): (r.times, r.parts) for r in counts.groupBy("lang", "n").agg(
        F.sum("times").alias("times"), F.count(F.lit(1)).alias("parts")).collect()}
    languages = tuple(sorted({lang for lang, _ in totals}))
    by_part = counts.groupBy("n", "part").agg(
        F.sum("times").alias("total"), F.map_from_entries(F.collect_list(F.struct("lang", "times"))).alias("by_lang"))
    tables = {}
    for n in (0, *GROUPS):
        size = np.array([sum(totals.get((lang, n), (0, 0))) + 1 for lang in languages])
        top = (by_part.where(F.col("n") == n).orderBy(F.desc("total"), "part").limit(max_groups if n else max_words)
               .select("part", *(F.coalesce(F.col("by_lang")[lang], F.lit(0)).alias(f"times{i}") for i, lang in enumerate(languages)))
               .toArrow())
        times = np.array([column.to_numpy() for column in top.columns[1:]]).reshape(len(languages), top.num_rows).T
        tables[n] = Parts(dict(zip(top["part"].to_pylist(), range(top.num_rows))), np.log((times + 0.5) / size).astype(np.float32))
    space.drop("counts")
    words = np.array([totals.get((lang, 0), (0, 0))[0] + 1.0 for lang in languages])
    return LanguageModel(languages, tables.pop(0), tables, np.log(words / words.sum()) if languages else words)


class _Scores(dict):
    """Row of each word in a table of scores; an unknown word gets its row when first met."""

    def __init__(self, model: LanguageModel):
        super().__init__(model.words.rows)
        self.groups, self.known = model.groups, len(self)
        self.table = np.zeros((self.known + CACHE + SLICE, len(model.languages)), dtype=np.float32)
        self.table[:self.known] = model.words.table

    def __missing__(self, word: str) -> int:
        row = len(self)
        for n in GROUPS:
            parts = self.groups[n]
            if found := [parts.rows[group] for group in _groups(word, n) if group in parts.rows]:
                self.table[row] = parts.table[found].mean(axis=0)
                break
        else:
            self.table[row] = 0.0
        self[word] = row
        return row

    def total(self, words: list[str]) -> np.ndarray:
        out = np.zeros(self.table.shape[1])
        for at in range(0, len(words), SLICE):
            if len(self) > self.known + CACHE:
                for word in list(self)[self.known:]:
                    del self[word]
            out += self.table[list(map(self.__getitem__, words[at:at + SLICE]))].sum(axis=0, dtype=np.float64)
        return out


def identify_language(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The most likely language of each whole text: the id, ``lang_pred``, ``score`` and ``has_letters``.

    ``score`` is the probability of that language among those of the model. Texts that are null or have
    no letters get ``und`` and 0, as do all texts if the model has learned no language; ``has_letters`` tells
    these apart. Of languages that tie, the first by name is taken. Repeated rows are scored alike; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    result = (StructType([rows.schema["id"]]).add("lang_pred", "string").add("score", "double")
              .add("has_letters", "boolean"))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        scores = _Scores(model)
        for batch in batches:
            names, sure, letters = [], [], []
            for text in batch.column(1):
                words = WORD.findall(text.as_py().lower()) if text.is_valid else []
                letters.append(bool(words))
                if not words or not model.languages:
                    names.append(UNKNOWN)
                    sure.append(0.0)
                    continue
                total = scores.total(words) + model.prior
                best = int(total.argmax())
                names.append(model.languages[best])
                sure.append(float(1 / np.exp(total - total[best]).sum()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(sure, pa.float64()),
                                              pa.array(letters, pa.bool_())], ["id", "lang_pred", "score", "has_letters"])

    return rows.mapInArrow(predict, result).withColumnRenamed("id", id_col)


def held_out(id_col: Column) -> Column:
    """True for the quarter of documents, by a checksum of the id, that a model is tested on."""
    return F.coalesce(F.crc32(id_col.cast("string").cast("binary")) % 4 == 2, F.lit(False))
