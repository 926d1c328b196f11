"""Find licence texts in documents with a suffix automaton.

The automaton holds every run of words of all licence texts. Streaming a document through it tells at each word how
long a run ends there that some licence has too (its matching statistics). Long runs are chained along a licence text,
so that a text with a few changed words is still found, and the chain says how much of the licence it covers.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdmforge.llm.words import ALPHANUMERIC, hashed_words

#: Words that a run needs to count as a piece of a licence text.
LEAST_RUN = 5
#: Licence texts of fewer words are found only as a whole.
LEAST_TEXT = 20
#: Words that may lie between two runs of a chain, in the document and in the licence.
LONGEST_GAP = 25
#: Share of a licence text that a chain has to cover.
LEAST_SHARE = 0.6

SPANS = "array<struct<label:string,source:int,start:long,length:long,share:double>>"
_SPANS = pa.list_(pa.struct([("label", pa.string()), ("source", pa.int32()), ("start", pa.int64()),
                             ("length", pa.int64()), ("share", pa.float64())]))


class LicenseAutomaton:
    """Generalised suffix automaton over the words of ``texts``, pairs of label and text."""

    def __init__(self, texts: Iterable[tuple[str, str]]):
        self.labels = [label for label, _ in texts]
        hashed = [next(hashed_words(pa.array([text]), ALPHANUMERIC))[1] for _, text in texts]
        if short := [text for (_, text), words in zip(texts, hashed) if len(words) < 2]:
            raise ValueError(f"licence texts need two words at least: {short}")
        self.vocabulary = np.unique(np.concatenate(hashed))
        self.lengths = [len(words) for words in hashed]
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        #: Word pairs that stand in a licence text, and those among them that begin a text found only as a whole.
        self.pairs = np.zeros((len(self.vocabulary),) * 2, dtype=bool)
        self.openings = np.zeros_like(self.pairs)
        ends: list[list[tuple[int, int]]] = []
        wholes: dict[int, list[int]] = {}
        for source, words in enumerate(hashed):
            words = np.searchsorted(self.vocabulary, words)
            self.pairs[words[:-1], words[1:]] = True
            state = 0
            for place, word in enumerate(words.tolist()):
                state = self._extend(state, word)
                ends += [[] for _ in range(len(self.next) - len(ends))]
                ends[state].append((source, place))
            if len(words) < LEAST_TEXT:
                self.openings[words[0], words[1]] = True
                wholes.setdefault(state, []).append(source)
        # A run that ends a state's longest string also ends those that its suffix link leads to.
        order = sorted(range(1, len(self.next)), key=self.length.__getitem__)
        self.wholes: list[tuple[int, ...]] = [()] * len(self.next)
        for state in order:
            self.wholes[state] = self.wholes[self.link[state]] + tuple(wholes.get(state, ()))
        for state in reversed(order):
            if self.length[self.link[state]] >= LEAST_RUN:
                ends[self.link[state]] += ends[state]
        self.ends = [[end for end in own if self.lengths[end[0]] >= LEAST_TEXT] for own in ends]

    def _extend(self, last: int, word: int) -> int:
        """State reached from ``last`` by one more word of a licence text."""
        known = self.next[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        new = self._state({}, -1, self.length[last] + 1)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last < 0:
            self.link[new] = 0
        else:
            known = self.next[last][word]
            self.link[new] = known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        return new

    def _state(self, following: dict[int, int], link: int, length: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, last: int, word: int, known: int) -> int:
        """Give the shorter strings of ``known`` a state of their own."""
        shorter = self._state(dict(self.next[known]), self.link[known], self.length[last] + 1)
        self.link[known] = shorter
        while last >= 0 and self.next[last].get(word) == known:
            self.next[last][word] = shorter
            last = self.link[last]
        return shorter

    def known(self, hashes: np.ndarray) -> np.ndarray:
        """Number of each word in the vocabulary; -1 for others."""
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at, -1)

    def statistics(self, words: list[int]) -> Iterator[tuple[int, int]]:
        """After each word: the state, and the length of the longest run ending there that a licence text has."""
        state, length = 0, 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            yield state, length


def _stretches(automaton: LicenseAutomaton, hashes: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, list[int]]]:
    """Start and words of each stretch whose neighbouring words also stand together in a licence text.

    Only stretches that can hold a result are returned: long ones, and those with the first words of a short text.
    """
    words = automaton.known(hashes)
    left, right = words[:-1], words[1:]
    both = (left >= 0) & (right >= 0)
    together = both & automaton.pairs[left, right]
    opening = both & automaton.openings[left, right]
    inner = bounds[(bounds > 0) & (bounds < len(words))]
    together[inner - 1] = opening[inner - 1] = False  # pairs across two texts
    edges = np.flatnonzero(np.diff(together.astype(np.int8), prepend=0, append=0))
    starts, ends = edges[::2], edges[1::2]  # of pairs; a stretch has one word more
    openings = np.concatenate([[0], np.cumsum(opening)])
    useful = (ends - starts + 1 >= LEAST_RUN) | (openings[ends] > openings[starts])
    for start, end in zip(starts[useful].tolist(), ends[useful].tolist()):
        yield start, words[start:end + 1].tolist()


def _covered(automaton: LicenseAutomaton, runs: list[tuple[int, int, int]]) -> list[dict]:
    """Chain runs (first word, length, state), in the order of the document, along the licence texts."""
    done, open_chains = [], []
    for start, length, state in runs:
        still = [chain for chain in open_chains if chain["end"] + LONGEST_GAP >= start]
        done += [chain for chain in open_chains if chain["end"] + LONGEST_GAP < start]
        found = []
        for source, last in automaton.ends[state]:
            first = last - length + 1
            before = [c for c in still if c["source"] == source and c["end"] <= start + length - 1
                      and c["last"] < last and first - c["last"] <= LONGEST_GAP]
            best = max(before, key=lambda c: c["covered"], default=None)
            # Runs may overlap where one licence wording changes into another; words count once.
            new = min(length, last - best["last"]) if best else length
            found.append({"source": source, "start": best["start"] if best else start, "end": start + length,
                          "last": last, "covered": new + (best["covered"] if best else 0)})
        open_chains = still + found
    best: dict[tuple[int, int], dict] = {}
    for chain in done + open_chains:
        if chain["covered"] >= LEAST_SHARE * automaton.lengths[chain["source"]]:
            key = chain["source"], chain["start"]
            best[key] = max(best.get(key, chain), chain, key=lambda c: (c["covered"], -c["end"]))
    return [{"label": automaton.labels[c["source"]], "source": c["source"], "start": c["start"],
             "length": c["end"] - c["start"], "share": c["covered"] / automaton.lengths[c["source"]]}
            for c in best.values()]


def _spans(automaton: LicenseAutomaton, stretches: Iterable[tuple[int, list[int]]]) -> list[dict]:
    """Licence texts in one document, from its stretches (first word, words)."""
    spans, runs = [], []
    for start, words in stretches:
        before = 0, 0
        for place, (state, length) in enumerate(automaton.statistics(words), start):
            if before[1] >= LEAST_RUN and length <= before[1]:
                runs.append((place - before[1], before[1], before[0]))
            before = state, length
            for source in automaton.wholes[state]:
                if (size := automaton.lengths[source]) <= length:
                    spans.append({"label": automaton.labels[source], "source": source, "start": place - size + 1,
                                  "length": size, "share": 1.0})
        if before[1] >= LEAST_RUN:
            runs.append((start + len(words) - before[1], before[1], before[0]))
    return sorted(spans + _covered(automaton, runs), key=lambda s: (s["start"], s["source"]))


def scan_licenses(docs: DataFrame, texts: Iterable[tuple[str, str]], id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Where licence texts stand in each document.

    ``texts`` are pairs of a label and a wording of two words or more. Words are runs of ASCII letters and digits and
    of all non-ASCII characters, A-Z in lower case. A wording of fewer than 20 words must be there as a whole, and
    each of its places counts; a longer one must be there for the greater part, in order, with short changes.

    Returns one row per input row: the id, ``n_words`` and ``spans``, sorted by place. A span has the ``label``, the
    ``source`` (the wording's number in ``texts``), ``start`` and ``length`` in words, and the ``share`` of the wording
    that it covers. Null and empty texts have no words and no spans. Repeated rows and rows without an id stay; other
    columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    shared = rows.sparkSession.sparkContext.broadcast(LicenseAutomaton(tuple(texts)))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = shared.value
        for batch in batches:
            n_words, spans = np.zeros(len(batch), dtype=np.int64), [[] for _ in range(len(batch))]
            for row, hashes, bounds in hashed_words(batch.column(1), ALPHANUMERIC):
                n_words[row:row + len(bounds) - 1] = np.diff(bounds)
                by_row: dict[int, list] = {}
                for start, words in _stretches(automaton, hashes, bounds) if len(hashes) > 1 else ():
                    of = int(np.searchsorted(bounds, start, side="right")) - 1
                    by_row.setdefault(of, []).append((start - int(bounds[of]), words))
                for of, stretches in by_row.items():
                    spans[row + of] = _spans(automaton, stretches)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n_words), pa.array(spans, _SPANS)],
                                             ["id", "n_words", "spans"])

    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(scan, f"id {id_type}, n_words long, spans {SPANS}").withColumnRenamed("id", id_col)
