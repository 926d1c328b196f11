"""Plain versions of the corpus operators for small inputs, written for clarity instead of size."""

from __future__ import annotations

import hashlib
import math
import re
from collections import defaultdict

SPACE = " \t\n\v\f\r"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
ALNUM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def ascii_lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def kept_lines(docs, min_chars=40, min_docs=5):
    """{id: (lines, dropped, text)} for (id, text) rows."""
    holders = defaultdict(set)
    for doc, text in docs:
        for line in (text or "").split("\n"):
            holders[ascii_lower(line.strip(SPACE))].add(doc)
    out = {}
    for doc, text in docs:
        lines = (text or "").split("\n")
        kept = []
        for line in lines:
            key = ascii_lower(line.strip(SPACE))
            if len(key) < min_chars or len(holders[key]) < min_docs or doc == max(holders[key]):
                kept.append(line)
        out[doc] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def components(nodes, links):
    """{node: smallest node reachable}."""
    name = {n: n for n in nodes}

    def top(n):
        while name[n] != n:
            n = name[n]
        return n

    for a, b in links:
        a, b = sorted((top(a), top(b)))
        name[b] = a
    return {n: top(n) for n in nodes}


def shingles(text, k=5):
    words = WORD.findall(ascii_lower(text or ""))
    if not words:
        return frozenset()
    return frozenset(tuple(words[i:i + k]) for i in range(max(1, len(words) - k + 1)))


def similar_documents(docs, percent=80):
    """{id: (shingles, component)} for (id, text) rows."""
    sets = {doc: shingles(text) for doc, text in docs}
    holders = defaultdict(list)
    for doc, own in sets.items():
        for s in own:
            holders[s].append(doc)
    common = defaultdict(int)
    for docs_with in holders.values():
        for i, a in enumerate(docs_with):
            for b in docs_with[:i]:
                common[a, b] += 1
    links = [(a, b) for (a, b), n in common.items() if 100 * n >= percent * (len(sets[a]) + len(sets[b]) - n)]
    return {doc: (len(sets[doc]), name) for doc, name in components(sets, links).items()}


def benchmark_passages(docs, items, window=13):
    """{id: (words, hit words, items found)} for (id, text) rows."""
    passages = defaultdict(set)
    for item, text in items:
        words = ALNUM.findall(ascii_lower(text or ""))
        n = min(window, len(words))
        for i in range(len(words) - n + 1 if n else 0):
            passages[tuple(words[i:i + n])].add(str(item))
    lengths = {len(p) for p in passages}
    out = {}
    for doc, text in docs:
        words, hit, found = ALNUM.findall(ascii_lower(text or "")), set(), set()
        for n in lengths:
            for i in range(len(words) - n + 1):
                if own := passages.get(tuple(words[i:i + n])):
                    hit |= set(range(i, i + n))
                    found |= own
        out[doc] = (len(words), len(hit), sorted(found))
    return out


def near_vectors(rows, threshold=0.95):
    """{id: (links, component)} for (id, vector) rows."""
    units = {}
    for name, vector in rows:
        if vector and all(x is not None and math.isfinite(x) for x in vector) and any(vector):
            norm = math.sqrt(sum(x * x for x in vector))
            units[name] = [x / norm for x in vector]
    links = [(a, b) for a in units for b in units
             if a < b and len(units[a]) == len(units[b]) and sum(x * y for x, y in zip(units[a], units[b])) >= threshold]
    counts = defaultdict(int)
    for a, b in links:
        counts[a] += 1
        counts[b] += 1
    return {n: (counts[n], c) for n, c in components([r[0] for r in rows], links).items()}
