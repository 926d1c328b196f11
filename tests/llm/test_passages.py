"""Repeated passages in small made-up documents."""

import random

import numpy as np

from cdmforge.llm.passage_dedup import _alike, find_repeated_passages

COLUMNS = "doc_id long, text string"


def words(draw, n):
    return [f"w{draw.randrange(10**9)}" for _ in range(n)]


def test_near_copies_are_found_among_unlike_paragraphs(spark):
    """Pairs that differ in the last word, all with one phrase in common."""
    draw, rows = random.Random(3), []
    phrase = words(draw, 14)
    for pair in range(300):
        own = words(draw, 5) + phrase + words(draw, 5)
        rows += [(2 * pair + i, " ".join(own + words(draw, 1))) for i in range(2)]
    found = {r.doc_id: r.passages[0].cluster for r in find_repeated_passages(spark.createDataFrame(rows, COLUMNS)).collect()}
    linked = sum(2 * pair in found and found[2 * pair] == found.get(2 * pair + 1) for pair in range(300))
    assert linked >= 285, linked


def test_shared_stretches_are_found_whole(spark):
    draw, rows = random.Random(4), []
    for pair in range(200):
        shared = words(draw, 50 + pair % 40)
        rows += [(2 * pair + i, " ".join(words(draw, 40) + shared + words(draw, 40))) for i in range(2)]
    found = {r.doc_id: r for r in find_repeated_passages(spark.createDataFrame(rows, COLUMNS)).collect()}
    # A paragraph that ends a few words past the stretch is nearly alike and counts too.
    wrong = {doc: found.get(doc) for doc, _ in rows
             if doc not in found or not 0 <= found[doc].n_repeated - (50 + doc // 2 % 40) <= 4
             or found[doc].n_removable != found[doc].n_repeated * (doc % 2)}
    assert not wrong, (wrong, {doc ^ 1: found.get(doc ^ 1) for doc in wrong})


def test_paragraphs_around_different_centres_are_linked():
    """A chain 0-1-2-3 in which only neighbours are similar; its ends come first and take one paragraph each."""
    sets = np.array([range(2 * at, 2 * at + 21) for at in (0, 3, 1, 2)])
    links = [tuple(pair) for a, b in _alike(np.array([0, 3, 1, 2]), sets, 0.8) for pair in np.sort(np.stack([a, b], 1)).tolist()]
    assert sorted(set(links)) == [(0, 1), (1, 2), (2, 3)]
