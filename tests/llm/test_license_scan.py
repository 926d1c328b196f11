"""Licence texts in documents: whole names, changed texts, and odd rows."""

import random

import pytest

from cdmforge.llm.license_scan import LicenseAutomaton, scan_licenses
from cdmforge.llm.license_texts import LICENSE_NAMES, LICENSE_TEXTS

from .plain import ALNUM, ascii_lower

TEXTS = LICENSE_NAMES + LICENSE_TEXTS


def spans_of(spark, texts, wordings=TEXTS):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    return {r.doc_id: r for r in scan_licenses(docs, wordings).collect()}


def places(text, phrase):
    words, phrase = ALNUM.findall(ascii_lower(text)), ALNUM.findall(ascii_lower(phrase))
    return [i for i in range(len(words)) if words[i:i + len(phrase)] == phrase]


def test_names_are_found_at_all_their_places(spark):
    names = (("x", "a b"), ("y", "b a b"), ("z", "a a b c"), ("y", "c c"))
    rng = random.Random(5)
    texts = [" ".join(rng.choice(["a", "B", "c", "other,"]) for _ in range(rng.randrange(60))) for _ in range(300)]
    for i, row in spans_of(spark, texts, names).items():
        found = [[s.start for s in row.spans if s.source == n] for n in range(len(names))]
        assert found == [places(texts[i], phrase) for _, phrase in names], texts[i]


def test_matching_statistics_equal_a_plain_search():
    wordings = (("x", "a b c a b d"), ("y", "b c b c a"), ("z", "d d a b"))
    automaton = LicenseAutomaton(wordings)
    runs = {tuple(w[i:j]) for w in (text.split() for _, text in wordings) for i in range(len(w)) for j in range(i + 1, len(w) + 1)}
    order = {name: i for i, name in enumerate(sorted("abcd", key=lambda w: automaton.vocabulary.tolist().index(
        LicenseAutomaton((("", f"{w} {w}"),)).vocabulary[0])))}
    text = [random.Random(2).choice("abcd") for _ in range(500)] + list("abcabdbcbca")
    for i, (_, length) in enumerate(automaton.statistics([order[w] for w in text])):
        longest = max((n for n in range(i + 2) if tuple(text[i + 1 - n:i + 1]) in runs), default=0)
        assert length == longest


def test_a_changed_text_is_still_found_and_shares_are_measured(spark):
    text = next(text for label, text in LICENSE_TEXTS if label == "isc" and len(text) > 100)
    words = text.split()
    changed = words[:30] + ["herewith", "and", "gladly"] + words[33:]
    half = words[:len(words) // 3]
    rows = spans_of(spark, ["Intro here. " + " ".join(changed) + " The end.", " ".join(half), text])
    (span,) = [s for s in rows[0].spans if s.label == "isc"]
    assert span.start == 2 and 0.9 < span.share < 1
    assert not rows[1].spans
    assert [s.share for s in rows[2].spans if s.label == "isc"] == [1.0]


def test_odd_rows(spark):
    long = "word " * 400_000 + "MIT License"
    docs = spark.createDataFrame(
        [(1, None, 0), (2, "", 0), (None, "mit license", 0), (None, "MIT  License!", 0), (3, long, 0), (4, "mit", 0), (5, "license", 0)],
        "doc_id int, text string, spans int")
    rows = sorted((r.doc_id or 0, r.n_words, [s.start for s in r.spans]) for r in scan_licenses(docs, TEXTS).collect())
    assert rows == [(0, 2, [0]), (0, 2, [0]), (1, 0, []), (2, 0, []), (3, 400_002, [400_000]), (4, 1, []), (5, 1, [])]
    assert scan_licenses(docs.limit(0), TEXTS).count() == 0
    with pytest.raises(ValueError, match="two words"):
        scan_licenses(docs, [("mit", "MIT")])
