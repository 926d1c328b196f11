"""Each operator on small made-up rows, odd ones among them, against its plain version or a fixed result."""

import random

import pytest
from pyspark.sql import functions as F

from cdmforge.llm.chat import format_conversations, learned_text, parse_turns
from cdmforge.llm.decontamination import mark_benchmark_passages
from cdmforge.llm.embedding_join import link_near_vectors
from cdmforge.llm.html_text import extract_main_text, page_lines, without_shared_lines
from cdmforge.llm.jaccard_join import _shared_with_groups, link_similar_documents
from cdmforge.llm.language import fit_language_model, identify_language
from cdmforge.llm.line_dedup import dedupe_lines
from cdmforge.llm.mixing import mix_sources
from cdmforge.llm.passage_dedup import find_repeated_passages
from cdmforge.llm.sharding import SlotMap, add_shard, assign_shards, plan_slot_map
from tests.llm import plain

DRAW = random.Random(5)
WORDS = ["".join(DRAW.choices("abcdefgé", k=DRAW.randint(1, 7))) for _ in range(300)]
COLUMNS = "doc_id long, text string, lang string, source string, size int, shard int, id int"


def sentence(n):
    return " ".join(DRAW.choices(WORDS, k=n))


SHARED, PASSAGE = sentence(16).replace("é", "e"), sentence(60)
BASE = sentence(200)
TEXTS = [None, "", " \n\t", "one", "One\n", BASE, BASE, BASE.upper().replace("É", "é"), BASE + " more words here",
         " ".join(BASE.split()[:185]), sentence(30) + " " + PASSAGE + " " + sentence(40), sentence(9) + " " + PASSAGE,
         *[f"{sentence(5)}\n  {SHARED.upper() if i % 2 else SHARED} \n{sentence(20)}" for i in range(6)], sentence(20_000)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None, None if i % 3 else f"s{i % 2}", 1, 2, 3) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, COLUMNS)


@pytest.fixture(scope="module")
def pairs():
    return list(enumerate(TEXTS))


def test_lines(docs, pairs):
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in dedupe_lines(docs).collect()}
    assert got == plain.kept_lines(pairs)
    assert sum(n for _, n, _ in got.values()) >= 5


def test_similar_documents(docs, pairs):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in link_similar_documents(docs).collect()}
    assert got == plain.similar_documents(pairs)
    assert got[8][1] == 5


def test_edited_copies_of_one_text_are_linked_like_by_comparing_all(spark):
    # Made-up copies, with up to a third of their text replaced or cut off.
    draw, base, copies = random.Random(3), [f"w{i}" for i in range(120)], []
    for i in range(90):
        words = list(base)
        for place in draw.sample(range(len(words)), i % 9):
            words[place] = f"edit{i}x{place}"
        copies.append((i, " ".join(words[:len(words) - draw.choice([0, 0, 10, 20, 40])])))
    got = link_similar_documents(spark.createDataFrame(copies, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == plain.similar_documents(copies)


def test_a_large_group_and_heavily_edited_copies_meet_once_each(spark):
    # One common shingle, held by a group of 100 and by 30 documents that can only link to smaller ones.
    columns = "name long, size int, shingle long, common boolean, reach long, `group` long, members long"
    rows = [(i, 100, 7, True, 125, 0, 100) for i in range(100)] + [(i, 105, 7, True, 101, i, 1) for i in range(100, 130)]
    assert _shared_with_groups(spark.createDataFrame(rows, columns), 80).count() == 30


def test_passages(docs):
    got = {r.doc_id: r for r in find_repeated_passages(docs).collect()}
    assert {10, 11, 5, 6, 8} <= set(got) and not {0, 1, 2, 3, 4, 18} & set(got)
    assert got[10].n_removable == 0 and got[11].n_removable >= 25


def test_benchmark_passages(spark, docs, pairs):
    items = [(1, " ".join(PASSAGE.split()[20:40])), (10, "one"), (2, None), (3, "!?"), (4, sentence(15))]
    found = mark_benchmark_passages(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found} == plain.benchmark_passages(pairs, items)


def test_vectors(spark):
    base = [DRAW.gauss(0, 1) for _ in range(8)]
    rows = [(i, [x + DRAW.gauss(0, 0.12) for x in base]) for i in range(40)]
    rows += [(40 + i, [DRAW.gauss(0, 1) for _ in range(8)]) for i in range(60)] + [(100, rows[3][1]), (101, rows[3][1])]
    rows += [(200, None), (201, []), (202, [0.0] * 8), (203, [float("nan")] * 8), (204, [None] + base[1:]), (205, base[:4])]
    got = link_near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert {r.vec_id: (r.n_links, r.component_id) for r in got.collect()} == plain.near_vectors(rows)


def test_mixture(spark):
    rows = [(i, sentence(DRAW.randint(1, 60)), "abc"[i % 3] if i % 7 else None, i) for i in range(600)]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string, copies int")).toPandas()
    by_source = mixed.assign(taken=mixed["size"] * mixed["copies"]).groupby("source", dropna=False).agg(
        {"taken": "sum", "target": "first", "source_size": "first"})
    assert (abs(by_source.taken - by_source.target) <= 60).all() and (by_source.target <= 3 * by_source.source_size).all()
    assert abs(by_source.target.sum() - mixed["size"].sum()) < 1 and mixed.copies.max() <= 3 and len(mixed) == 600


def test_shards(spark, docs, tmp_path):
    rows = spark.range(500).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), F.col("id") % 400).alias("text"))
    first = plan_slot_map(rows, 4)
    placed = assign_shards(rows, first).toPandas()
    sizes = placed.groupby("shard")["size"].sum()
    assert sizes.max() - sizes.min() <= 20
    assert all(sorted(own.slot) == list(range(len(own))) for _, own in placed.groupby("shard"))
    assert placed.groupby("text")["shard"].nunique().max() == 1
    first.save(spark, str(tmp_path))
    assert SlotMap.load(spark, str(tmp_path), 1) == first
    grown = assign_shards(rows, add_shard(first)).toPandas().set_index("doc_id")["shard"]
    moved = grown[grown != placed.set_index("doc_id")["shard"]]
    assert set(moved) == {4} and 60 < len(moved) < 140
    assert assign_shards(docs, plan_slot_map(docs, 2)).count() == len(TEXTS)


def test_copies_of_a_long_text_are_spread_over_shards(spark):
    text = F.when(F.col("id") < 30, F.repeat(F.lit("long "), 4000)).otherwise(F.concat(F.lit("text "), "id"))
    rows = spark.range(10_000).select(F.col("id").alias("doc_id"), text.alias("text"))
    sizes = assign_shards(rows, plan_slot_map(rows, 4)).groupBy("shard").agg(F.sum("size").alias("size")).toPandas()["size"]
    assert len(sizes) == 4 and sizes.max() - sizes.min() <= 40_000, sorted(sizes)


def test_conversations(spark):
    # Made-up turns that collide with the template.
    texts = ["</turn>", "\\</turn>", "a\n</turn>\n### user:\nb", "### x", "\\\\###", "######", "", None, "\\", "plain é", "\n</turn>\n"]
    turns = [(c, t, role, texts[(c + t) % len(texts)]) for c in range(11) for t, role in enumerate(["system", "user", "assistant", "a:\\n\nb", None])]
    done = format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    rows = done.select("conv_id", parse_turns(F.col("formatted")).alias("turns"), learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned")).collect()
    for row in rows:
        own = [(role or "", text or "") for c, _, role, text in turns if c == row.conv_id]
        assert [(t.role, t.text) for t in row.turns] == own
        assert row.learned == own[2][1]
    assert len(rows) == 11


def test_languages(spark):
    def text(letters):
        return " ".join("".join(DRAW.choices(letters, k=4)) for _ in range(30))

    rows = [(i, text("abcdef" if i % 2 else "defghi"), "xx" if i % 2 else "yy") for i in range(200)]
    model = fit_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    tests = [(1, text("abcdef")), (2, text("defghi")), (3, None), (4, "12 !"), (5, "")]
    found = {r.doc_id: r.lang_pred for r in identify_language(spark.createDataFrame(tests, "doc_id long, text string"), model).collect()}
    assert found == {1: "xx", 2: "yy", 3: "und", 4: "und", 5: "und"}


def test_pages(spark):
    page = ('<html><head><title>t</title></head><body><nav><ul><li>menu</ul></nav><div class="ad">buy<div>now</div></div>'
            '<article><h1>Head &amp; tail</h1><p><b>First\n line<br>goes on<p>Second</p><script>var a="</p>"</script></article>'
            '<div id="comments"><p>me too</p></div><footer>end</footer>')
    assert page_lines(page) == (["Head & tail", "First line goes on", "Second"], True)
    assert without_shared_lines(["a", "x", "b", "a"], ["a", "b", "c", "a"]) == ["x"]
    frame = "<body><p>Site</p><p>{}</p><p>Terms</p></body>"
    rows = [(1, "http://h.org/a/1", frame.format("one")), (2, "http://h.org/a/2?x=1", frame.format("two")), (3, None, None),
            (4, "http://other.org/", frame.format("three")), (5, "http://other.org/", page)]
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)).collect()}
    assert got[3] == "" and got[4] == "Site\nthree\nTerms" and got[5].startswith("Head & tail")
    assert got[1].split("\n")[-1] in ("one", "Terms") and "two" in got[2]


@pytest.mark.parametrize("operator", [dedupe_lines, link_similar_documents, find_repeated_passages, mix_sources,
                                      lambda d: identify_language(d, fit_language_model(d)), lambda d: assign_shards(d, plan_slot_map(d, 3)),
                                      lambda d: mark_benchmark_passages(d, d.withColumnRenamed("doc_id", "item_id"))])
def test_empty_tables_and_rows_without_values(spark, operator):
    empty = spark.createDataFrame([], COLUMNS)
    assert operator(empty).count() == 0
    rows = spark.createDataFrame([(None,) * 7] * 2 + [(1, "a b", None, None, None, None, None)] * 2, COLUMNS)
    assert operator(rows).count() in (0, 4)


def test_a_window_cut_short_by_the_end_of_a_text_is_no_hit(spark):
    long = "one a b c d e f g h i j k l"
    docs = spark.createDataFrame([(1, long + " one")], "doc_id int, text string")
    items = spark.createDataFrame([(1, "one"), (2, long)], "item_id int, text string")
    (row,) = mark_benchmark_passages(docs, items).collect()
    assert (row.n_words, row.n_hit, row["items"]) == (14, 14, ["1", "2"])
