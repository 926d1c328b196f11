"""Stages of the corpus pipeline on small made-up documents."""

from pyspark.sql import functions as F

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string"


def test_documents_without_language_labels_stay(spark):
    docs = spark.createDataFrame([(1, "plain words", None), (2, "more words", None), (3, "12 !", None), (4, None, None)], COLUMNS)
    kept = corpus_pipeline.with_language(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2]


def test_all_stages_run_on_columns_with_clashing_names(spark, tmp_path):
    # Texts made up for this test.
    one, two = " ".join(f"eins{i} zwei{i}" for i in range(40)), " ".join(f"three{i} four{i}" for i in range(40))
    rows = [(1, one, "de", "a"), (2, one + " ende", None, "a"), (3, two, "en", "b"), (4, " ".join(f"leak{i}" for i in range(30)), "en", "b"),
            (5, "...", None, "b"), (6, " ".join(f"fünf{i} zwei{i}" for i in range(50)), None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    for name in ("copy", "copies", "dropped_id", "kept_id", "id", "row", "mixed_id", "component_id", "lang_pred"):
        docs = docs.withColumn(name, F.concat(F.lit(name), "doc_id"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, " ".join(f"leak{i}" for i in range(20)))], "item_id int, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns, name
        docs = kept
    assert {r.doc_id for r in docs.collect()} <= {1, 3, 6}
    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert result and all(r.copy == f"copy{r.doc_id}" and r.kept_id == f"kept_id{r.doc_id}" for r in result)
    assert {r.doc_id: r.lang for r in result}.get(6, "de") == "de"
