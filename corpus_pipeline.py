"""Turn a raw document table into sharded training data.

Each stage takes the documents that the one before it kept. Its result is written and read again, so a stage
starts from stored rows and a lost executor costs only tasks of the running stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdmforge.llm.decontamination import mark_benchmark_passages
from cdmforge.llm.jaccard_join import link_similar_documents
from cdmforge.llm.language import UNKNOWN, fit_language_model, identify_language
from cdmforge.llm.mixing import mix_sources
from cdmforge.llm.queries import is_contaminated
from cdmforge.llm.sharding import assign_shards, plan_slot_map
from cdmforge.llm.workspace import Workspace


def _matched(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Rows of ``docs`` whose id is (``left_semi``) or isn't (``left_anti``) in ``ids``; missing ids match each other.

    Documents are joined as whole rows, so that their columns may have any names."""
    listed = ids.select(F.col("doc_id").alias("id")).distinct()
    return (docs.select(F.struct("*").alias("row")).join(listed, F.col("row.doc_id").eqNullSafe(F.col("id")), how)
            .select("row.*"))


def with_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Fill in missing language labels, and drop documents without any letters, for which no language can be told.

    A missing label stays missing if no document has one to learn from.
    """
    rows = docs.select(F.struct("*").alias("row"), "text")
    found = identify_language(rows, fit_language_model(docs), id_col="row").where("has_letters")
    known = F.when(F.col("lang_pred") != UNKNOWN, F.col("lang_pred"))
    return found.select(F.col("row").withField("lang", F.coalesce("row.lang", known)).alias("row")).select("row.*")


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of similar ones."""
    found = link_similar_documents(docs)
    kept = found.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    return _matched(docs, kept, "left_semi").dropDuplicates(["doc_id", "text"])


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which a twentieth or more repeats benchmark items."""
    marked = mark_benchmark_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return _matched(docs, marked.where(is_contaminated()), "left_anti")


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or drop documents so that the sources have their target shares of words."""
    copies = mix_sources(docs).where(F.col("copies") > 0).groupBy(F.col("doc_id").alias("id")).agg(
        F.max("copies").cast("int").alias("copies"))
    return (docs.select(F.struct("*").alias("row")).join(copies, F.col("row.doc_id").eqNullSafe(F.col("id")))
            .select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*"))


def sharded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add each document's shard of eight and its place there."""
    return assign_shards(docs, plan_slot_map(docs, 8))


STAGES = [
    ("language", with_language),
    ("near copies", without_near_copies),
    ("benchmarks", without_benchmarks),
    ("mixture", mixed),
    ("shards", sharded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``."""
    space = Workspace(spark, "pipeline")
    docs, before = spark.read.parquet(f"{folder}/documents.parquet"), None
    for name, stage in STAGES:
        table = name.replace(" ", "_")
        docs = space.save(table, stage(spark, docs, folder))
        if before:
            space.drop(before)
        before = table
    return docs
