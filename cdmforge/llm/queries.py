"""Corpus jobs over the tables of a folder: ``job(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cdmforge.llm.chat import format_conversations, learned_text, parse_turns
from cdmforge.llm.conversation_repair import apply_repairs, number_turns, plan_repairs, text_digests
from cdmforge.llm.decontamination import mark_benchmark_passages
from cdmforge.llm.embedding_join import link_near_vectors
from cdmforge.llm.html_text import extract_main_text
from cdmforge.llm.jaccard_join import link_similar_documents
from cdmforge.llm.language import fit_language_model, held_out, identify_language
from cdmforge.llm.license_scan import scan_licenses
from cdmforge.llm.license_texts import LICENSE_NAMES, LICENSE_TEXTS
from cdmforge.llm.line_dedup import dedupe_lines
from cdmforge.llm.mixing import mix_sources
from cdmforge.llm.passage_dedup import find_repeated_passages
from cdmforge.llm.sharding import assign_shards, plan_slot_map
from cdmforge.llm.token_alignment import align_tokens
from cdmforge.llm.workspace import Workspace


def _sha256(text) -> Column:
    return F.sha2(F.encode(text, "UTF-8"), 256)


def shared_lines_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its lines, those dropped as shared, and a digest of the kept text."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return dedupe_lines(docs).select("doc_id", "n_lines", "n_dropped", _sha256(F.col("text")).alias("kept_sha256"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its shard of eight and its place in the shard; shards hold nearly equal bytes."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return assign_shards(docs, plan_slot_map(docs, 8)).select(
        "doc_id", "size", F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Per conversation: digests of its turns and of the learned text, both read back from the rendered form."""
    done = format_conversations(turns)
    turns_back = parse_turns(F.col("formatted"))
    learned = learned_text(F.col("formatted"), F.col("loss_spans"))
    return done.select(
        "conv_id", F.size(turns_back).cast("long").alias("n_turns"),
        _sha256(F.array_join(F.transform(turns_back, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""))
        .alias("turns_sha256"),
        F.char_length(learned).cast("long").alias("loss_chars"), _sha256(learned).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Per vector: its links at a cosine of 0.95 or more and the group they form."""
    return link_near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), 0.95)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its language, by a model that has not seen a quarter of the documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    test = held_out(F.col("doc_id"))
    found = identify_language(docs, fit_language_model(docs.where(~test)))
    return found.select("doc_id", test.alias("held_out"), "lang_pred", "score")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Per page: its main text and the text's length."""
    pages = extract_main_text(spark.read.parquet(f"{folder}/pages.parquet"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the words that a mix with sources weighted 5, 2, 1 takes of it."""
    mixed = mix_sources(spark.read.parquet(f"{folder}/documents.parquet"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
                        "source", "copies")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words in benchmark passages, the items they come from, and whether it is contaminated."""
    marked = mark_benchmark_passages(spark.read.parquet(f"{folder}/documents.parquet"),
                                     spark.read.parquet(f"{folder}/benchmark.parquet"))
    return marked.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                         _sha256(F.array_join("items", ",")).alias("items_sha256"), is_contaminated().alias("contaminated"))


def is_contaminated() -> Column:
    """A twentieth of the document's words or more lies in benchmark passages."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its number of shingles and the group of similar documents it belongs to."""
    return link_similar_documents(spark.read.parquet(f"{folder}/documents.parquet"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with passages that another document has too, and where these lie."""
    return find_repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))


def license_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: where common licences are named, and all licences whose names or texts it holds."""
    found = scan_licenses(spark.read.parquet(f"{folder}/documents.parquet"), LICENSE_NAMES + LICENSE_TEXTS)
    named = F.filter("spans", lambda span: span["source"] < len(LICENSE_NAMES))

    def labels(spans) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda span: span["label"]))), ",")

    return found.select(
        "doc_id", "n_words", F.size(named).cast("long").alias("n_base"),
        F.array_min(named["start"]).alias("first_word"), F.array_max(named["start"]).alias("last_word"),
        labels(named).alias("base_labels"), labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max("spans.share"), F.lit(0.0)).alias("score"))


def repaired_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Per row of ``conversations`` (their ids): the faults of its turns, the cheapest repair and a digest of its result.

    A conversation without turns has no faults and an empty repair."""
    space = Workspace(turns.sparkSession, "conversation_repair")
    numbered = space.save("numbered", number_turns(turns))
    plans = space.save("plans", plan_repairs(numbered))
    digests = text_digests(apply_repairs(numbered, plans))
    ids = conversations.select("conv_id")
    found = (ids.join(plans, F.col("conv_id").eqNullSafe(F.col("id")), "left")
             .join(digests, F.col("conv_id").eqNullSafe(F.col("of")), "left"))
    return found.select(
        "conv_id", *(F.coalesce(name, F.lit(0)).alias(name) for name in
                     ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", _sha256(F.lit(""))).alias("repaired_sha256"))


def token_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how the tokens of a byte-level and a piece vocabulary meet.

    The vocabularies are read from the folder that the environment variable ``TOKENIZER_DIR`` names."""
    files = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return align_tokens(spark.read.parquet(f"{folder}/documents.parquet"), *files)
