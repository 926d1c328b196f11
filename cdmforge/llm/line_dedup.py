"""Remove lines that many documents share, such as menus, notices and license headers."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdmforge.llm.workspace import Workspace

SPACE = " \t\n\v\f\r"


def _long_lines(text: str | None, min_chars: int) -> Iterator[tuple[int, bytes]]:
    """Position and key hash of each line whose key has ``min_chars`` characters."""
    for at, line in enumerate((text or "").split("\n")):
        key = line.strip(SPACE)
        if len(key) >= min_chars:
            yield at, xxhash.xxh3_128_digest(key.encode().lower())  # bytes.lower() changes A-Z only


def dedupe_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Drop each line found in at least ``min_docs`` documents, except in the largest id holding it.

    Lines are compared by their key: trimmed of ASCII white space, A-Z in lower case. A line whose key
    is shorter than ``min_chars`` characters always stays.
    Returns one row per input row: the id, ``text`` with the other lines joined in their order,
    ``n_lines`` before dropping and ``n_dropped``.

    A null or empty text is one empty line. A repeated row counts as another document, and rows with
    one id are treated alike. Rows without an id count as no document and lose nothing. Other columns
    are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, keys = [], []
            for i, text in enumerate(batch.column(1)):
                own = {h for _, h in _long_lines(text.as_py(), min_chars)}
                at += [i] * len(own)
                keys += own
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(at, pa.int64())), pa.array(keys, pa.binary())], ["id", "line"])

    # Every line of the corpus is hashed once; both the count and the look-up read the result.
    lines = Workspace(docs.sparkSession, "lines").save(
        "lines", rows.where(F.col("id").isNotNull()).mapInArrow(hashes, f"id {id_type}, line binary"))
    common = (lines.groupBy("line").agg(F.count(F.lit(1)).alias("n"), F.max("id").alias("keeper"))
              .where(F.col("n") >= min_docs).select("line", "keeper"))
    dropped = (lines.join(common, "line").where(F.col("id") != F.col("keeper"))
               .groupBy("id").agg(F.collect_set("line").alias("dropped")))

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts, gone = [], [], []
            for text, drop in zip(batch.column(1), batch.column(2)):
                kept = (text.as_py() or "").split("\n")
                counts.append(len(kept))
                if drop.is_valid:
                    drop = set(drop.as_py())
                    out = {at for at, h in _long_lines(text.as_py(), min_chars) if h in drop}
                    kept = [line for at, line in enumerate(kept) if at not in out]
                gone.append(counts[-1] - len(kept))
                texts.append("\n".join(kept))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(texts, pa.string()), pa.array(counts, pa.int64()), pa.array(gone, pa.int64())],
                ["id", "text", "n_lines", "n_dropped"])

    return (rows.join(dropped, "id", "left").select("id", "text", "dropped")
            .mapInArrow(rebuild, f"id {id_type}, text string, n_lines long, n_dropped long")
            .withColumnRenamed("id", id_col))
