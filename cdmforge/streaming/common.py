"""Shared pieces of the streaming jobs: file sources, state store choice and the run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cdmforge.sources.store import CODEC

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"


def file_stream(spark: SparkSession, folder: str, layout: str, file_pattern: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files arriving in ``folder`` (optionally only those matching
    ``file_pattern``), read with the declared layout."""
    reader = spark.readStream.schema(layout)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def prefer_rocksdb_state(spark: SparkSession) -> None:
    """Keep deduplication state in RocksDB (on local disk, spilled and checkpointed) unless
    the session already chose a provider: the state holds every distinct row seen."""
    if not spark.conf.get(STATE_PROVIDER, None):
        spark.conf.set(STATE_PROVIDER, ROCKSDB)


def run_to_sink(spark: SparkSession, stream: DataFrame, sink_path: str, checkpoint_path: str,
                once: bool = True, query_name: str | None = None):
    """Append ``stream`` to a Parquet sink with exactly-once progress in ``checkpoint_path``.

    With ``once`` every file available now is processed (in as many micro-batches as the
    source allows) and the call returns; otherwise the started query is returned. A restart
    with the same checkpoint resumes after the last committed batch, so no row is lost or
    written twice; readers of the sink only see committed files.
    """
    w = (stream.writeStream.format("parquet").outputMode("append").option("compression", CODEC)
         .option("path", sink_path).option("checkpointLocation", checkpoint_path))
    if query_name:
        w = w.queryName(query_name)
    if once:
        q = w.trigger(availableNow=True).start()
        q.awaitTermination()
        return spark.read.parquet(sink_path)
    return w.start()
