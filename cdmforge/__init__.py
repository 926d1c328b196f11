"""cdmforge: turn raw health-record extracts into OMOP CDM tables with Spark.

The package is organised by role:

* ``functions`` - column expressions (natural and surrogate keys, date parsing, recodes).
* ``operators`` - reusable DataFrame -> DataFrame steps (deduplication, linking, audits).
* ``sources``   - reading the raw feeds and reading/writing release tables.
* ``plans``     - the table-level jobs (staging, crosswalks, CDM tables, quality, release).
* ``streaming`` - incremental staging of arriving feed files with Structured Streaming.

``cdmforge.jobs`` exposes one ``(spark, feeds_dir) -> DataFrame`` entry point per job.
"""

__version__ = "0.1.0"
