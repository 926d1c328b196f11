"""A release: raw feeds in, staged tables, crosswalks, CDM tables, audits and a manifest out.

:class:`Release` knows how to build every table from the tables it depends on. Asking for a
table builds (and writes) its missing dependencies first; each table is written to the
release's store and read back, so later stages start from a short lineage and a stopped run
resumes with the tables already complete. The same class serves single jobs and the whole
release run.
"""

from __future__ import annotations

from string import Formatter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdmforge.config import ReleaseParams
from cdmforge.operators.sizing import broadcast_if_small
from cdmforge.plans import crosswalks as xw
from cdmforge.plans import events as ev
from cdmforge.plans import comparison as cmp
from cdmforge.plans import measurement as ms
from cdmforge.plans import people as pp
from cdmforge.plans import quality as qa
from cdmforge.plans.staging import STAGE_TABLES, STAGERS, stage_labs
from cdmforge.schemas import FEEDS, all_layouts, columns
from cdmforge.sources.catalog import append_rows, publish_names
from cdmforge.sources.feeds import FeedFolder, read_declared, table_path
from cdmforge.sources.store import TableStore

FEED_OF_STAGE = {v: k for k, v in STAGE_TABLES.items()}

# Tables published with a release; cvlab_ext is the corrected test table.
PUBLISHED_TABLES = ("location", "care_site", "person", "death", "visit_occurrence",
                    "condition_occurrence_domain_map", "observation", "procedure_occurrence",
                    "drug_exposure", "measurement", "code_corrections", "cvlab_ext")

# Tables audited and purged, by the names the date rules use.
AUDITED_TABLES = ("procedure_occurrence", "visit_occurrence", "measurement", "drug_exposure",
                  "person", "condition_occurrence_domain_map", "cvlab_ext", "death")


class Release:
    """Builds and stores the tables of one release.

    ``feeds_dir`` holds the raw feeds, the vocabulary and the curated lookups supplied with the
    load. Curated lookups are inherited from ``previous_root`` (an earlier release's store)
    when given, else from ``feeds_dir``. With ``land=True`` the feeds are first copied into the
    release (``landed_<feed>``) and staging reads those copies.
    """

    def __init__(self, spark: SparkSession, feeds_dir: str | FeedFolder, root: str,
                 params: ReleaseParams | None = None, previous_root: str | None = None,
                 land: bool = False, store_only: set[str] | None = None,
                 resume: bool = True):
        self.spark = spark
        self.params = params or ReleaseParams()
        self.inputs = feeds_dir if isinstance(feeds_dir, FeedFolder) else FeedFolder(spark, feeds_dir)
        self.store = TableStore(spark, root, track_progress=resume)
        self.previous = TableStore(spark, previous_root) if previous_root else None
        self.land = land
        # None stores every table; otherwise only these plus the lookups, and the rest stay
        # lazy parts of the plans that use them.
        self.store_only = store_only
        self._tables: dict[str, DataFrame] = {}

    # --- plumbing -----------------------------------------------------------------------------

    @property
    def run_ts(self) -> str:
        return self.params.run_ts

    def raw(self, feed: str) -> DataFrame:
        """A feed in its declared layout: the landed copy when the release lands feeds."""
        if self.land and feed in FEEDS:
            name = f"landed_{feed}"
            self.table(name)
            return read_declared(self.spark, self.store.path(name), FEEDS[feed], name)
        return self.inputs.read(feed)

    def table(self, name: str) -> DataFrame:
        """The stored table ``name``, building and writing it (and its inputs) if needed."""
        if name in self._tables:
            return self._tables[name]
        if self.store.is_complete(name):
            df = self.store.read(name, all_layouts().get(name))
        else:
            builder = BUILDERS.get(name)
            if builder is None:
                raise KeyError(f"no builder for table {name!r}")
            df = builder(self)
            if self.stores(name):
                df = self.store.write(name, df, partition_by=PARTITIONING.get(name, ()))
        if name in PARTITIONING:
            df = df.select(*[n for n, _ in columns(all_layouts()[name])])
        if name in JOINED_TABLES and self.store.is_complete(name) and self.store.rows(name) > self.params.max_joined_rows:
            # Spark would judge the few columns that joins need by their compressed size and send them through the driver.
            df = df.hint("merge")
        self._tables[name] = df
        return df

    def stores(self, name: str) -> bool:
        """Whether ``name`` is written to the store. Lookups always are (their row counts
        decide broadcasts), and so are visits: a Parquet scan is cheaper to repeat than the person and
        visit aggregates that produce them."""
        return (self.store_only is None or name in self.store_only or name in LOOKUPS
                or name in ALWAYS_STORED)

    def lookup(self, name: str, df: DataFrame | None = None) -> DataFrame:
        """A stored lookup, broadcast when its row count is within the configured bound."""
        df = self.table(name) if df is None else df
        return broadcast_if_small(df, self.params.max_broadcast_rows, self.store.rows(name))

    def small(self, df: DataFrame, within: str | None = None) -> DataFrame:
        """Broadcast a frame derived from a stored lookup (or a raw Parquet table) when small.

        A filter or projection of the stored table ``within`` has at most that table's rows,
        so its known count bounds the frame without another job; otherwise the frame is
        counted (cheap: its lineage is a Parquet scan, counted from file footers)."""
        limit = self.params.max_broadcast_rows
        if within is not None and self.rows(within) <= limit:
            return broadcast_if_small(df, limit, rows=self.rows(within))
        return broadcast_if_small(df, limit)

    def people(self) -> DataFrame:
        """Ids of known people, once per person row."""
        return self.table("person").select("person_id").where(F.col("person_id").isNotNull())

    def sql(self, statement: str) -> DataFrame:
        """Run SQL over the release's tables, written as ``{name}``; those not there yet are built first::

            release.sql("SELECT v.*, p.year_of_birth FROM {visit_occurrence} v JOIN {person} p USING (person_id)")
        """
        names = {name for _, name, _, _ in Formatter().parse(statement) if name}
        return self.spark.sql(statement, **{name: self.table(name) for name in names})

    def previous_table(self, name: str, supplied: str | None = None) -> DataFrame | None:
        """A curated table of the previous release, else the copy supplied with the load.

        A release that stopped early holds empty tables that were never filled; only tables it
        has finished are inherited. An empty one gives way to a supplied copy."""
        if self.previous is not None and self.previous.is_complete(name):
            layout = all_layouts()[name]
            inherited = read_declared(self.spark, self.previous.path(name), layout, name)
            if supplied is None or not inherited.isEmpty():
                return inherited
            copy = self.supplied_table(supplied)
            return inherited if copy is None else copy
        return None if supplied is None else self.supplied_table(supplied)

    def supplied_table(self, supplied: str) -> DataFrame | None:
        if supplied in ("care_site", "unit_code_map", "vocabulary"):
            return self.inputs.read_optional(supplied)
        return self.inputs.read(supplied)

    def empty(self, name: str) -> DataFrame:
        return self.spark.createDataFrame([], all_layouts()[name])

    def inherited(self, name: str, supplied: str | None) -> DataFrame:
        """A curated table handed on by the previous release (or the load), else empty."""
        prev = self.previous_table(name, supplied)
        return prev if prev is not None else self.empty(name)

    def rows(self, name: str) -> int:
        self.table(name)
        return self.store.rows(name)

    def domain(self, vocab: str, domain: str) -> DataFrame:
        """Crosswalk entries of one vocabulary and target domain, size-checked for broadcast."""
        return self.small(xw.domain_lookup(self.table("code_crosswalk"), vocab, domain),
                          within="code_crosswalk")

    # --- audits and reports built on the stored tables ----------------------------------------

    def source_table(self, name: str) -> DataFrame:
        """The table behind a published or audited name."""
        return self.table("correct_test_codes" if name == "cvlab_ext" else name)

    def final_table(self, name: str) -> DataFrame:
        """A table as it is published: purged if a rule names it."""
        return self.table(f"purged_{name}") if name in PURGED else self.source_table(name)

    def history_entry(self) -> DataFrame:
        """Rows and people of the release's tables, for the history of releases."""
        first = self.table("vocabulary_version").select("vocabulary_version").first()
        return cmp.release_entry({name: self.final_table(name) for name in cmp.TABLE_KEYS}, self.params.run_date,
                                 first[0] if first else None)

    def record(self, history: str) -> DataFrame:
        """Add this release to the history at ``history``, once per release date; return the history."""
        return append_rows(self.spark, self.history_entry(), history, self.params.run_date.isoformat())

    def purge_report(self) -> DataFrame:
        before = {t: self.source_table(t) for t in PURGED}
        after = {t: self.table(f"purged_{t}") for t in PURGED}
        return qa.purge_counts(before, after)

    def publish(self, published_root: str, resume: bool = False) -> DataFrame:
        """Copy the published tables (purged versions where a purge applies) into
        ``published_root``, replacing earlier copies; return their row counts. With ``resume``, copies
        that a stopped run of this release has finished stay as they are."""
        dest = TableStore(self.spark, published_root)
        rows = []
        for name in PUBLISHED_TABLES:
            if resume and self.store.is_complete(f"published_{name}"):
                rows.append((name, dest.rows(name)))
                continue
            dest.write(name, self.final_table(name))
            self.store.mark_complete(f"published_{name}")
            rows.append((name, dest.rows(name)))
        return self.spark.createDataFrame(rows, "table_name string, row_count bigint")

    def manifest(self) -> DataFrame:
        cov = qa.date_coverage(self.table("condition_occurrence_domain_map"),
                               self.table("purged_procedure_occurrence"),
                               self.table("drug_exposure"))
        # a one-row, one-value table: read its value and carry it as a literal
        first = self.table("vocabulary_version").select("vocabulary_version").first()
        version = first[0] if first else None
        return cov.select(
            F.lit(self.params.release_name).alias("databasename"),
            F.lit(self.params.run_date).cast("date").alias("processeddate"),
            *[F.col(c) for c in cov.columns],
            F.lit(version).cast("string").alias("omop_vocab_version"),
        )


PURGED = tuple(t for t, _, _ in qa.PURGE_RULES)

PARTITIONING = {"person": ("gender_concept_id",)}

ALWAYS_STORED = frozenset({"visit_occurrence"})

# Tables that grow with the load and that events are joined to.
JOINED_TABLES = frozenset({"person", "purged_person", "visit_occurrence"})

# Small tables (bounded by the vocabulary or curated by hand) that joins may broadcast.
LOOKUPS = frozenset({
    "code_corrections", "code_crosswalk", "qualitative_crosswalk", "visit_crosswalk",
    "vaccine_crosswalk", "unit_crosswalk", "care_site", "observation_key_conflict",
    "vocabulary_version", "person_with_dual_gender",
})


def _stage(feed):
    return lambda r: STAGERS[feed](r.raw(feed))


def _labs_for_measurements(r: Release) -> DataFrame:
    """The staged labs; where they are not stored, the feed is read once."""
    return r.table("stage_labs") if r.stores("stage_labs") else stage_labs(r.raw("lab_file"), read_once=True)


def _landed(feed):
    def build(r: Release) -> DataFrame:
        r.inputs.read(feed)  # the feed and its declared columns must exist
        return r.spark.read.parquet(table_path(r.inputs.folder, feed))
    return build


def _purged(name):
    def build(r: Release) -> DataFrame:
        return qa.purge({name: r.source_table(name)}, r.params.cutoff,
                        r.params.birth_year_cutoff)[name]
    return build


def _vocabulary_version(r: Release) -> DataFrame:
    if r.params.vocabulary_version:
        return r.spark.range(1).select(
            F.lit(r.params.vocabulary_version).alias("vocabulary_version"))
    vocab = r.inputs.read_optional("vocabulary")
    return vocabulary_version(r.inputs.read("concept"), vocab)


def build_cdm_source(spark: SparkSession, params: ReleaseParams, version: str | None,
                     name: str = "Clinical extract", holder: str | None = None) -> DataFrame:
    """The one-row provenance table of the CDM (``cdm_source``)."""
    return spark.range(1).select(
        F.lit(name).alias("cdm_source_name"),
        F.lit(params.release_name).alias("cdm_source_abbreviation"),
        F.lit(holder).cast("string").alias("cdm_holder"),
        F.lit("Full load of patient, visit, diagnosis, procedure, lab, surveillance test and "
              "vaccination extracts").alias("source_description"),
        F.lit(None).cast("string").alias("source_documentation_reference"),
        F.lit(None).cast("string").alias("cdm_etl_reference"),
        F.lit(params.cutoff).cast("date").alias("source_release_date"),
        F.lit(params.run_date).cast("date").alias("cdm_release_date"),
        F.lit("v5.3.1").alias("cdm_version"),
        F.lit(version).cast("string").alias("vocabulary_version"),
    )


def _cdm_source(r: "Release") -> DataFrame:
    first = r.table("vocabulary_version").select("vocabulary_version").first()
    return build_cdm_source(r.spark, r.params, first[0] if first else None)


def vocabulary_version(concept: DataFrame, vocabulary: DataFrame | None = None) -> DataFrame:
    """The vocabulary release version: the ``vocabulary_version`` of the vocabulary table's
    row whose id is the text ``None`` when that table is supplied, else a version label
    derived from the concept table (latest concept validity start, and concept count)."""
    if vocabulary is not None:
        return (vocabulary.where(F.col("vocabulary_id") == "None")
                .select("vocabulary_version").limit(1))
    return concept.agg(
        F.concat(F.lit("v"), F.date_format(F.max("valid_start_date"), "yyyyMMdd"))
        .alias("vocabulary_version"),
        F.max("valid_start_date").alias("latest_valid_start_date"),
        F.count(F.lit(1)).cast("bigint").alias("n_concepts"),
    )


BUILDERS = {
    **{f"landed_{f}": _landed(f) for f in FEEDS},
    **{STAGE_TABLES[f]: _stage(f) for f in STAGE_TABLES},
    # curated lookups and crosswalks
    "code_corrections": lambda r: xw.build_code_corrections(
        r.previous_table("code_corrections", "test_code_correction"), r.run_ts),
    "correct_test_codes": lambda r: xw.correct_test_codes(
        r.table("stage_covid_tests"), r.lookup("code_corrections")),
    "code_crosswalk": lambda r: xw.build_code_crosswalk(
        r.raw("diagnosis_file"), r.raw("procedure_file"), r.raw("lab_file"),
        r.raw("covid_test_file"), r.table("code_corrections"), r.inputs.read("concept"),
        r.inputs.read("concept_relationship")),
    "qualitative_crosswalk": lambda r: xw.build_qualitative_crosswalk(
        r.previous_table("qualitative_crosswalk", "qualitative_result_map"),
        r.raw("lab_file"), r.run_ts),
    "visit_crosswalk": lambda r: xw.build_visit_crosswalk(r.raw("visit_file")),
    "vaccine_crosswalk": lambda r: xw.build_vaccine_crosswalk(r.raw("vaccination_file"),
                                                              r.run_ts),
    "unit_crosswalk": lambda r: xw.carry_forward(
        r.inherited("unit_crosswalk", "unit_code_map"), r.run_ts),
    "care_site": lambda r: xw.carry_forward(
        r.inherited("care_site", "care_site" if r.params.seed_care_sites else None)),
    "vocabulary_version": _vocabulary_version,
    # people and visits
    "location": lambda r: pp.build_location(r.table("stage_patients")),
    "person_with_dual_gender": lambda r: pp.build_gender_conflicts(
        pp.patient_gender_rows(r.table("stage_patients"), r.small(r.raw("gender_supplement"))),
        r.run_ts),
    "person": lambda r: pp.build_person(
        pp.patient_gender_rows(r.table("stage_patients"), r.small(r.raw("gender_supplement"))),
        r.lookup("person_with_dual_gender"), r.run_ts),
    "death": lambda r: pp.build_death(r.table("stage_patients"), r.people()),
    "visit_occurrence": lambda r: pp.build_visit_occurrence(
        r.table("stage_visits"), r.people(), r.lookup("visit_crosswalk"),
        r.lookup("care_site") if r.rows("care_site") else None),
    # coded events
    "condition_occurrence_domain_map": lambda r: ev.build_condition_occurrence(
        r.table("stage_diagnoses"), r.table("visit_occurrence"),
        r.domain("ICD10CM", "Condition"), r.run_ts),
    "observation_domain_map": lambda r: ev.build_observation_candidates(
        r.table("stage_diagnoses"), r.table("visit_occurrence"),
        r.domain("ICD10CM", "Observation")),
    "observation_zero_filled": lambda r: ev.build_observation_candidates(
        r.table("stage_diagnoses"), r.table("visit_occurrence"),
        r.domain("ICD10CM", "Observation"), zero_fill=True),
    "observation_key_conflict": lambda r: ev.observation_key_conflicts(
        r.table("observation_domain_map")),
    "observation": lambda r: ev.build_observation(
        r.table("observation_domain_map"), r.people(), r.lookup("observation_key_conflict"),
        r.run_ts),
    "procedure_occurrence": lambda r: ev.build_procedure_occurrence(
        r.table("stage_procedures"), r.table("stage_diagnoses"), r.table("visit_occurrence"),
        r.domain("ICD10PCS", "Procedure"), r.domain("ICD10CM", "Procedure"), r.run_ts),
    "vaccine_exposure": lambda r: ev.build_vaccine_exposures(
        r.table("stage_vaccinations"), r.people(), r.lookup("vaccine_crosswalk")),
    "drug_exposure": lambda r: ev.build_drug_exposure(
        r.table("stage_procedures"), r.table("visit_occurrence"),
        r.domain("ICD10PCS", "Drug"), r.table("vaccine_exposure"), r.run_ts),
    "condition_key_lookup": lambda r: ev.build_key_lookup(
        r.table("stage_diagnoses"), "diag_id", "condition_occurrence_id"),
    "procedure_key_lookup": lambda r: ev.build_key_lookup(
        r.table("stage_procedures"), "proc_id", "procedure_occurrence_id"),
    # measurements
    "lab_measurement": lambda r: ms.build_lab_measurements(
        _labs_for_measurements(r), r.table("visit_occurrence"), r.domain("LOINC", "Measurement"),
        r.small(ms.qualitative_lookup(r.table("qualitative_crosswalk"), "AbnormalFlag"),
                within="qualitative_crosswalk")),
    "test_measurement": lambda r: ms.build_test_measurements(
        r.table("correct_test_codes"), r.people(), r.domain("LOINC", "Measurement"),
        r.small(ms.qualitative_lookup(r.table("qualitative_crosswalk"),
                                      "calculated_test_result"), within="qualitative_crosswalk")),
    "measurement": lambda r: ms.build_measurement(
        r.table("lab_measurement"), r.table("test_measurement"), r.run_ts),
    # purge and manifest
    **{f"purged_{t}": _purged(t) for t in PURGED},
    "manifest": lambda r: r.manifest(),
    "cdm_source": _cdm_source,
}


# --- landing, compaction and release bookkeeping ---------------------------------------------

def packed(spark: SparkSession, path: str, file_bytes: int) -> DataFrame:
    """The Parquet table at ``path``, dealt out to tasks by bytes, so that writing it gives files near ``file_bytes``.

    Small files share a task; a larger one is read by several, each taking whole row groups. No rows are shuffled."""
    session = spark.newSession()  # the settings below hold for this table only
    session.conf.set("spark.sql.files.maxPartitionBytes", file_bytes)
    session.conf.set("spark.sql.files.openCostInBytes", file_bytes // 64)
    session.conf.set("spark.sql.files.minPartitionNum", 1)
    return session.read.parquet(path)


def ingest_snapshot(spark: SparkSession, feeds_dir: str, root: str, file_bytes: int = ReleaseParams.file_bytes,
                    resume: bool = False) -> DataFrame:
    """Land every raw feed unchanged as ``landed_<feed>`` (replacing earlier copies), written as few large files;
    fails if a feed or a declared column is missing. With ``resume``, feeds already landed stay as they are. Returns
    the row count of each landed table."""
    inputs = FeedFolder(spark, feeds_dir)
    store = TableStore(spark, root)
    for feed in FEEDS:  # every feed and declared column must be present before landing any
        inputs.read(feed)
    rows = []
    for feed in FEEDS:
        name = f"landed_{feed}"
        if not (resume and store.is_complete(name)):
            # land each delivery as it is: all of its columns, types and rows
            store.write(name, packed(spark, table_path(feeds_dir, feed), file_bytes))
        rows.append((feed, store.rows(name)))
    return spark.createDataFrame(rows, "feed string, row_count bigint")


def compact_table(spark: SparkSession, src_path: str, dest_path: str,
                  file_bytes: int = ReleaseParams.file_bytes) -> DataFrame:
    """Rewrite a table as files near ``file_bytes`` at a new path; the source stays readable until
    the copy is complete. Same rows (copies included), same columns and types."""
    packed(spark, src_path, file_bytes).write.mode("overwrite").parquet(dest_path)
    return spark.read.parquet(dest_path)


def create_release_tables(spark: SparkSession, root: str, replace: bool = False,
                          feeds_dir: str | None = None) -> DataFrame:
    """Create every release table empty and typed. Existing tables are kept unless
    ``replace``. When ``feeds_dir`` is given the landing tables take the delivered feeds'
    own column types. Returns ``(table_name, location, n_columns, action)``."""
    store = TableStore(spark, root)
    layouts = all_layouts()
    rows = []
    for name, layout in layouts.items():
        if name.startswith("landed_") and feeds_dir:
            schema = FeedFolder(spark, feeds_dir).read(name[len("landed_"):]).schema
        else:
            schema = layout
        exists = store.exists(name)
        if exists and not replace:
            action = "kept"
        else:
            spark.createDataFrame([], schema).write.mode("overwrite").parquet(store.path(name))
            action = "replaced" if exists else "created"
        rows.append((name, store.path(name), len(columns(layout)), action))
    return spark.createDataFrame(
        rows, "table_name string, location string, n_columns int, action string")


def run_release(spark: SparkSession, feeds_dir: str, root: str,
                params: ReleaseParams | None = None, previous_root: str | None = None,
                published_root: str | None = None, database: str | None = None,
                history: str | None = None) -> DataFrame:
    """Run a whole release and return its manifest.

    Order: land and compact the feeds, stage them, build the crosswalks, people and visits,
    the event and measurement tables, purge, publish, and write the manifest last (a release
    without a manifest is incomplete). Rerunning with the same arguments after a stop skips
    every table already complete and yields the same published tables and manifest.

    With ``database``, users can query the published tables there by name; the names change to this release once all of
    its tables are published. With ``history``, the release's row counts are added to the table at that path.
    """
    params = params or ReleaseParams()
    store = TableStore(spark, root)
    if not store.is_complete("_namespace"):
        create_release_tables(spark, root, replace=False)
        store.mark_complete("_namespace")
    if not all(store.is_complete(f"landed_{f}") for f in FEEDS):
        ingest_snapshot(spark, feeds_dir, root, params.file_bytes, resume=True)
        store._done = None
    rel = Release(spark, feeds_dir, root, params, previous_root, land=True)
    order = (
        [STAGE_TABLES[f] for f in STAGE_TABLES]
        + ["code_corrections", "correct_test_codes", "code_crosswalk", "qualitative_crosswalk",
           "visit_crosswalk", "vaccine_crosswalk", "unit_crosswalk", "care_site",
           "vocabulary_version", "cdm_source", "location", "person_with_dual_gender", "person", "death",
           "visit_occurrence", "condition_key_lookup", "procedure_key_lookup",
           "condition_occurrence_domain_map", "observation_domain_map",
           "observation_key_conflict", "observation", "procedure_occurrence",
           "vaccine_exposure", "drug_exposure", "lab_measurement", "test_measurement",
           "measurement"]
        + [f"purged_{t}" for t in PURGED]
    )
    for name in order:
        rel.table(name)
    published = published_root or f"{root.rstrip('/')}_published"
    if not store.is_complete("_published"):
        rel.publish(published, resume=True)
        store.mark_complete("_published")
    if database:
        publish_names(spark, published, PUBLISHED_TABLES, database)
    if history:
        rel.record(history)
    return rel.table("manifest")
