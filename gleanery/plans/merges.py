"""Merge incoming files into stored tables. Every merge is idempotent and safe to interrupt."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, max_by, struct, when

from gleanery.functions.arrays import finite_values
from gleanery.operators import ratings
from gleanery.operators.linkage import N_SCORES
from gleanery.operators.topics import get_latest_revisions
from gleanery.plans.ingest import run_load_aliases
from gleanery.plans.listening import read_ratings
from gleanery.runtime.scratch import scratch_path, stage
from gleanery.sources import layouts, tables
from gleanery.sources.citations import quarantine_invalid_citations
from gleanery.sources.ledger import register_new_lines, register_new_records
from gleanery.sources.lines import read_lines
from gleanery.sources.parsing import parse_and_quarantine_lines
from gleanery.sources.store import Commit, Store, StoredTable

KEPT = "kept"
INSERTED = "inserted"
UPDATED = "updated"

PAIR_ARCHIVE = StoredTable(
    "pairs", f"{tables.COMPARED_PAIRS.schema}, outcome string", keys=("id_1", "id_2")
)
PLAY_TOTALS = StoredTable(
    "totals",
    "user_id bigint, artist_id bigint, total_plays bigint, outcome string",
    ratings.PAIR_KEYS,
)
CITATIONS = StoredTable(
    "citations",
    "pmid string, file_id bigint, file_name string, record_no int, n_versions bigint, "
    "topics array<string>",
    keys=("pmid",),
)


def run_store_pairs(
    spark: SparkSession, archive_path: str, store_path: str
) -> DataFrame:
    """Initialize a store from the archive of compared pairs, unless already initialized."""
    store = Store(spark, store_path)
    if store.is_new():
        archive = tables.COMPARED_PAIRS.read_path(spark, archive_path)
        columns = {"scores": finite_values("scores", N_SCORES), "outcome": lit(KEPT)}
        with store.commit() as commit:
            commit.replace(PAIR_ARCHIVE, archive.withColumns(columns))
    return store.read(PAIR_ARCHIVE)


def run_merge_pairs(
    spark: SparkSession, input_path: str, store_path: str, strict: bool = False
) -> DataFrame:
    """Upsert incoming comparisons, replacing all of a pair's stored rows with its last valid line.

    Previously merged files are skipped, so a replay cannot overwrite newer data.
    """
    store = Store(spark, store_path)
    input_lines = read_lines(spark, input_path)
    with store.commit() as commit:
        new_lines = register_new_lines(commit, input_lines, ordered=True)
        incoming = parse_and_quarantine_lines(new_lines, layouts.PAIRS, commit, strict)
        latest = (
            incoming.groupBy(*PAIR_ARCHIVE.keys)
            .agg(max_by(struct("scores", "is_match"), "line_id").alias("line"))
            .select(*PAIR_ARCHIVE.keys, "line.*")
        )
        archived = store.read_matching(PAIR_ARCHIVE, incoming).filter(
            col("outcome") != INSERTED
        )
        updated_keys = archived.select(
            *PAIR_ARCHIVE.keys, lit(UPDATED).alias("outcome")
        ).distinct()
        merged = latest.join(updated_keys, list(PAIR_ARCHIVE.keys), "left")
        commit.write(PAIR_ARCHIVE, merged.fillna({"outcome": INSERTED}))
    return store.read(PAIR_ARCHIVE)


def run_store_play_totals(
    spark: SparkSession, archive_path: str, alias_path: str, store_path: str
) -> DataFrame:
    """Initialize a store with archived user-artist play totals, unless already initialized."""
    store = Store(spark, store_path)
    if store.is_new():
        totals = ratings.pair_totals(read_ratings(spark, archive_path, alias_path))
        with store.commit() as commit:
            commit.replace(PLAY_TOTALS, totals.withColumn("outcome", lit(KEPT)))
    return store.read(PLAY_TOTALS)


def run_merge_plays(
    spark: SparkSession,
    input_path: str,
    alias_path: str,
    store_path: str,
    strict: bool = False,
) -> DataFrame:
    """Add incoming play counts to the stored totals, skipping previously merged files."""
    store = Store(spark, store_path)
    with store.commit() as commit:
        aliases = run_load_aliases(spark, alias_path, commit.attach("aliases"), strict)
        input_lines = read_lines(spark, input_path, numbered=False)
        new_lines = register_new_lines(commit, input_lines, ordered=False)
        plays = parse_and_quarantine_lines(new_lines, layouts.PLAYS, commit, strict)
        increments = stage(ratings.pair_totals(ratings.canonicalize(plays, aliases)))
        combined = store.read_matching(PLAY_TOTALS, increments).unionByName(
            increments.withColumn("outcome", lit(INSERTED))
        )
        in_archive = bool_or(col("outcome") != INSERTED)
        totals = combined.groupBy(*PLAY_TOTALS.keys).agg(
            F.sum("total_plays").alias("total_plays"),
            when(in_archive, UPDATED).otherwise(INSERTED).alias("outcome"),
        )
        commit.write(PLAY_TOTALS, totals)
    return store.read(PLAY_TOTALS)


def run_merge_citations(
    spark: SparkSession, input_path: str, store_path: str, strict: bool = False
) -> DataFrame:
    """Upsert citations from XML files, keeping the latest revision of each.

    Previously merged files are skipped. Files from a table have ids and may arrive in any order;
    files from a directory are treated as newer than all previously merged files.
    """
    store = Store(spark, store_path)
    with store.commit() as commit:
        upsert_citations(commit, register_new_records(commit, input_path), strict)
    return store.read(CITATIONS)


def upsert_citations(
    commit: Commit, incoming: DataFrame, strict: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Merge XML records into ``CITATIONS``; return the affected rows before and after."""
    valid_records = quarantine_invalid_citations(incoming, commit, strict)
    existing = commit.store.read_matching(CITATIONS, valid_records)
    versions = existing.unionByName(valid_records.withColumn("n_versions", lit(1)))
    return existing, commit.write(CITATIONS, get_latest_revisions(versions))


def merge_pair_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive of compared pairs after upserting the incoming block files."""
    store_path = scratch_path(spark, "pair-store")
    run_store_pairs(spark, tables.COMPARED_PAIRS.path(data_dir), store_path)
    return run_merge_pairs(spark, tables.PAIR_LINES.path(data_dir), store_path)


def merge_play_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total plays per user and artist after merging the incoming files with the archive."""
    alias_path = tables.ALIAS_LINES.path(data_dir)
    store_path = scratch_path(spark, "play-store")
    run_store_play_totals(spark, tables.PLAYS.path(data_dir), alias_path, store_path)
    return run_merge_plays(
        spark, tables.PLAY_LINES.path(data_dir), alias_path, store_path
    )


def merge_citation_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each citation's current topics after merging all incoming files."""
    source = tables.CITATION_FILES.path(data_dir)
    store_path = scratch_path(spark, "citation-store")
    return run_merge_citations(spark, source, store_path).drop("file_name")
