"""Schemas and readers for the text tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from gleanery.runtime.frames import estimate_size_bytes
from gleanery.runtime.parallel import MIN_BYTES_PER_TASK
from gleanery.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
LABELS = Table("labels", "doc_id bigint, quality int, toxic int")
BENCHMARK = Table("benchmark", "item_id bigint, text string")
PAGES = Table("pages", "page_id bigint, url string, html string")
CONVERSATIONS = Table(
    "conversations", "conv_id bigint, turn bigint, role string, text string"
)

# Minimum split size Spark uses when partitioning a file scan.
MIN_SPLIT_BYTES = 4 * 2**20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table from ``data_dir``, repartitioning small inputs for parallelism."""
    return repartition_small_scan(DOCUMENTS.read(spark, data_dir))


def repartition_small_scan(docs: DataFrame) -> DataFrame:
    """Repartition by ``doc_id`` if the scan is too small to produce one task per core."""
    size_bytes = estimate_size_bytes(docs)
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    n_partitions = min(n_cores, size_bytes // MIN_BYTES_PER_TASK)
    if n_partitions > 1 and size_bytes < n_cores * MIN_SPLIT_BYTES:
        return docs.repartition(n_partitions, "doc_id")
    return docs
