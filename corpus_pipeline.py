"""Turn raw documents into token ids: filter toxicity, deduplicate, decontaminate, then tokenize.

Each stage takes a SparkSession, the previous stage's output, and the data directory containing the
labels and the benchmark. Every stage except the last preserves its input columns.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from gleanery.llm.decontamination import drop_contaminated
from gleanery.llm.documents import stage_with_cleanup
from gleanery.llm.pieces import encode_and_verify, load_model
from gleanery.llm.queries import toxicity_model
from gleanery.llm.simhash import drop_near_duplicates
from gleanery.llm.substrings import remove_repeated_spans
from gleanery.llm.tables import BENCHMARK, DOCUMENTS, repartition_small_scan
from gleanery.llm.toxicity import drop_toxic
from gleanery.runtime.frames import quoted


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by the dataset's toxicity classifier. Null text is scored as empty."""
    return drop_toxic(repartition_small_scan(docs), toxicity_model(spark, sf_dir))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each group of SimHash near-duplicates.

    Identical rows count as duplicates, as do all texts that are null or contain no words.
    """
    return drop_near_duplicates(repartition_small_scan(docs))


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 35-word span that occurs more than once, and update ``n_chars``.

    Documents that lose all their words are dropped. Unaffected documents are kept, even if empty.
    """
    packed_df = repartition_small_scan(docs).select(
        "doc_id", "text", struct("*").alias("given")
    )
    cleaned_df = remove_repeated_spans(packed_df).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    columns = {name: col(f"given.{quoted(name)}") for name in docs.columns}
    columns["text"] = col("text")
    if "n_chars" in columns:
        is_modified = col("n_removed") > 0
        columns["n_chars"] = when(is_modified, length("text")).otherwise(
            columns["n_chars"]
        )
    return cleaned_df.select(*(column.alias(name) for name, column in columns.items()))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(
        repartition_small_scan(docs), BENCHMARK.read(spark, sf_dir)
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add SentencePiece token ids (none for null text) and a flag for whether they round-trip."""
    return encode_and_verify(repartition_small_scan(docs), load_model())


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_copies),
    ("substring_dedup", remove_repeated_passages),
    ("benchmark_decontamination", remove_contaminated),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet.

    A stage's shuffle files and intermediate tables are removed as soon as its output is written.
    """
    docs = DOCUMENTS.read(spark, sf_dir)
    for _, stage_fn in STAGES:
        docs = stage_with_cleanup(spark, partial(stage_fn, spark, docs, sf_dir))
    return docs
