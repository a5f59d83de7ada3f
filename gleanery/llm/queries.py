"""Named queries that run the text operators on a data directory with default settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    trim,
)

from gleanery.llm.decontamination import find_contamination
from gleanery.llm.language_model import fit_language_model, score_documents
from gleanery.llm.pieces import encode_and_verify, load_model
from gleanery.llm.quality import evaluate_quality
from gleanery.llm.simhash import near_duplicate_groups
from gleanery.llm.substrings import remove_repeated_spans
from gleanery.llm.subword_model import SubwordModel
from gleanery.llm.tables import BENCHMARK, DOCUMENTS, LABELS, read_documents
from gleanery.llm.toxicity import fit_toxicity, score_toxicity

REPORTED_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
TOXICITY_FOLDS = 3
LANGUAGE_MODEL_FOLDS = 5


def is_held_out(n_folds: int) -> Column:
    """Check whether the CRC-32 of the ``doc_id`` string is 1 modulo ``n_folds``; false if null."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(1)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic metrics, a too-short-or-repetitive flag, and ``kept``."""
    evaluated = evaluate_quality(
        read_documents(spark, data_dir), report=REPORTED_METRICS
    )
    base_failed = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed"
    return evaluated.selectExpr("doc_id", *REPORTED_METRICS, base_failed, "kept")


def toxicity_model(spark: SparkSession, data_dir: str) -> SubwordModel:
    """Train the toxicity classifier on ``data_dir``, holding out one third of the labels."""
    labels = LABELS.read(spark, data_dir).filter(~is_held_out(TOXICITY_FOLDS))
    return fit_toxicity(DOCUMENTS.read(spark, data_dir), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction, and whether its label was held out."""
    scored = score_toxicity(
        read_documents(spark, data_dir), toxicity_model(spark, data_dir)
    )
    held_out = is_held_out(TOXICITY_FOLDS).alias("held_out")
    return scored.select("doc_id", held_out, "score", "predicted")


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in duplicate 35-word spans, and hash the remaining words."""
    cleaned = remove_repeated_spans(read_documents(spark, data_dir))
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), r"\s\s+|[\t-\r]", " ")
    )
    digest = sha2(normalized_text, 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    encoded = encode_and_verify(read_documents(spark, data_dir), load_model())
    return encoded.select("doc_id", "token_ids", "n_tokens", "round_trip")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the first document in its near-duplicate group."""
    groups = near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on an 80% split and return every document's unigram and model log10 probabilities."""
    docs = read_documents(spark, data_dir)
    docs = docs.select(
        "doc_id", is_held_out(LANGUAGE_MODEL_FOLDS).alias("held_out"), "text"
    )
    model = fit_language_model(docs.filter("NOT held_out"))
    train_tokens = lit(model.n_tokens).cast("bigint").alias("train_tokens")
    return score_documents(docs, model).select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, maximum containment and leaked benchmark items."""
    annotated = find_contamination(
        read_documents(spark, data_dir), BENCHMARK.read(spark, data_dir)
    )
    return annotated.selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "zeroifnull(get(leaks, 0).containment) AS containment",
        "leaks",
    )
