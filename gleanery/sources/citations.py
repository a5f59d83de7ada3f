"""Validation of citation records and extraction of their ids and major topics."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, format_string, lit, raise_error, when

from gleanery.functions.once import expand_struct_once
from gleanery.functions.xml import ID_ELEMENT, parse_citation
from gleanery.sources.sinks import MALFORMED, VALID, set_aside, write_by_status
from gleanery.sources.store import Commit
from gleanery.sources.xml_records import RECORD_KEY

CITATION_COLUMNS = (*RECORD_KEY, "pmid", "topics")


def validate_citations(records: DataFrame, strict: bool = False) -> DataFrame:
    """Add ``pmid``, the major ``topics``, a ``status`` and, for malformed records, the ``reason``.

    With ``strict``, a malformed record fails the job.
    """
    parsed = records.select("*", expand_struct_once(parse_citation("record_xml")))
    message = format_string(
        "Malformed record %d in %s (%s)", "record_no", "file_name", "reason"
    )
    on_invalid = raise_error(message) if strict else lit(MALFORMED)
    return parsed.withColumn(
        "status", when(col("reason").isNull(), VALID).otherwise(on_invalid)
    )


def parse_citations(records: DataFrame) -> DataFrame:
    """Return the ``pmid`` and major ``topics`` of every well-formed record."""
    return (
        validate_citations(records)
        .filter(col("status") == VALID)
        .select(*CITATION_COLUMNS)
    )


def ingest_citations(records: DataFrame, path: str, strict: bool = False) -> DataFrame:
    """Write topic lists and quarantined records in one pass, and return the topic lists."""
    validated = _select_output_columns(validate_citations(records, strict))
    return write_by_status(validated, path).select(*CITATION_COLUMNS)


def validate_citations_with_ids(records: DataFrame, strict: bool = False) -> DataFrame:
    """Like ``validate_citations``, but marks well-formed records without an id as ``set_aside``."""
    missing_id_rule = {
        f"the record has no {ID_ELEMENT}": coalesce("pmid", lit("")) == ""
    }
    return _select_output_columns(
        set_aside(validate_citations(records, strict), missing_id_rule)
    )


def quarantine_invalid_citations(
    records: DataFrame, commit: Commit, strict: bool = False
) -> DataFrame:
    """Return the well-formed records that have an id, and quarantine the rest in ``commit``."""
    return commit.admit(validate_citations_with_ids(records, strict)).select(
        *CITATION_COLUMNS
    )


def _select_output_columns(validated: DataFrame) -> DataFrame:
    """Set ``record_xml`` to null for all but the rejected records."""
    return validated.withColumn(
        "record_xml", when(col("status") != VALID, col("record_xml"))
    )
