"""Parse the id and major topics from XML citation records.

Spark's ``xpath`` fails the whole job on one malformed record and cannot return an element's text
including its descendants, so this module runs the standard library's parser on Arrow batches.
"""

from xml.parsers.expat import ExpatError, ParserCreate

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col

# Citation schema: the id and topic elements, and the attribute and value that flag a major topic.
ID_ELEMENT = "PMID"
TOPIC_ELEMENT = "DescriptorName"
MAJOR_ATTRIBUTE = "MajorTopicYN"
MAJOR_VALUE = "Y"

_FIELDS = pa.struct(
    {"pmid": pa.string(), "topics": pa.list_(pa.string()), "reason": pa.string()}
)


def parse_citation(record_col: str) -> Column:
    """Parse a record into a struct of ``pmid``, ``topics`` and an error ``reason`` if malformed."""
    parse_udf = arrow_udf(
        _parse_batch, "struct<pmid: string, topics: array<string>, reason: string>"
    )
    # Cast to binary so invalid UTF-8 is reported as a malformed record instead of failing the task.
    return parse_udf(col(record_col).cast("binary"))


def _parse_batch(records: pa.Array) -> pa.Array:
    return pa.array([_parse(record) for record in records.to_pylist()], _FIELDS)


def _parse(record: bytes) -> dict:
    """Check well-formedness and extract the id and major topics without building a tree."""
    # Namespace processing is off, so prefixes declared outside the record do not cause errors.
    parser = ParserCreate("utf-8")
    parser.buffer_text = True
    # Track each element's text as a span of ``chunks``, closed when its end tag is reached.
    chunks, ids, topics, open_spans = [], [], [], {}
    depth = 0

    def handle_start(name: str, attributes: dict[str, str]) -> None:
        nonlocal depth
        depth += 1
        if name == TOPIC_ELEMENT and attributes.get(MAJOR_ATTRIBUTE) == MAJOR_VALUE:
            target_spans = topics
        elif name == ID_ELEMENT and depth == 2:
            target_spans = ids
        else:
            return
        open_spans[depth] = [len(chunks)]
        target_spans.append(open_spans[depth])
        parser.CharacterDataHandler = chunks.append

    def handle_end(_: str) -> None:
        nonlocal depth
        if depth in open_spans:
            open_spans.pop(depth).append(len(chunks))
            if not open_spans:
                parser.CharacterDataHandler = None
        depth -= 1

    parser.StartElementHandler, parser.EndElementHandler = handle_start, handle_end
    try:
        parser.Parse(record, True)
    except ExpatError as error:
        return {"reason": f"XML error: {error}"}
    ids, topics = (
        ["".join(chunks[start:end]) for start, end in spans] for spans in (ids, topics)
    )
    return {"pmid": ids[0] if ids else None, "topics": topics}
