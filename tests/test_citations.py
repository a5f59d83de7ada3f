"""Test citation queries against reference implementations that use a DOM parser."""

import gzip
import re
from collections import Counter
from itertools import combinations
from xml.dom.expatbuilder import parseString
from xml.parsers.expat import ExpatError

import pytest

from gleanery.plans import citations, merges
from gleanery.sources.xml_records import read_records
from gleanery.streaming.citations import stream_topic_counts
from tests import odd_tables
from tests.support import (
    assert_same_rows,
    find_components,
    compute_mean_path_lengths,
    build_adjacency,
    read_rows,
    submit_concurrently,
    to_sorted_tuples,
    write_files,
)

CITATION_PATTERN = re.compile("<MedlineCitation .*?</MedlineCitation>", re.DOTALL)


def text_of(node) -> str:
    is_text = node.nodeType in (node.TEXT_NODE, node.CDATA_SECTION_NODE)
    return node.data if is_text else "".join(map(text_of, node.childNodes))


def read_citations(data_dir):
    """Yield (file ID, record number, PMID, major topics) per well-formed record, in file order."""
    for file in sorted(
        read_rows(data_dir, "citation_files"), key=lambda file: file["file_id"]
    ):
        for record_no, record in enumerate(
            CITATION_PATTERN.findall(file["xml_text"] or ""), 1
        ):
            try:
                root = parseString(record, namespaces=False).documentElement
            except ExpatError:
                continue
            pmids = [
                text_of(child) for child in root.childNodes if child.nodeName == "PMID"
            ]
            descriptors = root.getElementsByTagName("DescriptorName")
            topics = [
                text_of(node)
                for node in descriptors
                if node.getAttribute("MajorTopicYN") == "Y"
            ]
            yield file["file_id"], record_no, pmids[0] if pmids else "", topics


def get_distinct_topics(records):
    return [sorted(set(record[-1]) - {""}) for record in records]


def count_topics(records):
    return Counter(topic for topics in get_distinct_topics(records) for topic in topics)


def count_cooccurrences(records):
    return Counter(
        pair
        for topics in get_distinct_topics(records)
        for pair in combinations(topics, 2)
    )


def topic_lists(records):
    return [(file_id, record_no, topics) for file_id, record_no, _, topics in records]


def topic_ranking(records):
    ranking = sorted(
        count_topics(records).items(), key=lambda entry: (-entry[1], entry[0])
    )
    return [
        (topic, n, n / len(records), rank) for rank, (topic, n) in enumerate(ranking, 1)
    ]


def topic_edges(records):
    counts = count_topics(records)
    return [
        (a, b, n, counts[a], counts[b])
        for (a, b), n in count_cooccurrences(records).items()
    ]


def topic_fields(records):
    edges = count_cooccurrences(records)
    degrees = Counter(node for edge in edges for node in edge)
    components = find_components(edges)
    return [
        (topic, degrees[topic], *components.get(topic, (topic, 1)))
        for topic in count_topics(records)
    ]


def topic_standings(records):
    n, counts = len(records), count_topics(records)

    def is_significant(n_a, n_b, n_ab):
        return n * n_ab > n_a * n_b and 2 * n * (
            n * n_ab - n_a * n_b
        ) ** 2 > 39 * n_a * n_b * (n - n_a) * (n - n_b)

    edges = count_cooccurrences(records).items()
    adjacency = build_adjacency(
        (a, b) for (a, b), n_ab in edges if is_significant(counts[a], counts[b], n_ab)
    )
    pagerank = dict.fromkeys(counts, 1.0)
    for _ in range(20):
        pagerank = {
            a: 0.15 + 0.85 * sum(pagerank[b] / len(adjacency[b]) for b in adjacency[a])
            for a in counts
        }
    for topic in counts:
        is_triangle = [b in adjacency[a] for a, b in combinations(adjacency[topic], 2)]
        yield topic, len(adjacency[topic]), sum(is_triangle), sum(is_triangle) / max(
            1, len(is_triangle)
        ), pagerank[topic]


def current_citations(records):
    version_counts = Counter(record[2] for record in records)
    latest = {
        pmid: (pmid, *key, version_counts[pmid], topics)
        for *key, pmid, topics in records
        if pmid
    }
    return list(latest.values())


def current_topic_counts(records):
    return count_topics(current_citations(records)).items()


REFERENCE_IMPLEMENTATIONS = {
    citations.citation_major_topics: topic_lists,
    citations.topic_counts: topic_ranking,
    citations.topic_cooccurrence: topic_edges,
    citations.topic_components: topic_fields,
    citations.topic_network_study: topic_standings,
    merges.merge_citation_revisions: current_citations,
    stream_topic_counts: current_topic_counts,
}


@pytest.fixture(
    scope="module",
    params=[
        ("sample_dir", "spark"),
        ("odd_dir", "large_spark"),
        ("empty_dir", "spark"),
    ],
    ids=["sample", "odd", "empty"],
)
def run(request):
    data_dir, session = map(request.getfixturevalue, request.param)
    futures = submit_concurrently(
        lambda query: query(session, data_dir).toArrow(), REFERENCE_IMPLEMENTATIONS
    )
    return list(read_citations(data_dir)), futures


@pytest.mark.parametrize("query", REFERENCE_IMPLEMENTATIONS)
def test_query_matches_reference_implementation(run, query):
    records, futures = run
    assert_same_rows(futures[query].result(), REFERENCE_IMPLEMENTATIONS[query](records))


@pytest.fixture
def xml_folder(tmp_path):
    files = {name: text or "" for _, name, text in odd_tables.citation_files()}
    return write_files(tmp_path / "xml", files)


def test_topic_texts_include_child_elements_and_cdata(spark, xml_folder, tmp_path):
    topics_df = citations.run_major_topics(spark, xml_folder, f"{tmp_path}/out")
    nested_record = topics_df.filter("file_id = 1 AND record_no = 2").first()
    assert (nested_record.pmid, nested_record.topics) == (
        " 50",
        ["CO2 & <b>Inner\n", "Inner\n", ""],
    )
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/status=malformed")
    assert to_sorted_tuples(quarantine_df.select("file_id", "record_no")) == [
        (5, 1),
        (7, 1),
    ]


def test_strict_mode_fails_on_malformed_record(spark, xml_folder, tmp_path):
    with pytest.raises(Exception, match="Malformed record 1 in citations_[57].xml"):
        citations.run_major_topics(spark, xml_folder, f"{tmp_path}/out", strict=True)


def test_invalid_utf8_is_quarantined(spark, tmp_path):
    # A synthetic record encoded as Latin-1 instead of UTF-8.
    (tmp_path / "latin.xml").write_bytes(
        odd_tables.make_citation_xml("1", "Caf\xe9").encode("latin-1")
    )
    assert citations.run_major_topics(
        spark, f"{tmp_path}/latin.xml", f"{tmp_path}/out"
    ).isEmpty()
    assert spark.read.parquet(f"{tmp_path}/out/status=malformed").count() == 1


def test_files_get_distinct_ids_regardless_of_name(spark, tmp_path):
    for subdir, name in [("day10", "a.xml"), ("day9", "b 1.xml"), ("day9", "a.xml")]:
        write_files(tmp_path / subdir, {name: odd_tables.make_citation_xml("1")})
    records_df = read_records(spark, f"{tmp_path}/day*").drop("record_xml")
    assert to_sorted_tuples(records_df) == [
        (1, "a.xml", 1),
        (2, "b 1.xml", 1),
        (3, "a.xml", 1),
    ]


def compute_expected_audit(data_dir):
    pmid_by_record = {
        (file_id, record_no): pmid
        for file_id, record_no, pmid, _ in read_citations(data_dir)
    }
    for file in read_rows(data_dir, "citation_files"):
        file_id, unmatched = file["file_id"], CITATION_PATTERN.split(
            file["xml_text"] or ""
        )
        pmids = [
            pmid_by_record.get((file_id, record_no))
            for record_no in range(1, len(unmatched))
        ]
        malformed_stats = pmids.count(None), (
            pmids.index(None) + 1 if None in pmids else None
        )
        skipped_stats = (
            sum(text.count("<MedlineCitation>") for text in unmatched),
            "<MedlineCitation " in unmatched[-1],
        )
        yield file_id, file["file_name"], len(pmids), *malformed_stats, pmids.count(
            ""
        ), *skipped_stats


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir", "empty_dir"])
def test_audit_matches_reference_implementation(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(
        citations.audit_citation_files(spark, data_dir),
        compute_expected_audit(data_dir),
    )


def test_audit_of_gzip_files_matches_uncompressed(spark, odd_dir, tmp_path):
    for _, name, text in odd_tables.citation_files():
        (tmp_path / f"{name}.gz").write_bytes(gzip.compress((text or "").encode()))
    audit_df = citations.run_citation_audit(
        spark, f"{tmp_path}/*.gz", f"{tmp_path}/out"
    )
    assert_same_rows(
        audit_df.drop("file_name"),
        [(i, *rest) for i, _, *rest in compute_expected_audit(odd_dir)],
    )
    rejected_df = spark.read.parquet(f"{tmp_path}/out/rejected").dropna()
    assert to_sorted_tuples(rejected_df.select("file_id", "record_no")) == [
        (5, 1),
        (5, 2),
        (6, 1),
        (7, 1),
    ]


def test_topic_distances_are_exact_in_small_components(large_spark, odd_dir, empty_dir):
    records = list(read_citations(odd_dir))
    distances = compute_mean_path_lengths(count_cooccurrences(records))
    expected = [
        (topic, *distances.get(topic, (0, None))) for topic in count_topics(records)
    ]
    assert_same_rows(citations.approx_topic_distances(large_spark, odd_dir), expected)
    assert citations.approx_topic_distances(large_spark, empty_dir).isEmpty()
