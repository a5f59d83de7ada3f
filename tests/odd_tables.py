"""A small edge-case dataset: nulls, duplicates, skewed keys, very large IDs and malformed text.

All data, including the corrupted lines and records, is synthetic.
"""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gleanery.sources import tables

MAX_ID = 2**63 - 1
HOT_KEY = 7
# Just before the daylight saving time gap in New York (02:00 to 03:00).
START_TIME = datetime(2024, 3, 10, 1, 30)


def write_parquet(path: Path, table: tables.Table, rows: list[tuple]) -> str:
    """Write rows as one Parquet file with the table's schema."""
    schema = to_arrow_schema(StructType.fromDDL(table.schema))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)
    return str(path)


def write_tables(data_dir: Path, rows_by_table: dict[tables.Table, list[tuple]]) -> str:
    """Write each table to a data directory and return the directory path."""
    for table, rows in rows_by_table.items():
        write_parquet(Path(table.path(str(data_dir))), table, rows)
    return str(data_dir)


def generate_all_rows() -> dict[tables.Table, list[tuple]]:
    """Generate the edge-case rows for every table."""
    lines_by_table = {
        tables.PAIR_LINES: pair_lines(),
        tables.COVER_LINES: cover_lines(),
        tables.CONNECTION_LINES: connection_lines(),
        tables.PLAY_LINES: play_lines(),
        tables.ARTIST_LINES: artist_lines(),
        tables.ALIAS_LINES: alias_lines(),
    }
    return {
        **{
            table: [
                (i + 1, f"part_{i // 70}.txt", line) for i, line in enumerate(lines)
            ][::-1]
            for table, lines in lines_by_table.items()
        },
        tables.CITATION_FILES: citation_files(),
        tables.PLAYS: plays(),
        tables.COMPARED_PAIRS: compared_pairs(),
        tables.COVER_PLOTS: cover_plots(),
        tables.NET_CONNECTIONS: net_connections(),
    }


def _to_csv_line(*fields) -> str:
    return ",".join(map(str, fields))


def pair_lines() -> list[str]:
    rng = random.Random(1)
    valid_lines = [
        _to_csv_line(
            *rng.choices(range(12), k=2),
            *rng.choices([0, 0.25, 1, 1, "?"], k=9),
            i % 3 == 0,
        )
        for i in range(150)
    ]
    ones = _to_csv_line(*[1] * 8)
    return [
        '"id_1","id_2","s0"',
        *valid_lines,
        *[f"{HOT_KEY},8,1,{ones},TRUE"] * 70,
        f"+01,-{MAX_ID},NaN,{ones},tRuE,a remark,,",
        f"1,2,1e-3,{ones},false,id_1 glued on",
        f"3,4,.5,{ones},true,",
        f"3,4,5.,{ones},false",
        _to_csv_line(5, 6, *"?" * 9, "false"),
        f"{MAX_ID + 1},2,1,{ones},true",
        f"1,2,1e999,{ones},true",
        f" 1,2,1,{ones},true",
        f"1,2,,{ones},true",
        f"1,2,nan,{ones},true",
        f"1,2,1d,{ones},true",
        f"1,2,1,{ones},yes",
        f"1,2,1,{ones},true\n",
        f"1,2,1,{ones}",
        "",
    ]


def _random_plot(rng: random.Random) -> list[int]:
    measures = [rng.randrange(-20, 40) for _ in range(10)]
    area = rng.randrange(4)
    soil = rng.choice([0, 1, 2, 17, 39])
    one_hot = [int(i == area) for i in range(4)] + [int(i == soil) for i in range(40)]
    return [*measures, *one_hot, 1 + (measures[0] > 10) + 2 * (soil in (1, 39))]


def _replace_fields(row: list, overrides: dict[int, object]) -> list:
    return [overrides.get(position, value) for position, value in enumerate(row)]


def cover_lines() -> list[str]:
    rng = random.Random(2)
    plot = _random_plot(rng)
    value_overrides = [
        {54: "3.0"},
        {54: 0},
        {54: 2.5},
        {3: "?"},
        {3: "NaN"},
        {3: ""},
        {0: "-1e400"},
    ]
    one_hot_overrides = [dict.fromkeys(range(10, 14), 0), {10: 1, 13: 1}]
    return [
        *(_to_csv_line(*_random_plot(rng)) for _ in range(200)),
        *(
            _to_csv_line(*_replace_fields(plot, override))
            for override in value_overrides + one_hot_overrides
        ),
        _to_csv_line(*plot, "", ""),
        _to_csv_line(*plot, 1),
        _to_csv_line(*plot[:30]),
        "",
    ]


def cover_plots() -> list[tuple]:
    rng = random.Random(3)
    plot = _random_plot(rng)
    overrides = [
        {54: None},
        {54: 0},
        {54: 99},
        {54: 7},
        {2: None},
        {40: None},
        {10: 1, 13: 1},
    ]
    overrides += [
        dict.fromkeys(range(10, 14), 2),
        dict.fromkeys(range(14, 54), 0),
        {0: 2**31 - 1},
    ]
    rows = [_random_plot(rng) for _ in range(160)] + [plot] * 90
    rows += [_replace_fields(_random_plot(rng), override) for override in overrides * 3]
    return [(plot_id * 2**33 - 5, *row) for plot_id, row in enumerate(rows)]


def _random_measures(rng: random.Random, cluster_id: int) -> list[float]:
    return [
        3.0 if i == 16 else round(rng.gauss(cluster_id * 40 * (i % 3), 5), 2)
        for i in range(38)
    ]


def connection_lines() -> list[str]:
    rng = random.Random(4)

    def make_fields(cluster_id: int) -> list:
        first, *rest = _random_measures(rng, cluster_id)
        return [first, "tcp", "web", "DONE", *rest, f"kind{cluster_id}."]

    base_row = make_fields(1)
    overrides = [
        {2: ""},
        {1: '"tcp'},
        {41: " Kind1"},
        {41: ""},
        {5: "Infinity"},
        {5: 1e9},
        {0: "x"},
    ]
    return [
        *(_to_csv_line(*make_fields(i % 3)) for i in range(120)),
        *[_to_csv_line(*base_row)] * 60,
        *(_to_csv_line(*_replace_fields(base_row, override)) for override in overrides),
        _to_csv_line(*base_row, ""),
        _to_csv_line(*base_row, *base_row),
        "",
    ]


def net_connections() -> list[tuple]:
    rng = random.Random(5)
    labels = [
        "kind0.",
        "Kind1.",
        "kind2. ",
        None,
        "",
        "\U0001f600.",
        "\uff5e long label." * 3,
    ]
    rows = [(*_random_measures(rng, i % 7), labels[i % 7]) for i in range(210)]
    rows += [rows[0]] * 110
    rows += [
        _replace_fields(rows[1], {4: value})
        for value in (None, math.nan, math.inf, -math.inf, 4e9)
    ]
    rows.append((*[None] * 38, "never complete."))
    timestamps = [
        None if i % 50 == 3 else START_TIME + timedelta(minutes=7 * i)
        for i in range(len(rows))
    ]
    return [
        (i - 2, seen_at, rng.choice(["tcp", "udp", None]), "web", None, *row)
        for i, (seen_at, row) in enumerate(zip(timestamps, rows))
    ]


def _random_play(rng: random.Random) -> tuple[int, int, int]:
    user = HOT_KEY if rng.random() < 0.33 else rng.randrange(30) * 2**35
    artist = HOT_KEY if rng.random() < 0.33 else rng.randrange(-3, 170)
    return user, artist, rng.choice([-1, 0, 1, 1, 2, 9])


def play_lines() -> list[str]:
    rng = random.Random(6)
    return [
        *(" ".join(map(str, _random_play(rng))) for _ in range(300)),
        f"+007 {MAX_ID} 2147483647  ",
        f"7 {MAX_ID} 2147483647",
        "55 3 1",
        "1 2 2147483648",
        "1  2 3",
        " 1 2 3",
        "1\t2\t3",
        "1 2 3.0",
        "1 2 3 4",
        "1 2 \u0663",
        "1 2",
        "",
    ]


def plays() -> list[tuple]:
    rng = random.Random(7)
    rows = [
        (*_random_play(rng), START_TIME + timedelta(hours=rng.randrange(100)))
        for _ in range(900)
    ]
    rows += [(99, artist, 1, START_TIME) for artist in range(-3, 168)]
    rows += [(-MAX_ID, MAX_ID - i, 2**31 - 1, START_TIME) for i in (0, 0, 1)]
    rows += [(user, 1000 + user, 0, START_TIME) for user in range(100, 130)]
    rows += [_replace_fields(rows[0], {position: None}) for position in range(4)]
    return rows + [rows[1]] * 400


def artist_lines() -> list[str]:
    return [
        *(f"{artist}\tArtist {artist}" for artist in range(0, 170, 2)),
        f"{HOT_KEY}\t \x01First\tname\x00 ",
        f"+0{HOT_KEY}\t\xa0Second name\xa0",
        "9\t",
        "11\t \t ",
        "13",
        "15 \tPadded id",
        "x\tNo id",
        f"{MAX_ID + 1}\tToo large",
        "",
    ]


def alias_lines() -> list[str]:
    chain = [f"{alias}\t{alias + 1}" for alias in range(500, 570)]
    cycle = ["20\t21", "21\t22", "22\t20", "23\t20"]
    duplicates = ["30\t2", "+030\t1\tremark", "30\t", "30\tx"]
    hot_key_aliases = [f"{alias}\t{HOT_KEY}" for alias in range(40, 60)]
    return [
        *chain,
        *cycle,
        *duplicates,
        *hot_key_aliases,
        "31\t31",
        "32\t31",
        "\t5",
        "",
        "33",
        "34 35",
    ]


def compared_pairs() -> list[tuple]:
    rng = random.Random(8)
    scores = [0.0, -0.0, 0.1, 0.7, 1.0, 1.0, 1.0, None, math.nan, math.inf, -2.5]
    rows = [
        (*rng.choices([*range(40), None], k=2), rng.choices(scores, k=9), is_match)
        for is_match in [True, False, False, None] * 60
    ]
    ones = [1.0] * 9
    chain = rng.sample(range(1000, 2000), 60)
    rows += [(a, b, ones, True) for a, b in zip(chain, chain[1:])]
    rows += [(MAX_ID, leaf, ones, False) for leaf in range(3000, 3100)]
    rows += [(1, 2, None, True), (4, 5, ones[:6], False), (6, 9, ones * 2, None)]
    return [*rows, (3, 3, ones, True), *[(HOT_KEY, 8, [], False)] * 200]


def make_citation_xml(pmid: str | None, *topics: str) -> str:
    """Build a MedlineCitation XML record with the given PMID and major topics."""
    pmid_xml = "" if pmid is None else f"<PMID>{pmid}</PMID>"
    topics_xml = "".join(
        map('<DescriptorName MajorTopicYN="Y">{}</DescriptorName>\r\n'.format, topics)
    )
    return f'<MedlineCitation Owner="x">{pmid_xml}\n<List>{topics_xml}</List></MedlineCitation>\n'


def citation_files() -> list[tuple]:
    rng = random.Random(9)
    nested_record = (
        "<MedlineCitation xmlns='urn:made-up' x:y='1'><Other><PMID>77</PMID></Other>"
        "<PMID> 5<b>0</b></PMID><PMID>51</PMID>"
        "<DescriptorName MajorTopicYN='&#89;'>CO<sub>2</sub><!-- no --> &amp; <![CDATA[<b>]]>"
        '<DescriptorName MajorTopicYN="Y">Inner\r\n</DescriptorName></DescriptorName>'
        '<DescriptorName MajorTopicYN="y">a</DescriptorName><DescriptorName>b</DescriptorName>'
        '<DescriptorName MajorTopicYN="Y ">c</DescriptorName><DescriptorName MajorTopicYN="Y"/>'
        '<QualifierName MajorTopicYN="Y">d</QualifierName></MedlineCitation>'
    )
    many_topics_record = make_citation_xml("64", *(f"Many {i}" for i in range(150)))
    xml_texts = [
        "<MedlineCitationSet>"
        + make_citation_xml("1", "Old", "Hot")
        + nested_record
        + "</MedlineCitationSet>",
        None,
        "".join(
            make_citation_xml(str(i % 25), "Hot", *rng.sample("ABCDEFGH", i % 4))
            for i in range(2, 60)
        ),
        "",
        make_citation_xml("60", "Bare & broken")
        + make_citation_xml(None, "Isle", "\U0001f600", "\uff5e", "Isle"),
        "<MedlineCitation><PMID>61</PMID></MedlineCitation>"
        + make_citation_xml("", "Alone", ""),
        make_citation_xml("62", "Cut")[:50]
        + make_citation_xml("63", "Swallowed")
        + make_citation_xml("1", "Revised"),
        many_topics_record * 2 + make_citation_xml("2") + make_citation_xml("65")[:-5],
    ]
    return [
        (file_id, f"citations_{file_id}.xml", text)
        for file_id, text in enumerate(xml_texts, 1)
    ]
