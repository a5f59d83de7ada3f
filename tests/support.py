"""Shared test helpers."""

import hashlib
import math
from collections import defaultdict
from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL over views of the tables in a data directory."""
    with duckdb.connect() as conn:
        for table_path in Path(data_dir).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        return pa.table(conn.sql(sql))


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a Parquet table from a data directory as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def to_sorted_tuples(rows: DataFrame | pa.Table | Iterable) -> list[tuple]:
    """Convert a DataFrame, Arrow table or iterable of rows to a sorted list of tuples."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*rows.to_pydict().values())
    return sorted(map(tuple, rows), key=_sort_key)


def _sort_key(value) -> tuple:
    if isinstance(value, (list, tuple)):
        return (1, [_sort_key(item) for item in value])
    if isinstance(value, float):
        return (1, float(f"{value:.9e}"))
    return (0,) if value is None else (1, value)


def _is_close(left, right) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual, expected) -> None:
    """Assert that two results match, ignoring row order and floating-point rounding error."""
    actual = to_sorted_tuples(actual)
    expected = to_sorted_tuples(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or _is_close(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def unit_hash(*keys) -> float:
    """Hash the keys to the value in [0, 1) used to assign a row to a split."""
    text = ":".join(map(str, (42, *keys)))
    return int(hashlib.md5(text.encode()).hexdigest()[:8], 16) / 2**32


def write_files(directory: Path, files: dict[str, str]) -> str:
    """Write text files to a directory and return its path."""
    directory.mkdir(parents=True, exist_ok=True)
    for name, text in files.items():
        (directory / name).write_bytes(text.encode())
    return str(directory)


def read_text_lines(directory: Path) -> list[str]:
    """Read the lines of all part files in a directory, ordered by file name."""
    return "".join(
        part.read_text() for part in sorted(directory.glob("part-*"))
    ).splitlines()


def submit_concurrently(job: Callable, items: Iterable) -> dict[object, Future]:
    """Run slow Spark jobs concurrently, returning a future per item to isolate test failures."""
    with ThreadPoolExecutor(5) as pool:
        return {item: pool.submit(job, item) for item in items}


def find_components(edges: Iterable[tuple]) -> dict:
    """Map each non-isolated node to the minimum node ID and size of its connected component."""
    components: dict = {}
    for a, b in edges:
        if a != b:
            smaller, larger = sorted(
                (components.setdefault(node, {node}) for node in (a, b)), key=len
            )
            if smaller is not larger:
                larger |= smaller
                components.update(dict.fromkeys(smaller, larger))
    labels = {id(nodes): nodes for nodes in components.values()}
    labels = {key: (min(nodes), len(nodes)) for key, nodes in labels.items()}
    return {node: labels[id(nodes)] for node, nodes in components.items()}


def build_adjacency(edges: Iterable[tuple]) -> dict[object, set]:
    """Build an undirected adjacency map in which unknown nodes default to an empty set."""
    adjacency = defaultdict(set)
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    return adjacency


def compute_mean_path_lengths(edges: Iterable[tuple]) -> dict:
    """Map each non-isolated node to (count of other reachable nodes, mean shortest path length)."""
    adjacency, path_stats = build_adjacency(edges), {}
    for source in adjacency:
        distances, queue = {source: 0}, [source]
        for node in queue:
            unvisited = adjacency[node].difference(distances)
            distances.update(dict.fromkeys(unvisited, distances[node] + 1))
            queue.extend(unvisited)
        path_stats[source] = (
            len(distances) - 1,
            sum(distances.values()) / (len(distances) - 1),
        )
    return path_stats


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
