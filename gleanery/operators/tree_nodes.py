"""Load the nodes of a decision tree that is small enough to inspect manually."""

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import SparkSession

NODE_SCHEMA = (
    "path string, feature int, threshold double, left_categories array<int>, "
    "class_counts array<bigint>, prediction int"
)


class Node(NamedTuple):
    """A decision tree node whose ``path`` lists the ``L``/``R`` branches taken from the root.

    A row goes left if its ``feature`` is at most ``threshold`` or is in ``left_categories``.
    All three fields are ``None`` for a leaf.
    """

    path: str
    feature: int | None
    threshold: float | None
    left_categories: list[int] | None
    class_counts: list[int]
    prediction: int


def read_nodes(spark: SparkSession, model_path: str) -> list[Node]:
    """Read a saved tree and return its nodes in preorder (node, left subtree, right subtree)."""
    nodes_by_id = {
        node.id: node for node in spark.read.parquet(f"{model_path}/data").collect()
    }

    def traverse(node_id: int, path: str) -> Iterator[Node]:
        node = nodes_by_id[node_id]
        counts = [round(count) for count in node.impurityStats]
        feature, split_values, n_categories = node.split
        if node.leftChild < 0:
            split_rule = (None, None, None)
        elif n_categories < 0:
            split_rule = (feature, split_values[0], None)
        else:
            split_rule = (feature, None, sorted(map(int, split_values)))
        yield Node(path, *split_rule, counts, counts.index(max(counts)))
        if node.leftChild >= 0:
            yield from traverse(node.leftChild, f"{path}L")
            yield from traverse(node.rightChild, f"{path}R")

    return list(traverse(0, ""))
