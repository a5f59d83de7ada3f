"""Test that single-precision pruning, used to skip exact scoring, never drops a top-k item."""

import numpy as np
import pytest

from gleanery.functions import matrices
from gleanery.functions.matrices import TopLists, update_top_dot_products


def test_upper_bound_on_max_dot_product_is_tight():
    rng = np.random.default_rng(1)
    queries, items = (rng.normal(size=(n, 50)) for n in (2500, 100))
    queries, items = (
        vectors / np.linalg.norm(vectors, axis=1)[:, None]
        for vectors in (queries, items)
    )
    bounds = matrices._product_bounds(queries.astype(np.float32), items)
    slack = bounds - (queries @ items.T).max(axis=1)
    assert 0 < slack.min() and slack.max() < 1e-5


@pytest.mark.parametrize("scale", [1e-23, 1.0, 1e15])
def test_top_k_is_exact_for_nearly_tied_scores(scale):
    rng = np.random.default_rng(2)
    queries = rng.normal(size=(40, 50)) * scale
    items = np.tile(rng.normal(size=(30, 50)), (60, 1)) * rng.normal(
        scale, scale / 1e7, (1800, 50)
    )
    top_k = update_top_dot_products(
        queries, np.arange(1800), items, TopLists.empty(40, 5)
    )
    exact_scores = (queries @ items.T).astype(np.float32)
    assert (
        top_k.ids.tolist() == np.argsort(-exact_scores, kind="stable")[:, :5].tolist()
    )
