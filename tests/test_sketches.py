"""Test that approximate queries match exact results within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from gleanery.plans import listening_sql
from gleanery.plans.cover import approx_cover_bins
from gleanery.plans.listening import approx_artist_listeners, approx_frequent_artists
from gleanery.plans.traffic import PERCENTS, approx_connection_quantiles
from gleanery.sources.tables import CONNECTION_MEASURES, PLOT_MEASURES
from tests.support import read_rows, run_sql, submit_concurrently, to_sorted_tuples

QUERIES = (
    approx_artist_listeners,
    approx_frequent_artists,
    approx_connection_quantiles,
    approx_cover_bins,
)


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, data_dir):
    return submit_concurrently(
        lambda query: to_sorted_tuples(query(spark, data_dir)), QUERIES
    )


def is_within_rank_error(values, estimate, quantile, error):
    left_rank = bisect_left(values, estimate)
    right_rank = bisect_right(values, estimate)
    min_rank = (quantile - error) * len(values) - 1
    max_rank = (quantile + error) * len(values) + 1
    return left_rank < right_rank and left_rank <= max_rank and right_rank >= min_rank


def test_approx_listener_counts_within_tolerance(results, data_dir):
    union_sql = (
        f"({listening_sql.RATINGS}) UNION ALL ({listening_sql.DELIVERED_RATINGS})"
    )
    sql = f"SELECT artist_id, count(*), count(DISTINCT user_id) FROM ({union_sql}) GROUP BY 1"
    exact = to_sorted_tuples(run_sql(data_dir, sql))
    estimates = results[approx_artist_listeners].result()
    assert [row[:2] for row in estimates] == [row[:2] for row in exact]
    assert [row[2] for row in estimates] == pytest.approx(
        [row[2] for row in exact], rel=0.05
    )


def test_approx_frequent_artists_within_tolerance(results, data_dir):
    counts = Counter(run_sql(data_dir, listening_sql.RATINGS)["artist_id"].to_pylist())
    n = counts.total()
    estimates = results[approx_frequent_artists].result()
    assert {row[0] for row in estimates} >= {
        key for key in counts if counts[key] >= 0.005 * n
    }
    for artist, estimate, total in estimates:
        assert total == n
        assert counts[artist] >= 0.004 * n
        assert abs(estimate - counts[artist]) <= 0.001 * n


def test_approx_quantiles_within_rank_error(results, data_dir):
    values = defaultdict(list)
    for row in read_rows(data_dir, "net_connections"):
        for feature, name in enumerate(CONNECTION_MEASURES):
            if None not in (row["protocol"], row[name]) and math.isfinite(row[name]):
                values[row["protocol"], feature].append(row[name])
    estimates = results[approx_connection_quantiles].result()
    assert [row[:3] for row in estimates] == [
        (*key, p) for key in sorted(values) for p in PERCENTS
    ]
    for protocol, feature, percentile, n, estimate in estimates:
        sorted_values = sorted(values[protocol, feature])
        assert n == len(sorted_values)
        assert is_within_rank_error(sorted_values, estimate, percentile / 100, 0.001)


def test_approx_bins_have_exact_counts_and_edges_within_rank_error(results, data_dir):
    plots = read_rows(data_dir, "cover_plots")
    plots = [
        plot
        for plot in plots
        if None not in plot.values() and 1 <= plot["cover_type"] <= 7
    ]
    bins = results[approx_cover_bins].result()
    assert bool(bins) == bool(plots)
    for feature, name in enumerate(PLOT_MEASURES if plots else ()):
        _, bin_ids, edges, counts = zip(*(row for row in bins if row[0] == feature))
        values = sorted(plot[name] for plot in plots)
        assert bin_ids == tuple(range(min(100, len(bin_ids))))
        assert list(edges) == sorted(set(edges)) and edges[-1] == values[-1]
        exact = Counter(
            (bisect_left(edges, plot[name]), plot["cover_type"]) for plot in plots
        )
        assert list(counts) == [
            [exact[bin_id, cover_type] for cover_type in range(1, 8)]
            for bin_id in bin_ids
        ]
        for percentile in range(1, 100):
            assert any(
                is_within_rank_error(values, edge, percentile / 100, 0.002)
                for edge in edges
            )
