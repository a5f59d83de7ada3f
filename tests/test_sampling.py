"""Test the determinism and correctness of dataset splits and negative sampling."""

import math
from collections import Counter
from statistics import fmean

import pytest
from gleanery.operators.splits import assign_folds, refit_set, split_rows
from gleanery.plans import listening, listening_sql
from tests.support import run_sql, to_sorted_tuples, unit_hash


def test_split_assignment_depends_only_on_key(spark):
    hashes = {key: unit_hash(key) for key in range(-50, 500)}
    split_names = ["train", "validation", "test"]
    expected = [
        (key, split_names[(u >= 0.8) + (u >= 0.9)], int(3 * u))
        for key, u in hashes.items()
    ]
    split_df = assign_folds(
        split_rows(spark.range(-50, 500, numPartitions=7), ["id"]), ["id"], 3
    )
    assert to_sorted_tuples(split_df) == expected
    assert refit_set(split_df.union(split_df)).count() == 2 * sum(
        u < 0.9 for u in hashes.values()
    )


def test_negative_samples_are_uniform_across_artists(spark, sample_dir):
    negatives = to_sorted_tuples(listening.sample_negative_artists(spark, sample_dir))
    held_out_rows = to_sorted_tuples(run_sql(sample_dir, listening_sql.HELD_OUT_LISTS))
    held_out = {user: set(artists) for user, artists, *_ in held_out_rows}
    assert Counter(user for user, *_ in negatives) == {
        user: len(artists) for user, artists in held_out.items()
    }
    assert not any(artist in held_out[user] for user, _, artist in negatives)
    expected = (
        len(negatives) / run_sql(sample_dir, listening_sql.ARTIST_RANKING).num_rows
    )
    assert (
        max(Counter(artist for *_, artist in negatives).values())
        <= expected + 6 + 6 * expected**0.5
    )


def test_sampled_mean_auc_is_close_to_exact(spark, sample_dir):
    exact = [
        row.auc for row in listening.popularity_user_auc(spark, sample_dir).collect()
    ]
    n_users, estimate = listening.popularity_mean_auc(spark, sample_dir).first()
    assert n_users == len(exact)
    assert estimate == pytest.approx(fmean(exact), abs=1 / math.sqrt(n_users))


def test_mean_auc_is_null_without_ratings(spark, empty_dir):
    assert to_sorted_tuples(listening.popularity_mean_auc(spark, empty_dir)) == [
        (0, None)
    ]
