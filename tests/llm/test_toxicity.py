"""Test the toxicity classifier on held-out rows, misspellings and edge cases."""

import numpy as np
import pyarrow as pa
import pytest

from gleanery.llm import queries
from gleanery.llm.subword_model import subword_bags, hash_subwords
from gleanery.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from gleanery.runtime.frames import create_small_df
from tests.llm.corpus import (
    assert_extra_columns_unchanged,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import read_rows, to_sorted_tuples

# Made-up insults used as toxic terms.
INSULTS = ["snivelwretch", "quaxhound", "zorblewit"]
LABELS = "doc_id bigint, toxic int"


def examples():
    toxic_texts = [
        f"{generate_text(i, 30)} {INSULTS[i % 3]}, {generate_text(-i, 9)}"
        for i in range(1, 41)
    ]
    texts = [*toxic_texts, *(generate_text(i, 40) for i in range(41, 161))]
    return list(enumerate(texts)), [(i, int(i < 40)) for i in range(160)]


@pytest.fixture(scope="module")
def model(spark):
    rows, labels = examples()
    edge_case_labels = [
        (None, 1),
        (0, None),
        (50, 7),
        (-1, 0),
        (-7, 0),
        (-7, 0),
        (12345, 1),
    ]
    docs_df = documents(
        spark, rows + make_edge_case_rows(), ["label", "digest", "toxic"]
    )
    return fit_toxicity(
        docs_df, create_small_df(spark, labels + edge_case_labels, LABELS)
    )


def test_detects_unseen_misspellings_from_ngrams(spark, model):
    misspellings = ["snivelwrretch", "QUAXHOUNDS!", "z0rblewit", "megazorblewit"]
    texts = [
        f"{generate_text(word, 15)} {word}"
        for word in [*misspellings, "harmless", "kindly"]
    ]
    scored_df = score_toxicity(documents(spark, enumerate(texts)), model)
    assert [
        row[1] for row in to_sorted_tuples(scored_df.select("doc_id", "predicted"))
    ] == [1, 1, 1, 1, 0, 0]


def test_score_is_softmax_of_mean_subword_embedding(model):
    words = [*generate_text("mean", 60).split(), "quaxhound"]
    embeddings = dict(zip(model.buckets, model.embeddings))
    buckets = [
        b
        for word in words
        for _, bucket_ids in hash_subwords(pa.array([word]))
        for b in bucket_ids
    ]
    mean_embedding = sum(embeddings.get(bucket, 0) for bucket in buckets) / len(buckets)
    exp_logits = np.exp(mean_embedding @ model.weights + model.bias)
    bags = subword_bags(pa.array([" ".join(words)]), model.buckets)
    assert model.probabilities(bags, 1)[0] == pytest.approx(
        exp_logits / exp_logits.sum()
    )


def test_edge_case_scores_depend_only_on_full_text(spark, model):
    toxic_suffix_row = (0, f"{generate_text('long', 170_000)} {'zorblewit ' * 9000}")
    docs_df = documents(
        spark, [*make_edge_case_rows(), toxic_suffix_row], ["score", "predicted"]
    )
    rows = score_toxicity(docs_df, model).collect()
    assert len(rows) == len(make_edge_case_rows()) + 1 and all(
        0 <= row.score <= 1 for row in rows
    )
    assert [row.doc_id for row in rows if row.predicted] == [0]
    assert len({row.score for row in rows if not (row.text or "").strip()}) == 1
    assert_extra_columns_unchanged(rows)
    assert to_sorted_tuples(drop_toxic(docs_df, model).select("score")) == [
        ("extra",)
    ] * len(make_edge_case_rows())


def test_fit_with_sample_limit_is_independent_of_partitioning(spark, large_spark):
    rows, labels = examples()
    first_model, second_model = (
        fit_toxicity(
            documents(session, train_rows), create_small_df(session, labels, LABELS), 20
        )
        for session, train_rows in ((spark, rows), (large_spark, rows[::-1]))
    )
    assert all(np.array_equal(a, b) for a, b in zip(first_model, second_model))


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(1, 0)], 0), ([(1, 1)], 1)])
def test_scores_are_constant_with_fewer_than_two_classes(spark, labels, score):
    docs_df = documents(spark, [(1, "some words"), (2, None)])
    fitted_model = fit_toxicity(docs_df, create_small_df(spark, labels, LABELS))
    scores = [row.score for row in score_toxicity(docs_df, fitted_model).collect()]
    assert scores == pytest.approx([score] * 2, abs=0.01)
    assert score_toxicity(documents(spark, []), fitted_model).isEmpty()


def test_held_out_recall_and_false_positive_rate_meet_thresholds(spark, sample_dir):
    labels = {row["doc_id"]: row["toxic"] for row in read_rows(sample_dir, "labels")}
    rows = queries.toxicity_scores(spark, sample_dir).filter("held_out").collect()
    pairs = [
        (labels[row.doc_id], row.predicted) for row in rows if row.doc_id in labels
    ]
    assert np.mean([predicted for label, predicted in pairs if label]) >= 0.75
    assert np.mean([predicted for label, predicted in pairs if not label]) <= 0.02
