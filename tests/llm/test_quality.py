import numpy as np
import pyarrow as pa
import pytest

from kerbline.llm.additive import BoostingParams, fit_additive_model
from kerbline.llm.quality import (
    BYTE_CLASSES,
    FEATURES,
    score_quality,
    extract_text_features,
    train_quality_model,
)
from kerbline.llm.queries import quality_scores, read_training_labels
from tests.llm.brute import compute_quality_metrics
from tests.llm.corpus import (
    make_docs_df,
    held_out_f1,
    is_held_out,
    read_table_rows,
    drop_clashing_columns,
)
from tests.support import assert_same_rows, make_df, collect_rows


def test_detects_low_quality_documents_in_held_out_set(spark, medium):
    scores = collect_rows(quality_scores(spark, medium))
    assert len(scores) == len(read_table_rows(medium, "documents"))
    assert all(row["predicted"] == (row["score"] >= 0.3) for row in scores)
    assert (
        held_out_f1(scores, read_table_rows(medium, "labels"), "quality", positive=0)
        > 0.97
    )


def test_scores_match_pure_python_reference(spark, small):
    docs_df = spark.read.parquet(f"{small}/documents.parquet")
    model = train_quality_model(docs_df, read_training_labels(spark, small, "quality"))
    expected = [
        {
            "doc_id": row["doc_id"],
            "score": compute_quality_metrics(row["text"], model, BYTE_CLASSES.values()),
        }
        for row in read_table_rows(small, "documents")
    ]
    assert_same_rows(quality_scores(spark, small).select("doc_id", "score"), expected)


def test_training_labels_exclude_held_out_documents(spark, small):
    training_ids = {
        row["doc_id"]
        for row in collect_rows(read_training_labels(spark, small, "quality"))
    }
    assert training_ids == {
        row["doc_id"]
        for row in read_table_rows(small, "labels")
        if not is_held_out(row["doc_id"])
    }


def test_text_features_are_independent_of_adjacent_rows():
    features = extract_text_features(pa.array(["go", "", "go go GO!!\n42 ###", "###"]))
    actual = dict(zip(FEATURES, features[2]))
    expected = {
        "lower_case": 4 / 17,
        "line_feeds": 1 / 17,
        "symbols": 3 / 17,
        "log_words": np.log(6),
    }
    expected |= {
        "short_words": 0.8,
        "stuttered_words": 0.2,
        "distinct_words": 0.8,
        "commonest_word": 0.4,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)
    assert not features[1].any()


@pytest.mark.parametrize(("pairs", "least", "most"), [(0, 0.4, 0.65), (1, 0.95, 1)])
def test_learning_feature_interaction_requires_pairwise_term(pairs, least, most):
    features = np.random.default_rng(0).normal(size=(4000, 4))
    labels = (features[:, 1] * features[:, 3] > 0).astype(int)
    model = fit_additive_model(
        features[:3000], labels[:3000], BoostingParams(pairs=pairs)
    )
    assert (
        least
        < np.mean((model.probabilities(features[3000:]) > 0.5) == labels[3000:])
        <= most
    )
    assert [term for term in model.tables if len(term) == 2] == [(1, 3)][:pairs]


def test_handles_edge_cases(spark, edge_rows):
    doc_labels = [(1, 1), (6, 1), (6, 1), (7, None), (8, 0), (None, 0), (404, 0)]
    labels_df = make_df(
        spark,
        [{"doc_id": doc_id, "label": label} for doc_id, label in doc_labels],
        "doc_id long, label int",
    )
    docs_df = make_docs_df(spark, edge_rows, clashing=True)
    scored_rows = drop_clashing_columns(
        collect_rows(score_quality(docs_df, train_quality_model(docs_df, labels_df))),
        "quality",
    )
    scores = {row["text"]: row["quality"] for row in scored_rows}
    assert_same_rows(
        scored_rows, [row | {"quality": scores[row["text"] or ""]} for row in edge_rows]
    )
    assert all(0 <= score <= 1 for score in scores.values())


def test_empty_training_set_yields_uniform_probabilities():
    model = fit_additive_model(np.zeros((0, len(FEATURES))), np.zeros(0))
    assert model.probabilities(
        extract_text_features(pa.array(["", "some text"]))
    ).tolist() == [0.5, 0.5]
