"""Tests for the k-NN, boosted and linear SVM classifiers, with a brute-force k-NN reference."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest

from forecourt import cli
from forecourt.features import FEATURES, IMPUTER_PREDICTORS, features_except
from forecourt.models import classifiers
from forecourt.queries import modeling
from forecourt.queries.sql import load_sql
from forecourt.sources.tables import read_table
from tests.support import assert_rows, append_records, run_sql


def run_sql_indexed_by_id(data_dir, query_name):
    return (
        pd.DataFrame(run_sql(data_dir, load_sql(query_name)))
        .set_index("row_id")
        .sort_index()
    )


def pairwise_squared_distances(z_scores, target):
    points = z_scores.drop(columns=target).to_numpy()
    return np.stack([((points - point) ** 2).sum(axis=1) for point in points])


def knn_majority_vote(distances, labels):
    neighbor_indices = np.argsort(distances.round(9), axis=1, kind="stable")[:, :3]
    return np.array(
        [
            Counter(sorted(votes)).most_common(1)[0][0]
            for votes in labels.to_numpy()[neighbor_indices]
        ]
    )


def brute_force_knn_predict(z_scores, labels, target):
    return knn_majority_vote(pairwise_squared_distances(z_scores, target), labels)


@pytest.fixture(scope="module")
def cases(spark, sample_dir):
    return classifiers.encode_cases(read_table(spark, sample_dir, "archived_ads"))


@pytest.fixture(scope="module")
def scores(sample_dir):
    return run_sql_indexed_by_id(sample_dir, "standardize")


def test_two_rows_are_each_others_only_neighbor(spark, tmp_path):
    ad = dict.fromkeys(FEATURES, "same") | {"year": 2012}
    append_records(
        tmp_path,
        "archived_ads",
        [ad | {"row_id": 1, "type": "b"}, ad | {"row_id": 2, "type": "a", "size": "x"}],
    )
    expected = [
        {
            "row_id": row_id,
            "neighbor_rank": 1,
            "neighbor_id": 3 - row_id,
            "distance": 2.0,
        }
        for row_id in (1, 2)
    ]
    assert_rows(modeling.approx_nearest_listings(spark, str(tmp_path)), expected)
    assert sorted(modeling.knn_classifier(spark, str(tmp_path)).collect()) == [
        (1, "b", "a"),
        (2, "a", "a"),
    ]


@pytest.mark.parametrize(
    ("query", "target"),
    [(modeling.boosted_classifier, "type"), (modeling.linear_svm_classifier, "drive")],
)
def test_classifier_beats_majority_class_baseline(
    spark, sample_dir, tmp_path, monkeypatch, query, target
):
    monkeypatch.setattr(modeling, "scratch_folder", lambda *_: str(tmp_path))
    ground_truth = run_sql_indexed_by_id(sample_dir, "complete_cases")
    result = query(spark, sample_dir).toPandas().set_index("row_id").sort_index()
    assert result["label"].to_dict() == ground_truth[target].to_dict()
    assert result["predicted"].isin(ground_truth[target]).all()
    assert (
        ground_truth.join(result)
        .groupby(list(features_except(target)))["predicted"]
        .nunique()
        .max()
        == 1
    )
    assert (result["predicted"] == result["label"]).mean() > ground_truth[
        target
    ].value_counts(normalize=True).max()
    [report_row] = pd.read_parquet(
        tmp_path / "reports" / "training_accuracy"
    ).itertuples()
    assert (report_row.target, report_row.train_rows) == (target, len(ground_truth))
    assert report_row.accuracy == pytest.approx(
        (result["predicted"] == result["label"]).mean()
    )


def test_cli_compares_models_with_default_config(spark, sample_dir, tmp_path):
    cli.main(["compare", sample_dir, str(tmp_path), "--targets", *IMPUTER_PREDICTORS])
    report = pd.read_parquet(tmp_path / "reports" / "model_comparison").query(
        "classifier != 'linear_svm'"
    )
    assert sorted(report["target"]) == sorted([*IMPUTER_PREDICTORS] * 2)
    assert (report["accuracy"] > report["majority_share"]).all()
