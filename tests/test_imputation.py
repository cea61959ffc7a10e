"""Test that imputation fills only the cohorts' missing values, plausibly, and leaves other data unchanged."""

import math
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from forecourt.features import FEATURES, IMPUTER_PREDICTORS, features_except
from forecourt.models.trees import BoostingConfig
from forecourt.operators import imputation
from forecourt.plans import impute
from forecourt.queries import modeling
from forecourt.queries.sql import load_sql
from forecourt.runtime import create_local_table
from forecourt.sources.tables import read_table
from forecourt.streaming.listings import stream_impute_listings
from tests.support import assert_rows, append_records, records, run_sql, stored


def get_single_missing_column(ad):
    missing_columns = [
        name for name in features_except("condition") if ad[name] is None
    ]
    return (
        missing_columns[0]
        if len(missing_columns) == 1 and missing_columns[0] in IMPUTER_PREDICTORS
        else None
    )


def predict(models, target, ad):
    return (
        models[target]
        .predict(pa.RecordBatch.from_pylist([{name: ad[name] for name in FEATURES}]))[0]
        .as_py()
    )


def impute_ad(models, ad):
    target = get_single_missing_column(ad)
    return ad | {target: predict(models, target, ad)} if target else ad


def training_accuracy(models, cases):
    batch = pa.RecordBatch.from_pandas(cases)
    return [
        {
            "target": target,
            "train_rows": len(cases),
            "classes": cases[target].nunique(),
            "majority_share": float(cases[target].value_counts(normalize=True).max()),
            "accuracy": float(
                (np.asarray(model.predict(batch)) == cases[target]).mean()
            ),
        }
        for target, model in models.items()
    ]


@pytest.fixture(scope="module")
def trained(spark, sample_dir, tmp_path_factory):
    """Train the imputers on the sample data and return their output directory."""
    output_dir = str(tmp_path_factory.mktemp("trained"))
    impute.train_imputers(spark, sample_dir, output_dir)
    return output_dir


@pytest.fixture(scope="module")
def models(spark, trained):
    return impute.load_imputers(
        spark, impute.find_latest_imputers(spark, trained)
    ).models


@pytest.fixture(scope="module")
def cases(sample_dir):
    return pd.DataFrame(run_sql(sample_dir, load_sql("complete_cases")))


@pytest.fixture
def ads(spark, sample_dir):
    return read_table(spark, sample_dir, "archived_ads")


def test_predictions_cover_cohorts_and_agree_with_make_model_mode(
    ads, sample_dir, models, cases
):
    predictions = records(imputation.predict_missing_values(ads, models))

    ads_by_id = {
        ad["row_id"]: ad
        for ad in stored(sample_dir, "archived_ads")
        if get_single_missing_column(ad)
    }
    assert sorted((row["row_id"], row["target"]) for row in predictions) == sorted(
        (row_id, get_single_missing_column(ad)) for row_id, ad in ads_by_id.items()
    )
    for target in IMPUTER_PREDICTORS:
        rows = [row for row in predictions if row["target"] == target]
        assert all(row["classes"] == sorted(cases[target].unique()) for row in rows)
        assert all(
            row["predicted"] == row["classes"][np.argmax(row["scores"])] for row in rows
        )
        group_modes = (
            cases.groupby(["make", "model"])[target]
            .agg(lambda values: values.mode()[0])
            .rename("usual")
        )
        matched_df = pd.DataFrame(
            [ads_by_id[row["row_id"]] | row for row in rows]
        ).merge(group_modes, on=["make", "model"])
        baseline = (matched_df["usual"] == cases[target].mode()[0]).mean()
        assert (matched_df["usual"] == matched_df["predicted"]).mean() > baseline + 0.2


def test_job_writes_imputed_ads_and_reports(spark, sample_dir, models, cases, tmp_path):
    imputed_df = impute.impute_listings(spark, sample_dir, str(tmp_path))

    archived_ads = stored(sample_dir, "archived_ads")
    odometer_by_id = {
        row["row_id"]: row for row in run_sql(sample_dir, load_sql("impute_odometer"))
    }
    expected = []
    for ad in archived_ads:
        hour, _, minute = (ad["time"] or "").partition(":")
        time_fields = {
            "posting_hour": int(hour) if minute else None,
            "posting_min": int(minute) if minute else None,
        }
        expected.append(
            impute_ad(models, ad) | odometer_by_id[ad["row_id"]] | time_fields
        )
    assert_rows(imputed_df, expected)

    reports = {
        path.name: pd.read_parquet(path)
        for path in (tmp_path / "reports").glob("[!_]*")
    }
    expected_counts = {
        "null_profile": 22,
        "cohort_sizes": 9,
        "training_accuracy": 4,
        "feature_importance": 39,
    }
    assert {name: len(reports[name]) for name in expected_counts} == expected_counts
    assert (
        len(reports["condition_importance"]) == 9
        and reports["condition_importance"]["splits"].sum() > 0
    )
    for name in ("null_profile", "cohort_sizes"):
        assert_rows(
            spark.read.parquet(f"{tmp_path}/reports/{name}"),
            run_sql(sample_dir, load_sql(name)),
        )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/reports/training_accuracy"),
        training_accuracy(models, cases),
    )
    assert reports["loss_curves"]["chosen"].sum() == 4
    condition_metrics = reports["condition_model"].iloc[0]
    added_rows = sum(
        bool(get_single_missing_column(ad) and ad["condition"]) for ad in archived_ads
    )
    assert (condition_metrics["train_rows"], condition_metrics["added_rows"]) == (
        len(cases) + added_rows,
        added_rows,
    )
    assert condition_metrics["accuracy"] > condition_metrics["majority_share"]


def test_saved_imputers_score_newly_cleaned_ads(spark, sample_dir, trained, models):
    cohort_ads = [
        ad | {"target": get_single_missing_column(ad)}
        for ad in run_sql(sample_dir, load_sql("clean_listings"))
        if get_single_missing_column(ad)
    ]
    expected = [
        ad | {"predicted": predict(models, ad["target"], ad)} for ad in cohort_ads
    ]
    assert_rows(impute.score_new_listings(spark, sample_dir, trained), expected)


def test_scoring_ignores_partially_saved_imputers(spark, sample_dir, tmp_path):
    (tmp_path / "imputers" / "v000001" / "trees").mkdir(parents=True)
    with pytest.raises(FileNotFoundError, match="train them first"):
        impute.score_new_listings(spark, sample_dir, str(tmp_path))


def test_imputer_trained_alone_matches_jointly_trained_imputer(
    spark, sample_dir, models
):
    expected = [
        impute_ad(models, ad) | {"imputed": get_single_missing_column(ad) == "size"}
        for ad in stored(sample_dir, "archived_ads")
    ]
    assert_rows(modeling.impute_size(spark, sample_dir), expected)


@pytest.fixture
def already_trained(models, cases, monkeypatch):
    """Stub out training to return the models already trained on the sample's complete cases."""

    def fake_train_boosted(rows, predictors, settings):
        assert (rows.count(), settings) == (len(cases), BoostingConfig())
        assert all(
            models[target].predictors == feature_cols
            for target, feature_cols in predictors.items()
        )
        return {target: models[target] for target in predictors}

    monkeypatch.setattr(imputation, "train_boosted", fake_train_boosted)


@pytest.mark.parametrize("target", ["type", "drive", "cylinders"])
def test_each_imputation_query_fills_its_target_column(
    spark, sample_dir, models, already_trained, target
):
    expected = [
        impute_ad(models, ad) | {"imputed": get_single_missing_column(ad) == target}
        for ad in stored(sample_dir, "archived_ads")
    ]
    result_df = getattr(modeling, f"impute_{target}")(spark, sample_dir)
    assert result_df.columns == ["row_id", target, "imputed"]
    assert_rows(result_df, expected)


def test_accuracy_query_reports_training_accuracy_per_imputer(
    spark, sample_dir, models, cases, already_trained
):
    assert_rows(modeling.accuracy(spark, sample_dir), training_accuracy(models, cases))


def test_job_scans_ads_four_times(spark, tiny_dir, tmp_path):
    ads_df = read_table(spark, tiny_dir, "archived_ads")
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    impute.impute_ads(
        ads_df.mapInArrow(count_rows, ads_df.schema),
        str(tmp_path),
        BoostingConfig(max_rounds=1, depth=1),
    )
    assert rows_read.value == 4 * ads_df.count()


def test_chained_imputation_matches_row_by_row_reference(
    ads, sample_dir, models, cases
):
    expected = []
    for ad in stored(sample_dir, "archived_ads"):
        missing_targets = [
            target for target in IMPUTER_PREDICTORS if ad[target] is None
        ]
        if len(missing_targets) < 2 or any(
            ad[name] is None
            for name in features_except(*IMPUTER_PREDICTORS, "condition")
        ):
            continue
        ad |= {target: cases[target].mode()[0] for target in missing_targets} | {
            "gaps": len(missing_targets),
            "passes": 0,
            "settled": False,
        }
        while not ad["settled"] and ad["passes"] < 5:
            previous = dict(ad)
            for target in missing_targets:
                ad[target] = predict(models, target, ad)
            ad |= {"settled": ad == previous, "passes": ad["passes"] + 1}
        expected.append(ad)
    assert_rows(imputation.impute_chained(ads, models), expected)


def test_imputers_beat_baseline_on_holdout_set(
    spark, sample_dir, cases, tmp_path, monkeypatch
):
    monkeypatch.setattr(modeling, "scratch_folder", lambda *_: str(tmp_path))
    backtest_df = modeling.imputation_backtest(spark, sample_dir)
    monkeypatch.setattr(imputation, "backtest", lambda ads: backtest_df)
    class_report = (
        modeling.imputation_class_report(spark, sample_dir)
        .toPandas()
        .query("actual_ads > 0")
    )
    accuracy_report = pd.read_parquet(
        tmp_path / "reports" / "backtest_accuracy"
    ).set_index("target")
    results = backtest_df.toPandas().set_index("row_id")
    holdout_df = cases[cases["row_id"] % 5 == 0].set_index("row_id")
    train_df = cases[cases["row_id"] % 5 != 0]
    for target in IMPUTER_PREDICTORS:
        rows = results[results["target"] == target]
        assert rows["actual"].to_dict() == holdout_df[target].to_dict()
        assert set(rows["baseline"]) == {train_df[target].mode()[0]}
        assert (rows["predicted"] == rows["actual"]).mean() > (
            rows["baseline"] == rows["actual"]
        ).mean() + 0.2
        is_correct = rows["predicted"] == rows["actual"]
        assert accuracy_report.loc[target, "accuracy"] == pytest.approx(
            is_correct.mean()
        )
        recalls = class_report[class_report["target"] == target].set_index("value")[
            "recall"
        ]
        assert recalls.to_dict() == pytest.approx(
            is_correct.groupby(rows["actual"]).mean().to_dict()
        )


def test_class_report_counts_false_positives_and_false_negatives(spark):
    pairs = [
        ("van", "van"),
        ("van", "van"),
        ("bus", "van"),
        ("van", "suv"),
        ("bus", None),
    ]
    results_df = create_local_table(
        spark,
        [("type", *pair) for pair in pairs],
        "target string, actual string, predicted string",
    )
    assert sorted(imputation.backtest_by_class(results_df).collect()) == [
        ("type", "bus", 2, 0, 0, None, 0.0),
        ("type", "suv", 0, 1, 0, 0.0, None),
        ("type", "van", 3, 3, 2, 2 / 3, 2 / 3),
    ]


def test_best_round_log_loss_is_below_class_entropy(spark, sample_dir, cases):
    loss_curve = sorted(modeling.select_boosting_rounds(spark, sample_dir).collect())
    [best_round] = [row for row in loss_curve if row.chosen]
    assert [row.round_no for row in loss_curve] == list(
        range(1, best_round.round_no + 51)
    )
    assert best_round == min(loss_curve, key=lambda row: row.log_loss)
    assert best_round.log_loss < -sum(
        share * math.log(share) for share in cases["drive"].value_counts(normalize=True)
    )


def test_restarted_stream_reuses_initial_models(spark, tiny_dir, tmp_path):
    archived_ads = stored(tiny_dir, "archived_ads")
    source = tmp_path / "source"
    output = tmp_path / "output"
    run_stream = partial(stream_impute_listings, spark, str(source), str(output))
    append_records(source, "archived_ads", archived_ads[::2])
    run_stream()
    append_records(source, "archived_ads", archived_ads[1::2])

    imputed_df = run_stream()

    [version_dir] = (output / "imputed_ads" / "imputers").iterdir()
    initial_models = impute.load_imputers(spark, str(version_dir)).models
    assert_rows(
        imputed_df.select("row_id", *FEATURES),
        [impute_ad(initial_models, ad) for ad in archived_ads],
    )


def test_missing_values_stay_null_without_complete_cases(spark, tiny_dir, tmp_path):
    archived_ads = [
        ad | {"condition": None, "odometer": None}
        for ad in stored(tiny_dir, "archived_ads")
    ]
    append_records(tmp_path, "archived_ads", archived_ads)
    data_dir = str(tmp_path)

    assert_rows(
        modeling.impute_listings(spark, data_dir).select(
            "row_id", "odometer", *FEATURES
        ),
        archived_ads,
    )
    assert modeling.evaluate_condition(spark, data_dir).collect() == [
        (0, 0, 0, None, None)
    ]
    assert [
        row.splits for row in modeling.feature_importance(spark, data_dir).collect()
    ] == [0] * 39
    for query in (
        modeling.predict_missing_attributes,
        modeling.impute_chained,
        modeling.select_boosting_rounds,
    ):
        assert query(spark, data_dir).collect() == []
