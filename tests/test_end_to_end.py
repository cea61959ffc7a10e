"""End-to-end tests for the extract, clean and impute stages, including resuming a partial run."""

import os

import pytest

from forecourt import cli
from forecourt.features import IMPUTER_PREDICTORS
from forecourt.models.trees import BoostingConfig
from forecourt.plans import end_to_end
from forecourt.queries import cleaning
from forecourt.queries.sql import load_sql
from forecourt.rules import CORRECTED_RULES
from forecourt.schemas import CLEANED_ADS, FINAL_ADS, RAW_ADS
from forecourt.sources.csv_folders import read_csv
from forecourt.sources.tables import read_table
from tests.brute_force.crawl import Crawl
from tests.brute_force.exports import cast_field
from tests.support import assert_rows, append_records, records, run_sql, stored


@pytest.fixture(scope="module")
def finished(spark, tiny_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("run")
    cli.main(["run", tiny_dir, str(output_dir)])
    return output_dir


@pytest.fixture
def stages_run(monkeypatch):
    stage_names = []
    original_run_stage = end_to_end.run_stage

    def run_stage_spy(spark, source, output, stage, rules):
        stage_names.append(stage)
        return original_run_stage(spark, source, output, stage, rules)

    monkeypatch.setattr(end_to_end, "run_stage", run_stage_spy)
    return stage_names


def test_final_ads_match_extracted_ads_after_cleaning_and_imputation(
    spark, tiny_dir, finished, tmp_path
):
    extracted = Crawl(tiny_dir).extract_listings()
    raw_ads = [
        {
            name: None if ad[name] is None else cast_field(name, str(ad[name]))
            for name in RAW_ADS
        }
        for ad in extracted
    ]
    append_records(tmp_path, "raw_ads", raw_ads)
    append_records(tmp_path, "vehicle_catalog", stored(tiny_dir, "vehicle_catalog"))
    append_records(
        tmp_path, "archived_ads", run_sql(tmp_path, load_sql("clean_listings"))
    )
    expected = {ad["row_id"]: ad for ad in stored(tmp_path, "archived_ads")}
    for imputed_row in run_sql(tmp_path, load_sql("impute_odometer")):
        expected[imputed_row["row_id"]] |= imputed_row

    final_df = read_csv(spark, f"{finished}/final_ads", FINAL_ADS)

    ads_by_id = {ad["row_id"]: ad for ad in records(final_df)}
    complete_cases = run_sql(tmp_path, load_sql("complete_cases"))
    missing_cells = [
        row.values()
        for row in run_sql(tmp_path, load_sql("imputation_cohorts"))
        if row["target"] in IMPUTER_PREDICTORS
    ]
    assert missing_cells
    for row_id, target in missing_cells:
        assert ads_by_id[row_id][target] in {case[target] for case in complete_cases}
        expected[row_id][target] = ads_by_id[row_id][target]
    assert_rows(final_df.drop("posting_hour", "posting_min"), expected.values())


def test_rerun_skips_completed_stages(spark, tiny_dir, finished, stages_run):
    end_to_end.pages_to_final_listings(spark, tiny_dir, str(finished))
    assert stages_run == []


def test_incomplete_stage_and_downstream_stages_are_rerun(
    spark, tiny_dir, finished, stages_run
):
    expected = records(read_csv(spark, f"{finished}/final_ads", FINAL_ADS))
    os.remove(finished / "cleaned_ads" / "_SUCCESS")
    # Simulate a truncated part file left behind by a killed task.
    (finished / "cleaned_ads" / "part-99999-cut.csv").write_text('row_id\n1,"cut')

    assert_rows(
        end_to_end.pages_to_final_listings(spark, tiny_dir, str(finished)), expected
    )
    assert stages_run == ["clean", "impute"]


def test_changed_rules_or_inputs_rerun_affected_stages(
    spark, tiny_dir, finished, stages_run, tmp_path
):
    def run_pipeline(source, rules):
        stages_run.clear()
        config = BoostingConfig(max_rounds=1, depth=1)
        return end_to_end.pages_to_final_listings(
            spark, source, str(finished), rules, boosting=config
        )

    original_dates = records(
        read_csv(spark, f"{finished}/final_ads", FINAL_ADS)
        .select("row_id", "date")
        .orderBy("row_id")
    )
    assert (
        records(
            run_pipeline(tiny_dir, CORRECTED_RULES)
            .select("row_id", "date")
            .orderBy("row_id")
        )
        != original_dates
    )
    assert stages_run == ["clean", "impute"]

    for table in ("directory_pages", "result_pages", "ad_pages", "vehicle_catalog"):
        append_records(tmp_path, table, [])
    assert run_pipeline(str(tmp_path), CORRECTED_RULES).collect() == []
    assert stages_run == ["extract", "clean", "impute"]


def test_cli_cleans_with_menu_catalog(spark, tiny_dir, tmp_path):
    catalog, output_dir = Crawl(tiny_dir).make_model_catalog(), tmp_path / "output"
    makes = sorted({(row["make_pos"], row["make"]) for row in catalog})
    catalog = [
        row | {"make_pos": makes.index((row["make_pos"], row["make"])) + 1}
        for row in catalog
    ]
    append_records(tmp_path, "vehicle_catalog", catalog)
    append_records(tmp_path, "raw_ads", stored(tiny_dir, "raw_ads"))

    cli.main(["clean", tiny_dir, str(output_dir), "--menus"])

    assert_rows(read_table(spark, str(output_dir), "vehicle_catalog"), catalog)
    expected = run_sql(tmp_path, load_sql("clean_listings"))
    assert_rows(read_csv(spark, f"{output_dir}/cleaned_ads", CLEANED_ADS), expected)
    assert_rows(cleaning.clean_with_menu_catalog(spark, tiny_dir), expected)


def test_single_stage_requires_upstream_output(spark, tiny_dir, tmp_path):
    with pytest.raises(FileNotFoundError, match="extract stage"):
        cli.main(["run", tiny_dir, str(tmp_path), "--stage", "clean"])


def test_cli_supports_corrected_rules(spark, odd_dir, tmp_path):
    cli.main(["clean", odd_dir, str(tmp_path), "--rules", "corrected"])
    cleaned_df = read_csv(spark, f"{tmp_path}/cleaned_ads", CLEANED_ADS)
    assert_rows(cleaned_df, run_sql(odd_dir, load_sql("clean_listings_corrected")))


@pytest.mark.parametrize("job", cli.JOBS)
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([job, "--help"])
    assert "source output" in " ".join(capsys.readouterr().out.split())
