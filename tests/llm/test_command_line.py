"""Test that the CLI runs an operator and never overwrites existing output."""

import pytest
from pyspark.errors import AnalysisException

from forecourt.llm.__main__ import main
from tests.llm.corpus import assert_same_rows, read_sample_rows


def test_job_writes_output_and_refuses_to_overwrite(spark, tiny_dir, tmp_path):
    args = ["judge-quality", tiny_dir, f"{tmp_path}/result"]
    main(args)
    assert_same_rows(
        spark.read.parquet(args[-1]).select("doc_id"),
        [row[:1] for row in read_sample_rows(tiny_dir)],
    )
    with pytest.raises(AnalysisException, match="already exists"):
        main(args)
