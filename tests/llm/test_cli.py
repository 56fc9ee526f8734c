"""Tests for the corpus operators' command-line interface."""

import pytest
from pyspark.errors import AnalysisException

from pagetide.llm import queries
from pagetide.llm.cli import main
from tests.comparison import assert_same_rows
from tests.llm.corpus import run_sql


def test_writes_result_and_refuses_to_overwrite(spark, data_dir, tmp_path):
    output_path = str(tmp_path / "verdicts")
    args = ["url-verdicts", "--data", data_dir, "--output", output_path]
    main(args)
    with pytest.raises(AnalysisException, match="already exists"):
        main(args)
    assert_same_rows(
        spark.read.parquet(output_path), run_sql(queries.URL_VERDICTS_SQL, data_dir)
    )


def test_prints_result_without_output_path(spark, data_dir, capsys):
    main(["url-verdicts", "--data", data_dir])
    assert "verdict" in capsys.readouterr().out
