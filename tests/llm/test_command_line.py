"""Tests for running a corpus query by name from the command line."""

import pytest

from termselect.llm import queries
from termselect.llm.__main__ import main
from tests.llm import tables


def test_writes_result_and_fails_if_output_exists(spark, data_dir, tmp_path):
    args = ["url_verdicts", data_dir, str(tmp_path / "verdicts")]
    main(args)
    saved_rows = tables.collect_sorted(spark.read.parquet(args[-1]))
    assert saved_rows == tables.collect_sorted(queries.url_verdicts(spark, data_dir))
    with pytest.raises(FileExistsError):
        main(args)
