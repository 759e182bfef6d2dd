"""Tests for running a corpus job from the command line."""

import pyarrow.parquet as pq

from footfall.llm import __main__ as command_line
from tests.rows import read_rows


def test_writes_output_to_directory_named_after_job(
    spark, small_tables, tmp_path, monkeypatch
):
    monkeypatch.setattr(command_line, "build_session", lambda name: spark)
    command_line.main(
        ["token_counts", "--inputs", small_tables, "--output", str(tmp_path)]
    )
    assert pq.read_table(tmp_path / "token_counts").num_rows == len(
        read_rows(small_tables, "documents")
    )
