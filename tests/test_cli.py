"""The command-line runner lists queries and writes a query's result."""

from __future__ import annotations

from paylake.__main__ import available_queries, main
from tests.conftest import data_dir


def test_lists_and_runs_a_query(spark, tmp_path, capsys):
    assert main([]) == 0
    listed = capsys.readouterr().out.split()
    assert "success_rate" in listed and "embedding_knn" in listed
    assert set(listed) == set(available_queries())
    out = tmp_path / "result"
    assert main(["gmv", str(data_dir() / "sf0.001"), "--out", str(out)]) == 0
    assert spark.read.parquet(str(out)).columns == ["currency", "gmv"]
