import pytest

from forecourt.cli import main
from tests.networks import as_exports, example_network, write_network


def test_gated_build_fails_on_invalid_data(warehouse, tmp_path):
    source_dir = write_network(tmp_path / "source", as_exports(example_network()))
    assert main(["ingest", "--source", source_dir, "--warehouse", warehouse.root]) == 0
    assert main(["build", "--warehouse", warehouse.root, "--gated"]) == 1


def test_missing_table_prints_one_line_error(spark, tmp_path, capsys):
    assert main(["run", "stage_sales", "--data", str(tmp_path)]) == 1
    assert (
        capsys.readouterr().err
        == f"forecourt: There is no table vendas in {tmp_path}.\n"
    )


def test_help_lists_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["run", "--help"])
    assert "sales_by_dealership" in capsys.readouterr().out
