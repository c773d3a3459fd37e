import json

import pytest

from postlake.cli import main
from postlake.jobs import catalogue


@pytest.fixture
def run(spark, warehouse, capsys):
    def run_command(command, *arguments):
        exit_code = main(
            [command, *map(str, arguments), "--warehouse", warehouse.location]
        )
        captured = capsys.readouterr()
        return (
            captured.err
            if exit_code
            else [json.loads(line) for line in captured.out.splitlines()]
        )

    return run_command


def test_reports_missing_inputs_and_prerequisites(run, small_dir, tmp_path):
    assert "does not exist" in run("gold", tmp_path / "absent.csv")
    assert "holds no posts" in run("build", tmp_path)
    assert "no table 'posts' yet" in run(
        "embed", "--model", f"{small_dir}/token_vectors.parquet"
    )


@pytest.mark.parametrize(
    "arguments", [[], ["publish"], ["search", "--warehouse", "anywhere"]]
)
def test_exits_on_missing_arguments(arguments):
    with pytest.raises(SystemExit):
        main(arguments)


def test_jobs_can_be_listed_and_run_by_name(spark, small_dir, tmp_path, capsys):
    catalogue.main(["list"])
    assert "label_preview: A few events" in capsys.readouterr().out
    catalogue.main(["run", "label_preview", small_dir, str(tmp_path / "preview")])
    assert spark.read.parquet(str(tmp_path / "preview")).count() == 20
