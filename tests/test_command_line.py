"""Test listing and running jobs by name from the CLI."""

import pytest

from tasktally.__main__ import main
from tasktally.catalog import discover_jobs
from tasktally.sinks.editions import read_published_table


def test_list_prints_every_job_with_description(capsys):
    assert main(["list"]) == 0
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == discover_jobs().keys() and all(descriptions.values())


@pytest.mark.parametrize(("name", "folders"), [("unmatched_user_ids", 1)])
def test_job_publishes_result_to_output_dir(spark, data_root, out, name, folders):
    data_dir = str(data_root / "sf0.001")
    assert main(["job", name, "--data-dir", data_dir, "--output-dir", str(out)]) == 0
    assert read_published_table(spark, f"{out}/results/{name}").count() > 0
    assert len(list(out.iterdir())) == folders


@pytest.mark.parametrize(
    ("command", "complaint"),
    [
        ("fetch --base-url http://todos.invalid --start-id 5 --end-id 1", "bad_range"),
        ("fetch --base-url todos.invalid --start-id 1 --end-id 5", "http://"),
        ("job stream_todo_file_totals --data-dir /nowhere", "no raw_files.parquet"),
        ("adopt /nowhere", "no todo or users files"),
    ],
)
def test_invalid_arguments_fail_before_writing_output(
    spark, out, capsys, command, complaint
):
    assert main([*command.split(), "--output-dir", str(out)]) == 1
    assert complaint in capsys.readouterr().err and not out.exists()
