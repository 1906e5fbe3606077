"""Tests for published files, ledger tables and the shared directory."""

import csv
import io
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tasktally.session import (
    run_in_parallel,
    materialize,
    resolve_output_root,
    get_shared_dir,
)
from tasktally.sinks import ledger
from tasktally.sinks.editions import (
    current_version_path,
    resolve_pointer,
    publish_csv,
    publish_json,
)
from tasktally.sinks.files import csv_record, load_csv
from tasktally.sinks.ledger import Ledger
from tests.support.results import read_csv_text, parts, to_sorted_rows

TEXTS = [
    "plain",
    " padded\t",
    "a,b",
    'say "hi"',
    '"',
    '""',
    "line\nfeed",
    "re\rturn",
    "both\r\n",
    "back\\slash",
    '\\"',
    "#tag",
    "漢字 \N{GRINNING FACE}",
    "nul\0",
    "null",
    "\N{LINE SEPARATOR}",
]


def test_csv_formats_booleans_doubles_and_nulls_for_spreadsheets(spark, out):
    rows = [(1, True, 0.0001, ""), (2, False, 1.0, None), (3, None, 0.55, "x")]
    rows.append((4, True, None, "y"))
    df = spark.createDataFrame(rows, "n long, flag boolean, rate double, text string")
    assert publish_csv(df, str(out), [F.desc("n")])
    expected_records = "4,True,,y\n3,,0.55,x\n2,False,1.0,\n1,True,0.0001,\n"
    assert read_csv_text(out) == ("n,flag,rate,text", expected_records)


def test_csv_round_trips_special_characters_and_matches_csv_record(spark, out):
    rows = [(n, text, text) for n, text in enumerate(TEXTS)]
    df = spark.createDataFrame(rows, "n long, middle string, last string")
    publish_csv(df, str(out))
    _, csv_body = read_csv_text(out)
    assert len(parts(out)) > 1
    records = df.select(csv_record(df.schema)).collect()
    assert csv_body == "".join(f"{record}\n" for (record,) in records)
    assert [row[2] for row in csv.reader(io.StringIO(csv_body, newline=""))] == TEXTS
    assert (
        to_sorted_rows(
            load_csv(spark, current_version_path(spark, str(out)), df.schema)
        )
        == rows
    )


@pytest.mark.parametrize("write", [publish_csv, publish_json])
def test_rerun_overwrites_output_unless_empty_or_failed(spark, out, write):
    write(spark.range(70, 80), str(out))
    write(spark.range(5, 6, numPartitions=1), str(out))
    assert not write(spark.range(0), str(out))
    with pytest.raises(PySparkException):
        write(spark.range(8).selectExpr("1 div (id - 7) AS id"), str(out))
    (text,) = parts(out)
    assert "5" in text


def test_pointer_resolves_to_latest_complete_version(spark, out):
    assert resolve_pointer(spark, f"{out}.csv") is None
    for row_count in (3, 2, 0):
        publish_csv(spark.range(row_count), str(out))
    with pytest.raises(PySparkException):
        publish_csv(spark.range(8).selectExpr("1 div (id - 7) AS id"), str(out))
    assert to_sorted_rows(
        load_csv(spark, resolve_pointer(spark, f"{out}.csv"), "id long")
    ) == [(0,), (1,)]
    assert (
        out.parent / out.with_suffix(".csv").read_text().strip() / "_SUCCESS"
    ).exists()


def test_publish_does_not_overwrite_user_file_at_pointer_path(spark, out):
    out.with_suffix(".csv").write_text("id\n1\n")
    with pytest.raises(FileExistsError):
        publish_csv(spark.range(3), str(out))
    assert out.with_suffix(".csv").read_text() == "id\n1\n"


def make_versions_df(spark, *rows):
    return spark.createDataFrame(rows, "key long, version long")


def test_failed_or_replayed_commit_leaves_table_unchanged(spark, out):
    table = Ledger(spark, str(out), "key long, version long")
    assert not table.exists() and table.read().count() == 0
    table.append(make_versions_df(spark, (1, 1)), 0)
    table.append(make_versions_df(spark, (1, 1)), 0)
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(8).selectExpr("id AS key", "1 div (id - 7) AS version")
        )
    table.append(make_versions_df(spark, (2, 1)))
    assert to_sorted_rows(table.read()) == [(1, 1), (2, 1)]


def test_snapshot_compaction_preserves_upserts(spark, out, monkeypatch):
    monkeypatch.setattr(ledger, "FEWEST_DELTAS_TO_FOLD", 2)
    table = Ledger.keyed(
        spark, str(out), "key long, version long", ["key"], ["version"]
    )
    for row in [(1, 5), (1, 9), (2, 1), (1, 7)]:
        table.append(make_versions_df(spark, row))
    assert to_sorted_rows(table.read()) == [(1, 9), (2, 1)]
    assert to_sorted_rows(table.entries()) == [(1, 7), (1, 9), (2, 1)]
    assert to_sorted_rows(table.entries(before=2)) == [(1, 5), (1, 9)]
    assert to_sorted_rows(table.entries_after(1)) == [(1, 7), (2, 1)]


def test_intermediate_files_use_shared_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    assert resolve_output_root(session, None).startswith(f"{tmp_path}/")
    assert materialize(spark.range(3)).count() == 3


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_parallel_actions_all_finish_before_a_failure_is_raised(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(4).count())
        )
    assert counts == [4]
