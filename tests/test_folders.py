"""Test raw layers stored as folders of JSON files. The truncated files are synthetic."""

import pytest

from tasktally.__main__ import main
from tasktally.plans.end_to_end import run_folder
from tasktally.plans.folders.imports import import_todo_files, import_user_files
from tasktally.plans.folders.processing import (
    clean_and_merge_folders,
    folder_summary_reports,
    process_folders,
)
from tasktally.plans.ingest.adoption import import_raw_folder
from tasktally.plans.ingest.raw_layer import RawLayer, raw_todo_upsert
from tasktally.sinks.buckets import publish_csv_groups
from tasktally.sinks.editions import pointed_folders, publish_csv, read_published_table
from tasktally.sources.folders import MalformedFileError, read_folders
from tasktally.statements import load_statement
from tests.support.results import (
    assert_same_rows,
    read_csv_rows,
    read_json_records,
    query,
    to_sorted_rows,
)
from tests.support.tables import make_response, folder_files, todo_body, user

TRUNCATED_JSON = '{\n  "id": 1'


def write_raw_files(base_dir, files):
    for file in files:
        path = base_dir / str(file["folder_id"]) / file["file_path"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(file["file_text"].encode())


@pytest.mark.parametrize("source", ["sample_dir", "awkward_dir"])
def test_files_on_disk_produce_same_rows_as_raw_files_table(
    request, spark, tmp_path, out, source
):
    data_dir = request.getfixturevalue(source)
    write_raw_files(tmp_path / "raw", query(data_dir, "FROM raw_files").to_pylist())
    merged_df = process_folders(read_folders(spark, str(tmp_path / "raw")), str(out))
    assert_same_rows(
        merged_df, query(data_dir, load_statement("clean_and_merge_folders"))
    )


def test_imports_publish_tables_and_quarantine_malformed_files(spark, tables, out):
    malformed_users_file = {
        "folder_id": 2,
        "file_path": "users/users.json",
        "file_text": TRUNCATED_JSON,
    }
    files = folder_files(1, [todo_body(7), TRUNCATED_JSON, "{}"], [user(3)])
    data_dir = tables(raw_files=[*files, malformed_users_file])
    import_todo_files(spark, data_dir, out)
    import_user_files(spark, data_dir, out)

    def read_rows(name, *columns):
        return to_sorted_rows(read_published_table(spark, f"{out}/{name}"), *columns)

    assert read_rows("imported/todos", "todo_id") == [(7,), (None,)]
    assert read_rows("imported/users", "user_id", "zipcode") == [(3, "0042")]
    assert read_rows("quarantine/todos_files") == [(1, "todos/todo_1.json")]
    assert read_rows("quarantine/users_files") == [(2, "users/users.json")]


def test_failed_or_empty_folder_keeps_previous_output(spark, tables, out):
    old_title = ' "old",\r\n'
    old_todos = [todo_body(1, title=old_title)]
    new_todos = [todo_body(1, completed=True, title="new")]
    first_batch = [
        file
        for folder_id in range(4)
        for file in folder_files(folder_id, old_todos, [user(1)])
    ]
    second_batch = [
        *folder_files(0, new_todos, [user(1)]),
        *folder_files(1, [*new_todos, TRUNCATED_JSON], [user(1)]),
        *folder_files(2, new_todos, [user(1), user(1)]),
        *folder_files(3, new_todos, None),
    ]
    for files in (first_batch, second_batch):
        clean_and_merge_folders(spark, tables(raw_files=files), out)
        folder_summary_reports(spark, tables(raw_files=files), out)

    def read_titles(name):
        return [row[3] for row in read_csv_rows(out / "folders/processed" / name)]

    assert read_titles("todos_cleaned") == ["new", old_title, old_title, "new"]
    assert read_titles("todo_user_merged") == ["new", old_title, old_title, old_title]
    summaries = read_json_records(out / "folders/reports/summary_report")
    completed_by_folder = {
        summary["folder_id"]: summary["completed_todos"] for summary in summaries
    }
    assert completed_by_folder == {0: 1, 1: 0, 2: 0, 3: 0} and len(summaries) == 4
    assert summaries[-1]["top_city_by_todo_count"] == {"city": "Arden", "todo_count": 1}


def test_incremental_batch_does_not_read_or_rewrite_unaffected_buckets(
    spark, tables, out
):
    def load_folders(folder_ids, title):
        todos = [todo_body(todo_id, title=title) for todo_id in (10, 2, 9)]
        files = [
            file
            for folder_id in folder_ids
            for file in folder_files(folder_id, todos, [user(1)])
        ]
        clean_and_merge_folders(spark, tables(raw_files=files), out)

    existing_ids = [0, 1, *range(1000, 20_000, 1000)]
    load_folders(reversed(existing_ids), "old")
    original_files = {file: file.read_bytes() for file in out.rglob("part-*")}
    # Corrupt the unaffected buckets so that any read of them fails checksum validation.
    for file, content in original_files.items():
        if file.parent.name != "bucket=0000":
            file.write_bytes(bytes(len(content)))
    load_folders([1], "new")
    for file, content in original_files.items():
        file.write_bytes(content)

    new_files = set(out.rglob("part-*")) - set(original_files)
    assert {file.parent.name for file in new_files} == {"bucket=0000"}
    merged_dir = out / "folders/processed/todo_user_merged"
    assert [
        (int(row[0]), int(row[1]), row[3]) for row in read_csv_rows(merged_dir)
    ] == [
        (folder_id, todo_id, "new" if folder_id == 1 else "old")
        for folder_id in existing_ids
        for todo_id in (2, 9, 10)
    ]
    versions = [
        folder.split("/")[-2][:10]
        for folder in pointed_folders(spark, f"{merged_dir}.csv")
    ]
    assert list(map(int, versions)) == [1] + [0] * 19


def test_migrates_unbucketed_output_with_null_negative_and_large_ids(spark, out):
    def make_df(*rows):
        return spark.createDataFrame(rows, "id bigint, title string")

    publish_csv(
        make_df((None, "old"), (-1, "old"), (1 << 62, "old"), (700, "old")), str(out)
    )
    for updated_row in ((700, "new"), (None, "new")):
        publish_csv_groups(
            make_df(updated_row), str(out), "id", ["id"], ["id", "title"]
        )
    assert read_csv_rows(out) == [
        ["", "new"],
        [str(1 << 62), "old"],
        ["700", "new"],
        ["-1", "old"],
    ]


def test_cli_processes_single_folder(spark, tmp_path, out, capsys):
    todos = [todo_body(todo_id, completed=todo_id > 1) for todo_id in (1, 2, 3)]
    write_raw_files(tmp_path, folder_files("raw", todos, [user(1), user(2)]))
    assert main(["folder", str(tmp_path / "raw"), "--output-dir", str(out)]) == 0
    assert read_csv_rows(out / "reports/completion_rate_by_company") == [
        ["Mill", "3", "2", "0.6667"]
    ]
    assert "0.6667" in capsys.readouterr().out


def test_later_runs_upsert_into_imported_raw_layer(spark, tmp_path, tables, out):
    texts = [todo_body(70, title="old"), todo_body(71, title="old"), TRUNCATED_JSON]
    write_raw_files(tmp_path, folder_files("raw", texts, [user(1, "Zoë", lat="1.50")]))
    for _ in range(2):
        assert to_sorted_rows(import_raw_folder(spark, str(tmp_path / "raw"), out)) == [
            ("todos/todo_2.json",)
        ]
    raw_todo_upsert(
        spark,
        tables(todo_responses=[make_response(1, 1, todo_body(71, title="new"))]),
        out,
    )
    layer = RawLayer(spark, str(out))
    assert to_sorted_rows(layer.todos(), "request_id", "title") == [
        (0, "old"),
        (1, "new"),
    ]
    assert to_sorted_rows(layer.users(), "user_name", "geo_lat") == [("Zoë", "1.50")]


def test_missing_folder_stops_early_and_malformed_file_raises(spark, tmp_path, out):
    assert run_folder(spark, str(tmp_path / "raw"), out).stopped_at == "no_todos"
    write_raw_files(
        tmp_path, folder_files("raw", [todo_body(1), TRUNCATED_JSON], [user(1)])
    )
    with pytest.raises(MalformedFileError, match="todo_1.json"):
        run_folder(spark, str(tmp_path / "raw"), out)
    assert not out.exists()


def test_empty_files_and_special_filenames_are_not_skipped(spark, tmp_path, out):
    folder = tmp_path / "raw [1] 100%"
    write_raw_files(tmp_path, folder_files(folder.name, [todo_body(1)], [user(1)]))
    for name in ("_3.json", ".4.json", "a:b c.json"):
        (folder / "todos" / name).write_text(todo_body(2))
    assert run_folder(spark, str(folder), out).merged.count() == 4
    (folder / "todos" / "todo_2.json").touch()
    with pytest.raises(MalformedFileError, match="todo_2.json"):
        run_folder(spark, str(folder), out)


def test_user_id_uniqueness_is_checked_only_in_folders_with_todos(spark, tables, out):
    duplicate_users = [user(1), user(1)]
    files = [
        *folder_files(1, [], duplicate_users),
        *folder_files(2, [todo_body(1)], duplicate_users),
    ]
    clean_and_merge_folders(spark, tables(raw_files=files), out)
    output_rows = read_csv_rows(out / "folders/processed/users_cleaned")
    assert [row[:2] for row in output_rows] == [["1", "1"]] * 2
