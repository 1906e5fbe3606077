"""Builders for input rows and tables. All test users, addresses and responses are synthetic."""

import json
import uuid
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tasktally.schemas import TABLE_SCHEMAS


def timestamp_at(seconds):
    return datetime(2025, 3, 1, tzinfo=timezone.utc) + timedelta(seconds=seconds)


def write_tables(folder, **rows_by_table):
    """Write all input tables, leaving unspecified tables empty."""
    for name in TABLE_SCHEMAS:
        add_file(folder, name, rows_by_table.get(name, []))
    return str(folder)


def add_file(folder, name, rows):
    table_dir = Path(folder) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[name]))
    # Spark ignores the underscore-prefixed temp file, so a running stream never sees a partial write.
    pq.write_table(arrow_table, table_dir / "_arriving")
    (table_dir / "_arriving").rename(table_dir / f"{uuid.uuid4().hex}.parquet")


def todo(request_id, userid=1, completed=False, title="task", **fields):
    record = {
        "id": request_id,
        "userid": userid,
        "title": title,
        "completed": completed,
    }
    return {
        "request_id": request_id,
        "fetched_at": timestamp_at(-1000),
        **record,
        **fields,
    }


def user(
    user_id, name="Noor", city="Arden", company="Mill", lat=None, lng=None, **fields
):
    address = {"city": city, "zipcode": "0042", "geo": {"lat": lat, "lng": lng}}
    return {
        "id": user_id,
        "name": name,
        "company": {"name": company},
        "address": address,
        **fields,
    }


def run(run_id, start_id, end_id, site_id=1, **settings):
    id_range = {"start_id": start_id, "end_id": end_id}
    return {
        "run_id": run_id,
        "site_id": site_id,
        "started_at": timestamp_at(0),
        **id_range,
        **settings,
    }


def todo_body(todo_id, user_id=1, completed=False, title="task"):
    return json.dumps(
        {"userId": user_id, "id": todo_id, "title": title, "completed": completed}
    )


def make_response(run_id, request_id, body, status=200, attempt=1, second=0, **fields):
    """Build a response log row, serializing ``body`` as JSON unless it is a string or None.

    User responses have no ``request_id``.
    """
    return {
        "request_id": request_id,
        "run_id": run_id,
        "attempt": attempt,
        "site_id": 1,
        "sent_at": timestamp_at(second),
        "logged_at": timestamp_at(second + 1),
        "elapsed_ms": 20,
        "status": status,
        "body": body if body is None or isinstance(body, str) else json.dumps(body),
        **fields,
    }


def folder_files(folder_id, todo_texts, users):
    """Build the ``raw_files`` rows for a folder, omitting the users file if ``users`` is None."""
    texts = {f"todos/todo_{n}.json": text for n, text in enumerate(todo_texts)}
    if users is not None:
        texts["users/users.json"] = json.dumps({"users": users}, indent=2)
    return [
        {"folder_id": folder_id, "file_path": p, "file_text": t}
        for p, t in texts.items()
    ]
