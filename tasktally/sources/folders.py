"""Raw layers kept as files: one JSON todo per ``todos/*.json``, and ``users/users.json``.

Files are handled as rows of ``folder_id``, ``file_path`` and ``file_text``, whether they come
from the table ``raw_files`` or straight from a file system. Spark's own file scan would pass over
files of no bytes and names that start with a dot or an underscore, so tasks list and read them.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tasktally.functions.json_fields import (
    get_variant_array,
    is_json_object,
    with_parsed_json,
)
from tasktally.schemas import TODO_FIELDS
from tasktally.session import materialize, ship_library
from tasktally.sources.paths import qualify_path, get_worker_file_system
from tasktally.sources.records import todo_columns, unnest_users

USERS_FILE = "users/users.json"

_FILES_PER_BATCH = 256


class MalformedFileError(ValueError):
    """Raised when a todo or users file in a raw folder is not a single JSON object."""


def read_validated_folder(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Read the todos and flattened users from a raw folder, raising if any file is malformed."""
    decoded = materialize(decode_files(read_folder(spark, folder)))
    if malformed_sample := decoded.filter("malformed").select("file_path").take(3):
        raise MalformedFileError(
            f"cannot read {[path for (path,) in malformed_sample]} in {folder}"
        )
    todos = decoded.filter(is_todo_file()).select("file_path", *TODO_FIELDS)
    return todos, unnest_users(decoded).drop("user_no")


def read_folder(spark: SparkSession, folder: str, folder_id: int = 0) -> DataFrame:
    """Read the JSON files in a raw folder. A missing folder yields no rows."""
    return _read_files(
        _root_path_df(spark), qualify_path(spark, folder), F.lit(folder_id)
    )


def read_folders(spark: SparkSession, parent: str) -> DataFrame:
    """Read the JSON files in all raw folders under ``parent``, each named by its numeric id."""

    def list_subfolders(file_system: FileSystem, path: str) -> list[str]:
        return [
            f"{entry.base_name}/"
            for entry in _list_entries(file_system, path)
            if not entry.is_file
        ]

    root = qualify_path(spark, parent)
    folder_id = F.substring_index("path", "/", 1).try_cast("long")
    folders = _scan_paths(_root_path_df(spark), root, list_subfolders).select(
        F.col("found").alias("path")
    )
    return _read_files(folders.filter(folder_id.isNotNull()), root, folder_id)


def is_todo_file() -> Column:
    """Check whether ``file_path`` is a JSON file directly inside ``todos``."""
    return F.col("file_path").rlike(r"\Atodos/[^/]*\.json\z")


def is_users_file() -> Column:
    """Check whether ``file_path`` is the folder's users file."""
    return F.col("file_path") == USERS_FILE


def decode_files(files: DataFrame) -> DataFrame:
    """Parse each file into the four todo fields or the ``users`` array.

    ``malformed`` is true for a todo or users file that isn't exactly one JSON object. Unrecognized
    files are retained, but are neither parsed nor flagged as malformed.
    """
    is_data_file = is_todo_file() | is_users_file()
    files_with_text = files.withColumn(
        "text", F.when(is_data_file & is_json_object("file_text"), F.col("file_text"))
    )
    decoded_columns = {
        "malformed": is_data_file & F.col("json").isNull(),
        "users": F.when(is_users_file(), get_variant_array("json", "$.users")),
        **todo_columns(),
    }
    decoded = with_parsed_json(files_with_text, "text").withColumns(decoded_columns)
    return decoded.select("folder_id", "file_path", "malformed", *TODO_FIELDS, "users")


def todo_files(files: DataFrame) -> DataFrame:
    """Return the decoded todo files."""
    return decode_files(files.filter(is_todo_file())).drop("users")


def users_files(files: DataFrame) -> DataFrame:
    """Return the decoded users files."""
    return decode_files(files.filter(is_users_file())).drop(*TODO_FIELDS)


def _read_files(folders: DataFrame, root: str, folder_id: Column) -> DataFrame:
    def list_json_files(file_system: FileSystem, folder: str) -> Iterator[str]:
        for subfolder in ("todos", "users"):
            for entry in _list_entries(file_system, folder + subfolder):
                if entry.is_file and entry.base_name.endswith(".json"):
                    yield f"{subfolder}/{entry.base_name}"

    def read_text(file_system: FileSystem, path: str) -> list[str]:
        with file_system.open_input_stream(path, compression=None) as stream:
            try:
                return [stream.read().decode()]
            except UnicodeDecodeError:
                # Return an empty string so the file is flagged as malformed.
                return [""]

    files = _scan_paths(folders, root, list_json_files).select(
        F.concat("path", "found").alias("path")
    )
    return _scan_paths(files, root, read_text).select(
        folder_id.cast("long").alias("folder_id"),
        F.substring_index("path", "/", -2).alias("file_path"),
        F.col("found").alias("file_text"),
    )


def _root_path_df(spark: SparkSession) -> DataFrame:
    return spark.range(1, numPartitions=1).select(F.lit("").alias("path"))


def _list_entries(file_system: FileSystem, folder: str) -> list[FileInfo]:
    if file_system.get_file_info(folder).is_file:
        return []
    return file_system.get_file_info(FileSelector(folder, allow_not_found=True))


def _scan_paths(
    paths: DataFrame, root: str, scan_fn: Callable[[FileSystem, str], Iterable[str]]
) -> DataFrame:
    """Run ``scan_fn`` on executors for each ``path`` under ``root``, with results in ``found``."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = get_worker_file_system(root)
        relative_paths = (
            path for batch in batches for path in batch["path"].to_pylist()
        )
        rows = (
            (path, result)
            for path in relative_paths
            for result in scan_fn(file_system, f"{base_path}/{path}")
        )
        while chunk := list(islice(rows, _FILES_PER_BATCH)):
            yield pa.record_batch([*map(pa.array, zip(*chunk))], ["path", "found"])

    ship_library(paths.sparkSession)
    num_partitions = int(paths.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return paths.repartition(num_partitions, "path").mapInArrow(
        scan_partition, "path string, found string"
    )
