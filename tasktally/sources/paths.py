"""Directory listing and small-file I/O on whichever file system Spark uses for a path."""

from collections.abc import Iterator
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


def glob_paths(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Yield the fully qualified paths matching a Hadoop glob pattern, in descending name order."""
    file_system, path = _locate(spark, pattern)
    statuses = file_system.globStatus(path) or []
    # Hadoop sorts the matches by name. Each one is fetched lazily from the JVM.
    for index in reversed(range(len(statuses))):
        yield statuses[index].getPath().toString()


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a fully qualified URI that resolves identically on every node."""
    file_system, path = _locate(spark, location)
    return file_system.makeQualified(path).toString()


def get_worker_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a URI from ``qualify_path`` to a PyArrow file system and path for Python workers."""
    file_system, path = FileSystem.from_uri(
        quote(uri.replace("s3a://", "s3://", 1), safe=":/@")
    )
    return file_system, path.rstrip("/")


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a directory if it does not already exist."""
    file_system, path = _locate(spark, location)
    file_system.mkdirs(path)


def read_small_file(
    spark: SparkSession, location: str, max_bytes: int = 4096
) -> bytes | None:
    """Read up to ``max_bytes`` from the file at ``location``, or return None if it is missing."""
    file_system, path = _locate(spark, location)
    if not file_system.exists(path):
        return None
    stream = file_system.open(path)
    try:
        return bytes(stream.readNBytes(max_bytes))
    finally:
        stream.close()


def write_small_file(spark: SparkSession, location: str, content: bytes) -> None:
    """Write ``content`` to a single file at ``location``."""
    file_system, path = _locate(spark, location)
    stream = file_system.create(path)
    try:
        stream.write(content)
    finally:
        stream.close()


def _locate(spark: SparkSession, location: str) -> tuple:
    # Look up the fully qualified class name to avoid a JVM round trip per package segment.
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path
