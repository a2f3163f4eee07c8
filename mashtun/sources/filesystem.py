"""Path and metadata file helpers for the session's configured Hadoop file system."""

import re
import uuid
from collections.abc import Iterable, Sequence
from urllib.parse import quote, unquote, urlsplit

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from mashtun.errors import MashtunError

# Characters that Spark percent-encodes in partition folder names.
PARTITION_ESCAPE_PATTERN = r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]"""


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and fully qualified Path for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Add the scheme and authority to a path so that it resolves the same way on every machine."""
    return resolve_hadoop_path(spark, path)[1].toString()


def physical_uri(spark: SparkSession, path: str) -> str:
    """Return a path's URI in the underlying store, resolving ViewFS mounts even if the path does not exist yet."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if hadoop_path.toUri().getScheme() != "viewfs":
        return hadoop_path.toUri().toASCIIString()
    if fs.exists(hadoop_path):
        return fs.resolvePath(hadoop_path).toUri().toASCIIString()
    return f"{physical_uri(spark, hadoop_path.getParent().toString()).rstrip('/')}/{quote(hadoop_path.getName())}"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def contains_any_file(spark: SparkSession, folder: str, uris: Iterable[str]) -> bool:
    """Return whether any of the URIs is under the folder, at any depth."""
    folder_uri = urlsplit(resolve_hadoop_path(spark, folder)[1].toUri().toString())
    prefix = unquote(folder_uri.path).rstrip("/") + "/"
    file_uris = map(urlsplit, uris)
    return any(
        uri.netloc == folder_uri.netloc and f"{unquote(uri.path)}/".startswith(prefix)
        for uri in file_uris
    )


def read_metadata_file(spark: SparkSession, path: str) -> str:
    """Read a small metadata file, or return an empty string if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_metadata_file(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small metadata file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def publish_note(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small metadata file. Raises if it already exists."""
    temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    write_metadata_file(spark, temp_path, text)
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(
        resolve_hadoop_path(spark, temp_path)[1], hadoop_path
    ):
        raise MashtunError(f"could not publish {path}; is another job writing there?")


def escape(value: str) -> str:
    """Percent-encode a partition value for use in a folder name."""
    return re.sub(
        PARTITION_ESCAPE_PATTERN, lambda match: f"%{ord(match.group()):02X}", value
    )


def partition_folder(table_path: str, column: str, value: str) -> str:
    """Return the path of one partition of a table."""
    return f"{table_path}/{column}={escape(value)}"


def partition_values(spark: SparkSession, table_path: str, column: str) -> set[str]:
    """Return a table's top-level partition values, including those of empty partitions."""
    names = (
        status.getPath().getName()
        for status in _partition_folders(spark, table_path, column)
    )
    return {unquote(name.removeprefix(f"{column}=")) for name in names}


def has_partitions(spark: SparkSession, table_path: str, column: str) -> bool:
    """Return whether a table has any top-level partition folder for the column."""
    return len(_partition_folders(spark, table_path, column)) > 0


def _partition_folders(
    spark: SparkSession, table_path: str, column: str
) -> Sequence[JavaObject]:
    fs, pattern = resolve_hadoop_path(spark, f"{literal(table_path)}/{column}=*")
    return fs.globStatus(pattern)


def literal(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def entries(spark: SparkSession, folder: str, glob: str) -> list[str]:
    """List the paths of a folder's direct children whose names match a glob."""
    fs, pattern = resolve_hadoop_path(spark, f"{literal(folder)}/{glob}")
    return [status.getPath().toString() for status in fs.globStatus(pattern) or ()]
