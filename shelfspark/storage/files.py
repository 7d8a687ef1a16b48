"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import re
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_CONCAT_CAPABILITY = "fs.capability.paths.concat"


def _hadoop_class(spark: SparkSession, name: str) -> JavaObject:
    # Looking up the fully qualified name takes one JVM call instead of one per package.
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")


def _path(spark: SparkSession, path: str) -> JavaObject:
    return _hadoop_class(spark, "Path")(path)


def _file_system(spark: SparkSession, path: str) -> JavaObject:
    return _path(spark, path).getFileSystem(spark._jsc.hadoopConfiguration())


def _java_array(
    spark: SparkSession, java_class: JavaObject, items: list[JavaObject]
) -> JavaObject:
    array = spark.sparkContext._gateway.new_array(java_class, len(items))
    for index, item in enumerate(items):
        array[index] = item
    return array


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    return _file_system(spark, path).exists(_path(spark, path))


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or folder matches a glob pattern."""
    return bool(_file_system(spark, pattern).globStatus(_path(spark, pattern)))


def from_onward(name: str) -> str:
    """Build a glob matching ``name``, such as ``2024/06/13``, and all names of the same format that sort after it."""
    later_patterns = (
        f"{name[:index]}[{int(character) + 1}-9]{re.sub('[0-9]', '?', name[index + 1 :])}"
        for index, character in enumerate(name)
        if character in "012345678"
    )
    return "{" + ",".join([name, *later_patterns]) + "}"


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a folder."""
    return _file_system(spark, path).isDirectory(_path(spark, path))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as it appears in listings."""
    return _file_system(spark, path).makeQualified(_path(spark, path)).toString()


def uri(spark: SparkSession, path: str) -> str:
    """Return the path as a URI that a task can open without a Spark session."""
    qualified_uri = (
        _file_system(spark, path)
        .makeQualified(_path(spark, path))
        .toUri()
        .toASCIIString()
    )
    # The s3a scheme is specific to Hadoop.
    return re.sub("^s3a:", "s3:", qualified_uri)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    if not exists(spark, folder):
        return []
    paths = _hadoop_class(spark, "FileUtil").stat2Paths(
        _file_system(spark, folder).listStatus(_path(spark, folder))
    )
    # Fetch the listing as one string so that the number of JVM calls does not grow with its length.
    joined = getattr(spark._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
    return sorted(path.rpartition("/")[2] for path in joined.split("\0") if path)


def partitions(spark: SparkSession, table: str) -> list[str]:
    """Return a table's top-level partition values, as they appear in the folder names."""
    return [name.partition("=")[2] for name in list_folder(spark, table) if "=" in name]


def sizes(spark: SparkSession, folder: str) -> dict[str, int]:
    """Return the size in bytes of each file in a folder, keyed by name."""
    statuses = _file_system(spark, folder).listStatus(_path(spark, folder))
    return {status.getPath().getName(): status.getLen() for status in statuses}


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    with closing(_file_system(spark, path).open(_path(spark, path))) as stream:
        return bytes(stream.readAllBytes()).decode()


def create_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file. Fails if the file already exists."""
    with closing(_file_system(spark, path).create(_path(spark, path), False)) as stream:
        stream.write(text.encode())


@contextmanager
def working_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a new, uniquely named folder under ``parent`` and delete it on exit. Nothing else is ever deleted."""
    folder = f"{parent}/working-{uuid4().hex}"
    fs = _file_system(spark, folder)
    fs.mkdirs(_path(spark, folder))
    try:
        yield folder
    finally:
        fs.delete(_path(spark, folder), True)


def can_concatenate(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder's file system supports native file concatenation, as HDFS does."""
    return _file_system(spark, folder).hasPathCapability(
        _path(spark, folder), _CONCAT_CAPABILITY
    )


def concatenate(spark: SparkSession, pieces: Sequence[str], target: str) -> None:
    """Create ``target`` and merge the part files, if any, into it using the file system's native concat."""
    create_text_file(spark, target, "")
    if pieces:
        paths = _java_array(
            spark,
            _hadoop_class(spark, "Path"),
            [_path(spark, piece) for piece in pieces],
        )
        _file_system(spark, target).concat(_path(spark, target), paths)


def publish(spark: SparkSession, finished: str, target: str) -> None:
    """Atomically rename a finished file or folder to ``target``, so that readers never see partial output.

    A file overwrites an existing file of that name. A non-empty folder is never overwritten.
    """
    fs = _file_system(spark, target)
    fs.mkdirs(_path(spark, target).getParent())
    if (
        fs.getUri().getScheme() == "file"
        and not is_folder(spark, finished)
        and not is_folder(spark, target)
    ):
        # Only LocalFileSystem renames a local file atomically without leaving a stale checksum file behind.
        local_fs = _hadoop_class(spark, "LocalFileSystem")()
        local_fs.initialize(fs.getUri(), spark._jsc.hadoopConfiguration())
        if not local_fs.rename(_path(spark, finished), _path(spark, target)):
            raise OSError(f"{finished} could not be renamed to {target}")
        return
    file_context = _hadoop_class(spark, "FileContext").getFileContext(
        fs.getUri(), spark._jsc.hadoopConfiguration()
    )
    rename_option = _hadoop_class(spark, "Options$Rename")
    file_context.rename(
        _path(spark, finished),
        _path(spark, target),
        _java_array(spark, rename_option, [rename_option.OVERWRITE]),
    )
