"""Path operations built on the Hadoop FileSystem API, so they work on any storage Spark reads."""

from contextlib import closing
from uuid import uuid4

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


def _get_java_class(spark: SparkSession, class_name: str) -> JavaClass:
    return getattr(spark._jvm, class_name)


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    filesystem, hadoop_path = _get_fs_and_path(spark, path)
    return filesystem.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing file, rather than a directory or glob pattern."""
    filesystem, hadoop_path = _get_fs_and_path(spark, path)
    return filesystem.isFile(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names of ``directory``, or an empty list if it doesn't exist."""
    filesystem, hadoop_path = _get_fs_and_path(spark, directory)
    statuses = (
        filesystem.listStatus(hadoop_path) if filesystem.exists(hadoop_path) else []
    )
    if not statuses:
        return []
    # Fetch all paths as one string, {path,path,...}, to avoid three JVM calls per entry.
    paths = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    paths_str = _get_java_class(spark, "org.apache.commons.lang3.ArrayUtils").toString(
        paths
    )[1:-1]
    return sorted(f",{paths_str}".split(f",{paths[0].getParent()}/")[1:])


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    filesystem, hadoop_path = _get_fs_and_path(spark, path)
    with closing(filesystem.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text_atomically(spark: SparkSession, path: str, text: str) -> bool:
    """Write a small text file atomically. Return False if the path already exists."""
    filesystem, hadoop_path = _get_fs_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid4().hex}.draft")
    with closing(filesystem.create(temp_path, False)) as stream:
        stream.write(text.encode())
    return not filesystem.exists(hadoop_path) and filesystem.rename(
        temp_path, hadoop_path
    )


class TemporaryFolder:
    """A new, uniquely named directory under ``parent``, deleted no later than application exit.

    These are the only paths that the library ever deletes.
    """

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent.rstrip('/')}/gleanery-{uuid4().hex}"
        self._filesystem, self._location = _get_fs_and_path(spark, self.path)
        self._filesystem.mkdirs(self._location)
        self._filesystem.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the directory immediately."""
        self._filesystem.delete(self._location, True)
        self._filesystem.cancelDeleteOnExit(self._location)
