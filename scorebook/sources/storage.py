"""Folder listing and small text file I/O on any file system configured in Spark."""

import os
import uuid
from typing import NamedTuple

from pyspark.sql import SparkSession

_SEPARATOR = "\0"


def _java_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)


def _commons_collections_class(spark: SparkSession, name: str):
    return _java_class(spark, f"org.apache.commons.collections4.{name}")


class FileEntry(NamedTuple):
    name: str
    is_file: bool
    size: int


class Location:
    """A local, HDFS or object-store path, resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        hadoop_path = _java_class(spark, "org.apache.hadoop.fs.Path")(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, child: str) -> "Location":
        return Location(self.spark, f"{self}/{child}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def _listing(self, predicate=None) -> list[FileEntry]:
        """List entries, optionally filtered by a JVM predicate. Attributes are fetched in bulk to limit JVM calls."""
        if not self.exists():
            return []
        statuses = self._fs.listStatus(self._path)
        iterators = _commons_collections_class(self.spark, "IteratorUtils")
        transformers = _commons_collections_class(self.spark, "TransformerUtils")
        if predicate is not None:
            statuses = iterators.toArray(
                iterators.filteredIterator(iterators.getIterator(statuses), predicate)
            )

        def fetch_attribute(getter: str) -> list[str]:
            values = iterators.transformedIterator(
                iterators.getIterator(statuses), transformers.invokerTransformer(getter)
            )
            return iterators.toString(
                values, transformers.stringValueTransformer(), _SEPARATOR, "", ""
            ).split(_SEPARATOR)

        records = zip(*map(fetch_attribute, ("getPath", "isFile", "getLen")))
        return [
            FileEntry(path.rpartition("/")[2], is_file == "true", int(size))
            for path, is_file, size in records
            if path
        ]

    def irregular_entries(self) -> list[FileEntry]:
        """List subfolders, empty files and hidden files. Other files are filtered in the JVM and never reach Python."""
        predicates = _commons_collections_class(self.spark, "PredicateUtils")
        transformers = _commons_collections_class(self.spark, "TransformerUtils")

        def match_attribute(getter: str, predicate):
            return predicates.transformedPredicate(
                transformers.invokerTransformer(getter), predicate
            )

        arg_types, arg_values = (
            self.spark.sparkContext._gateway.new_array(
                _java_class(self.spark, f"java.lang.{name}"), 1
            )
            for name in ("Class", "Object")
        )
        arg_types[0], arg_values[0] = (
            _java_class(self.spark, "java.lang.Class").forName("java.lang.String"),
            "(?s)[_.].*",
        )
        hidden = match_attribute(
            "getPath",
            match_attribute(
                "getName", predicates.invokerPredicate("matches", arg_types, arg_values)
            ),
        )
        empty = match_attribute(
            "getLen", match_attribute("toString", predicates.equalPredicate("0"))
        )
        return self._listing(
            predicates.orPredicate(
                predicates.invokerPredicate("isDirectory"),
                predicates.orPredicate(hidden, empty),
            )
        )

    def names(self) -> list[str]:
        """Return the names of this folder's direct children, or an empty list if it does not exist."""
        return [name for name, _, _ in self._listing()]

    def file_sizes(self) -> dict[str, int]:
        return {name: size for name, is_file, size in self._listing() if is_file}

    def data_files(self) -> dict[str, int]:
        """Return the name and size of each non-hidden file at this location."""
        return {
            name: size
            for name, size in self.file_sizes().items()
            if not is_hidden(name)
        }

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        """Create this file. Fails if it exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create this file atomically. Fails if it exists.

        Only one concurrent writer succeeds on HDFS (via rename) and on mounted disks (via hard link), because neither
        operation overwrites an existing file. Object stores offer no such guarantee.
        """
        folder, _, name = str(self).rpartition("/")
        temp_file = Location(self.spark, f"{folder}/_{name}.{uuid.uuid4().hex}")
        temp_file.write_bytes(text.encode())
        try:
            if not temp_file._link_as(self):
                temp_file.move_to(self)
        finally:
            temp_file.remove()

    def _link_as(self, target: "Location") -> bool:
        """Create a hard link to this file at ``target``. Return False if the file system cannot create it."""
        if self._path.toUri().getScheme() != "file":
            return False
        try:
            os.link(self._path.toUri().getPath(), target._path.toUri().getPath())
        except FileExistsError:
            raise
        except OSError:
            return False
        return True

    def move_to(self, target: "Location") -> None:
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise FileExistsError(
                f"cannot create {target}: it exists or its folder is not writable"
            )

    def remove(self) -> None:
        """Delete this path recursively. As with ``remove_when_spark_exits``, use only on paths this job run created."""
        self._fs.delete(self._path, True)

    def remove_when_spark_exits(self) -> None:
        self._fs.deleteOnExit(self._path)


def is_hidden(name: str) -> bool:
    """Return whether Spark's readers skip files with this name."""
    return name.startswith(("_", "."))


def escape_glob(path: str) -> str:
    """Escape wildcard characters in a path, for readers that accept glob patterns."""
    return "".join(
        f"\\{character}" if character in "\\*?[]{}" else character for character in path
    )
