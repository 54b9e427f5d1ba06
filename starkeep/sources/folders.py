"""Directory operations used by loads, for any file system that Spark supports."""

from collections.abc import Iterator
from contextlib import closing, contextmanager
from functools import cached_property
from uuid import uuid4

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A path on one of the session's Hadoop file systems."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        child = Folder(self.spark, f"{self.path}/{name}")
        child._files = self._files
        return child

    def _java(self, class_name: str) -> JavaClass:
        return getattr(self.spark._jvm, class_name)

    @cached_property
    def _path(self) -> JavaObject:
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self) -> JavaObject:
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @cached_property
    def uri(self) -> str:
        """The fully qualified URI, which resolves identically in every process."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def create(self) -> None:
        self._files.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        entries = self._files.listStatus(self._path) if self.exists() else []
        if len(entries) == 0:
            return []
        # Fetch the listing as one string, "{path,path}", to avoid several Py4J calls per entry.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(entries)
        listing = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)[
            1:-1
        ]
        prefix = paths[0].toString().rpartition("/")[0]
        return sorted(f",{listing}".split(f",{prefix}/")[1:])

    def move_to(self, target: "Folder") -> None:
        """Rename the directory. Raise `FileExistsError` rather than overwrite the target."""
        self._files.mkdirs(target._path.getParent())
        if target.exists() or not self._files.rename(self._path, target._path):
            raise FileExistsError(
                f"Cannot publish {target.path}; is another writer running?"
            )

    def write_note(self, name: str, text: str) -> None:
        """Write a small text file to the directory."""
        with closing(self._files.create((self / name)._path, False)) as stream:
            stream.write(bytearray(text.encode()))

    def read_note(self, name: str) -> str:
        with closing(self._files.open((self / name)._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def session_child(self, name: str) -> "Folder":
        """Create an empty subdirectory that is deleted when the Spark application exits."""
        child = self / f"{name}_{uuid4().hex}"
        child.create()
        self._files.deleteOnExit(child._path)
        return child

    @contextmanager
    def temporary_child(self) -> Iterator["Folder"]:
        """Yield a temporary subdirectory hidden from readers. It is deleted on exit unless moved."""
        child = self / f"_draft-{uuid4().hex}"
        try:
            yield child
        finally:
            self._files.delete(child._path, True)
