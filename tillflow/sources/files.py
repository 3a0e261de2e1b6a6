"""File and directory operations using the Hadoop FileSystem API."""

from contextlib import closing
from copy import copy

from pyspark.sql import SparkSession


class Location:
    """A file or directory path, resolved using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, relative_path: str) -> "Location":
        child = copy(self)
        child._path = self._path.suffix(f"/{relative_path}")
        return child

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        """Return whether the path is a file."""
        return self._system.isFile(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._system.getContentSummary(self._path).getLength()

    def children(self) -> list[str]:
        """List sorted entry names, skipping those hidden from Spark; empty for a missing path."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def touch(self) -> None:
        """Create an empty file if it does not exist."""
        self._system.createNewFile(self._path)

    def make_folder(self) -> None:
        """Create this directory and any missing parents."""
        self._system.mkdirs(self._path)

    def move_to(self, target: "Location") -> None:
        """Rename this path to ``target``. The target must not exist, but its parent must."""
        if target.exists():
            raise FileExistsError(str(target))
        if not self._system.rename(self._path, target._path):
            raise OSError(f"can't move {self} to {target}")

    def merge_into(self, target: "Location") -> None:
        """Move this directory to ``target``, merging recursively if the target already exists."""
        if self.is_file() or not target.exists():
            self.move_to(target)
        else:
            for name in self.children():
                (self / name).merge_into(target / name)

    def read_text(self) -> str:
        """Read the contents of a small text file."""
        with closing(self._system.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode(errors="replace")

    def write_text(self, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        with closing(self._system.create(self._path, False)) as stream:
            stream.write(bytearray(text.encode()))
