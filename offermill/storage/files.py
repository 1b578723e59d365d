"""Directory listing and small-file I/O using the Hadoop file system Spark resolves for a path."""

from __future__ import annotations

from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession


def is_hidden(name: str) -> bool:
    """Return whether Spark's readers skip a file or directory with this name."""
    return name.startswith(("_", "."))


class HadoopPath:
    """A file or directory on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path)
        self._spark = spark
        self._hadoop = spark._jvm.org.apache.hadoop
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._handle = self._hadoop.fs.Path(self.path)
        self._system = self._handle.getFileSystem(self._settings)

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self._spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._system.exists(self._handle)

    def is_folder(self) -> bool:
        """Return whether this path is a directory."""
        return self._system.isDirectory(self._handle)

    def names(self) -> list[str]:
        """Return the sorted non-hidden entry names, or an empty list if this is not a directory."""
        if not self.is_folder():
            return []
        names = (
            entry.getPath().getName() for entry in self._system.listStatus(self._handle)
        )
        return sorted(name for name in names if not is_hidden(name))

    def first_file_name(self) -> str | None:
        """Return the name of the first non-hidden file found at or under this path or glob."""
        for match in self._system.globStatus(self._handle) or ():
            files = self._system.listFiles(match.getPath(), True)
            while files.hasNext():
                file_path = files.next().getPath()
                relative_path = file_path.toString().removeprefix(
                    match.getPath().toString()
                )
                if not any(map(is_hidden, relative_path.split("/"))):
                    return file_path.getName()
        return None

    def is_vacant(self) -> bool:
        """Return whether this path is missing or an empty directory, counting hidden entries."""
        return (
            not self.exists()
            or not self._system.listStatusIterator(self._handle).hasNext()
        )

    def companion(self, suffix: str) -> HadoopPath:
        """Return the hidden sibling path ``.<name>.<suffix>``."""
        qualified_path = self._system.makeQualified(self._handle)
        parent = HadoopPath(self._spark, qualified_path.getParent().toString())
        return parent / f".{qualified_path.getName()}.{suffix}"

    def draft(self) -> HadoopPath:
        """Return a unique hidden sibling path for staging content before moving it here."""
        return self.companion(f"draft-{uuid4().hex}")

    def touch(self) -> None:
        """Create an empty file if this path does not exist."""
        self._system.createNewFile(self._handle)

    def move_file_to(self, target: HadoopPath, *, replace: bool) -> None:
        """Rename this file. Fail if ``target`` exists, unless ``replace`` is set."""
        rename_enum = self._hadoop.fs.Options.Rename
        options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE if replace else rename_enum.NONE
        context = self._hadoop.fs.FileContext.getFileContext(
            self._system.getUri(), self._settings
        )
        context.rename(self._handle, target._handle, options)

    def read_text(self) -> str:
        """Read the whole file as UTF-8. Intended for small files."""
        with closing(self._system.open(self._handle)) as stream:
            return bytes(stream.readAllBytes()).decode("utf-8")

    def write_text(self, text: str, *, replace: bool = True) -> None:
        """Atomically write ``text`` to this path as UTF-8."""
        self.write_bytes(text.encode("utf-8"), replace=replace)

    def write_bytes(self, content: bytes, *, replace: bool = True) -> None:
        """Atomically write ``content`` to this path."""
        staging_path = self.draft()
        with closing(self._system.create(staging_path._handle, False)) as stream:
            stream.write(content)
        staging_path.move_file_to(self, replace=replace)


class ManagedFolder(HadoopPath):
    """A directory created and owned by this instance; the only kind of path the library deletes."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(f"{self.path} already exists")
        self._system.mkdirs(self._handle)

    def __enter__(self) -> ManagedFolder:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._system.delete(self._handle, True)

    def remove_on_exit(self) -> None:
        """Mark the directory for deletion when the application exits."""
        self._system.deleteOnExit(self._handle)
