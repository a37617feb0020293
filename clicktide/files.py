"""File utilities built on the Hadoop FileSystem API, so paths resolve as they do in Spark."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. Names are relative to this directory."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._at("").getFileSystem(spark._jsc.hadoopConfiguration())

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._at(name))

    def list(self, name: str = "") -> list[str]:
        """Return a subdirectory's sorted, non-hidden entries, or an empty list if it is missing."""
        if not self.exists(name):
            return []
        entries = (
            status.getPath().getName() for status in self._fs.listStatus(self._at(name))
        )
        return sorted(entry for entry in entries if not entry.startswith(("_", ".")))

    def last(self, pattern: str) -> str | None:
        """Return the name of the last glob match in sort order, without fetching the others."""
        matches = self._fs.globStatus(self._at(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def size(self) -> int:
        """Return the total size in bytes of all files at or below the path."""
        return self._fs.getContentSummary(self._at("")).getLength()

    def move(self, name: str, new_name: str) -> None:
        self._fs.mkdirs(self._at(new_name).getParent())
        if self.exists(new_name) or not self._fs.rename(
            self._at(name), self._at(new_name)
        ):
            raise FileExistsError(f"cannot create {self.path}/{new_name}")

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_name = f"_draft-{uuid4().hex}"
        stream = self._fs.create(self._at(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)


class TrackedFileWriter:
    """Tracks the files and subdirectories it creates, so that cleanup deletes only those."""

    def __init__(self, parent: Folder):
        self._parent = parent
        self._made: set[str] = set()

    def new_folder(self, prefix: str) -> str:
        """Generate and track a unique directory name for Spark to write to."""
        name = f"{prefix}-{uuid4().hex[:16]}"
        self._made.add(name)
        return name

    def publish_text(self, name: str, text: str) -> None:
        self._parent.publish_text(name, text)
        self._made.add(name)

    def move(self, name: str, new_name: str) -> None:
        """Rename a tracked file or directory."""
        self._made.remove(name)
        self._parent.move(name, new_name)
        self._made.add(new_name)

    def keep_only(self, names: set[str]) -> None:
        """Delete all tracked files and directories except those in ``names``."""
        for name in self._made - names:
            self._parent._fs.delete(self._parent._at(name), True)
        self._made &= names
