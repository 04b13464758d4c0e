"""Folder operations on any Hadoop-compatible file system that Spark can access."""

import uuid
from contextlib import closing
from copy import copy

from pyspark.sql import SparkSession

# URIs of the folders owned by this process. Nothing outside them is ever deleted.
_made_here: set[str] = set()


class Folder:
    """A folder with optional small metadata files ("notes"), which a leading underscore hides from data readers."""

    def __init__(self, spark: SparkSession, location: str):
        """Create a handle to the folder at a path or URI. The folder need not exist."""
        self._as_path = spark._jvm.org.apache.hadoop.fs.Path
        self._filesystem = self._as_path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self.uri: str = self._filesystem.makeQualified(
            self._as_path(location)
        ).toString()

    def __truediv__(self, name: str) -> "Folder":
        return self._at(f"{self.uri.rstrip('/')}/{name}")

    @property
    def parent(self) -> "Folder":
        """The parent folder."""
        return self._at(self.uri.rpartition("/")[0])

    @property
    def sql(self) -> str:
        """The URI as a Spark SQL string literal."""
        return "'" + self.uri.replace("\\", "\\\\").replace("'", "\\'") + "'"

    def exists(self) -> bool:
        """Return whether the folder exists."""
        return self._filesystem.exists(self._as_path(self.uri))

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._filesystem.mkdirs(self._as_path(self.uri))

    def new_child(self, prefix: str) -> "Folder":
        """Return a uniquely named subfolder without creating it. This process may delete it with `release`."""
        child = self / f"{prefix}{uuid.uuid4().hex[:16]}"
        _made_here.add(child.uri)
        return child

    def release(self) -> None:
        """Recursively delete the folder if it is, or is inside, a `new_child` of this process. Otherwise do nothing."""
        segments = self.uri.split("/")
        if ".." not in segments and any(
            "/".join(segments[: depth + 1]) in _made_here
            for depth in range(len(segments))
        ):
            self._filesystem.delete(self._as_path(self.uri), True)
            _made_here.discard(self.uri)

    def size(self) -> int:
        """Return the total size in bytes of all files in the folder and its subfolders."""
        return self._filesystem.getContentSummary(self._as_path(self.uri)).getLength()

    def entries(self, prefix: str = "") -> list[str]:
        """List the entry names that start with `prefix`, with the prefix removed. Empty if the folder is missing."""
        statuses = (
            self._filesystem.listStatus(self._as_path(self.uri))
            if self.exists()
            else []
        )
        names = (status.getPath().getName() for status in statuses)
        return sorted(
            name.removeprefix(prefix) for name in names if name.startswith(prefix)
        )

    def move_file(self, name: str, target: "Folder", new_name: str) -> None:
        """Move a file from this folder to `target`. Raises OSError instead of overwriting an existing file."""
        target.create()
        source = self._as_path((self / name).uri)
        destination = self._as_path((target / new_name).uri)
        if self._filesystem.exists(destination) or not self._filesystem.rename(
            source, destination
        ):
            raise OSError(f"{destination.toString()} exists or cannot be written")

    def write_note(self, name: str, text: str) -> None:
        """Create or overwrite a metadata file."""
        with closing(self._filesystem.create(self._note_path(name), True)) as file:
            file.write(text.encode())

    def has_note(self, name: str) -> bool:
        """Return whether a metadata file exists and is non-empty. An empty file indicates an incomplete write."""
        path = self._note_path(name)
        return (
            self._filesystem.exists(path)
            and self._filesystem.getFileStatus(path).getLen() > 0
        )

    def read_note(self, name: str) -> str:
        """Return the contents of a metadata file, or an empty string if it is missing."""
        if not self.has_note(name):
            return ""
        with closing(self._filesystem.open(self._note_path(name))) as file:
            return bytes(file.readAllBytes()).decode()

    def _at(self, uri: str) -> "Folder":
        folder = copy(self)
        folder.uri = uri
        return folder

    def _note_path(self, name: str):
        return self._as_path((self / f"_{name}").uri)
