"""Output folder management for any Hadoop-compatible file system.

A folder is complete once it contains a ``_SUCCESS`` marker. Replaced output is never deleted: it is
moved to a sibling ``_superseded`` folder, which Spark readers ignore.
"""

import json
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

_SUCCESS_MARKER = "_SUCCESS"
_METADATA_FILE = "_note.json"
_SUPERSEDED = "_superseded"


class Folder:
    """A path on the session's Hadoop file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._location = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._system = self._location.getFileSystem(spark._jsc.hadoopConfiguration())
        self._written_here = False

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._system.exists(self._location)

    def is_complete(self) -> bool:
        """Return whether this folder contains a ``_SUCCESS`` marker."""
        return self._system.exists(self._location.suffix(f"/{_SUCCESS_MARKER}"))

    def require_absent(self) -> None:
        """Raise ``FileExistsError`` if the path exists, to protect existing output."""
        if self.exists():
            raise FileExistsError(f"output folder already exists: {self.path}")

    def complete_children(self) -> list[str]:
        """Return the sorted names of direct subfolders that contain a ``_SUCCESS`` marker."""
        markers = (
            self._system.globStatus(self._location.suffix(f"/*/{_SUCCESS_MARKER}"))
            or []
        )
        return sorted(marker.getPath().getParent().getName() for marker in markers)

    def children(self, pattern: str) -> list[str]:
        """Return the sorted names of entries in this folder that match a glob pattern."""
        entries = self._system.globStatus(self._location.suffix(f"/{pattern}")) or []
        return sorted(entry.getPath().getName() for entry in entries)

    def full_path(self) -> str:
        """Return the normalized, fully qualified path, including the file system scheme."""
        return self._system.makeQualified(self._location).toString()

    def write_note(self, metadata: dict) -> None:
        """Write a small JSON metadata file to this folder. Spark readers ignore the file."""
        stream = self._system.create(self._location.suffix(f"/{_METADATA_FILE}"), True)
        try:
            stream.write(json.dumps(metadata).encode())
        finally:
            stream.close()

    def read_note(self) -> dict | None:
        """Return the metadata, or None if it is missing or truncated by an interrupted write."""
        metadata_path = self._location.suffix(f"/{_METADATA_FILE}")
        if not self._system.exists(metadata_path):
            return None
        stream = self._system.open(metadata_path)
        try:
            return json.loads(stream.readAllBytes())
        except ValueError:
            return None
        finally:
            stream.close()

    def move_to(self, target: "Folder") -> None:
        """Rename this folder to ``target``, which must not exist."""
        target.require_absent()
        self._system.mkdirs(target._location.getParent())
        if not self._system.rename(self._location, target._location):
            raise OSError(f"could not move {self.path} to {target.path}")

    def set_aside(self) -> None:
        """Move any existing output at this path to ``_superseded`` for later inspection."""
        if self.exists():
            parent = self._system.makeQualified(self._location).getParent().toString()
            archive_path = (
                f"{parent}/{_SUPERSEDED}/{uuid.uuid4().hex}/{self._location.getName()}"
            )
            self.move_to(Folder(self.spark, archive_path))

    def write_once(self, write_fn: Callable[[str], object]) -> bool:
        """Call ``write_fn(path)`` unless the folder is complete. Return True if it was called.

        Partial output from a failed attempt is archived first, so the call is idempotent and safe
        to retry after an interruption at any point.
        """
        if self.is_complete():
            return False
        self.set_aside()
        write_fn(self.path)
        self._system.createNewFile(self._location.suffix(f"/{_SUCCESS_MARKER}"))
        self._written_here = True
        return True

    def discard_own(self) -> None:
        """Delete the folder only if this instance wrote it with :meth:`write_once`."""
        if self._written_here:
            self._system.delete(self._location, True)
