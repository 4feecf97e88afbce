"""File operations that the DataFrame API lacks, implemented on the Hadoop FileSystem that Spark uses."""

import re
import uuid

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Folder:
    """A folder on local disk, HDFS or an object store. Paths passed to its methods are relative to the root."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.root = str(root).rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path_class(self.root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def qualified(self) -> str:
        """Return the root as a fully qualified URI, so that it resolves the same way for any client."""
        return self._files.makeQualified(self._path_class(self.root)).toString()

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._files.mkdirs(self._path_class(self.root))

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names of a folder, or an empty list if it does not exist."""
        path = self._path(folder)
        if not self._files.exists(path):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(path)
        )

    def is_file(self, name: str) -> bool:
        """Return whether a path is a file rather than a folder. The path must exist."""
        return self._files.getFileStatus(self._path(name)).isFile()

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files in a folder."""
        return self._files.getContentSummary(self._path(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._files.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically by writing a temporary file and renaming it."""
        temp_name = f"{name}.{uuid.uuid4().hex}.pending"
        stream = self._files.create(self._path(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, source: str, target: str) -> None:
        """Move a file or folder, raising `FileExistsError` if the target already exists."""
        path = self._path(target)
        if self._files.exists(path):
            raise FileExistsError(f"{self.root}/{target}")
        self._files.mkdirs(path.getParent())
        if not self._files.rename(self._path(source), path):
            raise OSError(f"could not move {source} to {target} in {self.root}")

    def _path(self, name: str):
        return self._path_class(f"{self.root}/{name}")
