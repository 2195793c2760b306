"""Folder listings and small control files on any Hadoop-compatible file system."""

import re
from contextlib import closing
from pathlib import Path
from uuid import uuid4

from pyspark.sql import SparkSession

# Embedded in folder names to identify the folders that this process created and is allowed to delete.
PROCESS_MARK = uuid4().hex[:12]


def generate_folder_name(number: int) -> str:
    """Generate a unique folder name that starts with `number` and identifies this process as the owner."""
    return f"{number:08d}_{PROCESS_MARK}_{uuid4().hex[:6]}"


def parse_folder_number(name: str) -> int:
    """Parse the numeric prefix of a name returned by `generate_folder_name`."""
    return int(name.partition("_")[0])


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class HadoopFolder:
    """A folder accessed through the session's Hadoop configuration. Names are relative to the folder."""

    def __init__(self, spark: SparkSession, location: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        path = self._new_path(location)
        self._fs = path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.location: str = self._fs.makeQualified(path).toString().removesuffix("/")

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def size(self, name: str = "") -> int:
        return self._fs.getFileStatus(self._path(name)).getLen()

    def is_file(self, name: str = "") -> bool:
        return self._fs.isFile(self._path(name))

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._path(name))

    def names(self, name: str = "") -> list[str]:
        """Return the sorted names of a folder's entries, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(name))
        )

    def partition_values(self, name: str, column: str) -> list[str]:
        """Return the partition values from a folder's Hive-style `column=value` entries."""
        return [
            entry.partition("=")[2]
            for entry in self.names(name)
            if entry.startswith(f"{column}=")
        ]

    def create(self, name: str = "") -> None:
        self._fs.mkdirs(self._path(name))

    def read_text(self, name: str) -> str:
        with closing(self._fs.open(self._path(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a file: readers never see partial content, and only one concurrent writer succeeds.

        On a local file system a rename would overwrite the target, so a hard link is used instead. Other file systems
        must provide a rename that fails if the target exists, as HDFS does. Object stores without that guarantee
        support only one writer at a time.
        """
        temp_name = f".draft-{uuid4().hex}"
        if self.location.startswith("file:"):
            folder = Path(self.location.removeprefix("file:"))
            (folder / temp_name).write_text(text, encoding="utf-8")
            try:
                (folder / name).hardlink_to(folder / temp_name)
            finally:
                (folder / temp_name).unlink()
        else:
            with closing(self._fs.create(self._path(temp_name), False)) as stream:
                stream.write(text.encode())
            self.publish(temp_name, name)

    def publish(self, temp_name: str, name: str) -> None:
        """Rename a fully written file or folder to its final name, which must not already exist."""
        if self.exists(name) or not self._fs.rename(
            self._path(temp_name), self._path(name)
        ):
            raise FileExistsError(f"cannot publish {self.location}/{name}")

    def remove_if_own(self, name: str) -> None:
        """Delete a folder only if this process named it with `generate_folder_name`."""
        if f"_{PROCESS_MARK}_" in name:
            self._fs.delete(self._path(name), True)

    def _path(self, name: str):
        return self._new_path(self.path(name))
