"""Numbered manifests: small files that say which data files make up a table right now.

Readers go by the newest manifest, so they see either all files of a change or
none.  A manifest appears under its number only once it is complete, and never
changes afterwards; publishing a number again keeps the first one.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession


class Manifests:
    """The manifests in ``folder``, on any storage that Spark can write to."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder.rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._fs = self._path().getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _path(self, name: str = ""):
        return self._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}" if name else self.folder)

    def numbers(self) -> list[int]:
        """The numbers published so far, ascending."""
        if not self._fs.exists(self._path()):
            return []
        names = [status.getPath().getName() for status in self._fs.listStatus(self._path())]
        return sorted(int(n.removesuffix(".json")) for n in names if n.removesuffix(".json").isdigit())

    def read(self, number: int) -> dict:
        stream = self._fs.open(self._path(f"{number}.json"))
        try:
            return json.loads(self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def latest(self) -> dict | None:
        """The newest manifest, or None if there is none yet."""
        numbers = self.numbers()
        return self.read(numbers[-1]) if numbers else None

    def publish(self, number: int, content: dict) -> None:
        draft = self._path(f"draft-{uuid.uuid4().hex}")
        stream = self._fs.create(draft, False)
        try:
            stream.write(bytearray(json.dumps(content).encode()))
        finally:
            stream.close()
        if not self._fs.rename(draft, self._path(f"{number}.json")) and number not in self.numbers():
            raise RuntimeError(f"could not publish manifest {number} in {self.folder}")
