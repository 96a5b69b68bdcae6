"""One writer at a time for a lake, on any file system Spark can reach.

Every writer leaves a numbered mark in the lake, created only if no other has taken that
number, and a second one when it is done. A lake whose latest mark is not done is taken:
another writer is refused. After a crash the mark stays; whoever restarts the run takes
over by the next number, and the earlier writer, should it still be alive, is stopped at
its next commit. Marks are never removed.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class LakeTaken(RuntimeError):
    """Another run is writing the lake."""


class WriterMarks:
    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(folder).getFileSystem(spark._jsc.hadoopConfiguration())
        self.own: int | None = None

    def _create(self, name: str) -> None:
        self._files.create(self._path(f"{self.folder}/{name}"), False).close()

    def latest(self) -> tuple[int, bool]:
        """The highest number given out (0 if none), and whether its writer is done."""
        folder = self._path(self.folder)
        names = {s.getPath().getName() for s in self._files.listStatus(folder)} if self._files.exists(folder) else set()
        last = max((int(n) for n in names if n.isdigit()), default=0)
        return last, last == 0 or f"{last}.done" in names

    def claim(self, take_over: bool = False) -> None:
        """Becomes the lake's writer; with `take_over` also in place of one that never finished."""
        last, free = self.latest()
        if not free and not take_over:
            raise LakeTaken(f"{self.folder}: writer {last} has not finished")
        try:
            self._create(str(last + 1))
        except Py4JJavaError as e:
            raise LakeTaken(f"{self.folder}: another writer came first") from e
        self.own = last + 1

    def check(self) -> None:
        """Fails if another writer has taken over since the claim."""
        if self.own is not None and self.latest()[0] != self.own:
            raise LakeTaken(f"{self.folder}: writer {self.own} was replaced")

    def release(self) -> None:
        self._create(f"{self.own}.done")
        self.own = None
