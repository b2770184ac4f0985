"""Write-once output folders for jobs that may repeat work.

A streaming micro-batch can be replayed after a failure and an increment can
be merged again; neither may delete earlier output.  Output therefore goes to
a fresh attempt folder (``<name>/attempt=<uuid>``) and counts once committed
(``_SUCCESS`` written by the file committer).  Readers take one committed
attempt per name, writers skip names that already have one.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class Attempts:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._Path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _list(self, path: str) -> list[str]:
        p = self._Path(path)
        if not self._fs.exists(p):
            return []
        return sorted(s.getPath().getName() for s in self._fs.listStatus(p) if s.isDirectory())

    def committed(self, name: str) -> str | None:
        """The committed attempt folder of ``name`` (the first by id), if any."""
        for a in self._list(f"{self.root}/{name}"):
            path = f"{self.root}/{name}/{a}"
            if a.startswith("attempt=") and self._fs.exists(self._Path(f"{path}/_SUCCESS")):
                return path
        return None

    def names(self) -> list[str]:
        return [n for n in self._list(self.root) if not n.startswith(("_", "."))]

    def write(self, name: str, df: DataFrame, partition_by: tuple[str, ...] = ()) -> str:
        """Write ``df`` as ``name`` unless it is already committed."""
        done = self.committed(name)
        if done is not None:
            return done
        path = f"{self.root}/{name}/attempt={uuid.uuid4().hex}"
        df.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
        return path

    def read_all(self, without: str | None = None) -> DataFrame | None:
        """All committed names but ``without``, with their name folders as partition columns."""
        paths = [p for p in (self.committed(n) for n in self.names() if n != without) if p is not None]
        if not paths:
            return None
        return self.spark.read.option("basePath", self.root).parquet(*paths).drop("attempt")


class VersionedTable:
    """Versions of a set of named tables under ``root``: ``v=<n>`` holds the parts that version ``n`` wrote.

    The parts of a version are one write with one commit marker, so an interrupted version leaves no trace and
    can be repeated with another input.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._versions = Attempts(spark, f"{self.root}/versions")

    def version(self) -> int:
        """The newest committed version; 0 if there is none."""
        for n in sorted((int(name.removeprefix("v=")) for name in self._versions.names()), reverse=True):
            if self._versions.committed(f"v={n}") is not None:
                return n
        return 0

    def part(self, name: str) -> DataFrame | None:
        """A part as the newest version wrote it; None before the first version."""
        n = self.version()
        if not n:
            return None
        stored = self.spark.read.parquet(self._versions.committed(f"v={n}"))
        return stored.where(F.col("part") == name).select(f"{name}.*")

    def all_parts(self, name: str, versions: list[int] | None = None) -> DataFrame | None:
        """A part's rows of all versions, or of the given ones, together."""
        stored = self._versions.read_all()
        if stored is not None and versions is not None:
            stored = stored.where(F.col("v").isin(versions))
        return None if stored is None else stored.where(F.col("part") == name).select(f"{name}.*")

    def commit(self, **parts: DataFrame) -> int:
        n = self.version() + 1
        written = self.spark.range(1).select(F.lit("version").alias("part"), F.struct("id").alias("version"))  # never without a row
        rows = [df.select(F.lit(name).alias("part"), F.struct("*").alias(name)) for name, df in parts.items()]
        self._versions.write(f"v={n}", reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), rows, written), ("part",))
        return n
