"""Tables that last between runs: each load adds a folder of its own and rewrites none.

A load counts once its folder holds the ``_SUCCESS`` file that Spark writes last.  A run that broke off
leaves a folder that is never read, and repeating the load replaces it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PREFIX = "load-"


class StoredTable:
    """Rows that are only ever added to, load by load, under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def path(self, load: str) -> str:
        return f"{self.folder}/{PREFIX}{load}"

    def loads(self) -> list[str]:
        """Names of the finished loads, in order (one listing of the folder)."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path("*/_SUCCESS"))
        found = path.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()).globStatus(path) or []
        return sorted(status.getPath().getParent().getName().removeprefix(PREFIX) for status in found)

    def rows(self, loads: list[str] | None = None) -> DataFrame:
        return self.spark.read.parquet(*map(self.path, self.loads() if loads is None else loads))

    def add(self, load: str, rows: DataFrame) -> None:
        rows.write.mode("overwrite").parquet(self.path(load))


class StoredHistory:
    """Versions of a history table: those that each load closed, and the open ones after each load.

    A closed version is written once, by the load that closed it.  Only open versions are read and
    written again by the next load.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.closed, self.open = StoredTable(spark, f"{folder}/closed"), StoredTable(spark, f"{folder}/open")

    def loads(self) -> list[str]:
        return self.open.loads()

    def current(self) -> DataFrame:
        """Open versions after the latest finished load."""
        return self.open.rows(self.loads()[-1:])

    def versions(self) -> DataFrame:
        """All versions, closed and open, after the latest finished load."""
        loads = self.loads()
        return self.closed.rows(loads).unionByName(self.open.rows(loads[-1:]))

    def advance(self, load: str, closed: DataFrame, open_: DataFrame) -> None:
        """Store a load: the versions that it closed first, then the open ones, which make it count."""
        self.closed.add(load, closed)
        self.open.add(load, open_)
