"""Tables maintained by streaming jobs, one immutable version per micro-batch.

``foreachBatch`` writes the table's next version into ``<path>/v=<epoch>``; a version
counts once Spark's commit marker is written.  A replayed micro-batch (same epoch after
a restart) finds its version already committed and writes nothing, so the sink is
idempotent, and readers always see a complete version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dimforge.plans import storage


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def versions(self) -> list[int]:
        fs, p = self._fs()
        if not fs.exists(p):
            return []
        out = []
        for st in fs.listStatus(p):
            name = st.getPath().getName()
            if name.startswith("v=") and storage.is_published(self.spark, f"{self.path}/{name}"):
                out.append(int(name[2:]))
        return sorted(out)

    def version_path(self, version: int) -> str:
        return f"{self.path}/v={version:012d}"

    def latest(self) -> DataFrame | None:
        vs = self.versions()
        return self.spark.read.parquet(self.version_path(vs[-1])) if vs else None

    def commit(self, version: int, df: DataFrame) -> None:
        path = self.version_path(version)
        if not storage.is_published(self.spark, path):
            df.write.mode("overwrite").parquet(path)

    def union(self) -> DataFrame | None:
        """All committed versions together (for append-only tables, whose versions hold only
        the rows each micro-batch added)."""
        vs = self.versions()
        return self.spark.read.parquet(*[self.version_path(v) for v in vs]) if vs else None
