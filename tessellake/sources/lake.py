"""Lake layout: where jobs write, and how a write becomes visible.

All output goes under one shared root taken from the session:
``spark.tessellake.lake.dir`` when set, else ``<spark.checkpoint.dir>/tessellake``.
On a local master with neither set, a fresh temporary folder is created and
registered as the checkpoint folder (handy for notebooks and tests); on a
cluster the setting is required, since executors cannot share a machine-local
folder.

Writes never modify data in place.  A table ``name`` is a folder of versions
``name/v=<stamp>``; Spark's committer writes ``_SUCCESS`` last, and
:meth:`Lake.current` reads the newest committed version, so readers never see
a half-written table and the previous version stays readable.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

LAKE_CONF = "spark.tessellake.lake.dir"


def shared_dir(spark: SparkSession) -> str:
    """The checkpoint folder named by the session, creating one only on a local master."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="tessellake-")
    sc.setCheckpointDir(folder)
    spark.conf.set(LAKE_CONF, folder + "/lake")
    return folder


def lake_root(spark: SparkSession) -> str:
    try:
        configured = spark.conf.get(LAKE_CONF)
    except Exception:
        configured = None
    if configured:
        return configured.rstrip("/")
    root = shared_dir(spark).rstrip("/")
    try:
        configured = spark.conf.get(LAKE_CONF)
    except Exception:
        configured = None
    return configured.rstrip("/") if configured else root + "/tessellake"


def run_stamp() -> str:
    """Sortable, unique stamp for one run."""
    now = time.time_ns() // 1000  # one reading, or a later stamp could sort before an earlier one
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime(now // 1_000_000)) + f"{now % 1_000_000:06d}-" + uuid.uuid4().hex[:8]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(jpath) if st.isDirectory())


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file (manifests, pointers) through the Hadoop file system."""
    fs, jpath = _fs(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text_file(spark: SparkSession, path: str) -> str:
    return "\n".join(r.value for r in spark.read.text(path).collect())


class Lake:
    """Versioned tables under one root."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or lake_root(spark)).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def publish(self, df: DataFrame, name: str, partition_by: list[str] | None = None,
                fmt: str = "parquet", **options: str) -> str:
        """Write ``df`` as a new version of ``name``; it becomes current once committed.  ``options`` go to the writer."""
        target = f"{self.path(name)}/v={run_stamp()}"
        writer = df.write.mode("errorifexists").format(fmt).options(**options)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(target)
        return target

    def versions(self, name: str) -> list[str]:
        base = self.path(name)
        return [f"{base}/{d}" for d in list_dirs(self.spark, base)
                if d.startswith("v=") and exists(self.spark, f"{base}/{d}/_SUCCESS")]

    def current_path(self, name: str) -> str | None:
        committed = self.versions(name)
        return committed[-1] if committed else None

    def current(self, name: str, fmt: str = "parquet") -> DataFrame:
        path = self.current_path(name)
        if path is None:
            raise FileNotFoundError(f"no committed version of {name} under {self.root}")
        return self.spark.read.format(fmt).load(path)

    def publish_and_read(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Publish, then return the committed table; the read cuts the lineage."""
        path = self.publish(df, name, partition_by)
        return self.spark.read.parquet(path)


def replace_catalog_table(spark: SparkSession, df: DataFrame, table: str, lake: Lake | None = None) -> DataFrame:
    """Load ``df`` into a relational table of the session catalog, replacing its rows.

    The rows land as a new committed version first, then the catalog entry is
    pointed at that version, so a reader of ``table`` sees either the old or
    the new rows, never a mix.
    """
    lake = lake or Lake(spark)
    path = lake.publish(df, f"tables/{table}")
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
        spark.catalog.refreshTable(table)
    else:
        spark.catalog.createTable(table, path=path, source="parquet")
    return spark.table(table)
