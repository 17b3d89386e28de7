"""Reading source tables and the layered (bronze/silver/gold) table store."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.utils import AnalysisException


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan the Parquet table ``name`` in ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Scan a catalog table or view whose name is a run parameter."""
    return spark.read.table(name)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job tables.

    Named by ``spark.checkpoint.dir``.  Without one, jobs that write fail: a folder
    of one machine would lose what other executors wrote.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    sc_dir = spark.sparkContext.getCheckpointDir()
    if sc_dir:
        return sc_dir.rstrip("/")
    raise ValueError("set spark.checkpoint.dir to a folder that all executors share")


# Stores opened by the jobs of the innermost ``steps_removed`` block.
_opened: ContextVar[list[TableStore] | None] = ContextVar("opened", default=None)


@contextmanager
def steps_removed() -> Iterator[None]:
    """Remove the fresh stores that jobs open inside this block when it ends.

    Write what is to stay into a store from outside the block first: a frame that still reads a
    removed step fails.
    """
    stores: list[TableStore] = []
    token = _opened.set(stores)
    try:
        yield
    finally:
        _opened.reset(token)
        for store in stores:
            root = store.spark._jvm.org.apache.hadoop.fs.Path(store.root)
            root.getFileSystem(store.spark._jsc.hadoopConfiguration()).delete(root, True)


@contextmanager
def unsorted_writes(spark: SparkSession, files: int = 64) -> Iterator[None]:
    """Let tasks write up to ``files`` parts of a table side by side inside this block.

    Spark otherwise sorts all rows of a task by part first, which needs memory for all of them.
    """
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, files)
    try:
        yield
    finally:
        spark.conf.set(name, before)


class TableStore:
    """Path-addressed tables grouped in layers under one root.

    Every write replaces or appends whole files through Spark's committers, so
    a failed task is retried without leaving partial output.  Reads always go
    back to the stored files, which cuts lineage between pipeline steps.
    """

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt

    @classmethod
    def for_job(cls, spark: SparkSession, job: str) -> "TableStore":
        """A fresh store for one run of ``job`` in the shared folder."""
        store = cls(spark, f"{shared_dir(spark)}/tripflow/{job}-{uuid.uuid4().hex[:12]}")
        if (opened := _opened.get()) is not None:
            opened.append(store)
        return store

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def read(self, layer: str, name: str) -> DataFrame:
        return self.spark.read.format(self.fmt).load(self.path(layer, name))

    def writer(self, df: DataFrame) -> DataFrameWriter:
        """Writes files that take less room than with Spark's default compression."""
        return df.write.format(self.fmt).option("compression", "zstd")

    def exists(self, layer: str, name: str) -> bool:
        try:
            self.read(layer, name).schema
            return True
        except AnalysisException:
            return False

    def overwrite(self, df: DataFrame, layer: str, name: str,
                  partition_by: list[str] | None = None) -> DataFrame:
        """Create the table or replace all its rows; returns the stored table."""
        writer = self.writer(df).mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(self.path(layer, name))
        return self.read(layer, name)

    def append(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        """Append rows; returns the stored table."""
        self.writer(df).mode("append").save(self.path(layer, name))
        return self.read(layer, name)

    def publish_view(self, layer: str, name: str) -> DataFrame:
        """Expose a stored table as the temporary view ``<layer>_<name>``."""
        df = self.read(layer, name)
        df.createOrReplaceTempView(f"{layer}_{name}")
        return df


def query_view(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog view or table through SQL, its name bound as a parameter."""
    return spark.sql("SELECT * FROM IDENTIFIER(:name)", args={"name": name})


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Create or replace the temporary view ``name`` over ``df``; views may stack."""
    df.createOrReplaceTempView(name)
    return df


def overwrite_table(df: DataFrame, name: str, fmt: str = "parquet",
                    partition_by: list[str] | None = None) -> DataFrame:
    """Create the catalog table ``name`` or replace all its rows; returns the stored table."""
    writer = df.write.format(fmt).mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)
    return df.sparkSession.read.table(name)


def open_database(spark: SparkSession, database: str, location: str | None = None) -> TableStore:
    """The table store behind a database of the catalog; a ``location`` creates the database there."""
    if location:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    return TableStore(spark, spark.catalog.getDatabase(database).locationUri)


def register_tables(store: TableStore, database: str, tables: list[tuple[str, str]]) -> None:
    """Name stored (layer, table) pairs ``<database>.<layer>_<table>``; show what changed in named ones.

    Tables that have not been written yet are left out.
    """
    for layer, name in tables:
        if not store.exists(layer, name):
            continue
        table = f"`{database}`.`{layer}_{name}`"
        if not store.spark.catalog.tableExists(table):
            store.spark.catalog.createTable(table, path=store.path(layer, name), source=store.fmt)
        if any(column.isPartition for column in store.spark.catalog.listColumns(table)):
            store.spark.sql(f"MSCK REPAIR TABLE {table} SYNC PARTITIONS")
        store.spark.catalog.refreshTable(table)
