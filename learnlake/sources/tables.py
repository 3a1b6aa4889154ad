"""Table folders: initial loads, appends with growing schemas, publishing and registration.

Tables are Parquet folders.  Fact folders are partitioned by ``batch_id`` and written with dynamic
partition overwrite, so re-running a batch replaces exactly that batch (idempotent retries).
"""

from __future__ import annotations

import uuid
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlake.session import checkpoint_dir


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table folder holds committed data.

    A write that failed leaves only hidden entries (``_temporary``, ``.spark-staging-…``), so a
    folder counts only when it has a visible file or partition folder.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return False
    return any(not st.getPath().getName().startswith(("_", ".")) for st in fs.listStatus(hpath))


def last_batch(spark: SparkSession, path: str, batch_col: str = "batch_id") -> int | None:
    """The largest batch number of a folder, by the names of its partitions; no file is opened."""
    if not folder_exists(spark, path):
        return None
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(hpath)
    names = [st.getPath().getName().partition("=") for st in found]
    return max((int(number) for column, _, number in names if column == batch_col), default=None)


def read_folder(spark: SparkSession, path: str, merge_schema: bool = False) -> DataFrame:
    return spark.read.option("mergeSchema", str(merge_schema).lower()).parquet(path)


def stored_list(rows: DataFrame) -> DataFrame:
    """A short list, found once and read from storage by all that use it.

    Spark knows the size of stored files, so it sends a short list to the rows that are joined with it instead of
    shuffling those rows.
    """
    path = f"{checkpoint_dir(rows.sparkSession)}/list-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def initial_load(df: DataFrame, path: str) -> bool:
    """Write the frame whole when the table does not exist yet; returns whether it wrote."""
    if folder_exists(df.sparkSession, path):
        return False
    df.write.mode("overwrite").parquet(path)
    return True


def overwrite(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_batch(df: DataFrame, path: str, batch_col: str = "batch_id") -> None:
    """Replace one batch partition of a fact folder (dynamic partition overwrite)."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(batch_col).parquet(path)


def rewrite_batches(spark: SparkSession, path: str, gone: Column, added: DataFrame | None = None) -> None:
    """Take the rows for which ``gone`` is true out of a batch table; only batches that hold such rows are rewritten.

    ``added`` rows, without a batch, join the first of these.  A batch left without rows keeps its number, so
    that no later one takes it.
    """
    if not folder_exists(spark, path):
        return
    table = read_folder(spark, path, merge_schema=True)
    touched = sorted(r.batch_id for r in table.where(gone).select("batch_id").distinct().collect())
    for batch in touched:
        rest = table.where((F.col("batch_id") == batch) & ~F.coalesce(gone, F.lit(False))).drop("batch_id")
        joining = added if batch == touched[0] else None
        if rest.isEmpty() and (joining is None or joining.isEmpty()):
            rest.where("false").write.mode("overwrite").parquet(f"{path}/batch_id={batch}")
            continue
        if joining is not None:
            rest = rest.unionByName(joining, allowMissingColumns=True)
        # Rows of several batches would be sorted by batch, each task holding all of its rows.  The batch that is read
        # is replaced only once the new one is complete.
        write_batch(rest.withColumn("batch_id", F.lit(batch)), path)


def append_evolving(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append rows that may carry new columns; earlier rows read the new columns as NULL."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_evolving(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder whose files have different column sets (schema merge)."""
    return read_folder(spark, path, merge_schema=True)


def register_tables(spark: SparkSession, locations: dict[str, str | DataFrame]) -> None:
    """Make folders and frames queryable by name in this session; safe to repeat."""
    for name, loc in locations.items():
        if isinstance(loc, DataFrame):
            loc.createOrReplaceTempView(name)
        else:
            spark.read.parquet(loc).createOrReplaceTempView(name)


def register_lasting(spark: SparkSession, locations: dict[str, str], schema: str = "silver",
                     snapshots: Collection[str] = ()) -> None:
    """Register table folders in the catalog as ``<schema>.<name>``, so that later sessions find them by name.

    A name that is registered already is kept.  Either way the catalog then knows all partitions there are, so
    call again after a load.  ``snapshots`` names tables that each load writes anew: their name shows the newest
    state.  The data stay where they are.  Names outlast the application if its catalog does.
    """
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema}`")
    for name, path in locations.items():
        stored = f"{name}_loads" if name in snapshots else name
        table = f"`{schema}`.`{stored}`"
        if not spark.catalog.tableExists(f"{schema}.{stored}"):
            fields = read_folder(spark, path, merge_schema=True).schema.fields
            by = "PARTITIONED BY (batch_id)" if "batch_id" in {f.name for f in fields} else ""
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
            place = path.replace("\\", "\\\\").replace("'", "\\'")
            spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet {by} LOCATION '{place}'")
            if stored != name:
                spark.sql(f"CREATE VIEW `{schema}`.`{name}` AS SELECT * EXCEPT (batch_id) FROM {table} "
                          f"WHERE batch_id = (SELECT max(batch_id) FROM {table})")
        if "batch_id" in spark.table(table).columns:
            spark.sql(f"MSCK REPAIR TABLE {table}")
        spark.catalog.refreshTable(f"{schema}.{stored}")


def publish_tables(frames: dict[str, DataFrame], root: str, fmt: str = "parquet",
                   options: dict[str, str] | None = None) -> dict[str, str]:
    """Overwrite each table in a serving store; returns where each went.

    With ``fmt='parquet'`` (default) each table is a folder under ``root``; any other Spark sink
    (for example ``jdbc`` with ``url``/``dbtable`` options) receives ``dbtable`` = the table name.
    """
    written = {}
    for name, df in frames.items():
        writer = df.write.format(fmt).mode("overwrite").options(**(options or {}))
        if fmt == "parquet":
            target = f"{root.rstrip('/')}/{name}"
            writer.save(target)
        else:
            target = name
            writer.option("dbtable", name).save()
        written[name] = target
    return written
