"""Table access: raw Parquet tables, lake tables and bronze JSON snapshots.

Raw tables live one Parquet file (or folder) per table below a base folder.
Readers never pick columns themselves: callers ``select`` what they need and
Catalyst prunes the scan and pushes filters into the Parquet reader.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw table (``<base_dir>/<name>.parquet``)."""
    return spark.read.parquet(table_path(base_dir, name))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def new_attempt() -> str:
    """Sortable unique name for one write: UTC time stamp plus random suffix."""
    return f"{time.strftime('%Y%m%d%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:12]}"


def mark(spark: SparkSession, folder: str, name: str) -> None:
    """Create an empty marker file ``folder/name`` (a commit record)."""
    jvm, fs = _fs(spark, folder)
    fs.create(jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}"), False).close()


def marks(spark: SparkSession, folder: str) -> list[str]:
    """Names of the marker files in ``folder``, sorted."""
    jvm, fs = _fs(spark, folder)
    p = jvm.org.apache.hadoop.fs.Path(folder)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p))


def folders(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a glob pattern, sorted."""
    jvm, fs = _fs(spark, pattern)
    return sorted(st.getPath().toString() for st in fs.globStatus(jvm.org.apache.hadoop.fs.Path(pattern)) or [])


def current_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest committed version of a lake table."""
    names = marks(spark, f"{path.rstrip('/')}/_current")
    return f"{path.rstrip('/')}/v-{names[-1]}" if names else None


def read_lake(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read the current version of a lake table written by
    :func:`write_table`. Partition discovery stays on (partition columns come
    back and filters on them prune folders); pass ``schema`` to keep their
    written types (a YYYYMM partition must stay text)."""
    version = current_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no committed version under {path}")
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(version)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write a new version of a lake table as snappy Parquet and make it the
    current one.

    Every write goes to a fresh folder ``v-<attempt>`` and becomes current by
    a new marker in ``_current``; earlier versions are never deleted, so a
    failed or repeated run cannot destroy data and readers never see a
    half-written table. Returns the version folder.
    """
    attempt = new_attempt()
    folder = f"{path.rstrip('/')}/v-{attempt}"
    if partition_by:
        # Rebalance on the partition columns: adaptive execution then writes
        # few, evenly sized files per partition value and splits a hot value
        # over several tasks instead of one task per value.
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("errorifexists").option("compression", "snappy")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(folder)
    mark(df.sparkSession, f"{path.rstrip('/')}/_current", attempt)
    return folder


def read_bronze_json(spark: SparkSession, path: str, schema: StructType,
                     corrupt_column: str = "_corrupt_record") -> DataFrame:
    """Read crawled JSON snapshots (one document per file, any folder depth)
    with an explicit schema. Records that do not parse keep their raw text in
    ``corrupt_column`` so callers can set them aside instead of failing."""
    full = StructType(list(schema.fields))
    if corrupt_column not in full.fieldNames():
        full = full.add(corrupt_column, "string")
    return (spark.read.schema(full)
            .option("multiLine", True)
            .option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", corrupt_column)
            .option("recursiveFileLookup", True)
            .option("pathGlobFilter", "*.json")
            .json(path))


def split_corrupt(df: DataFrame, corrupt_column: str = "_corrupt_record") -> tuple[DataFrame, DataFrame]:
    """Split a bronze read into (good rows, quarantined records). The
    quarantined rows keep every column with the raw text in
    ``corrupt_column`` (Spark does not allow reading that column alone
    straight from the raw files)."""
    good = df.filter(F.col(corrupt_column).isNull()).drop(corrupt_column)
    bad = df.filter(F.col(corrupt_column).isNotNull())
    return good, bad


def land_json(df: DataFrame, path: str, key: str) -> None:
    """Land raw documents as JSON, one folder per ``key`` value. Each landing
    appends with its time stamp; the newest copy per key is the current one
    (see :func:`latest_landed`), so nothing earlier is deleted."""
    (df.withColumn("landed_at", F.current_timestamp())
       .write.mode("append").partitionBy(key).json(path))


def latest_landed(spark: SparkSession, path: str, key: str) -> DataFrame:
    """The newest landed document per ``key``."""
    docs = spark.read.json(path)
    return (docs.groupBy(key).agg(F.max_by(F.struct(*[c for c in docs.columns if c != key]), "landed_at").alias("_d"))
            .select(key, "_d.*"))


def read_jdbc(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
              lower: int | None = None, upper: int | None = None, partitions: int | None = None,
              properties: dict | None = None) -> DataFrame:
    """Read a relational table in parallel ranges of ``partition_column``.

    All four range options must be given together (Spark rejects a partition
    column without bounds); without them the read is a single task.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        if None in (lower, upper, partitions):
            raise ValueError("partition_column needs lower, upper and partitions")
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower)).option("upperBound", str(upper))
                  .option("numPartitions", str(partitions)))
    return reader.load()


def flatten_records(df: DataFrame, column: str = "records") -> DataFrame:
    """Explode an envelope ``{records: [{...}, ...]}`` into one row per
    record with the record's fields as columns (other columns kept)."""
    others = [c for c in df.columns if c != column]
    return df.select(*others, F.explode(column).alias("_r")).select(*others, "_r.*")


def with_file_key(df: DataFrame, pattern: str, name: str = "file_key") -> DataFrame:
    """Add the first group of ``pattern`` matched in each row's source file
    path (for snapshots that carry their key only in the file name)."""
    return df.withColumn(name, F.regexp_extract(F.col("_metadata.file_path"), pattern, 1))
