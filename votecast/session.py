"""Session helpers: a recommended session and the shared working folder."""

from __future__ import annotations

import hashlib
import json
import os
import tempfile
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import types as T

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "votecast",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with adaptive execution on; cluster settings come from the launcher."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        b = b.config(k, v)
    return b.getOrCreate()


# Bytes of shuffle data one reduce task should receive, and how much larger rows
# are in memory and in shuffle files than in compressed Parquet.
TARGET_PARTITION_BYTES = 256 << 20
PARQUET_EXPANSION = 4


def size_shuffle_partitions(spark: SparkSession, tables_dir: str, names: list[str],
                            target_bytes: int = TARGET_PARTITION_BYTES) -> int:
    """Set ``spark.sql.shuffle.partitions`` from the size of the input tables and return it.

    The count is the expected shuffle volume (Parquet bytes times
    ``PARQUET_EXPANSION``) over ``target_bytes``, and never less than the
    cluster's parallelism. Adaptive execution then merges partitions that turn
    out small and splits skewed ones, aiming at the same ``target_bytes``.
    """
    fs, _ = _fs_and_path(spark, tables_dir)
    total = 0
    for n in names:
        p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(tables_dir, f"{n}.parquet"))
        if fs.exists(p):
            total += fs.getContentSummary(p).getLength()
    wanted = -(-total * PARQUET_EXPANSION // target_bytes)
    partitions = max(int(spark.sparkContext.defaultParallelism), int(wanted))
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(target_bytes))
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(target_bytes // PARQUET_EXPANSION))
    return partitions


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs cut lineage and keep intermediate tables there, so every executor can
    read them after a restart. On a cluster the setting must come from the
    cluster; a local session without it gets a fresh folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
        # A single-process session: its own machine is the whole cluster.
        root = tempfile.mkdtemp(prefix="votecast-checkpoints-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
        root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of one job under the shared checkpoint folder."""
    return os.path.join(checkpoint_root(spark), "votecast", f"{name}-{uuid.uuid4().hex[:12]}")


def stable_dir(spark: SparkSession, name: str) -> str:
    """A named folder under the shared checkpoint folder, the same in every run."""
    return os.path.join(checkpoint_root(spark), "votecast", name)


def materialize(df):
    """Write ``df`` once to the shared checkpoint folder and continue from the written copy.

    Used where a plan reads the same intermediate result more than once (exact
    sampling, metric offsets): the expensive lineage runs once, and a lost
    executor re-reads the written copy instead of recomputing it.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever filesystem the path names."""
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, p = _fs_and_path(spark, path)
    fs.create(p, True).close()


def file_signature(spark: SparkSession, path: str) -> str:
    """Size and modification time of a file or folder, or '' when it does not exist."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return ""
    summary = fs.getContentSummary(p)
    return f"{summary.getLength()}:{fs.getFileStatus(p).getModificationTime()}"


def input_fingerprint(spark: SparkSession, tables_dir: str, names: list[str]) -> str:
    """Digest of the folder and the size and modification time of each named Parquet table."""
    parts = [tables_dir.rstrip("/")]
    for n in names:
        parts.append(f"{n}:{file_signature(spark, os.path.join(tables_dir, f'{n}.parquet'))}")
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:12]


def package_fingerprint() -> str:
    """Digest of the package source, so changed code never reuses tables an older version wrote."""
    root = os.path.dirname(os.path.abspath(__file__))
    h = hashlib.sha1()
    for folder, _, files in sorted(os.walk(root)):
        for name in sorted(f for f in files if f.endswith(".py")):
            with open(os.path.join(folder, name), "rb") as fh:
                h.update(name.encode())
                h.update(fh.read())
    return h.hexdigest()[:8]


def publish_folder(spark: SparkSession, staged: str, final: str) -> None:
    """Move a fully written folder to its final name in one rename.

    Readers never see a half-written table. When another job published the same
    table first, the staged copy, which this run wrote, is removed.
    """
    fs, src = _fs_and_path(spark, staged)
    dst = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(final)
    if not fs.exists(dst):
        fs.mkdirs(dst.getParent())
        fs.rename(src, dst)
    if fs.exists(src):
        fs.delete(src, True)


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 text file, replacing an earlier one."""
    fs, p = _fs_and_path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 text file written by ``write_text_file``."""
    fs, p = _fs_and_path(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


SCHEMA_FILE = "_schema.json"


def stored_table(spark: SparkSession, name: str, build, partition_by: list[str] | None = None):
    """A derived table kept under ``name`` in the shared folder: built once by ``build()``, then read back.

    The name should carry everything the rows depend on (input fingerprints,
    seeds, ``package_fingerprint()``), since an existing table is never
    rebuilt. The rows are written to a staged folder with their schema beside
    them and published with one rename, so readers never see half a table; the
    stored schema also reads a table with no rows back as an empty DataFrame.
    Columns come back in the order they were built.
    """
    final = stable_dir(spark, name)
    if not path_exists(spark, os.path.join(final, "_SUCCESS")):
        staged = f"{final}.staged-{uuid.uuid4().hex[:12]}"
        rows = build()
        writer = rows.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(staged)
        write_text_file(spark, os.path.join(staged, SCHEMA_FILE), rows.schema.json())
        publish_folder(spark, staged, final)
    schema = T.StructType.fromJson(json.loads(read_text_file(spark, os.path.join(final, SCHEMA_FILE))))
    return spark.read.schema(schema).parquet(final).select(*schema.fieldNames())
