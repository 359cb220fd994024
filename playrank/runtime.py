"""Session-level helpers: shared scratch folders, lineage cuts and size checks.

Every job that must materialise intermediate data writes it below the shared checkpoint folder
the cluster names in ``spark.checkpoint.dir`` (or, when that is unset, a folder inside
``spark.sql.warehouse.dir``); nothing is written to a machine-local temporary folder.
Folders are unique per run, so none has to be cleared before it is used.
"""

from __future__ import annotations

import gc
import json
import uuid

from pyspark.sql import DataFrame, SparkSession

# Largest number of rows of a dimension-like table (dictionary, factor table, popular list)
# that operators will broadcast.  Sides above it fall back to a shuffled join.
BROADCAST_MAX_ROWS = 1_000_000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session (set inside the warehouse when unset)."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        conf = spark.conf.get("spark.checkpoint.dir", None)
        if conf:
            spark.sparkContext.setCheckpointDir(conf)
            root = spark.sparkContext.getCheckpointDir()
    if not root:
        # Unset: fall back to a folder inside the warehouse, which is shared storage.
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        spark.sparkContext.setCheckpointDir(f"{warehouse}/_playrank_checkpoints")
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the shared checkpoint folder for one run of a job."""
    return f"{checkpoint_root(spark)}/playrank-{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str = "materialized") -> DataFrame:
    """Cut the lineage of ``df`` by writing it as a Parquet table into a fresh run folder.

    Used where later steps must see exactly the same rows as earlier ones (for example row
    positions that feed offsets), and to keep a lost executor from forcing a long recompute.
    The data is computed once (an eager reliable checkpoint would compute it twice).
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def free_unused(spark: SparkSession) -> None:
    """Let Spark free the cached data and shuffle files of models and tables that nothing refers to any more.

    It does so only when the JVM collects their owners, which may take half an hour while memory is plentiful.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows, counted without reading more than that."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when its row count is proven to be at most ``max_rows``;
    otherwise unchanged, so the join falls back to a shuffle (split by AQE when skewed)."""
    from pyspark.sql import functions as F
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def file_system(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as it takes it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (shared) file system."""
    fs, hpath = file_system(spark, path)
    return bool(fs.exists(hpath))


def write_note(spark: SparkSession, path: str, note: dict) -> None:
    """Write a small JSON file that readers see whole or not at all.  An existing note stays."""
    fs, target = file_system(spark, path)
    _, draft = file_system(spark, f"{target.getParent().getParent()}/drafts/{uuid.uuid4().hex}")
    out = fs.create(draft, False)
    out.write(bytearray(json.dumps(note, sort_keys=True).encode()))
    out.close()
    fs.mkdirs(target.getParent())
    if not fs.exists(target):
        fs.rename(draft, target)


def read_note(spark: SparkSession, path: str) -> dict | None:
    """The note at ``path``, or None if there is none."""
    fs, hpath = file_system(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        return json.loads(bytes(stream.readAllBytes()).decode())
    finally:
        stream.close()


def names_in(spark: SparkSession, path: str) -> list[str]:
    """The names of the files in a folder of notes (none if it doesn't exist)."""
    fs, hpath = file_system(spark, path)
    return [f.getPath().getName() for f in fs.listStatus(hpath)] if fs.exists(hpath) else []
