"""Stage tables: parquet outputs that later jobs can reuse.

Stages live in a shared folder: the Spark conf ``spark.teebox.stageDir``
when set, else a ``teebox-stages`` folder under the cluster's
``spark.checkpoint.dir``.  Each landed-data root gets its own subfolder so
that runs over different inputs never mix.

On a cluster the checkpoint folder must be shared storage named by the
session; only a ``local[...]`` session without one gets a fresh folder of its
own, since there every task runs on the same machine.
"""

from __future__ import annotations

import hashlib
import tempfile
import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

STAGE_DIR_CONF = "spark.teebox.stageDir"

# Text in a CSV table may hold commas, quotes, backslashes and line breaks.
OPTIONS = {
    "parquet": {},
    "csv": {"header": True, "quote": '"', "escape": '"', "multiLine": True, "emptyValue": "", "nullValue": "",
            "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False},
}


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, registered with the SparkContext.

    ``spark.checkpoint.dir`` is used when set.  Only a local-mode session
    without one gets a new private folder; a cluster session without a
    shared folder is refused, since executor-local folders do not survive
    the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    named = spark.conf.get("spark.checkpoint.dir", None)
    if not named:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for checkpoints and stages")
        named = tempfile.mkdtemp(prefix="teebox-checkpoints-")
    sc.setCheckpointDir(named)
    return sc._jsc.sc().getCheckpointDir().get()


def run_folder(spark: SparkSession, label: str) -> str:
    """A path in shared storage that no other call has been given."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/teebox-runs/{uuid.uuid4().hex}/{label}"


def run_table(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a new folder of shared storage and read back.

    Use it where a later step reads a result more than once, or where a lost
    executor should not cost the whole lineage.  Every call has a folder of
    its own, so no later run can change what this one still reads.
    """
    path = run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage_root(spark: SparkSession) -> str:
    explicit = spark.conf.get(STAGE_DIR_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    base = ensure_checkpoint_dir(spark)
    return f"{base.rstrip('/')}/teebox-stages"


def stage_path(spark: SparkSession, root: str, name: str) -> str:
    tag = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
    return f"{stage_root(spark)}/{tag}/{name}"


def save_run(
    spark: SparkSession, root: str, stage: str, tables: dict[str, DataFrame], partition_by: tuple[str, ...] = (),
    source: str = "parquet",
) -> dict[str, DataFrame]:
    """Write ``tables`` to a new run folder of ``stage`` and return them as stored.

    Earlier runs stay as they are, so results that still read them keep
    working.  Reading the written tables back cuts the lineage: later steps
    restart from the stage rather than from the raw payloads if an executor
    is lost.
    """
    run = new_run(stage_path(spark, root, stage))
    return {name: save_table(df, f"{run}/{name}", partition_by, source) for name, df in tables.items()}


def new_run(folder: str) -> str:
    """The path of a new run in ``folder``; later runs sort after earlier ones."""
    return f"{folder}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def save_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = (), source: str = "parquet") -> DataFrame:
    """Write ``df`` to the new folder ``path`` and return it as stored."""
    df.write.partitionBy(*partition_by).format(source).options(**OPTIONS[source]).save(path)
    return read_saved(df.sparkSession, path, df.schema, source)


def latest_run(spark: SparkSession, root: str, stage: str, tables: Sequence[str]) -> str | None:
    """Folder of the newest run of ``stage`` that wrote all of ``tables``, or None."""
    return newest_complete(spark, stage_path(spark, root, stage), tables)


def newest_complete(spark: SparkSession, folder: str, tables: Sequence[str]) -> str | None:
    """The newest run in ``folder`` that wrote all of ``tables``, or None."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    runs = [status.getPath() for status in fs.listStatus(path)] if fs.exists(path) else []
    complete = [run for run in runs if all(fs.exists(run.suffix(f"/{name}/_SUCCESS")) for name in tables)]
    return max(complete, key=lambda run: run.getName()).toString() if complete else None


def fingerprint(spark: SparkSession, paths: Sequence[str]) -> str:
    """A short text that changes when a file under ``paths`` is added, removed or rewritten."""
    seen = hashlib.sha1()
    for path in paths:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(folder, True)
        found = []
        while files.hasNext():
            file = files.next()
            found.append((file.getPath().toString(), file.getLen(), file.getModificationTime()))
        seen.update(repr(sorted(found)).encode())
    return seen.hexdigest()[:12]


def read_saved(spark: SparkSession, path: str, schema: StructType, source: str = "parquet") -> DataFrame:
    """A table of a run, with its columns in the order of ``schema``."""
    # With the schema given, partition columns keep their type instead of being guessed from folder names.
    return spark.read.schema(schema).format(source).options(**OPTIONS[source]).load(path).select(*schema.names)


def write_stage(
    df: DataFrame, spark: SparkSession, root: str, name: str, partition_by: tuple[str, ...] = ()
) -> DataFrame:
    """Write ``df`` as a new run of stage ``name`` and return the stored table."""
    return save_run(spark, root, name, {"table": df}, partition_by)["table"]
