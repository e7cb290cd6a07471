"""Where jobs keep their outputs, checkpoints and stream state.

On a cluster every executor must see the same folder, so jobs use the
session's ``spark.checkpoint.dir``. Only a session that has none (a local
run) gets a private temporary folder.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LOG = "name string, path string, replaces boolean, number long, committed_at timestamp"
_CONF = "spark.checkpoint.dir"
_RELEASE = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a fresh local one if unset.

    Raises ValueError on a cluster without one, as executors don't see each
    other's local folders.
    """
    found = spark.conf.get(_CONF, None) or spark.sparkContext.getCheckpointDir()
    if found:
        return found.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(f"set {_CONF} to a folder that all executors can reach")
    local = tempfile.mkdtemp(prefix="hestia-")
    spark.conf.set(_CONF, local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of a job, under the shared folder."""
    return f"{shared_dir(spark)}/hestia/{job}/{uuid.uuid4().hex}"


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """The folder that all runs of a job over one source share."""
    return f"{shared_dir(spark)}/hestia/{job}/of-{hashlib.sha256(source.encode()).hexdigest()[:16]}"


def _log(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.schema(_LOG).parquet(f"{root}/_commits")
    except AnalysisException as error:
        # Only a log that isn't there yet means an empty store; other faults must not look like one.
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def _read_parts(spark: SparkSession, parts: list[str], schema=None) -> DataFrame:
    def read(paths: list[str], kind: str) -> list[DataFrame]:
        reader = spark.read.schema(schema) if schema else spark.read
        return [reader.format(kind).load(paths)] if paths else []

    own = [p for p in parts if not p.endswith(".json")]
    # Folders written together have the same columns; tables given from outside may order theirs differently.
    return reduce(DataFrame.unionByName, [*(f for p in own[:1] for f in read([p], "parquet")), *read(own[1:], "parquet"),
                                          *read([p for p in parts if p.endswith(".json")], "json")])


def commit_tables(spark: SparkSession, root: str, tables: dict[str, DataFrame | list[DataFrame | str]],
                  fmt: str = "parquet", append: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """Write several tables and then record all of them in one step.

    `tables` replace what the root holds under their names, rows of `append` are
    added. A table is a frame, or a list of parts: frames, which are written, and
    folders of rows that are stored already, which are only recorded. Each frame
    goes to a new folder, so a job may read what it replaces. One file in a small log
    then names the new parts of every table: readers see all of a run or nothing of
    it, and a run that fails halfway changes nothing. Tables not named stay as they
    are. One job at a time may commit to a root. Returns what was written.
    """
    entries, written = [], {}
    for name, given, replaces in [*((n, t, True) for n, t in tables.items()), *((n, t, False) for n, t in (append or {}).items())]:
        schema, paths = None, []
        for part in given if isinstance(given, list) else [given]:
            if isinstance(part, DataFrame):
                schema, path = part.schema, f"{root}/{name}/{uuid.uuid4().hex}.{fmt}"
                part.write.option("ignoreNullFields", False).format(fmt).save(path)
                part = path
            paths.append(part)
        entries += [(name, path, replaces) for path in paths]
        written[name] = _read_parts(spark, paths, schema)
    log = _log(spark, root)
    number = ((log.agg(F.max("number")).first()[0] or 0) if log else 0) + 1
    (spark.createDataFrame(entries, "name string, path string, replaces boolean").withColumn("number", F.lit(number).cast("long"))
     .withColumn("committed_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(f"{root}/_commits"))
    return written


def committed(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    """A table as the last commit left it, or None if it has none."""
    log = _log(spark, root)
    rows = log.where(F.col("name") == table).orderBy("number").collect() if log else []
    start = max((r["number"] for r in rows if r["replaces"]), default=0)
    parts = [r["path"] for r in rows if r["number"] >= start]
    return _read_parts(spark, parts) if parts else None


def checkpointed(df):
    """df written to the shared checkpoint folder and read back (eager).

    Cuts the lineage of a frame that later steps read several times, and
    survives the loss of executors, unlike a local checkpoint.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df, job: str):
    """df written as Parquet to a new folder of the job and read back.

    Cuts the lineage as `checkpointed` does; later steps read only the columns
    that they need. Spark drops the shuffle files of the write when it ends, so
    the steps of a long job don't pile up on the executors' disks.
    """
    spark, path = df.sparkSession, run_dir(df.sparkSession, job)
    before = spark.conf.get(_RELEASE, None)
    spark.conf.set(_RELEASE, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(_RELEASE)
        else:
            spark.conf.set(_RELEASE, before)
    return spark.read.schema(df.schema).parquet(path)
