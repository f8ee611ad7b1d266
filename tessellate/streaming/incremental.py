"""Incremental, restartable jobs on Structured Streaming.

Two patterns cover every incremental job here:

* **Reduced tables** (:func:`run_reduced`): totals per key, or the best
  record per key. Each micro-batch is reduced on its own and written as
  partition ``batch=<id>``, so it costs only its own rows, no state grows in
  the executors' memory, and a replayed batch overwrites its own output.
  Readers reduce the batches together (:func:`current_table`);
  :func:`compact` keeps their number small.
* **Exactly-once append** (:func:`run_append`): the file sink records each
  committed batch in its own log, and readers of the folder see only
  committed files.

No source or sink is ever passed through the driver. Progress lives in the
job folder, which should sit under ``spark.checkpoint.dir`` on shared
storage so any machine can resume the job.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessellate.session import checkpoint_root

# Bump when the layout of job folders changes, so old progress is not reused.
STATE_LAYOUT = "v2"


def table_glob(base_dir: str, name: str) -> str:
    """A path pattern matching the table ``name`` stored as ``<name>.parquet``
    (a single file or a folder of files), usable as a stream source."""
    return f"{base_dir.rstrip('/')}/{name}.[p]arquet"


def job_folder(spark: SparkSession, job: str, source: str) -> str:
    """Folder for one job over a stored table: rerunning it on the same files
    resumes from its recorded progress, and files that were rewritten in place
    start the job anew. Jobs on a landing folder name a folder of their own."""
    files = spark.read.format("binaryFile").load(source).select(F.xxhash64("path", "modificationTime", "length").alias("h"))
    state = files.agg(F.count("h"), F.bit_xor("h")).first()
    digest = hashlib.sha1(f"{source} {tuple(state)}".encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/stream-{STATE_LAYOUT}-{job}-{digest}"


def read_stream(spark: SparkSession, source: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """Parquet files arriving under ``source``, read with an enforced schema.

    By default Spark skips files a week older than the newest; here a file
    counts however late it arrives.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def read_written(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame | None:
    """A table of this job, or None if it was never written. Any other error
    stops the job, which would otherwise start from nothing and lose data."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def _run(writer, until_idle: bool = True) -> None:
    trigger = {"availableNow": True} if until_idle else {"processingTime": "10 seconds"}
    query = writer.trigger(**trigger).start()
    if until_idle:
        query.awaitTermination()
        if query.exception():
            raise query.exception()


# ---------------------------------------------------------------- reduced tables


Reduce = Callable[[DataFrame], DataFrame]


def sum_per_key(keys: Sequence[str], values: Sequence[str]) -> Reduce:
    """Reduction to one row per ``keys`` with the sums of ``values``, whose types are kept."""

    def reduce(rows: DataFrame) -> DataFrame:
        types = {f.name: f.dataType for f in rows.schema}
        return rows.groupBy(*keys).agg(*[F.sum(v).cast(types[v]).alias(v) for v in values])

    return reduce


def run_reduced(
    stream: DataFrame,
    folder: str,
    reduce: Reduce,
    prepare: Reduce | None = None,
    side_outputs: Callable[[DataFrame, int], None] | None = None,
    until_idle: bool = True,
    on_batch: Callable[[int], None] | None = None,
) -> None:
    """Maintain ``reduce`` of all rows as they arrive, however late or in whatever batches.

    ``reduce`` must keep its input's columns and give the same result when it
    is applied to parts first and then to their results (sums, minima, first
    records). ``prepare`` turns a batch into rows for it, and
    ``side_outputs(batch, batch_id)`` may write more tables. Returns when the
    available input is processed.

    ``on_batch(batch_id)`` runs after a batch's output is written and before
    Spark records the batch as done (for monitoring); if it raises, the
    batch is replayed on restart and overwrites its own output.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        if side_outputs is not None:
            side_outputs(batch, int(batch_id))
        reduce(prepare(batch) if prepare else batch).write.mode("overwrite").parquet(f"{folder}/updates/batch={int(batch_id)}")
        if on_batch is not None:
            on_batch(int(batch_id))

    _run(stream.writeStream.option("checkpointLocation", f"{folder}/checkpoint").foreachBatch(apply), until_idle)


def _parts(spark: SparkSession, folder: str, schema: T.StructType) -> tuple[int, DataFrame | None, DataFrame | None]:
    """Last batch in the newest committed snapshot (-1: none), that snapshot, and the later batches with their ``batch``."""
    commits = read_written(spark, f"{folder}/snapshot_commits", "upto long")
    upto = -1 if commits is None else commits.agg(F.max("upto")).first()[0]
    snapshot = None if upto < 0 else spark.read.schema(schema).parquet(f"{folder}/snapshots/upto={upto}")
    batches = read_written(spark, f"{folder}/updates", T.StructType([*schema.fields, T.StructField("batch", T.LongType())]))
    return upto, snapshot, None if batches is None else batches.filter(F.col("batch") > upto)


def current_table(spark: SparkSession, folder: str, reduce: Reduce, schema: T.StructType) -> DataFrame:
    """The reduced table: the newest snapshot and the batches after it, reduced together."""
    _, snapshot, batches = _parts(spark, folder, schema)
    if batches is None:
        return spark.createDataFrame([], schema)
    rows = batches.drop("batch")
    return reduce(rows if snapshot is None else snapshot.unionByName(rows))


def compact(spark: SparkSession, folder: str, reduce: Reduce, schema: T.StructType) -> None:
    """Write the current table as a snapshot once the batches after the last one hold as many rows as it does.

    So a reader never reads more than about twice the table, and a row is
    rewritten only when the rows have doubled. Older batches and snapshots
    aren't read again; they stay until the folder's owner removes them. A
    snapshot counts only after its number is appended to
    ``snapshot_commits``, so a stop while writing leaves the previous one in
    force.
    """
    _, snapshot, batches = _parts(spark, folder, schema)
    if batches is None:
        return
    later = batches.agg(F.count(F.lit(1)).alias("rows"), F.max("batch").alias("last")).first()
    if later["last"] is None or (snapshot is not None and later["rows"] < snapshot.count()):
        return
    current_table(spark, folder, reduce, schema).write.mode("overwrite").parquet(f"{folder}/snapshots/upto={later['last']}")
    spark.createDataFrame([(later["last"],)], "upto long").write.mode("append").parquet(f"{folder}/snapshot_commits")


# ---------------------------------------------------------------- exactly-once append


def run_append(stream: DataFrame, out_dir: str, folder: str, partition_by: Sequence[str] = (), until_idle: bool = True) -> None:
    """Append every arriving row to a Parquet table exactly once."""
    writer = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("path", out_dir)
        .option("checkpointLocation", f"{folder}/checkpoint")
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    _run(writer, until_idle)
