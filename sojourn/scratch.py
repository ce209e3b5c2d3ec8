"""Intermediate results, stored in a shared scratch directory so that they survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from sojourn.storage import list_child_names, exists, get_hadoop_path

# Above this partition count, shuffle tracking overhead outweighs the benefit of shorter tasks.
MAX_PARTITIONS = 100_000

# Thread-local Spark property that holds the directory of the innermost ``scratch_scope``.
_SCOPE_KEY = "sojourn.scratch.scope"

_JOB_NAME_PATTERN = re.compile(r"\d{8}-.+")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a session in a single process may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="sojourn-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the enclosing ``scratch_scope``, or in the scratch directory if there is none."""
    checkpoint_dir = get_checkpoint_dir(spark)
    return _new_child_path(
        spark.sparkContext.getLocalProperty(_SCOPE_KEY) or checkpoint_dir, label
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_partition_count(
    spark: SparkSession, total_size: int, partition_size: int
) -> int:
    """Return the partition count for a target ``partition_size``, no lower than the session's shuffle partitions."""
    return max(
        min(-(-total_size // partition_size), MAX_PARTITIONS),
        get_shuffle_partitions(spark),
    )


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly materialize ``rows`` and truncate their lineage with a reliable checkpoint."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def written(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``rows`` to a new Parquet table, by default in the scratch directory, and read them back.

    Prefer this to a checkpoint for large data: it is more compact, and later reads benefit from column pruning.
    """
    spark = rows.sparkSession
    path = path or new_scratch_path(spark, "table")
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )
    writer.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


def bucketed(
    rows: DataFrame, key: str, path: str | None = None, buckets: int | None = None
) -> DataFrame:
    """Materialize ``rows`` as a bucketed table, so that grouping or joining by ``key`` avoids a shuffle.

    The write doesn't shuffle either: each task writes a file to every bucket that it has rows for.
    """
    spark = rows.sparkSession
    table_name = f"sojourn_{uuid.uuid4().hex}"
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    writer = rows.write.format("parquet").bucketBy(
        min(buckets or get_shuffle_partitions(spark), max_buckets), key
    )
    writer.saveAsTable(
        table_name, path=path or new_scratch_path(spark, "buckets"), compression="zstd"
    )
    table = spark.table(table_name)
    # The resolved plan retains the bucket spec, and dropping an external table leaves its files in place.
    spark.sql(f"DROP TABLE {table_name}")
    return table


@dataclass(frozen=True)
class Workspace:
    """A dedicated directory for one job's intermediate tables."""

    folder: str

    def new_path(self) -> str:
        """Return a unique path in the workspace."""
        return f"{self.folder}/{uuid.uuid4().hex}"

    def written(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` to the workspace and read them back."""
        return written(rows, self.new_path())


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Workspace]:
    """Yield a new ``Workspace`` in the scratch directory and delete it on exit."""
    folder = new_scratch_path(spark, "work")
    try:
        yield Workspace(folder)
    finally:
        _remove_scratch_path(spark, folder)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete every scratch table created within this context.

    Operators can't clean up these tables because their lazy results read them. Write results elsewhere before exiting.
    """
    sc = spark.sparkContext
    outer_scope = sc.getLocalProperty(_SCOPE_KEY)
    with workspace(spark) as temp_workspace:
        sc.setLocalProperty(_SCOPE_KEY, temp_workspace.folder)
        try:
            yield
        finally:
            sc.setLocalProperty(_SCOPE_KEY, outer_scope)


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` as a temporary Parquet table that is deleted on exit."""
    with workspace(rows.sparkSession) as temp_workspace:
        yield written(rows, temp_workspace.folder)


def run_stages(
    rows: DataFrame,
    stages: Sequence[tuple[str, Callable[[DataFrame], DataFrame]]],
    folder: str | None = None,
) -> DataFrame:
    """Run named ``stages`` in order, writing each output under ``folder`` and reading it back.

    A stage's intermediate tables are deleted when it ends, and its output once the next stage completes, so a
    successful run leaves only the final output. Given the ``folder`` of an interrupted run, this resumes after
    the last completed stage and leaves that run's files untouched. ``folder`` defaults to a new directory.
    """
    spark = rows.sparkSession
    folder = folder or new_scratch_path(spark, "stages")
    labels = [f"{number}-{name}" for number, (name, _) in enumerate(stages, start=1)]
    completed_paths = {
        name.rpartition("-")[0]: f"{folder}/{name}"
        for name in list_child_names(spark, folder)
        if exists(spark, f"{folder}/{name}/_SUCCESS")
    }
    resume_index = max(
        (
            number
            for number, label in enumerate(labels, start=1)
            if label in completed_paths
        ),
        default=0,
    )
    if resume_index:
        rows = spark.read.parquet(completed_paths[labels[resume_index - 1]])

    previous_path = None
    for label, (_, stage) in zip(labels[resume_index:], stages[resume_index:]):
        output_path = _new_child_path(folder, label)
        with scratch_scope(spark):
            rows = written(stage(rows), output_path)
        if previous_path:
            _remove_scratch_path(spark, previous_path)
        previous_path = output_path
    return rows


@contextmanager
def unfinished_job(spark: SparkSession, folder: str, label: str) -> Iterator[str]:
    """Yield the latest job directory in ``folder`` if it matches ``label`` and is unfinished, else a new one.

    The job is marked finished when the context exits without an error. Its directory is never reused after that.
    """
    latest_job = max(
        filter(_JOB_NAME_PATTERN.fullmatch, list_child_names(spark, folder)),
        default="0-",
    )
    job_number, _, latest_label = latest_job.partition("-")
    job_dir = f"{folder}/{latest_job}"
    if latest_label != label or exists(spark, f"{job_dir}/_FINISHED"):
        job_dir = f"{folder}/{int(job_number) + 1:08d}-{label}"
    yield job_dir
    file_system, marker = get_hadoop_path(spark, f"{job_dir}/_FINISHED")
    file_system.create(marker).close()


def _new_child_path(folder: str, label: str) -> str:
    return f"{folder.rstrip('/')}/{label}-{uuid.uuid4().hex}"


def _remove_scratch_path(spark: SparkSession, path: str) -> None:
    """Recursively delete ``path``. Use only on a path the caller just got from ``_new_child_path`` and wrote to."""
    file_system, hadoop_path = get_hadoop_path(spark, path)
    file_system.delete(hadoop_path, True)
