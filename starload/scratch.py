"""Materialize intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starload.filesystem import ScratchFolder, literal_path
from starload.session import is_local


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Where none is set, a local session gets a temporary folder. On a cluster that is an error,
    since a machine's own disk is not visible to the others.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="starload-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/starload-{purpose}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to shared storage, preserving its partitioning."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def pin(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize the DataFrame by writing it as Parquet and reading it back.

    Prefer this to :func:`checkpoint` for large results with several consumers: it allows column
    pruning and gives the join planner accurate sizes. If ``path`` is omitted, the data goes to a
    new directory under the scratch root that is removed when the application exits.
    """
    spark = rows.sparkSession
    if path is None:
        folder = ScratchFolder(spark, get_scratch_root(spark), "starload-rows-")
        folder.remove_at_exit()
        path = f"{folder.path}/rows"
    return _materialize_as_parquet(rows, path, spark)


def _materialize_as_parquet(
    rows: DataFrame, path: str, spark: SparkSession
) -> DataFrame:
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(literal_path(path))


class ScratchDirectory:
    """A temporary directory for one job's intermediate tables, removed when the ``with`` block exits."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = ScratchFolder(
            spark, get_scratch_root(spark), "starload-scratch-"
        )

    def __enter__(self) -> ScratchDirectory:
        return self

    def __exit__(self, *_) -> None:
        self._folder.remove()

    def pin(self, rows: DataFrame) -> DataFrame:
        """Materialize the DataFrame like :func:`pin`; the result is readable until the block exits.

        The result is bound to this directory's session. This matters for streaming micro-batches,
        whose own session disables adaptive query execution and therefore skewed partition splitting.
        """
        return _materialize_as_parquet(
            rows, f"{self._folder.path}/{uuid.uuid4().hex}", self._spark
        )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, such as file names.

    Converting through Arrow produces a local relation of known size that needs no Python worker to read.
    """
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    ).coalesce(1)
