"""Path operations for any Hadoop file system, and scratch space for intermediate tables."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from contextlib import closing
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame, SparkSession

# Looking up the fully qualified class name takes one JVM call instead of one per name segment.
_HADOOP_PATH = "org.apache.hadoop.fs.Path"


@dataclass(frozen=True)
class Location:
    """A file or folder accessible to all executors."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def parent(self) -> Location:
        return Location(self.spark, self.path.rstrip("/").rpartition("/")[0])

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    def exists(self) -> bool:
        file_system, path = _resolve_hadoop_path(self)
        return file_system.exists(path)

    def partition_values(self, column: str) -> list[str]:
        """Return the sorted values of the ``column=value`` partitions directly under this path."""
        file_system, path = _resolve_hadoop_path(self)
        if not file_system.exists(path):
            return []
        prefix = f"{column}="
        names = (status.getPath().getName() for status in file_system.listStatus(path))
        return sorted(
            name.removeprefix(prefix) for name in names if name.startswith(prefix)
        )

    def matches(self, pattern: str) -> list[Location]:
        """Return the files and folders under this path that match a glob pattern."""
        file_system, path = _resolve_hadoop_path(self / pattern)
        statuses = file_system.globStatus(path) or []
        return [
            Location(self.spark, status.getPath().toString()) for status in statuses
        ]

    def touch(self) -> None:
        self.write_text("")

    def write_text(self, text: str) -> None:
        file_system, path = _resolve_hadoop_path(self)
        with closing(file_system.create(path)) as stream:
            stream.write(text.encode())

    def read_text(self) -> str:
        file_system, path = _resolve_hadoop_path(self)
        with closing(file_system.open(path)) as stream:
            return stream.readAllBytes().decode()

    def rename_to(self, target: Location) -> None:
        """Move to ``target``, which must not exist yet."""
        file_system, source = _resolve_hadoop_path(self)
        _, destination = _resolve_hadoop_path(target)
        file_system.mkdirs(destination.getParent())
        if file_system.exists(destination) or not file_system.rename(
            source, destination
        ):
            raise OSError(f"could not rename {self.path} to {target.path}")


def _resolve_hadoop_path(location: Location):
    sc = location.spark.sparkContext
    path = getattr(sc._jvm, _HADOOP_PATH)(location.path)
    return path.getFileSystem(sc._jsc.hadoopConfiguration()), path


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names, which all executors share.

    Only a local session may leave the setting out. It then gets a temporary folder, which goes
    when the process ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"file:{_get_temp_folder()}"


@cache
def _get_temp_folder() -> str:
    temp_dir = tempfile.mkdtemp(prefix="heliospark-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


class ScratchSpace:
    """A temporary shared folder for a job's intermediate tables, deleted when the job ends.

    A saved table survives executor loss, truncates lineage, and gives the planner accurate size
    statistics for choosing between a broadcast join and a shuffle join.
    """

    def __init__(self, spark: SparkSession, inside: Location | None = None):
        parent = inside or Location(spark, get_shared_folder(spark))
        self._folder = parent / f"scratch-{uuid.uuid4().hex}"

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.close()

    def close(self) -> None:
        file_system, path = _resolve_hadoop_path(self._folder)
        file_system.delete(path, True)

    def new_location(self) -> Location:
        return self._folder / uuid.uuid4().hex

    def save(self, rows: DataFrame) -> DataFrame:
        return _materialize(rows, self.new_location())


def materialize(rows: DataFrame) -> DataFrame:
    """Save a table like ``ScratchSpace.save``, but retain it for lazily evaluated results."""
    spark = rows.sparkSession
    return _materialize(rows, Location(spark, new_folder_path(spark, "table")))


def _materialize(rows: DataFrame, location: Location) -> DataFrame:
    rows.write.parquet(location.path)
    return location.spark.read.schema(rows.schema).parquet(location.path)
