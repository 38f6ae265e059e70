"""Directory utilities for any Hadoop file system, with atomic publishing.

Output is written to a hidden staging directory and renamed once complete. This is atomic wherever directory
renames are, such as on HDFS, POSIX file systems and object stores with a hierarchical namespace.
"""

import json
import re
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass
from functools import cached_property

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import DataFrame, SparkSession

from incident_atlas.operators.frames import create_small_dataframe

_RECORDS_FILE = "records.json"


@dataclass(frozen=True)
class Folder:
    """A path or URI accessed using the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._location)

    def is_folder(self) -> bool:
        return self._system.getFileStatus(self._location).isDirectory()

    def require_absent(self) -> None:
        """Raise ``FileExistsError`` if this path already exists."""
        if self.exists():
            raise FileExistsError(f"{self.path} already exists")

    def create(self) -> None:
        self._system.mkdirs(self._location)

    def names(self) -> list[str]:
        """Return the directory's entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            path.rpartition("/")[2]
            for path in self._paths(self._system.listStatus(self._location))
        ]

    def matches(self) -> list["Folder"]:
        """Expand this path as a glob pattern and return the matches with their full paths."""
        return [
            Folder(self.spark, path)
            for path in self._paths(self._system.globStatus(self._location))
        ]

    def move_to(self, target: "Folder") -> None:
        """Rename this path to ``target``, which must not exist."""
        target.require_absent()
        self._system.mkdirs(target._location.getParent())
        if not self._system.rename(self._location, target._location):
            raise OSError(f"could not rename {self.path} to {target.path}")

    @contextmanager
    def publishing(self) -> Iterator["Folder"]:
        """Yield a hidden sibling directory for staging, and rename it to this path if the block succeeds."""
        self.require_absent()
        staging_name = f"_unfinished-{uuid.uuid4().hex}"
        staging_dir = (
            Folder(
                self.spark,
                self._system.makeQualified(self._location).getParent().toString(),
            )
            / staging_name
        )
        yield staging_dir
        staging_dir.move_to(self)
        # If the target was created concurrently, Hadoop moves the staging directory inside it, where it stays hidden.
        if (self / staging_name).exists():
            raise FileExistsError(f"another run published {self.path} first")

    def write_records(self, records: Iterable[Mapping]) -> None:
        """Write a small set of records, such as a model, as Spark-readable JSON Lines without running a Spark job."""
        text = "".join(json.dumps(record) + "\n" for record in records)
        with closing(
            self._system.create((self / _RECORDS_FILE)._location, False)
        ) as stream:
            stream.write(text.encode())

    def publish_records(self, records: Iterable[Mapping]) -> None:
        """Stage the records with ``write_records``, then publish this directory atomically."""
        with self.publishing() as staging_dir:
            staging_dir.write_records(records)

    def read_records(self) -> list[dict]:
        """Read the records written by ``write_records``."""
        with closing(self._system.open((self / _RECORDS_FILE)._location)) as stream:
            return [json.loads(line) for line in stream.readAllBytes().splitlines()]

    def _paths(self, statuses: JavaObject) -> list[str]:
        """Return sorted paths, joined in the JVM: a Py4J call per entry would take minutes for a stream's many versions."""
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        return sorted(
            filter(
                None,
                self._java("scala.Predef")
                .genericWrapArray(paths)
                .mkString("\0")
                .split("\0"),
            )
        )

    def _java(self, class_name: str) -> JavaClass:
        return getattr(self.spark._jvm, class_name)

    @cached_property
    def _location(self) -> JavaObject:
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _system(self) -> JavaObject:
        return self._location.getFileSystem(
            self.spark._jsparkSession.sessionState().newHadoopConf()
        )


@dataclass(frozen=True)
class VersionedFolder:
    """A directory of immutable versions, each stored in a ``<label>=<number>`` subdirectory."""

    root: Folder
    label: str = "version"

    def __getitem__(self, number: int) -> Folder:
        return self.root / f"{self.label}={number}"

    def numbers(self) -> list[int]:
        """Return the published version numbers in ascending order."""
        matches = (
            re.fullmatch(rf"{self.label}=([0-9]+)", name) for name in self.root.names()
        )
        return sorted(int(match[1]) for match in matches if match)

    def latest(self) -> int:
        """Return the latest version number, or 0 if there are no versions."""
        return max(self.numbers(), default=0)

    def next(self) -> Folder:
        """Return the directory for the next version."""
        return self[self.latest() + 1]

    def latest_records(self, schema: str) -> DataFrame:
        """Read the latest version's records, or return an empty DataFrame if there are no versions."""
        spark = self.root.spark
        latest_dir = self[self.latest()]
        return (
            spark.read.schema(schema).json(latest_dir.path)
            if latest_dir.exists()
            else create_small_dataframe(spark, [], schema)
        )


def read_parquet(
    spark: SparkSession, schema: str, folders: list[Folder], **options: str
) -> DataFrame:
    """Read the Parquet directories, or return an empty DataFrame if none are given."""
    if not folders:
        return create_small_dataframe(spark, [], schema)
    return (
        spark.read.schema(schema)
        .options(**options)
        .parquet(*(folder.path for folder in folders))
    )
