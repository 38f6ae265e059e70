"""Discover and read all files under an input path, including those that Spark's readers silently skip.

Spark ignores names that start with ``_`` or ``.``, and Hadoop cannot open a local file whose name contains a colon.
These files are read in place through a ``viewfs`` mount that gives each a safe alias for the duration of a scan.
"""

import hashlib
import re
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession

from incident_atlas.functions.sql import literal
from incident_atlas.sources.folders import Folder

# Non-data files created by writers: commit markers, checksums and in-progress output.
_MARKER_PATTERN = re.compile(
    r"_SUCCESS|_temporary|_spark_metadata|_(started|committed)_\d+|_unfinished-\w+|\.spark-staging-.+|\..+\.crc"
    r"|.+\._COPYING_"
)
_UNREADABLE_PATH_PATTERN = re.compile(r"(^|/)[_.]|:")
_COMPRESSED_FILE_PATTERN = re.compile(
    r"\.(gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)$", re.IGNORECASE
)
_MOUNT_URI_PREFIX = "viewfs://delivered-"
# Hadoop options that disable checksum sidecar files on the local file system.
NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


class DeliveredFile(NamedTuple):
    """An input file. ``name`` is relative to the input directory; ``mounted`` files are read through an alias."""

    name: str
    path: str
    mounted: bool


@dataclass(frozen=True)
class Delivery:
    """A set of input ``files`` and the glob ``patterns`` Spark uses to read those that need no mount."""

    files: tuple[DeliveredFile, ...]
    patterns: tuple[str, ...]

    @classmethod
    def find(
        cls, spark: SparkSession, paths: str | list[str], *, decompress: bool = True
    ) -> Self:
        """Recursively find all files at the given paths or glob patterns, excluding writers' marker files.

        If ``decompress`` is false, files with a compression extension are read without decompression.
        """
        patterns = (paths,) if isinstance(paths, str) else tuple(paths)
        visible_files = set(
            map(
                _normalize_uri,
                spark.read.text(list(patterns), recursiveFileLookup=True).inputFiles(),
            )
        )
        roots = (
            root for pattern in patterns for root in Folder(spark, pattern).matches()
        )
        files = tuple(
            DeliveredFile(
                name,
                path,
                bool(
                    _UNREADABLE_PATH_PATTERN.search(name)
                    or (not decompress and _COMPRESSED_FILE_PATTERN.search(name))
                ),
            )
            for root in roots
            for name, path in _list_files_recursively(root, "", visible_files)
        )
        return (
            cls.of(files)
            if any(file.mounted for file in files)
            else cls(files, patterns)
        )

    @classmethod
    def of(cls, files: Collection[DeliveredFile]) -> Self:
        """Create a delivery from exactly these files, escaping glob characters in their paths."""
        return cls(
            tuple(files),
            tuple(
                re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", f.path)
                for f in files
                if not f.mounted
            ),
        )

    @property
    def names(self) -> list[str]:
        return [file.name for file in self.files]

    def load(self, spark: SparkSession, file_format: str) -> DataFrame:
        """Load all files using the given Spark data source format."""
        reader = spark.read.format(file_format).option("recursiveFileLookup", True)
        mounts = self._mounts()
        for alias, file in mounts.items():
            mount_table, _, link = alias.removeprefix("viewfs://").partition("/")
            reader.option(
                f"fs.viewfs.mounttable.{mount_table}.link./{link}",
                quote(file.path, safe="/:@"),
            )
        if mounts:
            reader.options(**NO_CHECKSUM_OPTIONS)
        return reader.load([*self.patterns, *mounts])

    def name_sql(self, uri: str) -> str:
        """Build a SQL expression that maps the ``uri`` reported by a scan to the file's relative name."""
        path_sql = f"url_decode(replace(replace({uri}, ':///', ':/'), '+', '%2B'))"
        root_dirs = sorted(
            {file.path.removesuffix(file.name) for file in self.files}, reverse=True
        )
        root_pattern = "|".join(f"^{re.escape(root_dir)}" for root_dir in root_dirs)
        decoded_alias_sql = f"string(unhex(substring_index({uri}, '-', -1)))"
        return f"if(startswith({uri}, '{_MOUNT_URI_PREFIX}'), {decoded_alias_sql}, regexp_replace({path_sql}, {literal(root_pattern)}, ''))"

    def digest(self, spark: SparkSession) -> str:
        """Return a metadata-only hash that changes when a non-empty file is added, removed, renamed or modified."""
        file_hash_sql = (
            f"xxhash64({self.name_sql('file_path')}, file_size, file_modification_time)"
        )
        file_metadata = self.load(spark, "binaryFile").select("_metadata.*")
        return file_metadata.selectExpr(
            f"concat_ws(':', count(*), bit_xor({file_hash_sql}))"
        ).first()[0]

    def _mounts(self) -> dict[str, DeliveredFile]:
        """Map aliases to mounted files. Hadoop caches mount tables indefinitely, so each is named by content hash."""
        mounted_files = [file for file in self.files if file.mounted]
        mount_table_uri = (
            _MOUNT_URI_PREFIX
            + hashlib.sha256(repr(mounted_files).encode()).hexdigest()[:32]
        )
        return {
            f"{mount_table_uri}/{index}-{file.name.encode().hex()}": file
            for index, file in enumerate(mounted_files)
        }


def _list_files_recursively(
    entry: Folder, name: str, visible_files: set[str]
) -> Iterator[tuple[str, str]]:
    """Yield (relative name, path) for each data file. Files already listed by Spark skip a file system call."""
    if entry.path in visible_files or not entry.is_folder():
        yield name or entry.path.rpartition("/")[2], entry.path
        return
    for child in entry.names():
        if not _MARKER_PATTERN.fullmatch(child):
            yield from _list_files_recursively(
                entry / child, f"{name}/{child}".removeprefix("/"), visible_files
            )


def _normalize_uri(uri: str) -> str:
    return unquote(uri).replace(":///", ":/", 1)
