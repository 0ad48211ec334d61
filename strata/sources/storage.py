"""Table storage with safe full refresh.

A stored table is a folder holding one sub-folder per version. A write always goes to
a new version folder; Spark's committer marks it with ``_SUCCESS`` only once every task
has committed, and readers take the newest committed version. So a failed or
interrupted write never replaces readable content, and re-running a load replaces the
table instead of adding to it.

Several tables that must agree (the dimensions and the fact of one gold build) are
published together: their versions are written first, then one manifest naming all of
them is committed the same way, and readers resolve the tables through the newest
committed manifest.

Rows can also be added to a table, as parts that belong to its current version. Each part has a
name and is added once, so a load that is repeated after a stop adds nothing twice. A new version
starts without parts.

File system access goes through Hadoop's ``FileSystem`` API of the running session, so
the same code works on a local disk, HDFS or an object store.
"""

from __future__ import annotations

import tempfile
import time
import uuid
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.sources.schemas import read_schema, text_limits

COMMIT_MARKER = "_SUCCESS"
_VERSION_PREFIX = "v="
_PARTS_PREFIX = "parts-"
_MERGED_PREFIX = "merged-"
_MANIFEST = "_manifest"
#: Compression of stored tables; a quarter smaller than Spark's default for sales lines.
COMPRESSION = "zstd"


# ---------------------------------------------------------------------------
# shared folders
# ---------------------------------------------------------------------------


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared scratch folder, as named by ``spark.checkpoint.dir``.

    When the session names none, a local session (tests, a laptop) gets a fresh
    temporary folder; a cluster session must configure one, since a machine-local
    folder is not visible to the executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="strata-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_workspace(spark: SparkSession, label: str = "run") -> str:
    """A fresh, not yet existing folder under the shared root for one run."""
    return f"{shared_root(spark)}/strata/{label}-{uuid.uuid4().hex[:12]}"


def stored_copy(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a fresh folder of the shared root and read back, so that it is computed once."""
    path = new_workspace(df.sparkSession, label)
    df.write.parquet(path, compression=COMPRESSION)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable: set the context's folder from the session."""
    shared_root(spark)


# ---------------------------------------------------------------------------
# Hadoop file system helpers
# ---------------------------------------------------------------------------


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside ``path``; empty if it does not exist."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath))


def folder_bytes(spark: SparkSession, path: str) -> int:
    fs, hpath = _fs(spark, path)
    return int(fs.getContentSummary(hpath).getLength())


# ---------------------------------------------------------------------------
# write guards
# ---------------------------------------------------------------------------


def enforce_text_limits(df: DataFrame, declared: StructType, table: str) -> DataFrame:
    """Cast ``df`` to the declared schema and fail on text longer than its declared limit.

    The check is a plain expression evaluated while the rows are written, so the write
    job stops at the first offending row and never commits.
    """
    plain = read_schema(declared)
    limits = text_limits(declared)
    cols: list[Column] = []
    for field in plain.fields:
        c = F.col(field.name).cast(field.dataType)
        limit = limits.get(field.name)
        if limit is not None:
            c = F.when(
                F.char_length(c) > limit,
                F.raise_error(
                    F.lit(f"{table}.{field.name}: text longer than {limit} characters")
                ),
            ).otherwise(c)
        cols.append(c.alias(field.name))
    return df.select(*cols)


# ---------------------------------------------------------------------------
# versioned tables
# ---------------------------------------------------------------------------


def _version_name() -> str:
    return f"{_VERSION_PREFIX}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


class TableStore:
    """Versioned tables under one root folder, one folder per table name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._made: list[str] = []  # version folders that this object wrote
        self._added: list[str] = []  # folders with rows that this object added to a version

    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def committed_versions(self, name: str) -> list[str]:
        base = self.table_dir(name)
        return [
            f"{base}/{v}"
            for v in list_names(self.spark, base)
            if v.startswith(_VERSION_PREFIX) and exists(self.spark, f"{base}/{v}/{COMMIT_MARKER}")
        ]

    def current_path(self, name: str) -> str | None:
        base = self.table_dir(name)
        for version in reversed(list_names(self.spark, base)):  # the newest first
            if version.startswith(_VERSION_PREFIX) and exists(self.spark, f"{base}/{version}/{COMMIT_MARKER}"):
                return f"{base}/{version}"
        return None

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None, merged: Sequence[str] = ()) -> str:
        """Write ``df`` as a new version of ``name``; it becomes current once committed.

        ``merged`` names the added parts whose rows ``df`` holds, so that they are not added again.
        """
        path = f"{self.table_dir(name)}/{_version_name()}"
        if merged:
            write_marker(self.spark, self._beside(path, _MERGED_PREFIX), "\n".join(merged))
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path, compression=COMPRESSION)
        self._made.append(path)
        return path

    def read(self, name: str) -> DataFrame:
        """The current version of a table with the rows added to it, in the columns of that version."""
        path = self.current_path(name)
        if path is None:
            raise FileNotFoundError(f"no committed version of table {name!r} under {self.root}")
        base = self.spark.read.parquet(path)
        parts = self.part_paths(name)
        return self.spark.read.schema(base.schema).parquet(path, *parts) if parts else base

    def remove_replaced(self, name: str, keep: int = 2) -> None:
        """Remove the versions of ``name`` that this object itself wrote, but for the last ``keep``."""
        own = [p for p in self._made if p.startswith(f"{self.table_dir(name)}/")]
        for path in own[:-keep]:
            fs, hpath = _fs(self.spark, path)
            fs.delete(hpath, True)
            self._made.remove(path)

    def remove_unused(self, name: str, used: Iterable[str] = ()) -> int:
        """Remove what this object wrote for ``name`` but for the current content and the ``used`` versions.

        Returns the bytes freed. Content that other runs wrote stays.
        """
        keep = {self.current_path(name), *self.part_paths(name), *used}
        freed = 0
        for made in (self._made, self._added):
            for path in [p for p in made if p.startswith(f"{self.table_dir(name)}/") and p not in keep]:
                freed += folder_bytes(self.spark, path)
                fs, hpath = _fs(self.spark, path)
                fs.delete(hpath, True)
                made.remove(path)
        return freed

    def data_files(self, name: str) -> tuple[int, int]:
        """Number and total bytes of the data files with the current content of ``name``."""
        folders = [self.current_path(name), *self.part_paths(name)]
        files = sum(f.endswith(".parquet") for folder in folders for f in list_names(self.spark, folder))
        return files, sum(folder_bytes(self.spark, folder) for folder in folders)

    # -- rows added to a table ---------------------------------------------

    def _beside(self, version: str, prefix: str) -> str:
        """The path next to a version that holds something about it."""
        folder, name = version.rsplit("/", 1)
        return f"{folder}/{prefix}{name.removeprefix(_VERSION_PREFIX)}"

    def part_names(self, name: str) -> list[str]:
        """Names of all parts added to the current version of ``name`` or merged into it."""
        current = self.current_path(name)
        merged = read_marker(self.spark, self._beside(current, _MERGED_PREFIX)) if current else None
        return (merged.split("\n") if merged else []) + [p.rsplit("/", 1)[1].rsplit("~", 1)[0] for p in self.part_paths(name)]

    def part_paths(self, name: str) -> list[str]:
        """Folders with rows added to the current version of ``name``, each complete."""
        current = self.current_path(name)
        if current is None:
            return []
        folder = self._beside(current, _PARTS_PREFIX)
        return [f"{folder}/{p}" for p in list_names(self.spark, folder) if exists(self.spark, f"{folder}/{p}/{COMMIT_MARKER}")]

    def append(self, df: DataFrame, name: str, part: str | None = None) -> bool:
        """Add rows to the current version of ``name``, which starts empty if there is none.

        A named part is added once: if it is already there, nothing happens. Returns whether rows were added.
        """
        part = part or uuid.uuid4().hex
        current = self.current_path(name) or self.write(df.limit(0), name)
        if part in self.part_names(name):
            return False
        path = f"{self._beside(current, _PARTS_PREFIX)}/{part}~{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(path, compression=COMPRESSION)
        self._added.append(path)
        return True

    # -- tables published together ----------------------------------------

    def publish(self, tables: Mapping[str, DataFrame]) -> dict[str, str]:
        """Write several tables, then commit one manifest naming all their versions."""
        paths = {name: self.write(df, name) for name, df in tables.items()}
        self.commit_manifest(paths)
        return paths

    def commit_manifest(self, paths: Mapping[str, str]) -> None:
        """Make the given table versions current together, in one commit."""
        manifest = self.spark.createDataFrame(sorted(paths.items()), "table_name STRING, path STRING")
        self.write(manifest.coalesce(1), _MANIFEST)

    def published(self) -> dict[str, str]:
        """Table name -> version path of the newest committed publication."""
        path = self.current_path(_MANIFEST)
        if path is None:
            return {}
        # the manifest holds one row per published table, a handful at most
        return {r.table_name: r.path for r in self.spark.read.parquet(path).collect()}

    def read_published(self, name: str) -> DataFrame:
        paths = self.published()
        if name not in paths:
            raise FileNotFoundError(f"table {name!r} is not published under {self.root}")
        return self.spark.read.parquet(paths[name])


# ---------------------------------------------------------------------------
# progress markers
# ---------------------------------------------------------------------------


def write_marker(spark: SparkSession, path: str, text: str = "") -> bool:
    """Create a small marker file unless it exists; returns whether this call made it.

    The text is written to a temporary name first and renamed, so a reader never sees
    a partial marker. An existing marker is left as it is (only the temporary file made
    here is removed).
    """
    fs, hpath = _fs(spark, path)
    if fs.exists(hpath):
        return False
    tmp = spark._jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex[:8]}.tmp")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if fs.rename(tmp, hpath):
        return True
    fs.delete(tmp, False)
    return False


def read_marker(spark: SparkSession, path: str) -> str | None:
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        reader = spark._jvm.java.io.BufferedReader(spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(str(line))
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def stream_name(spark: SparkSession, checkpoint_dir: str) -> str:
    """A name for the stream with this checkpoint folder, the same after every restart."""
    marker = f"{checkpoint_dir.rstrip('/')}/stream_name"
    write_marker(spark, marker, uuid.uuid4().hex)
    return read_marker(spark, marker)
