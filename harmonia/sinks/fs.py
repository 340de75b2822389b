"""File-system steps through Hadoop's FileSystem API, so they work on any store Spark reads.

Only renames, listings and small reads are done here; data always moves
through Spark jobs.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import lru_cache
from urllib.parse import unquote

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Rename a file or folder; fails when the target exists or the rename is refused."""
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    if fs.exists(d):
        raise FileExistsError(dst)
    parent = d.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(s, d):
        raise OSError(f"rename refused: {src} -> {dst}")


def rename_all(spark: SparkSession, moves: list[tuple[str, str]]) -> None:
    """Rename many files of one store, several at a time; their targets' folders exist and the targets don't."""
    if not moves:
        return
    fs, _ = _fs(spark, moves[0][0])
    as_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path

    def move(one: tuple[str, str]) -> None:
        if not fs.rename(as_path(one[0]), as_path(one[1])):
            raise OSError(f"rename refused: {one[0]} -> {one[1]}")

    with ThreadPoolExecutor(16) as pool:
        for _ in pool.map(move, moves):
            pass


def names(spark: SparkSession, folder: str) -> set[str]:
    """The names of everything directly inside a folder."""
    fs, p = _fs(spark, folder)
    return {status.getPath().getName() for status in fs.listStatus(p)}


@contextmanager
def listed_together(spark: SparkSession) -> Iterator[None]:
    """Let each task list many files or folders; Spark would start a task for every one of up to 10,000."""
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(4 * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def part_files(spark: SparkSession, folder: str) -> list[str]:
    """The paths of all part files below ``folder``, listed by Spark however many there are."""
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "part-*")
    with listed_together(spark):
        return sorted(unquote(path) for path in listed.load(folder).inputFiles())


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a staging file or folder that this run created itself."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def _hidden_below(root_uri: str, path_uri: str) -> bool:
    """True when a path segment below ``root_uri`` starts with '.' or '_' (staging, kept copies)."""
    rest = path_uri[len(root_uri):] if path_uri.startswith(root_uri) else path_uri
    return any(seg.startswith((".", "_")) for seg in rest.strip("/").split("/") if seg)


def list_files(spark: SparkSession, folder: str, glob: str = "*",
               recursive: bool = False) -> list[tuple[str, int]]:
    """(path, length) of the files in a folder whose names match ``glob``.

    Like Spark's own listing, anything under a name starting with '.' or '_' is skipped.
    """
    jvm = spark.sparkContext._jvm
    fs, root = _fs(spark, folder)
    if not fs.exists(root):
        return []
    root_uri = fs.makeQualified(root).toString()
    pattern = jvm.org.apache.hadoop.fs.GlobPattern(glob)
    out: list[tuple[str, int]] = []
    it = fs.listFiles(root, recursive)
    while it.hasNext():
        st = it.next()
        path = st.getPath().toString()
        if pattern.matches(st.getPath().getName()) and not _hidden_below(root_uri, path):
            out.append((path, int(st.getLen())))
    return sorted(out)


def list_landed_files(spark: SparkSession, folder: str, glob: str = "*",
                      recursive: bool = True) -> list[tuple[str, int]]:
    """Like ``list_files``, also taking part files inside a folder whose name matches ``glob``."""
    fs, root = _fs(spark, folder)
    if not fs.exists(root):
        return []
    root_uri = fs.makeQualified(root).toString()
    matches = lru_cache(None)(spark.sparkContext._jvm.org.apache.hadoop.fs.GlobPattern(glob).matches)

    def files(names: str) -> list:
        listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", names)
        with listed_together(spark):
            return listed.load(folder).select("path", "length").collect()

    direct = lambda path: recursive or path.rsplit("/", 1)[0] == root_uri.rstrip("/")
    # Part files count by the name of their folder.
    parts = [tuple(r) for r in files("part-*") if matches(r.path.rsplit("/", 2)[1])]
    found = {*parts, *(tuple(r) for r in files(glob))}
    return sorted((path, size) for path, size in found if direct(path) and not _hidden_below(root_uri, path))


def list_dirs(spark: SparkSession, folder: str) -> list[str]:
    fs, root = _fs(spark, folder)
    if not fs.exists(root):
        return []
    return sorted(st.getPath().toString() for st in fs.listStatus(root) if st.isDirectory())


def first_lines(spark: SparkSession, paths: list[str], whole: Callable[[str], bool] = lambda text: True,
                encoding: str = "utf-8") -> list[str]:
    """The first line of each text file, several files at a time.

    Further lines are added until ``whole`` accepts the text or the file ends.
    """
    if not paths:
        return []
    jvm = spark.sparkContext._jvm
    fs, _ = _fs(spark, paths[0])
    # Looked up once: every lookup of a class costs several calls.
    as_path, buffered, decoded = jvm.org.apache.hadoop.fs.Path, jvm.java.io.BufferedReader, jvm.java.io.InputStreamReader

    def read(path: str) -> str:
        reader = buffered(decoded(fs.open(as_path(path)), encoding))
        try:
            text = reader.readLine() or ""
            while not whole(text):
                line = reader.readLine()
                if line is None:
                    break
                text += "\n" + line
        finally:
            reader.close()
        return text

    with ThreadPoolExecutor(16) as pool:
        return list(pool.map(read, paths))


def staging_path(target: str, purpose: str = "staging") -> str:
    """A unique sibling of ``target`` that Spark readers of the parent ignore."""
    target = target.rstrip("/")
    parent, _, name = target.rpartition("/")
    return f"{parent}/.{name}.{purpose}-{uuid.uuid4().hex[:12]}"


def previous_version_path(target: str) -> str:
    """Where a replaced copy of ``target`` is kept: ``<parent>/_previous/<name>/<stamp>``."""
    target = target.rstrip("/")
    parent, _, name = target.rpartition("/")
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{parent}/_previous/{name}/{stamp}-{uuid.uuid4().hex[:6]}"


def partition_value(dir_name: str) -> str:
    """The value encoded in a ``column=value`` folder name."""
    return unquote(dir_name.split("=", 1)[1])
