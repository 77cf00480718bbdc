"""Helpers built on the Hadoop FileSystem API, so they work on any file system Spark can read."""

import posixpath
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from string import punctuation
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import SparkSession

# Page size for transferring directory listings from the JVM to Python.
PAGE_ENTRIES = 20_000
# With at least this many paths in one directory, listing it is cheaper than per-path lookups.
BULK_LISTING_THRESHOLD = 64
_SEPARATOR = "\0"


class FileStatus(NamedTuple):
    """File or directory metadata. ``uri`` and ``modified`` (microseconds) match a Spark scan's."""

    path: str
    uri: str
    size: int
    modified: int
    is_folder: bool

    @property
    def name(self) -> str:
        return posixpath.basename(self.path)


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI."""
    fs, hadoop_path = resolve_path(spark, path)
    return quote(fs.makeQualified(hadoop_path).toUri().toString(), safe=punctuation)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def get_status(spark: SparkSession, path: str) -> FileStatus:
    """Return the status of the file or directory at a literal path, without glob expansion."""
    fs, hadoop_path = resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"nothing found at {path}")
    status = fs.getFileStatus(hadoop_path)
    path = status.getPath().toString()
    modified = status.getModificationTime() * 1000
    uri = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path).toUri().toString()
    return FileStatus(path, uri, status.getLen(), modified, status.isDirectory())


def list_directory(spark: SparkSession, folder: str) -> list[FileStatus]:
    """List a directory's immediate children, sorted by name."""
    fs, hadoop_path = resolve_path(spark, folder)
    statuses = _as_list(spark, fs.listStatus(hadoop_path))
    count = len(statuses)
    pages = (
        statuses.subList(n, min(n + PAGE_ENTRIES, count))
        for n in range(0, count, PAGE_ENTRIES)
    )
    return sorted(status for page in pages for status in _entries(spark, page))


def get_statuses(
    spark: SparkSession, paths: Sequence[str]
) -> tuple[list[FileStatus], dict[str, list[FileStatus]]]:
    """Return the status of each path, plus any directory listings fetched during the lookup."""
    keys = [posixpath.split(path) for path in paths]
    listings, cache = {}, {}
    for folder, count in Counter(folder for folder, _ in keys).items():
        if count >= BULK_LISTING_THRESHOLD and exists(spark, folder or "."):
            parent = get_status(spark, folder or ".")
            if parent.is_folder:
                listings[parent.path] = list_directory(spark, parent.path)
                cache |= {
                    (folder, child.name): child for child in listings[parent.path]
                }
    return [
        cache.get(key) or get_status(spark, path) for key, path in zip(keys, paths)
    ], listings


def configure_listing_parallelism(spark: SparkSession) -> None:
    """Cap file listing parallelism to avoid one task per path, unless it is already configured."""
    conf_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    if spark.conf.get(conf_key, None) is None:
        spark.conf.set(conf_key, 4 * spark.sparkContext.defaultParallelism)


def escape(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = resolve_path(spark, pattern)
    matches = fs.globStatus(hadoop_path) or []
    return [matches[index].getPath().toString() for index in range(len(matches))]


def create_file(spark: SparkSession, path: str, content: str | bytes = b"") -> None:
    """Create a small file, failing if it already exists."""
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content.encode() if isinstance(content, str) else content)
    finally:
        stream.close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a directory, failing if the target already exists."""
    fs, source_path = resolve_path(spark, source)
    _, target_path = resolve_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"cannot move {source} to {target}")


def _as_list(spark: SparkSession, array):
    iterator_utils = getattr(
        spark._jvm, "org.apache.commons.collections4.IteratorUtils"
    )
    return iterator_utils.toList(iterator_utils.getIterator(array))


def _entries(spark: SparkSession, statuses) -> Iterator[FileStatus]:
    """Convert a Java list of file statuses, fetching each field in bulk as JVM calls are slow."""
    collection_utils, transformer_utils, string_utils, hadoop_utils = (
        getattr(spark._jvm, f"org.apache.{name}")
        for name in (
            "commons.collections4.CollectionUtils",
            "commons.collections4.TransformerUtils",
            "commons.lang3.StringUtils",
            "hadoop.util.StringUtils",
        )
    )

    def get_field(objects, getter: str) -> str:
        values = collection_utils.collect(
            objects, transformer_utils.invokerTransformer(getter)
        )
        return hadoop_utils.join(_SEPARATOR, values)

    paths = get_field(statuses, "getPath")
    reparsed = hadoop_utils.stringToPath(
        string_utils.splitByWholeSeparator(paths, _SEPARATOR)
    )
    uris = get_field(_as_list(spark, reparsed), "toUri")
    attrs = (
        get_field(statuses, name)
        for name in ("getLen", "getModificationTime", "isDirectory")
    )
    columns = (text.split(_SEPARATOR) for text in (paths, uris, *attrs))
    for path, uri, size, modified, is_folder in zip(*columns, strict=True):
        yield FileStatus(
            path, uri, int(size), int(modified) * 1000, is_folder == "true"
        )
