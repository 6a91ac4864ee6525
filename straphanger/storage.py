"""File operations built on the Hadoop FileSystem API, so they work on any shared storage.

This module handles only paths and small control files. Data is read and written by Spark tasks.
"""

import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from typing import TypeVar
from urllib.parse import unquote, urlsplit

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

# Remote storage calls are I/O-bound, so several run concurrently.
MAX_CONCURRENT_CALLS = 16

# Estimated file open cost used when packing files into partitions. Spark's 4 MB default would
# limit each task to 32 files, however small they are.
OPEN_COST_BYTES = 64 * 1024

# Staging directories where this library and Spark write uncommitted output.
_STAGING_PATH_PATTERN = re.compile(
    r".*/(_work-[0-9a-f]{32}|_temporary|\.spark-staging-[^/]*)"
)

Item = TypeVar("Item")
Result = TypeVar("Result")


def map_concurrently(
    func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool and return the results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_CALLS) as pool:
        return list(pool.map(func, items))


def literal_path(path: str) -> str:
    """Escape glob metacharacters so that readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def uri_to_path(uri: str) -> str:
    """Percent-decode a URI from a file listing into the form that readers expect."""
    return unquote(uri)


def _is_hidden(path: str) -> bool:
    """Return whether Spark scans skip the path because its base name is hidden."""
    return path.rpartition("/")[2].startswith(("_", "."))


class Storage:
    """Wrapper around the Hadoop file systems available to a Spark session."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()

    def _locate(self, path: str) -> tuple[JavaObject, JavaObject]:
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._conf), hadoop_path

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def qualified(self, path: str) -> str:
        """Qualify ``path`` with its scheme and authority so it resolves the same on every node."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)

    def _paths(self, statuses: JavaObject | None) -> list[str]:
        """Extract the paths from a ``FileStatus`` array."""
        return (
            self._texts(self._hadoop.FileUtil.stat2Paths(statuses)) if statuses else []
        )

    def _texts(self, paths: JavaObject) -> list[str]:
        """Convert a Java array of fully qualified paths or URIs to strings in one JVM call."""
        if not paths:
            return []
        array_utils = getattr(
            self._spark.sparkContext._jvm, "org.apache.commons.lang3.ArrayUtils"
        )
        joined_paths = array_utils.toString(paths)[1:-1]
        # File names may contain commas, so split only on commas followed by the URI scheme.
        return re.split(
            f",(?={re.escape(joined_paths.partition(':')[0])}:/)", joined_paths
        )

    def glob(self, folder: str, pattern: str = "*") -> list[str]:
        """List the files and directories in ``folder`` that match ``pattern``."""
        fs, hadoop_path = self._locate(f"{literal_path(folder)}/{pattern}")
        return sorted(set(self._paths(fs.globStatus(hadoop_path))))

    def _array(self, paths: Iterable[str]) -> JavaObject:
        """Send paths to the JVM as an array in one call. A list would need a call per element."""
        separator = self._spark.sparkContext._jvm.java.util.regex.Pattern.compile("\0")
        return separator.split("\0".join(paths))

    def _entries(self, folders: list[str]) -> list[str]:
        """List the direct children of ``folders``, which must be on the same file system."""
        fs, _ = self._locate(folders[0])
        string_utils = getattr(
            self._spark.sparkContext._jvm, "org.apache.hadoop.util.StringUtils"
        )
        try:
            statuses = fs.listStatus(string_utils.stringToPath(self._array(folders)))
        except Py4JJavaError:
            # A concurrently deleted directory fails the whole call, but a glob treats it as empty.
            return [entry for folder in folders for entry in self.glob(folder)]
        # Listing a file returns the file itself, so exclude the input paths.
        return sorted(set(self._paths(statuses)).difference(folders))

    def whole_files(self, paths: Iterable[str]) -> DataFrame:
        """Return a recursive ``binaryFile`` scan of a potentially large number of ``paths``.

        Listing parallelism is capped because Spark otherwise starts one task per path. The scan
        uses a cloned session so that its settings do not affect other scans.
        """
        session = self._spark._jsparkSession.cloneSession()
        tasks = max(self._spark.sparkContext.defaultParallelism, MAX_CONCURRENT_CALLS)
        session.conf().set(
            "spark.sql.sources.parallelPartitionDiscovery.parallelism", str(tasks)
        )
        session.conf().set("spark.sql.files.openCostInBytes", str(OPEN_COST_BYTES))
        reader = (
            session.read().format("binaryFile").option("recursiveFileLookup", "true")
        )
        return DataFrame(
            reader.load(self._array(map(literal_path, paths))), self._spark
        )

    def any_part_in(self, folder: str) -> str | None:
        """Return the path of one Spark part file in ``folder``, or ``None`` if there are none."""
        return next(iter(self.glob(folder, "part-*")), None)

    def _may_hold_data(self, path: str) -> bool:
        if not _is_hidden(path):
            return True
        fs, hadoop_path = self._locate(path)
        return (
            not _STAGING_PATH_PATTERN.fullmatch(path)
            and fs.getFileStatus(hadoop_path).isDirectory()
        )

    def _hidden_below(self, paths: list[str], listed_uris: list[str]) -> Iterator[str]:
        """Yield the outermost hidden paths under ``paths``, skipping files in ``listed_uris``."""
        known_files = {uri_to_path(uri).replace(":///", ":/", 1) for uri in listed_uris}
        while folders := [path for path in paths if path not in known_files]:
            batches = filter(
                None,
                (folders[i::MAX_CONCURRENT_CALLS] for i in range(MAX_CONCURRENT_CALLS)),
            )
            entries = [
                entry
                for listing in map_concurrently(self._entries, batches)
                for entry in listing
            ]
            yield from filter(_is_hidden, entries)
            paths = [entry for entry in entries if not _is_hidden(entry)]

    def list_files(self, folder: str, pattern: str = "*") -> dict[str, str]:
        """Map relative paths to URIs for files at or below matches of ``pattern`` in ``folder``.

        Spark performs the listing, on the executors for wide directory trees. It skips directories
        starting with ``_`` or ``.``, so those are discovered and listed separately. Only staging
        directories and files whose own names start with ``_`` or ``.`` are excluded.
        """
        uris, paths = [], self.glob(folder, pattern)
        while roots := list(filter(self._may_hold_data, paths)):
            listed_uris = self._texts(self.whole_files(roots)._jdf.inputFiles())
            uris += listed_uris
            paths = self._hidden_below(roots, listed_uris)
        return self.by_path_within(folder, uris)

    def by_path_within(self, folder: str, uris: Iterable[str]) -> dict[str, str]:
        """Return ``uris`` keyed and sorted by their path relative to ``folder``."""
        fs, hadoop_path = self._locate(folder)
        prefix_length = (
            len(fs.makeQualified(hadoop_path).toUri().getPath().rstrip("/")) + 1
        )
        return dict(
            sorted((unquote(urlsplit(uri).path)[prefix_length:], uri) for uri in uris)
        )

    def read_text(self, path: str) -> str | None:
        """Read a small control file, or return ``None`` if it does not exist."""
        fs, hadoop_path = self._locate(path)
        if not fs.exists(hadoop_path):
            return None
        with closing(fs.open(hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, path: str, text: str) -> None:
        """Write a small control file atomically, so readers never see a partial write."""
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write a small file to a temporary path, then rename it to ``path``."""
        folder, _, name = path.rpartition("/")
        temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
        fs, hadoop_path = self._locate(temp_path)
        with closing(fs.create(hadoop_path)) as stream:
            stream.write(content)
        self.move(temp_path, path)

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, overwriting a file but never a non-empty directory."""
        fs, source_path = self._locate(source)
        target_path = self._path(target)
        if fs.exists(target_path):
            options = self._spark.sparkContext._gateway.new_array(
                self._hadoop.Options.Rename, 1
            )
            options[0] = self._hadoop.Options.Rename.OVERWRITE
            context = self._hadoop.FileContext.getFileContext(fs.getUri(), self._conf)
            context.rename(source_path, target_path, options)
            return
        fs.mkdirs(target_path.getParent())
        if not fs.rename(source_path, target_path):
            raise OSError(f"could not move {source} to {target}")

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Create a hidden temporary directory under ``parent`` and delete it on exit."""
        folder = f"{parent}/_work-{uuid.uuid4().hex}"
        fs, hadoop_path = self._locate(folder)
        fs.mkdirs(hadoop_path)
        try:
            yield folder
        finally:
            fs.delete(hadoop_path, True)
