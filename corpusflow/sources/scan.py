"""A Python data source that scans source trees into the ``source_files`` layout.

Spark's ``binaryFile`` reader skips empty files and names starting with '.' or
'_' (so every ``__init__.py``); this source keeps them.  The driver lists the
top folders only.  Tasks walk them and read the files, so the root must be on a
file system every executor can see.  Several tasks share a folder: each walks
it, which is cheap, and reads its part of the files.  Symbolic links are
skipped.
"""

from __future__ import annotations

import datetime as dt
import fnmatch
import os
import zlib

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from corpusflow.schemas import INPUTS

MIN_PARTITIONS = 64  # tasks of a scan, also when there are few top folders


class _Part(InputPartition):
    """The files below ``folder`` (or right in it) whose name falls into share ``number`` of ``shares``."""

    def __init__(self, folder: str, deep: bool, number: int, shares: int):
        self.folder, self.deep, self.number, self.shares = folder, deep, number, shares


class SourceTreeReader(DataSourceReader):
    def __init__(self, options, schema):
        self.root = options["path"]
        self.repo = options.get("repo") or os.path.basename(os.path.normpath(self.root))
        self.many = options.get("repositories", "false").lower() == "true"
        self.pattern = options.get("glob", "*")
        self.recursive = options.get("recursive", "true").lower() == "true"

    def partitions(self):
        with os.scandir(self.root) as entries:
            tops = sorted(e.name for e in entries if e.is_dir(follow_symlinks=False)) if self.recursive else []
        shares = max(1, MIN_PARTITIONS // max(1, len(tops)))
        parts = [_Part(top, True, i, shares) for top in tops for i in range(shares)]
        beside = [] if self.many else [_Part("", False, 0, 1)]
        return [*beside, *parts] or [_Part("", False, 0, 0)]

    def _paths(self, part):
        """Paths below the root of this part's files."""
        if not part.shares:  # an empty scan still needs a part
            return
        for folder, dirs, files in os.walk(os.path.join(self.root, part.folder)):
            dirs[:] = sorted(d for d in dirs if part.deep and not os.path.islink(os.path.join(folder, d)))
            for name in files:
                full = os.path.join(folder, name)
                path = os.path.relpath(full, self.root).replace(os.sep, "/")
                mine = zlib.crc32(os.fsencode(path)) % part.shares == part.number
                if mine and fnmatch.fnmatchcase(name, self.pattern) and not os.path.islink(full):
                    yield path

    def read(self, partition):
        for path in self._paths(partition):
            full = os.path.join(self.root, path)
            repo, rel = path.split("/", 1) if self.many else (self.repo, path)
            name = rel.rsplit("/", 1)[-1]
            ext = os.path.splitext(name)[1] or None
            try:
                info = os.stat(full)
                with open(full, "rb") as fh:
                    data = fh.read()
                yield (repo, rel, name, ext, len(data), dt.datetime.fromtimestamp(info.st_ctime, dt.timezone.utc),
                       dt.datetime.fromtimestamp(info.st_mtime, dt.timezone.utc), data, None)
            except OSError as exc:
                yield (repo, rel, name, ext, None, None, None, None, f"{type(exc).__name__}: {exc}")


class SourceTree(DataSource):
    """``spark.read.format("source_tree").option("path", root).load()``."""

    @classmethod
    def name(cls):
        return "source_tree"

    def schema(self):
        return INPUTS["source_files"]

    def reader(self, schema):
        return SourceTreeReader(self.options, schema)


def scan_files(spark, root: str, repo: str | None = None, glob: str = "*", recursive: bool = True,
               repositories: bool = False):
    """Load a source tree as a ``source_files`` table.

    The tree is one repository, or with ``repositories`` one in each folder
    right below ``root``; files beside those folders are then left out.  A file
    that can't be read gives a row with ``error`` and no bytes.
    """
    from corpusflow.functions import ship_task_modules

    ship_task_modules()
    spark.dataSource.register(SourceTree)
    reader = (spark.read.format("source_tree").option("path", root).option("glob", glob)
              .option("recursive", str(recursive).lower()).option("repositories", str(repositories).lower()))
    return (reader.option("repo", repo) if repo else reader).load()
