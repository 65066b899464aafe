"""File-system steps for publishing: moves that either happen whole or not at all.

Results are written under a staging name and then moved to their final one.  Two
moves do that without ever leaving readers with nothing: ``take`` gives a folder a
name that no other writer has taken, and ``replace`` puts a single file in the place
of an older one.  Both are one rename on local disks and HDFS.  Object stores have no
such rename: there, keep tables in a catalog or a table format with its own commits.
Nothing here deletes data it did not create in the same call.
"""

from __future__ import annotations

import errno
import os
import uuid

from pyspark.sql import SparkSession


class FileStore:
    """Thin access to the Hadoop file system that holds ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        jvm = spark.sparkContext._jvm
        self._jvm, self._gateway = jvm, spark.sparkContext._gateway
        self._path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self.fs = self._path(root).getFileSystem(self._conf)

    def p(self, path: str):
        return self._path(path)

    def exists(self, path: str) -> bool:
        return bool(self.fs.exists(self.p(path)))

    def mkdirs(self, path: str) -> None:
        self.fs.mkdirs(self.p(path))

    def rename(self, src: str, dst: str) -> None:
        if not self.fs.rename(self.p(src), self.p(dst)):
            raise OSError(f"could not move {src} to {dst}")

    def _local(self, path: str) -> str | None:
        """The path as Python opens it, if it lies on this machine's own disk."""
        return self.p(path).toUri().getPath() if self.fs.getScheme() == "file" else None

    def _move(self, src: str, dst: str, option: str) -> None:
        files, option = self._jvm.org.apache.hadoop.fs, getattr(self._jvm.org.apache.hadoop.fs.Options.Rename, option)
        options = self._gateway.new_array(files.Options.Rename, 1)
        options[0] = option
        files.FileContext.getFileContext(self.fs.getUri(), self._conf).rename(self.p(src), self.p(dst), options)

    def take(self, folder: str, name: str) -> bool:
        """Move a complete, non-empty folder to ``name``; False, without a move, if the name is taken."""
        local = self._local(name)
        try:
            if local:
                os.rename(self._local(folder), local)
            else:
                self._move(folder, name, "NONE")
        except OSError as taken:
            if taken.errno in (errno.ENOTEMPTY, errno.EEXIST, errno.ENOTDIR):
                return False
            raise
        except Exception:
            if self.exists(name) and self.exists(folder):
                return False
            raise
        return True

    def replace(self, file: str, final: str) -> None:
        """Move a complete file to ``final`` in place of the file there, if any."""
        local = self._local(final)
        if local:
            os.replace(self._local(file), local)
        else:
            self._move(file, final, "OVERWRITE")

    def delete_own(self, path: str) -> None:
        """Delete a path this process created (a staging folder or a partial file)."""
        if self.exists(path):
            self.fs.delete(self.p(path), True)

    def size(self, path: str) -> int:
        return int(self.fs.getContentSummary(self.p(path)).getLength())

    def list_names(self, path: str) -> list[str]:
        if not self.exists(path):
            return []
        return [s.getPath().getName() for s in self.fs.listStatus(self.p(path))]


def parent_of(path: str) -> str:
    return path.rstrip("/").rsplit("/", 1)[0]


def name_of(path: str) -> str:
    return path.rstrip("/").rsplit("/", 1)[-1]


def staging_path(final: str) -> str:
    """A fresh sibling of ``final`` that readers of ``final`` never look at."""
    return f"{parent_of(final)}/_staging/{name_of(final)}-{uuid.uuid4().hex}"
