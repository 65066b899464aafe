"""Tables kept as numbered versions, so that several writers can load one at the same time.

A table's folder holds one folder for each version: ``v00000001``, ``v00000002`` and
so on.  A version is complete when it gets its number and never changes afterwards,
so any reader, Spark's own included, finds a whole table in the folder with the
highest number.  A writer builds the next version from the latest one and then takes
the next number.  If another writer took it first, the version is built again from
what that writer left, so no load is lost.  Old versions stay until the table's owner
removes them.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

from tripline.sinks.files import FileStore

_VERSION = re.compile(r"v(\d{8,})")


def _last_number(store: FileStore, root: str) -> int:
    return max((int(m[1]) for name in store.list_names(root) if (m := _VERSION.fullmatch(name))), default=0)


def latest_version(store: FileStore, root: str) -> str | None:
    """The folder of the table's latest version; None before the first."""
    last = _last_number(store, root)
    return f"{root}/v{last:08d}" if last else None


def commit(spark: SparkSession, root: str, build: Callable[[str | None, str], bool]) -> str | None:
    """Add the next version of the table at ``root``; returns the folder of the latest one.

    ``build(current, staged)`` writes the whole next version to the folder ``staged``,
    given the folder of the current one (None before the first), or returns False to
    leave the table as it is.  It runs again when another writer commits meanwhile.  A
    failed or stopped build changes nothing.
    """
    root = root.rstrip("/")
    store = FileStore(spark, root)
    while True:
        last = _last_number(store, root)
        staged = f"{root}/_staging/{uuid.uuid4().hex}"
        current, version = f"{root}/v{last:08d}" if last else None, f"{root}/v{last + 1:08d}"
        try:
            if not build(current, staged):
                return current
            if store.take(staged, version):
                return version
        except BaseException:
            store.delete_own(staged)
            raise
        store.delete_own(staged)
