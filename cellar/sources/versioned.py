"""Tables whose versions are kept side by side, with a pointer to the current one.

::

    <table>/versions/<id>/...       the files of one version, never changed once written
    <table>/_pointers/<number>      one small file per publication: the id of its version

A new version is written into a folder of its own, and becomes current when its
pointer has been written; the pointer with the greatest number counts. A stop at any
point leaves the earlier version current, and what was read from a version stays readable
after the next one is published. Two writers that publish at once cannot both take a
number: the second gets an error.

Nothing is deleted here. ``superseded`` lists the versions that a retention job may remove.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

from cellar.sources import storage

POINTERS = "_pointers"
VERSIONS = "versions"


def _published(spark: SparkSession, table: str) -> list[tuple[int, str]]:
    """Number and version of every complete pointer, oldest first."""
    folder = storage.join(table, POINTERS)
    found = ((name, storage.read_marker(spark, storage.join(folder, name))) for name in storage.list_names(spark, folder) if name.isdigit())
    return [(int(name), text.strip()) for name, text in found if text and text.endswith("\n")]


def current(spark: SparkSession, table: str) -> str | None:
    """Folder of the current version; None if ``table`` has no pointers."""
    folder = storage.join(table, POINTERS)
    for name in reversed(storage.list_names(spark, folder)):
        text = storage.read_marker(spark, storage.join(folder, name)) if name.isdigit() else None
        if text and text.endswith("\n"):  # a pointer that was cut off does not count
            return storage.join(table, VERSIONS, text.strip())
    return None


def publish(spark: SparkSession, table: str, write: Callable[[str], object]) -> str:
    """Let ``write`` fill a new folder, make that the current version and return its path."""
    version = f"{int(time.time() * 1000)}-{uuid.uuid4().hex[:12]}"
    path = storage.join(table, VERSIONS, version)
    write(path)
    folder = storage.join(table, POINTERS)
    numbers = [int(name) for name in storage.list_names(spark, folder) if name.isdigit()]
    storage.create_file(spark, storage.join(folder, f"{max(numbers, default=0) + 1:012d}"), f"{version}\n")
    return path


def superseded(spark: SparkSession, table: str, min_age_ms: int) -> list[str]:
    """Folders of versions that were replaced, or never became current, at least ``min_age_ms`` ago."""
    published = _published(spark, table)
    now, last = time.time() * 1000, published[-1][1] if published else None
    written = {name: int(name.split("-")[0]) for name in storage.list_names(spark, storage.join(table, VERSIONS))}
    order = [version for _, version in published]
    out = []
    for name, at in written.items():
        if name == last:
            continue
        # A version is in use until the next one is written.
        later = written.get(order[order.index(name) + 1], at) if name in order else at
        if now - later >= min_age_ms:
            out.append(storage.join(table, VERSIONS, name))
    return out
