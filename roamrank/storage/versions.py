"""Versioned outputs that are replaced atomically.

An output folder holds numbered versions: ``v000001``, ``v000002`` and so on. A version is staged
in a hidden folder and is committed only once its ``_COMMIT`` file exists; the highest committed
version is current. Readers therefore never see partial results, a failed run leaves the previous
result in place, and overwrites need no deletes. Each output supports only one writer at a time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from roamrank.storage import files

COMMIT_FILE = "_COMMIT"


@dataclass
class Version:
    """The name, folder and commit metadata (``notes``) of one output version."""

    name: str
    folder: str
    notes: dict = field(default_factory=dict)


def list_version_names(spark: SparkSession, output: str) -> list[str]:
    """List the version names of ``output``, oldest first, including uncommitted versions."""
    names = [
        name
        for name in files.list_names(spark, output)
        if re.fullmatch(r"v\d{6,}", name)
    ]
    return sorted(names, key=lambda name: int(name[1:]))


def get_current_version(spark: SparkSession, output: str) -> Version | None:
    """Return the latest committed version of ``output``, or ``None`` if there is none."""
    for name in reversed(list_version_names(spark, output)):
        metadata = files.read_json(spark, f"{output}/{name}/{COMMIT_FILE}")
        if metadata is not None:
            return Version(name, f"{output}/{name}", metadata)
    return None


def require_version(spark: SparkSession, output: str) -> Version:
    """Return the latest committed version of ``output``, or raise ``FileNotFoundError``."""
    version = get_current_version(spark, output)
    if version is None:
        raise FileNotFoundError(f"nothing has been published at {output}")
    return version


def list_superseded_folders(spark: SparkSession, output: str) -> list[str]:
    """List older version folders unreferenced by the current one, for a retention job to delete."""
    current = require_version(spark, output)
    partition_folders = current.notes.get("parts", {}).values()
    in_use = {
        folder.split("/")[0] for folders in partition_folders for folder in folders
    }
    names = list_version_names(spark, output)
    return [
        f"{output}/{name}"
        for name in names[: names.index(current.name)]
        if name not in in_use
    ]


@contextmanager
def new_version(spark: SparkSession, output: str) -> Iterator[Version]:
    """Stage a new version in ``version.folder`` and commit it if the block succeeds.

    After the block, ``version.folder`` is the published location.
    """
    names = list_version_names(spark, output)
    name = f"v{int(names[-1][1:]) + 1 if names else 1:06d}"
    with files.ManagedFolder(spark, output, "_pending") as staging_folder:
        version = Version(name, staging_folder)
        yield version
        version.folder = f"{output}/{name}"
        files.rename(spark, staging_folder, version.folder)
    files.write_json(spark, f"{version.folder}/{COMMIT_FILE}", version.notes)
