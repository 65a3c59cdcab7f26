"""Versioned outputs that are replaced atomically.

Spark's overwrite mode deletes the old files before it writes the new ones, so an interrupted job
leaves readers with no data. Here every write goes to a new subfolder, and is committed by
creating an empty marker file afterwards::

    report/00000001-5d1f09c2/...          data files of the first version
    report/00000001-5d1f09c2..done        its commit marker, with an optional label between the dots
    report/00000002-9b7e44aa/...          an interrupted write: no marker, so readers ignore it
    report/claims/00000001/...            records which write claimed that version number

Concurrent writers use optimistic concurrency: a completed write claims the next version number, and only one
succeeds. The others try the following number or, if they depend on data they read, get a conflict and start again.

Nothing is ever deleted; ``Versions.unused`` lists what a retention policy may remove.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession

from leadline.sources.files import Folder
from leadline.sources.scratch import write_and_read

_DATA_FOLDER_PATTERN = re.compile(
    r"(?P<name>(?P<number>\d{8,})-(?P<write>[0-9a-f]{8,}))"
)
_COMMIT_MARKER_PATTERN = re.compile(
    _DATA_FOLDER_PATTERN.pattern + r"\.(?P<label>.*)\.done"
)


class VersionConflict(RuntimeError):
    """Raised when a concurrent writer commits the same version number first."""


class Version(NamedTuple):
    number: int
    path: str
    label: str


class Versions:
    """The version history of one output."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self._files = Folder(spark, folder)

    def finished(self) -> list[Version]:
        """Return all committed versions, oldest first."""
        names = self._files.names()
        # Match on write ID: a write that commits under a later version number keeps its original folder.
        folders = {
            m["write"]: m["name"]
            for m in filter(None, map(_DATA_FOLDER_PATTERN.fullmatch, names))
        }
        return sorted(
            Version(
                int(m["number"]),
                f"{self.folder}/{folders.get(m['write'], m['name'])}",
                unquote(m["label"]),
            )
            for m in filter(None, map(_COMMIT_MARKER_PATTERN.fullmatch, names))
        )

    def labelled(self, label: str) -> Version | None:
        """Return the latest committed version with this label, if any."""
        return max(
            (version for version in self.finished() if version.label == label),
            default=None,
        )

    def current(self) -> str:
        """Return the path of the latest committed version."""
        versions = self.finished()
        if not versions:
            raise FileNotFoundError(f"nothing has been stored in {self.folder}")
        return versions[-1].path

    def unused(self) -> list[str]:
        """List the folders of superseded versions and of earlier interrupted writes.

        Use this only for outputs that each write fully replaces, and while no write is in progress. Registers and
        keyed tables still need their older versions.
        """
        versions = self.finished()
        folders = filter(
            None, map(_DATA_FOLDER_PATTERN.fullmatch, sorted(self._files.names()))
        )
        older_paths = (
            f"{self.folder}/{m['name']}"
            for m in folders
            if int(m["number"]) < get_latest_version_number(versions)
        )
        return [path for path in older_paths if path != versions[-1].path]

    @contextmanager
    def writing(
        self, label: str = "", after: Sequence[Version] | None = None
    ) -> Iterator[str]:
        """Yield the output path for the next version, and commit it if the block exits without error.

        For a read-modify-write, pass the versions that were read as ``after``. The write then commits only if no other
        has committed since, and raises ``VersionConflict`` otherwise.
        """
        number = (
            get_latest_version_number(self.finished() if after is None else after) + 1
        )
        write_id = uuid.uuid4().hex[:16]
        yield f"{self.folder}/{number:08d}-{write_id}"
        while not self._commit(
            number, f"{number:08d}-{write_id}.{quote(label, safe='')}.done"
        ):
            if after is not None:
                raise VersionConflict(
                    f"another writer finished version {number} of {self.folder} first"
                )
            number += 1

    def _commit(self, number: int, marker: str) -> bool:
        """Try to claim a version number, and return whether this write succeeded.

        Every contender creates the winner's marker, so a writer that crashes right after its claim blocks no others.
        """
        winning_marker = Folder(self.spark, f"{self.folder}/claims").claim(
            f"{number:08d}", marker
        )
        self._files.touch(winning_marker)
        return winning_marker == marker


def get_latest_version_number(versions: Sequence[Version]) -> int:
    return max((version.number for version in versions), default=0)


def replace_table(df: DataFrame, folder: str, label: str = "") -> DataFrame:
    """Write ``df`` as the new current version of the folder's Parquet table, and read it back."""
    with Versions(df.sparkSession, folder).writing(label) as path:
        return write_and_read(df, path)


def read_current_version(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest version committed by ``replace_table``."""
    return spark.read.parquet(Versions(spark, folder).current())
