"""Atomic commits on plain files, which make the stateful jobs restartable."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

from lobbygraph.folders import Folder


class Commit(NamedTuple):
    path: str
    note: dict[str, Any]


class CommitLog:
    """An append-only log of folders, versioned from 0. A folder is committed once its marker file exists.

    Each attempt writes to a unique folder, so output from an interrupted attempt is never referenced.
    Nothing is overwritten. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._markers = Folder(spark, f"{self.path}/_commits")
        self._length = 0

    def __len__(self) -> int:
        """Count commits by exponential search, so startup checks only a few markers even for a long log."""
        step = 1
        while step:
            if self._markers.has(_marker_filename(self._length + step - 1)):
                self._length, step = self._length + step, 2 * step
            else:
                step //= 2
        return self._length

    def __getitem__(self, version: int) -> Commit:
        marker = json.loads(self._markers.read_note(_marker_filename(version)))
        return Commit(f"{self.path}/{marker['folder']}", marker["note"])

    def commits(self) -> list[Commit]:
        return [self[version] for version in range(len(self))]

    @contextmanager
    def commit(self, **metadata: Any) -> Iterator[str]:
        """Yield a new output folder and commit it if the block exits without an error.

        ``metadata`` is saved as the commit's ``note`` on exit, so the block may still mutate its values.
        """
        version = len(self)
        folder = f"{version:010d}-{uuid.uuid4().hex[:12]}"
        yield f"{self.path}/{folder}"
        self._markers.publish_note(
            _marker_filename(version), json.dumps({"folder": folder, "note": metadata})
        )


def _marker_filename(version: int) -> str:
    return f"{version:010d}.json"
