"""Publish validated files to a table's folder with a commit that can resume after a restart.

A load is written to ``<warehouse>/_staging``. Once validated, it is renamed to
``<warehouse>/_checked/<table>`` along with a manifest of what it replaces. From there its folders
and files are moved into place one by one, and each move is idempotent.

Replaced files are deleted only if the current run wrote them. All others are archived under
``<warehouse>/_retired`` and retained until their owner cleans them up.
"""

import json
import uuid
from collections.abc import Iterator, Mapping, Sequence
from datetime import UTC, datetime
from itertools import accumulate
from typing import Any

from tallyhouse.filesystem import FileSystem

BOOKMARKS = "_progress.json"

# Names of the data files written by this run. Each name contains the unique ID of its Spark job.
_own_files: set[str] = set()


def unique_folder_name() -> str:
    """Return a unique folder name that sorts by creation time."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}_{uuid.uuid4().hex[:12]}"


def is_data_file(path: str) -> bool:
    """Return whether a table-relative path is a Parquet data file."""
    return path.endswith(".parquet") and "=" not in path.rpartition("/")[2]


def path_with_ancestors(path: str) -> list[str]:
    """Return the ancestors of a table-relative path, root first, followed by the path itself."""
    return list(accumulate(path.split("/"), lambda folder, name: f"{folder}/{name}"))


class TableFolder:
    """A table's folder. Table-relative paths start with a slash, and the empty path is the root."""

    def __init__(self, files: FileSystem, warehouse: str, name: str):
        self.path = f"{warehouse}/{name}"
        self._files = files
        self._warehouse = warehouse
        self._name = name
        self._checked = f"{warehouse}/_checked/{name}"

    @property
    def unfinished(self) -> bool:
        """Whether a validated load is only partially published."""
        return self._files.exists(self._checked)

    def bookmarks(self) -> dict[str, Any]:
        """Return the bookmarks recorded by previous loads."""
        file = f"{self.path}/{BOOKMARKS}"
        return (
            json.loads(self._files.read_text(file)) if self._files.exists(file) else {}
        )

    def outcome(self) -> tuple[dict[str, str], dict[str, Any]]:
        """Preview the paths and bookmarks after an ``unfinished`` load, without completing it.

        Each path is mapped to the root folder that currently contains it.
        """
        manifest = self._note()
        data_root = f"{self._checked}/rows"
        pending = [
            path
            for path in manifest["arriving"]
            if self._files.exists(data_root + path)
        ]
        obsolete = {*manifest["leaving"], *pending}
        retained = [
            path
            for path in self._entries(self.path, "")
            if obsolete.isdisjoint(path_with_ancestors(path))
        ]
        incoming = [
            entry for path in pending for entry in self._entries(data_root, path)
        ]
        roots = dict.fromkeys(retained, self.path) | dict.fromkeys(incoming, data_root)
        return roots, manifest["bookmarks"] or {}

    def new_load(self) -> str:
        """Return a new staging folder scoped to this run. Data goes in its ``rows`` subfolder."""
        return self._files.temporary_folder(f"{self._warehouse}/_staging", self._name)

    def claim(self, staging_folder: str) -> list[str]:
        """Return the staged data files and mark them as owned by this run, which may delete them."""
        staged_files = list(self._data_files(f"{staging_folder}/rows", ""))
        _own_files.update(path.rpartition("/")[2] for path in staged_files)
        return staged_files

    def discard(self, staging_folder: str) -> None:
        """Release one of this run's staging folders without publishing it."""
        self._files.release(staging_folder)

    def publish(
        self,
        staging_folder: str,
        arriving: Sequence[str],
        leaving: Sequence[str],
        bookmarks: Mapping[str, Any] | None,
    ) -> None:
        """Commit a staged load: add or replace ``arriving`` paths and remove ``leaving`` paths."""
        manifest = {"arriving": arriving, "leaving": leaving, "bookmarks": bookmarks}
        self._files.write_text(f"{staging_folder}/note.json", json.dumps(manifest))
        self._files.move(staging_folder, self._checked)
        self.finish(staging_folder)
        self._files.release(staging_folder)

    def finish(self, spent: str | None = None) -> None:
        """Finish publishing the validated load, then move its leftover folder to ``spent``."""
        manifest = self._note()
        archive_folder = f"{self._warehouse}/_retired/{unique_folder_name()}"
        for path in manifest["leaving"]:
            self._retire(path, archive_folder)
        for path in manifest["arriving"]:
            if self._files.exists(f"{self._checked}/rows{path}"):
                self._retire(path, archive_folder)
                self._files.move(f"{self._checked}/rows{path}", self.path + path)
        if manifest["bookmarks"] is not None:
            self._files.write_text(
                f"{self.path}/{BOOKMARKS}", json.dumps(manifest["bookmarks"])
            )
        self._files.move(self._checked, spent or f"{archive_folder}/_resumed")

    def _note(self) -> dict[str, Any]:
        return json.loads(self._files.read_text(f"{self._checked}/note.json"))

    def _retire(self, path: str, archive_folder: str) -> None:
        for file in self._data_files(self.path, path):
            if file.rpartition("/")[2] in _own_files:
                self._files.remove_file(self.path + file)
        if self._files.exists(self.path + path):
            self._files.move(self.path + path, f"{archive_folder}/{self._name}{path}")

    def _data_files(self, root: str, path: str) -> Iterator[str]:
        return filter(is_data_file, self._entries(root, path))

    def _entries(self, root: str, path: str) -> Iterator[str]:
        yield path
        if not path or "=" in path.rpartition("/")[2]:
            for entry in self._files.names_in(root + path):
                yield from self._entries(root, f"{path}/{entry}")
