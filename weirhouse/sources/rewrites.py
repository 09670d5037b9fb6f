"""Write-ahead log and commit markers that make changes resumable and idempotent."""

from __future__ import annotations

import json
from typing import NamedTuple

from weirhouse.sources.paths import TempFolder, SharedPath

_BATCH_SEPARATOR = "@"


def batch_change_id(query_id: str, batch_id: int) -> str:
    """Build the change id for a streaming micro-batch."""
    return f"{query_id}{_BATCH_SEPARATOR}{batch_id}"


def parse_batch_number(change_id: str) -> int:
    return int(change_id.rpartition(_BATCH_SEPARATOR)[2])


class AppliedChanges:
    """Tracks committed change ids. A stream retries only its last batch, so one marker suffices."""

    def __init__(self, folder: SharedPath) -> None:
        self._folder = folder

    def add(self, change_id: str) -> None:
        self._note(change_id).write_text(change_id)

    def __contains__(self, change_id: str) -> bool:
        marker = self._note(change_id)
        return marker.exists() and marker.read_text() == change_id

    def _note(self, change_id: str) -> SharedPath:
        return self._folder / change_id.partition(_BATCH_SEPARATOR)[0]


class StagedRewrite(NamedTuple):
    """A rewrite whose rows are fully staged in ``folder``, ready to replace existing rows.

    If ``new_columns`` (a DDL string) is set, the whole table is replaced and the staged files
    become its data files.
    """

    change_id: str
    folder: SharedPath
    partition_by: list[str]
    new_columns: str | None = None

    @property
    def cleared_mark(self) -> SharedPath:
        """Marker showing that the old table was removed, so any files at its location are new."""
        return self.folder / "_CLEARED"


class RewriteLog:
    """Tracks a table's committed rewrites and its most recently started one."""

    def __init__(self, folder: SharedPath) -> None:
        self.done = AppliedChanges(folder / "done")
        self._staged = folder / "staged"
        self._begun = folder / "begun.json"

    def new_staging_folder(self) -> TempFolder:
        return TempFolder(self._staged)

    def begin(self, rewrite: StagedRewrite) -> None:
        """Record that staging is complete. From then on, the staged rows count as table data."""
        self._begun.write_text(json.dumps(rewrite._replace(folder=rewrite.folder.name)))

    def unfinished(self) -> StagedRewrite | None:
        """Return the rewrite that was started but not marked done, if any."""
        # An empty log entry means the job stopped while writing it, before modifying the table.
        log_entry = self._begun.read_text() if self._begun.exists() else ""
        if not log_entry:
            return None
        change_id, folder_name, *table_spec = json.loads(log_entry)
        if change_id in self.done:
            return None
        return StagedRewrite(change_id, self._staged / folder_name, *table_spec)
