"""A commit log that provides atomic updates to a directory of plain files.

Spark cannot overwrite files that it is reading, and a failed append leaves a partial batch behind.
Each write therefore goes to a new subdirectory and, once complete, is committed by adding a small
file to ``_commits``. Uncommitted writes are invisible to readers.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass, field

from tillwatch.storage.location import Location

_FOLDER_PREFIX = "write-"


@dataclass(frozen=True)
class Commit:
    """Metadata for one completed write.

    ``parts`` lists the subdirectories of ``folder`` that hold its data. ``replaces`` specifies the
    existing rows it overwrites: none (``None``), all (``{}``), or those with the listed partition
    values. ``labels`` are idempotency keys that prevent completed work from being repeated.
    """

    folder: str
    parts: list[str]
    replaces: dict[str, list[str]] | None = None
    labels: list[str] = field(default_factory=list)


class CommitLog:
    """The commit log of one table or report. Writes to different partitions never conflict.

    With ``sole_writer``, commit files are listed only once so streaming batches do not slow down.
    """

    def __init__(self, root: Location, sole_writer: bool = False):
        self._root = root
        self._notes = root / "_commits"
        self._own_listing = self._notes.names() if sole_writer else None
        self._known: dict[str, Commit] = {}

    def new_folder(self) -> Location:
        """Return a unique subdirectory path for the next write."""
        return self._root.new_folder(_FOLDER_PREFIX)

    def folders(self) -> list[str]:
        """List the subdirectory names of all writes, including uncommitted ones."""
        return [name for name in self._root.names() if name.startswith(_FOLDER_PREFIX)]

    def add(self, commit: Commit) -> None:
        commit_files = self._listing()
        sequence_number = (
            int(commit_files[-1].partition("-")[0]) + 1 if commit_files else 1
        )
        name = f"{sequence_number:012d}-{uuid.uuid4().hex}.json"
        (self._notes / name).publish_text(json.dumps(asdict(commit)))
        self._known[name] = commit
        if self._own_listing is not None:
            self._own_listing.append(name)

    def newest_first(self) -> Iterator[Commit]:
        """Lazily yield commits from newest to oldest, raising if a commit file is unreadable."""
        for name in reversed(self._listing()):
            if name not in self._known:
                self._known[name] = Commit(
                    **json.loads((self._notes / name).read_text())
                )
            yield self._known[name]

    def newest(self) -> Commit | None:
        return next(self.newest_first(), None)

    def _listing(self) -> list[str]:
        return self._notes.names() if self._own_listing is None else self._own_listing
