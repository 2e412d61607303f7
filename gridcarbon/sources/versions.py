"""A commit log of small, numbered JSON files. Each new file commits a change and becomes current."""

import json
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from gridcarbon.sources.folder import Folder


class ConcurrentWriteError(RuntimeError):
    """Another job committed to the table first. No changes were applied, so it is safe to retry."""


@dataclass(frozen=True)
class VersionLog:
    """The commit log stored in a folder's `versions` subdirectory."""

    home: Folder

    def latest(self) -> dict[str, Any]:
        """Return the latest log entry, including its `version` (0 if the log is empty)."""
        log_dir = self.home / "versions"
        file_name = log_dir.last_name("[0-9]*.json")
        return json.loads(log_dir.read_text(file_name)) if file_name else {"version": 0}

    def add(self, version: int, content: Mapping[str, Any]) -> None:
        payload = json.dumps({**content, "version": version})
        try:
            (self.home / "versions").create_text(f"{version:010d}.json", payload)
        except FileExistsError as exc:
            raise ConcurrentWriteError(f"{exc} was written by another job") from None
