"""Detection of Parquet tables left incomplete by an overwrite.

Spark deletes old files before the new ones are in place, so a writer keeps a marker file next to
the table during an overwrite. Readers use the marker to reject a partially written table, and the
next writer uses it to recover the table.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from heliospark.folders import Location

PARTITION_DAY = "partition_day"

# A partition overwrite writes new partitions to a staging folder and adds this marker before
# moving the first one into place.
_STAGING_SUCCESS_GLOB = ".spark-staging-*/_SUCCESS"


class IncompleteTableError(OSError):
    """A table is missing rows because an overwrite is in progress or was interrupted."""


@dataclass(frozen=True)
class PendingOverwrite:
    """An unfinished overwrite of the table in ``folder``.

    Attributes:
        days: For a partition overwrite, the day partitions that existed beforehand.
        copy: Path to a full copy of the new rows, relative to the table's parent folder.
    """

    folder: Location
    days: list[str]
    copy: str | None

    @classmethod
    def begin(cls, folder: Location, copy: Location | None = None) -> PendingOverwrite:
        days = [] if copy else folder.partition_values(PARTITION_DAY)
        relative_path = copy and copy.path.removeprefix(f"{folder.parent.path}/")
        _get_marker_path(folder, "ended").write_text(json.dumps([days, relative_path]))
        _get_marker_path(folder, "ended").rename_to(_get_marker_path(folder, "pending"))
        return cls(folder, days, relative_path)

    @classmethod
    def pending(cls, folder: Location) -> PendingOverwrite | None:
        marker = _get_marker_path(folder, "pending")
        return cls(folder, *json.loads(marker.read_text())) if marker.exists() else None

    def staged(self) -> list[Location]:
        """Return staging folders whose partitions are fully written but not all committed."""
        return [marker.parent for marker in self.folder.matches(_STAGING_SUCCESS_GLOB)]

    def missing_days(self) -> list[str]:
        return sorted(set(self.days) - set(self.folder.partition_values(PARTITION_DAY)))

    def end(self) -> None:
        for marker in self.folder.matches(_STAGING_SUCCESS_GLOB):
            marker.rename_to(marker.parent / "_applied")
        _get_marker_path(self.folder, "pending").rename_to(
            _get_marker_path(self.folder, "ended")
        )


def require_complete_table(folder: Location) -> None:
    """Raise ``IncompleteTableError`` if the table in ``folder`` is partially overwritten."""
    overwrite = PendingOverwrite.pending(folder)
    if overwrite and (overwrite.copy or overwrite.staged() or overwrite.missing_days()):
        raise IncompleteTableError(
            f"{folder.path} is being overwritten; if that job has stopped, start it again"
        )


def _get_marker_path(folder: Location, state: str) -> Location:
    return folder.parent / "_overwrites" / f"{folder.name}.{state}"
