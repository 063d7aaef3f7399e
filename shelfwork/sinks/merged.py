"""A merge-on-read table for incremental batches. Supports one writer at a time."""

from collections.abc import Callable
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from shelfwork import files
from shelfwork.operators.rows import cached
from shelfwork.sinks.stages import (
    filter_accepted,
    is_committed,
    filter_quarantined,
    read_stages,
    write_stage,
)

_SNAPSHOT = "snapshot"


def _parse_part_label(part: str) -> str:
    return part.partition("-")[2]


def _format_batch_label(batch_id: int | str) -> str:
    return f"batch-{quote(str(batch_id), safe='')}"


class MergeOnReadTable:
    """A merge-on-read table whose rows are the result of applying `fold` to all merged batches.

    `fold` reduces rows to one per key, such as the latest version per id or the sum per term. It
    must return the same result whether it is applied to all rows or to its own partial results.

    A merge writes only the batch's changes, as a new stage, so its cost is independent of table
    size and readers never see a partial merge. A read applies `fold` to the latest snapshot and all
    later batches. Once there are `compact_every` such parts, they are compacted into a snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        fold: Callable[[DataFrame], DataFrame],
        compact_every: int = 32,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.fold = fold
        self.compact_every = compact_every

    def merge(self, changes: DataFrame, batch_id: int | str) -> bool:
        """Merge a batch idempotently. Return True if it was new, or False if already merged.

        Quarantined rows are excluded from the table and stored in the quarantine at `batch_path`.
        """
        if self.batch_path(batch_id) is not None:
            return False
        self._add(_format_batch_label(batch_id), changes)
        if len(self._live()) >= self.compact_every:
            self.compact()
        return True

    def fold_and_merge(self, df: DataFrame, batch_id: int | str) -> bool:
        """Apply `fold` to the accepted rows, then merge them along with the quarantined rows.

        Reducing first means that reads never see duplicate keys within the batch.
        """
        with cached(df):
            reduced = self.fold(filter_accepted(df))
            quarantined = filter_quarantined(df)
            return self.merge(
                reduced.unionByName(quarantined, allowMissingColumns=True), batch_id
            )

    def batch_path(self, batch_id: int | str) -> str | None:
        """Return the stage path for a batch, or None if it has not been merged."""
        attempts = (
            part
            for part in self._parts()
            if _parse_part_label(part) == _format_batch_label(batch_id)
        )
        return next(
            (self._folder(part) for part in attempts if self._is_finished(part)), None
        )

    def read(self) -> DataFrame:
        """Read the table as of the last committed merge."""
        live_parts = self._live()
        df = read_stages(self.spark, self.path, live_parts, self.schema)
        return (
            df
            if all(_parse_part_label(part) == _SNAPSHOT for part in live_parts)
            else self.fold(df)
        )

    def compact(self) -> None:
        """Write the current table as a single snapshot that can be read without a shuffle."""
        self._add(_SNAPSHOT, self.read())

    def superseded(self) -> list[str]:
        """Return the directories that reads no longer need, for the caller to archive or delete.

        The latest batch is never included, because its name prevents a restarted stream from
        merging it again.
        """
        parts = [part for part in self._parts() if self._is_finished(part)]
        latest_batch = [part for part in parts if _parse_part_label(part) != _SNAPSHOT][
            -1:
        ]
        retained = {*self._live(), *latest_batch}
        return [self._folder(part) for part in parts if part not in retained]

    def _parts(self) -> list[str]:
        """List the `<number>-<label>` directories in write order, including uncommitted ones."""
        return [
            name
            for name in files.list_directory(self.spark, self.path)
            if name[0].isdigit()
        ]

    def _live(self) -> list[str]:
        """List the committed parts, newest first, up to and including the latest snapshot."""
        live_parts = []
        for part in filter(self._is_finished, reversed(self._parts())):
            live_parts.append(part)
            if _parse_part_label(part) == _SNAPSHOT:
                break
        return live_parts

    def _folder(self, part: str) -> str:
        return f"{self.path}/{part}"

    def _is_finished(self, part: str) -> bool:
        return is_committed(self.spark, self._folder(part))

    def _add(self, label: str, df: DataFrame) -> None:
        part_number = 1 + max(
            (int(part.partition("-")[0]) for part in self._parts()), default=0
        )
        write_stage(df, self._folder(f"{part_number:09d}-{label}"))
