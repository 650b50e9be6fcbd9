"""A keyed merge-on-read table, for updates that cannot be confined to a few partitions.

It consists of a base table and a numbered sequence of small revisions. Each revision is a separate
table, so it becomes visible only once fully written. Compaction merges them into a new base,
alternating between two folders so that it never overwrites the files it is reading. Concurrent
writers are not supported.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tidewharf.operators.latest import get_latest_rows
from tidewharf.sources import files
from tidewharf.sources.tables import read_table, table_exists, write_table

GENERATION_FOLDERS = ("even", "odd")
GENERATION_FILE = "_generation"
REVISIONS_FOLDER = "_revisions"
REVISION = "revision"


@dataclass(frozen=True)
class VersionedTable:
    """A table with one row per ``key`` and last-write-wins semantics."""

    spark: SparkSession
    path: str
    key: str

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self._generation() >= 0

    def read(
        self, filter_fn: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Read the latest row per key. Only revisions are ranked; the base is anti-joined to them.

        ``filter_fn`` is applied before merging. It must keep or drop all rows of a key together.
        """
        folder = self._folder(self._generation())
        base = read_table(self.spark, folder)
        if not (revision_paths := self._revisions(folder)):
            return filter_fn(base).select(base.columns)
        revisions_root = f"{folder}/{REVISIONS_FOLDER}"
        reader = self.spark.read.schema(base.schema).option("basePath", revisions_root)
        revisions = filter_fn(reader.parquet(*revision_paths))
        unchanged = (
            filter_fn(base).join(revisions, self.key, "left_anti").select(base.columns)
        )
        return unchanged.union(
            get_latest_rows(revisions, self.key, by=[REVISION]).select(base.columns)
        )

    def write(self, rows: DataFrame) -> None:
        """Atomically upsert ``rows``, which must have unique keys."""
        if not self.exists():
            self._write_base(rows)
            return
        folder = self._folder(self._generation())
        next_revision = len(self._revisions(folder)) + 1
        write_table(rows, f"{folder}/{REVISIONS_FOLDER}/{REVISION}={next_revision:09d}")

    def compact(self) -> None:
        """Merge the revisions into a new base table, so that reads are a plain scan again."""
        self._write_base(self.read())

    def _write_base(self, rows: DataFrame) -> None:
        generation = self._generation() + 1
        folder = self._folder(generation)
        write_table(rows, folder)
        files.write_text(self.spark, f"{folder}/{GENERATION_FILE}", str(generation))

    def _folder(self, generation: int) -> str:
        return f"{self.path}/{GENERATION_FOLDERS[generation % 2]}"

    def _generation(self) -> int:
        markers = (
            f"{self.path}/{folder}/{GENERATION_FILE}" for folder in GENERATION_FOLDERS
        )
        committed_markers = (
            marker for marker in markers if files.has_content(self.spark, marker)
        )
        return max(
            (int(files.read_text(self.spark, marker)) for marker in committed_markers),
            default=-1,
        )

    def _revisions(self, folder: str) -> list[str]:
        """List committed revisions. Only the last can be partial, as the next write replaces it."""
        paths = files.list_children(self.spark, f"{folder}/{REVISIONS_FOLDER}")
        return paths if paths and table_exists(self.spark, paths[-1]) else paths[:-1]
