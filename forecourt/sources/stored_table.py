"""A Parquet table with exactly-once batch writes, for incremental and streaming jobs.

Each batch is written to a new folder and then committed with an empty marker file in ``_done``. Readers
see only committed folders, so an interrupted write is invisible and a replayed batch is skipped. Nothing
is rewritten or deleted, so the cost of an upsert depends on the batch size, not the table size.
"""

import uuid
from collections.abc import Callable, Container
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from forecourt.schemas import Schema, to_ddl
from forecourt.sources import files


class _Part(NamedTuple):
    """A committed folder. A snapshot holds the merged rows of all batches up to and including its batch ID."""

    batch: int
    is_snapshot: bool
    name: str

    @classmethod
    def named(cls, name: str) -> "_Part":
        return cls(int(name.split("-")[1]), name.startswith("snapshot"), name)


class StoredTable:
    """A single-writer table in ``folder``. Batches must be applied in ascending order of batch ID.

    ``merge`` reduces any set of rows to one per key, and must give the same result however the rows are
    batched or duplicated. It runs on each batch and again on read. Without it, the table is append-only.

    A table with a ``merge`` function or a ``sort_key`` for lookups is compacted about every ``compact_every`` batches.
    Snapshots are sorted by ``sort_key``, so that filters on it can skip most of their files.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: Schema,
        merge: Callable[[DataFrame], DataFrame] | None = None,
        compact_every: int = 64,
        sort_key: str | None = None,
    ):
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._merge = merge
        self._compact_every = compact_every
        self._sort_key = sort_key
        self._listed: list[_Part] | None = None

    def require_origin(self, *settings: object) -> None:
        """Record ``settings`` in a lineage marker, or raise if the table was built with different settings."""
        marker = files.lineage_marker_name(settings)
        existing_markers = [
            name
            for name in files.children(self._spark, self._folder)
            if name.startswith(files.LINEAGE_MARKER_PREFIX)
        ]
        if not existing_markers:
            files.create(self._spark, f"{self._folder}/{marker}")
        elif existing_markers != [marker]:
            raise ValueError(
                f"{self._folder} was made by other settings; use those, or start in a new output folder"
            )

    def batches(self) -> list[int]:
        """Return the IDs of the committed batches."""
        return [part.batch for part in self._parts() if not part.is_snapshot]

    def apply(self, df: DataFrame, batch_id: int) -> None:
        """Write and commit a batch. If it is already committed, skip it without evaluating ``df``."""
        committed_ids = self.batches()
        if batch_id in committed_ids:
            return
        if committed_ids and batch_id < committed_ids[-1]:
            raise ValueError(
                f"batch {batch_id} cannot follow batch {committed_ids[-1]} in {self._folder}"
            )
        typed_df = df.select(
            *[col(name).cast(dtype) for name, dtype in self._schema.items()]
        )
        self._write(f"batch-{batch_id}", self._merged(typed_df))
        if (self._merge or self._sort_key) and len(
            self._live_parts()
        ) > self._compact_every:
            self.compact()

    def read(self) -> DataFrame:
        """Read the current state of the table. Later batches do not affect the returned DataFrame."""
        live_parts = self._live_parts()
        return (
            self._merged(self._scan(live_parts))
            if len(live_parts) > 1
            else self._scan(live_parts)
        )

    def read_batches(self, batches: Container[int]) -> DataFrame:
        """Read the rows of the given batches as they were written, without merging across batches."""
        return self._scan(
            [
                part
                for part in self._parts()
                if part.batch in batches and not part.is_snapshot
            ]
        )

    def compact(self) -> None:
        """Write the table as a single snapshot, which readers then use instead of the batches it covers."""
        live_parts = self._live_parts()
        if len(live_parts) > 1:
            snapshot_df = (
                self.read().orderBy(self._sort_key) if self._sort_key else self.read()
            )
            self._write(f"snapshot-{live_parts[-1].batch}", snapshot_df)

    def unused_folders(self) -> list[str]:
        """List folders that were superseded by a snapshot or never committed. Safe to delete after a complete run."""
        live_names = {part.name for part in self._live_parts()}
        names = files.children(self._spark, self._folder)
        return [
            f"{self._folder}/{name}"
            for name in names
            if name not in live_names and not name.startswith("_")
        ]

    def _scan(self, parts: list[_Part]) -> DataFrame:
        folders = [f"{self._folder}/{part.name}" for part in parts]
        return self._spark.read.schema(to_ddl(self._schema)).parquet(*folders)

    def _merged(self, df: DataFrame) -> DataFrame:
        return self._merge(df).select(*self._schema) if self._merge else df

    def _write(self, prefix: str, df: DataFrame) -> None:
        name = f"{prefix}-{uuid.uuid4().hex}"
        df.write.parquet(f"{self._folder}/{name}")
        # Invalidate the cached listing first: a commit that raises may still have taken effect.
        previous_parts, self._listed = self._parts(), None
        files.create(self._spark, f"{self._folder}/_done/{name}")
        self._listed = [*previous_parts, _Part.named(name)]

    def _parts(self) -> list[_Part]:
        """Return the committed folders. The listing is cached, since all later writes go through this object."""
        if self._listed is None:
            self._listed = sorted(
                map(_Part.named, files.children(self._spark, f"{self._folder}/_done"))
            )
        return self._listed

    def _live_parts(self) -> list[_Part]:
        parts = self._parts()
        return parts[
            max(
                (index for index, part in enumerate(parts) if part.is_snapshot),
                default=0,
            ) :
        ]
