"""Upserts on plain Parquet, for clusters that have no table format installed."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillflow.errors import JobError
from tillflow.operators.columns import conform_to_schema, create_empty_df
from tillflow.operators.grouping import top_per_group
from tillflow.schemas import BOOLEAN, build_schema
from tillflow.session import settings
from tillflow.sources.files import Location
from tillflow.workspace import cached

_BATCH_MARKER = "-batch-"
_BASE_MARKER = "-on-"

# Maximum number of values in an IN filter that is pushed down to Parquet for page skipping.
_MAX_PUSHDOWN_VALUES = 500
_PUSHDOWN_CONF = {
    "spark.sql.parquet.pushdown.inFilterThreshold": str(_MAX_PUSHDOWN_VALUES)
}
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "200"}


class KeyedTable:
    """A merge-on-read table with one row per key, stored as a base snapshot plus deltas.

    Each write adds a ``generation/step`` directory, which is committed once Spark writes its
    ``_SUCCESS`` marker. The cost of an upsert therefore depends only on its own rows, and an
    interrupted write leaves the table unchanged. After ``fold_after`` upserts, the deltas are
    compacted into one directory that starts a new generation. Older directories are included only
    once the deltas have reached their size, so a row is rewritten once per doubling of the table.

    Keys must be non-null and unique within a write, and only a single writer is supported.
    ``order`` sorts the stored rows to speed up lookups with ``matching``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        fold_after: int = 30,
        order: Sequence[Column | str] = (),
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.key = list(key)
        self._fold_after = fold_after
        self._order = list(order)
        self._root = Location(spark, self.path)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._latest_steps())

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes don't affect the returned DataFrame."""
        active_dirs = self._folders_in_force()
        if not active_dirs:
            return create_empty_df(self.spark, self.schema)
        base_dir, *delta_dirs = active_dirs
        df = self._load([base_dir])
        if delta_dirs:
            changes = self._load(delta_dirs)
            latest_changes = self._newest(changes) if len(delta_dirs) > 1 else changes
            df = df.join(changes, self.key, "left_anti").unionByName(
                latest_changes.filter("_live")
            )
        return df.select(self.schema.names)

    @contextmanager
    def matching(
        self, lookup_df: DataFrame, key_column: str, among: Column | None = None
    ) -> Iterator[DataFrame]:
        """Yield the current rows whose ``key_column`` value appears in ``lookup_df``.

        If the sort order clusters rows by this column, a lookup of up to a few hundred values reads
        only the matching Parquet pages, regardless of table size. Larger lookups scan all rows that
        satisfy ``among``, a predicate on the key. Either way, only matching rows are shuffled.
        """
        active_dirs = self._folders_in_force()
        if not active_dirs:
            yield create_empty_df(self.spark, self.schema)
            return
        versions = self._load(active_dirs).filter(
            F.lit(True) if among is None else among
        )
        with cached(
            lookup_df.select(key_column).distinct(), measure=True
        ) as lookup_keys:
            values = [value for (value,) in lookup_keys.take(_MAX_PUSHDOWN_VALUES + 1)]
            if len(values) <= _MAX_PUSHDOWN_VALUES:
                versions = versions.filter(F.col(key_column).isin(values))
            else:
                versions = versions.join(lookup_keys, key_column, "left_semi")
            with settings(self.spark, _PUSHDOWN_CONF):
                yield self._newest(versions).filter("_live").select(self.schema.names)

    def replace(self, df: DataFrame, *, batch_id: int | None = None) -> None:
        """Replace the table's contents with ``df``."""
        self._add_step(self._next_generation(), self._as_live(df), batch_id)

    def upsert(
        self,
        df: DataFrame,
        *,
        removed: DataFrame | None = None,
        batch_id: int | None = None,
    ) -> None:
        """Atomically delete the keys in ``removed``, then insert or fully replace rows from ``df``.

        Streaming jobs pass their ``batch_id`` so that ``has_applied`` can detect a replay.
        """
        committed_steps = self._latest_steps()
        if not committed_steps:
            self.replace(df, batch_id=batch_id)
            return
        changes = self._as_live(df)
        if removed is not None:
            tombstones = removed.select(*self.key, F.lit(False).alias("_live"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._add_step(committed_steps[0].partition("/")[0], changes, batch_id)
        if len(committed_steps) >= self._fold_after:
            self._fold(batch_id)

    def has_applied(self, batch_id: int) -> bool:
        """Return whether this micro-batch has already been upserted."""
        batch_suffixes = (
            step_dir.partition(_BATCH_MARKER)[2] for step_dir in self._latest_steps()
        )
        latest_batch_id = max(
            (int(suffix) for suffix in batch_suffixes if suffix), default=-1
        )
        if latest_batch_id > batch_id:
            raise JobError(
                f"{self.path} holds batch {latest_batch_id}, but the stream is at batch {batch_id}: "
                "the table belongs to another checkpoint"
            )
        return latest_batch_id == batch_id

    def _fold(self, batch_id: int | None) -> None:
        dirs_to_compact = self._latest_steps()[1:]
        older_dirs = self._folders_in_force()[: -len(dirs_to_compact)]
        total_size = sum((self._root / step_dir).size() for step_dir in dirs_to_compact)
        while (
            older_dirs
            and (next_size := (self._root / older_dirs[-1]).size()) <= total_size
        ):
            dirs_to_compact.append(older_dirs.pop())
            total_size += next_size
        if not older_dirs:
            self.replace(self.read(), batch_id=batch_id)
            return
        generation = f"{self._next_generation()}{_BASE_MARKER}{_number(older_dirs[-1])}"
        self._add_step(
            generation,
            self._newest(self._load(dirs_to_compact)).drop("_step"),
            batch_id,
        )

    def _newest(self, changes: DataFrame) -> DataFrame:
        """Return the latest change for each key.

        Directory names sort in write order. Within a step, a live row overrides a tombstone.
        """
        latest_first = [F.desc("_step"), F.desc("_live")]
        return top_per_group(changes, self.key, latest_first, 1).drop("place")

    def _as_live(self, df: DataFrame) -> DataFrame:
        return conform_to_schema(df, self.schema).withColumn("_live", F.lit(True))

    def _add_step(self, generation: str, df: DataFrame, batch_id: int | None) -> None:
        step = len((self._root / generation).children())
        batch_suffix = "" if batch_id is None else f"{_BATCH_MARKER}{batch_id}"
        writer = df.write
        if self._order:
            sort_columns = [*self._order, *self.key]
            sorted_df = df.repartitionByRange(*sort_columns).sortWithinPartitions(
                *sort_columns
            )
            writer = sorted_df.write.options(**_SMALL_PAGE_OPTIONS)
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        writer.parquet(f"{self.path}/{generation}/{step:05d}{batch_suffix}")

    def _load(self, step_dirs: list[str]) -> DataFrame:
        reader = self.spark.read.schema(build_schema(self.schema, _live=BOOLEAN))
        df = reader.parquet(*(f"{self.path}/{step_dir}" for step_dir in step_dirs))
        relative_path = F.substring_index("_metadata.file_path", "/", -3)
        return df.withColumn("_step", F.substring_index(relative_path, "/", 2))

    def _generations(self) -> dict[str, str]:
        """Map generation numbers to directory names, oldest first."""
        generation_dirs = {_number(name): name for name in self._root.children()}
        if not all(number.isdigit() for number in generation_dirs):
            raise JobError(f"{self.path} holds files that aren't part of a keyed table")
        return generation_dirs

    def _next_generation(self) -> str:
        return f"{max(map(int, self._generations()), default=0) + 1:010d}"

    def _steps(self, generation: str) -> list[str]:
        return [f"{generation}/{step}" for step in (self._root / generation).children()]

    def _latest_steps(self) -> list[str]:
        """Return the committed steps of the latest generation, oldest first.

        Generations whose first step is uncommitted are skipped.
        """
        for generation in reversed(self._generations().values()):
            steps = self._steps(generation)
            committed_steps = [
                step for step in steps if (self._root / f"{step}/_SUCCESS").exists()
            ]
            if committed_steps and committed_steps[0] == steps[0]:
                return committed_steps
        return []

    def _folders_in_force(self) -> list[str]:
        """Return the first step of each ancestor generation, followed by the latest steps."""
        active_dirs = self._latest_steps()
        while active_dirs and (
            base_generation := active_dirs[0]
            .partition("/")[0]
            .partition(_BASE_MARKER)[2]
        ):
            active_dirs.insert(0, self._steps(self._generations()[base_generation])[0])
        return active_dirs


def _number(relative_path: str) -> str:
    return relative_path.partition("/")[0].partition(_BASE_MARKER)[0]
