"""Replace a table's partition directories without deleting any data.

Spark's dynamic partition overwrite deletes a partition before it moves the new files in. A failure
in between causes data loss for jobs, such as compaction, that have no other source for those rows.
"""

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from tillflow.sources.files import Location

# Parquet readers skip names that begin with an underscore.
_SWAPS_DIR = "_swaps"
_PARALLEL_MOVES = 8

log = logging.getLogger(__name__)


class FolderSwap:
    """A numbered partition swap, stored in the table's ``_swaps`` directory.

    New partitions are staged in ``new_path``, then ``decide`` commits a plan listing the
    directories to swap. The table is unchanged up to that point. ``finish`` applies the plan and
    can be retried after any interruption. Replaced partitions are backed up in ``old``, in the
    table's layout, so that a bad run can be rolled back.
    """

    def __init__(self, spark: SparkSession, table_path: str, number: int):
        self._spark = spark
        self._table_path = table_path
        self._number = number
        self._path = f"{table_path}/{_SWAPS_DIR}/{number:010d}"
        self.new_path = f"{self._path}/new"

    @classmethod
    def latest(cls, spark: SparkSession, table_path: str) -> "FolderSwap":
        """Return the table's most recent swap, or an empty one if none exists."""
        swap_numbers = map(
            int, Location(spark, f"{table_path}/{_SWAPS_DIR}").children()
        )
        return cls(spark, table_path, max(swap_numbers, default=0))

    def successor(self) -> "FolderSwap":
        """Return the swap with the next sequence number."""
        return FolderSwap(self._spark, self._table_path, self._number + 1)

    def is_pending(self) -> bool:
        """Return whether the swap is planned but unfinished, leaving the table inconsistent."""
        swap_dir = Location(self._spark, self._path)
        return (swap_dir / "plan/_SUCCESS").exists() and not (
            swap_dir / "_DONE"
        ).exists()

    def decide(self, partition_dirs: DataFrame) -> None:
        """Commit the swap plan by recording the relative paths in ``partition_dirs``."""
        partition_dirs.write.text(f"{self._path}/plan")

    def finish(self) -> None:
        """Complete the swap by applying any remaining moves in the plan."""
        if not self.is_pending():
            return
        table_dir = Location(self._spark, self._table_path)
        swap_dir = Location(self._spark, self._path)
        partition_dirs = [
            row.value for row in self._spark.read.text(f"{self._path}/plan").collect()
        ]
        if not (swap_dir / "_SET_ASIDE").exists():
            _move_folders(partition_dirs, table_dir, swap_dir / "old")
            (swap_dir / "_SET_ASIDE").touch()
        _move_folders(partition_dirs, swap_dir / "new", table_dir)
        (swap_dir / "_DONE").touch()
        log.info(
            "exchanged %d folders; the earlier ones are in %s/old",
            len(partition_dirs),
            self._path,
        )


def _move_folders(subdirs: list[str], source: Location, target: Location) -> None:
    def move_if_exists(subdir: str) -> None:
        if (source_dir := source / subdir).exists():
            source_dir.move_to(target / subdir)

    for parent in {subdir.rpartition("/")[0] for subdir in subdirs}:
        (target / parent).make_folder()
    with ThreadPoolExecutor(_PARALLEL_MOVES) as pool:
        list(pool.map(move_if_exists, subdirs))
