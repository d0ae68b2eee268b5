"""Partition layouts for stored tables.

Each layout defines a row's `partition`, the partition columns to add on write (`to_folders`) and the columns to
restore from them on read (`from_folders`). `folder` returns a partition's relative path, and `parse` is its inverse.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    make_date,
    pmod,
    struct,
    xxhash64,
)


@dataclass(frozen=True)
class DayLayout:
    """Partitions by a date column into `year=YYYY/month=MM/day=DD` folders. The column is not stored in the files."""

    column: str = "run_date"
    folder_columns = ("year", "month", "day")

    def partition(self) -> Column:
        return col(self.column)

    def to_folders(self) -> dict[str, Column]:
        widths = {"year": 4, "month": 2, "day": 2}
        return {
            unit: expr(f"lpad({unit}({self.column}), {width}, '0')")
            for unit, width in widths.items()
        }

    def from_folders(self) -> dict[str, Column]:
        return {self.column: make_date(*self.folder_columns)}

    def folder(self, day: date) -> str:
        return f"year={day.year:04d}/month={day.month:02d}/day={day.day:02d}"

    def row_folder(self) -> Column:
        """Return each row's partition path, in the same format as `folder`."""
        year, month, day = self.to_folders().values()
        return concat(lit("year="), year, lit("/month="), month, lit("/day="), day)

    def parse(self, folder: str) -> date:
        return date(*(int(segment.partition("=")[2]) for segment in folder.split("/")))


@dataclass(frozen=True)
class LabelDayLayout:
    """Partitions by a low-cardinality, path-safe label, then by day. Each label folder is a `DayLayout` table."""

    label: str
    days: DayLayout = DayLayout()

    @property
    def folder_columns(self) -> tuple[str, ...]:
        return (self.label, *self.days.folder_columns)

    def partition(self) -> Column:
        return struct(self.label, self.days.column)

    def to_folders(self) -> dict[str, Column]:
        return self.days.to_folders()

    def from_folders(self) -> dict[str, Column]:
        return self.days.from_folders()

    def folder(self, partition: tuple[str, date]) -> str:
        label, day = partition
        return f"{self.label}={label}/{self.days.folder(day)}"

    def parse(self, folder: str) -> tuple[str, date]:
        label_segment, _, day_path = folder.partition("/")
        return label_segment.partition("=")[2], self.days.parse(day_path)


@dataclass(frozen=True)
class HashBucketLayout:
    """Hash-partitions into `bucket=N` folders, for keys whose cardinality is too high for one folder per value."""

    column: str
    buckets: int
    folder_columns = ("bucket",)

    def partition(self) -> Column:
        return self.bucket_of(col(self.column))

    def bucket_of(self, key: Column) -> Column:
        return pmod(xxhash64(key), lit(self.buckets)).cast("int")

    def to_folders(self) -> dict[str, Column]:
        return {"bucket": self.partition()}

    def from_folders(self) -> dict[str, Column]:
        return {}

    def folder(self, bucket: int) -> str:
        return f"bucket={bucket}"

    def parse(self, folder: str) -> int:
        return int(folder.partition("=")[2])
