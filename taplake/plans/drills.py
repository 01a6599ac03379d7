"""Fault injection for testing how a pipeline run handles write failures."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taplake.plans.lake import Lake
from taplake.sources.storage import Version, VersionedTable, constant_table

INJECTED_FAILURE_MESSAGE = "this write was made to fail for a drill"


@dataclass(frozen=True)
class FaultInjectingLake(Lake):
    """A lake that injects a task failure into every write to the tables listed in ``failing``."""

    failing: Sequence[str] = ()

    def __getitem__(self, name: str) -> VersionedTable:
        table = super().__getitem__(name)
        if name not in self.failing:
            return table
        return _FailingTable(table.spark, table.path, table.schema, table.file_format)


class _FailingTable(VersionedTable):
    def write(
        self,
        df: DataFrame,
        version: Version,
        partition_by: str | None = None,
        rebalance: bool = True,
    ) -> None:
        error_cols = [
            F.raise_error(INJECTED_FAILURE_MESSAGE).cast(field.dataType)
            for field in df.schema
        ]
        super().write(
            df.union(constant_table(self.spark, *error_cols)),
            version,
            partition_by,
            rebalance,
        )
