"""Run the daily pipeline stages in order and resume interrupted runs."""

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import functions as F

from taplake.plans.lake import Lake
from taplake.sources.storage import constant_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Stage:
    """A pipeline stage and the names of the lake tables it writes for the run date.

    A ``rolling`` stage also reads its own output from the previous completed date.
    """

    name: str
    tables: Sequence[str]
    run: Callable[[], None]
    rolling: bool = False


class StageFailed(RuntimeError):
    """Raised when a run fails in ``stage``. The original exception is chained as the cause."""

    def __init__(self, stage: str, run_date: date, error: Exception):
        super().__init__(f"the run for {run_date} stopped in stage {stage}: {error}")
        self.stage = stage


def run_stages(
    lake: Lake, run_date: date, stages: Sequence[Stage], redo: bool = False
) -> list[str]:
    """Resume from the first incomplete stage, or rerun all with ``redo``, and return the names of the stages run.

    Progress is inferred from the output tables alone: a stage is complete when all of its tables are fully
    written and none is older than an upstream table. Failures are recorded in ``stopped_runs``.
    """
    pending_stages = (
        stages if redo else stages[_count_finished_stages(lake, run_date, stages) :]
    )
    for stage in pending_stages:
        start_time = time.monotonic()
        try:
            stage.run()
        except Exception as error:
            failure = StageFailed(stage.name, run_date, error)
            _report(lake, run_date, failure)
            raise failure from error
        log.info(
            "%s: stage %s took %.1f s",
            run_date,
            stage.name,
            time.monotonic() - start_time,
        )
    return [stage.name for stage in pending_stages]


def serving_date(
    lake: Lake, tables: Sequence[str], before: date | None = None
) -> date | None:
    """Return the latest date (earlier than ``before``, if given) for which all tables are complete, or None."""
    while (before := lake[tables[0]].latest(before)) is not None:
        if all(lake[table].finished_at(before) is not None for table in tables[1:]):
            break
    return before


def _count_finished_stages(lake: Lake, run_date: date, stages: Sequence[Stage]) -> int:
    inputs_written_at = 0
    for index, stage in enumerate(stages):
        written_at = [lake[table].finished_at(run_date) for table in stage.tables]
        if stage.rolling and (
            prev_date := serving_date(lake, stage.tables, before=run_date)
        ):
            inputs_written_at = max(
                inputs_written_at,
                *(lake[table].finished_at(prev_date) for table in stage.tables),
            )
        if None in written_at or min(written_at) < inputs_written_at:
            return index
        inputs_written_at = max(written_at)
    return len(stages)


def _report(lake: Lake, run_date: date, failure: StageFailed) -> None:
    """Record the failure on a best-effort basis, since the same root cause may also fail this write."""
    try:
        failure_columns = [
            F.lit(failure.stage).alias("stage"),
            F.lit(str(failure)).alias("message"),
        ]
        lake["stopped_runs"].write(
            constant_table(lake.spark, *failure_columns), run_date
        )
    except Exception:
        log.exception("could not store the notice that %s", failure)
