"""Propagate late-arriving and corrected deliveries to Gold without a full rebuild."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from sensorlake.gold.marts import MARTS, Mart, publish_marts
from sensorlake.quality.checks import Expectations
from sensorlake.quality.gate import GateReport, check_days
from sensorlake.silver.merge import MergePlan, plan_merge
from sensorlake.sources.lake import Lake
from sensorlake.sources.reminders import days_in_progress

_REFRESH_MARKERS_FOLDER = "_refreshes"


def merge_and_refresh(
    lake: Lake,
    deliveries: DataFrame,
    marts: Sequence[Mart] = MARTS,
    expected: Expectations | None = None,
) -> tuple[MergePlan, GateReport]:
    """Merge the deliveries into Silver and rebuild the marts for only the days that changed.

    If `expected` is given, those days go through the quality gate first and failing days keep their existing Gold
    data. Otherwise the returned report is empty. After the merge, Silver no longer shows which days had rows removed,
    so the affected days are recorded in markers beforehand. Days marked by an interrupted run are also rebuilt.
    """
    merge_plan = plan_merge(lake, deliveries)
    with days_in_progress(
        lake.spark, lake.path(_REFRESH_MARKERS_FOLDER), merge_plan.touched_days
    ) as days:
        merge_plan.apply()
        affected_readings = lake.silver.read(days)
        gate_report = (
            check_days(affected_readings, expected, days)
            if expected
            else GateReport(())
        )
        publish_marts(
            lake,
            affected_readings,
            gate_report.passing_days if expected else days,
            marts,
        )
    return merge_plan, gate_report
