"""Write report tables to a workspace."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from hazegrid.concurrency import run_concurrently
from hazegrid.operators.joins import union_by_name
from hazegrid.reports.evaluation import EvaluationReport
from hazegrid.reports.exploration import ExplorationReport
from hazegrid.storage.workspace import Workspace


def publish_report(
    report: EvaluationReport | ExplorationReport, workspace: Workspace
) -> DataFrame:
    """Write the report's tables concurrently, each to its own directory, and return their row counts."""

    def write(name: str) -> DataFrame:
        written_df = workspace.write(name, getattr(report, name)())
        return written_df.agg(lit(name).alias("table_name"), count("*").alias("n_rows"))

    return union_by_name(
        *run_concurrently(
            workspace.spark, {name: partial(write, name) for name in report.TABLES}
        ).values()
    )
