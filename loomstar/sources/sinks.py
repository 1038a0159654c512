"""Report files: one folder per report with a single delimited file and a header."""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
LOG_SCHEMA = "export_id string, load_id string, report_name string, row_count bigint"


def write_report_csv(report: DataFrame, path: str) -> None:
    """Write an already ordered report as one CSV file under `path`.

    Reports are small (bounded by their group keys), and `coalesce(1)` after the
    final sort concatenates the sorted ranges in order, so the file keeps the
    report order while every stage before the sort stays fully parallel. Money
    columns are decimals, which Spark writes in plain notation (330.00).
    """
    report.coalesce(1).write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


class ReportFolder:
    """Reports kept at one place, where each export replaces the former one in a single step.

    An export writes its files to `<location>/<export id>/<report>`, and then one file in the log
    `_exports` that makes it the current one. Readers ask for the current export, so they see
    either all former reports or all new ones, also when an export dies halfway. Export ids
    sort by time. Former exports stay until their owner deletes them.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")

    def exported(self) -> tuple[str | None, str | None, dict[str, int]]:
        """Id, warehouse load and row count by report of the current export."""
        try:
            log = self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.location}/_exports")
        except AnalysisException:
            return None, None, {}
        newest = log.groupBy("export_id", "load_id").agg(F.collect_list(F.struct("report_name", "row_count")).alias("counts"))
        row = newest.orderBy(F.desc("export_id")).first()
        return row["export_id"], row["load_id"], {c["report_name"]: c["row_count"] for c in row["counts"]}

    def path(self, report: str) -> str:
        """Folder with the current file of a report."""
        return f"{self.location}/{self.exported()[0]}/{report}"

    def read(self, report: str) -> DataFrame:
        """The current rows of a report, as text."""
        return self.spark.read.options(**CSV_OPTIONS).csv(self.path(report))

    def replace(self, reports: Mapping[str, DataFrame], load_id: str) -> dict[str, int]:
        """Write all reports of a warehouse load, then make them the current ones; rows by report."""
        export = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        counts = {}
        for name, report in reports.items():
            seen = Observation(name)
            write_report_csv(report.observe(seen, F.count(F.lit(1)).alias("rows")), f"{self.location}/{export}/{name}")
            counts[name] = seen.get["rows"]
        rows = [(export, load_id, name, n) for name, n in counts.items()]
        self.spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.location}/_exports")
        return counts
