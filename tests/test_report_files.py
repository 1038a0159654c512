"""Report files: one folder per report, header, report order, plain decimals."""

from __future__ import annotations

import glob
import os
import re

from loomstar.plans import reports, warehouse
from loomstar.plans.star import star_from_folder
from loomstar.sources.sinks import ReportFolder, write_report_csv


def _lines(folder: str) -> list[str]:
    files = glob.glob(os.path.join(folder, "part-*.csv"))
    assert len(files) == 1
    with open(files[0], encoding="utf-8") as fh:
        return fh.read().splitlines()


def test_reports_written_with_header_order_and_plain_decimals(spark, sf0001, tmp_path):
    built = warehouse.build_warehouse(spark, star_from_folder(spark, sf0001), str(tmp_path / "wh"))
    out = str(tmp_path / "reports")
    counts = {r.report_name: r.row_count for r in warehouse.write_reports(built.store, out).collect()}
    assert list(counts) == list(reports.REPORT_NAMES)
    wh = built.store.current()
    money = re.compile(r"^-?[0-9]+\.[0-9]{2}$")
    for name, report in reports.all_reports(wh).items():
        lines = _lines(ReportFolder(spark, out).path(name))
        assert lines[0] == ",".join(report.columns)
        assert len(lines) - 1 == counts[name] == report.count()
        rows = report.collect()
        money_cols = [i for i, c in enumerate(report.columns) if c in ("total_revenue", "avg_lifetime_value")]
        for line, row in zip(lines[1:], rows):
            assert "E" not in line.split(",")[-1]
            if money_cols and "," not in "".join(str(v) for v in row if isinstance(v, str)):
                cells = line.split(",")
                for i in money_cols:
                    assert money.match(cells[i]), cells[i]


def test_quoted_text_round_trips(spark, tmp_path):
    # Made-up product names with the characters CSV must quote.
    df = spark.createDataFrame(
        [('Tee "Max", slim', 1), ("  padded  ", 2), ("Ñasata", 3)], "prod_name string, n int"
    ).orderBy("n")
    path = str(tmp_path / "names")
    write_report_csv(df, path)
    back = spark.read.option("header", "true").option("escape", '"').option(
        "ignoreLeadingWhiteSpace", "false"
    ).option("ignoreTrailingWhiteSpace", "false").csv(path)
    assert [r.prod_name for r in back.collect()] == ['Tee "Max", slim', "  padded  ", "Ñasata"]
