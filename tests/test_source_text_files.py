"""Sources in several text files: order, quoting, header spelling, the channel's name. All rows are made up."""

from __future__ import annotations

import pytest

from loomstar.plans.warehouse import build_from_files
from loomstar.sources.csv_files import read_csv_source
from loomstar.sources.tables import MissingColumnError


def test_files_are_one_source_in_name_order(spark, tmp_path):
    for i in range(3):
        lines = "".join(f'{i * 100 + j}," a ""{j}"",\nb "\n' for j in range(100))
        (tmp_path / f"part-{i}.csv").write_text(f" ID ,Name\n{lines}")
    rows = sorted(read_csv_source(spark, str(tmp_path), multi_line=True).collect(), key=lambda r: r.line_no)
    assert [(r.line_no, r.id) for r in rows] == [(i + 1, str(i)) for i in range(300)]
    assert rows[101].name == ' a "1",\nb '


def test_large_files_are_split(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id\n" + "".join(f"{i}\n" for i in range(20_000)))
    (tmp_path / "b.csv").write_text("id\n" + "".join(f"{i}\n" for i in range(20_000, 20_010)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        rows = read_csv_source(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted((r.line_no, int(r.id)) for r in rows) == [(i + 1, i) for i in range(20_010)]


def test_build_with_another_channel_column(spark, tmp_path):
    (tmp_path / "articles.csv").write_text('Article_ID,prod_name\n1,"Tee, slim"\n')
    (tmp_path / "customers.csv").write_text("customer_id,extra\nc,1\n")
    (tmp_path / "sales.csv").write_text("t_dat,customer_id,article_id,price,Channel \n2020-01-01,c,1,2.5,1\n2020-01-02,c,0000000001,3,2\n")
    paths = [str(tmp_path / f"{name}.csv") for name in ("articles", "customers", "sales")]
    store = build_from_files(spark, *paths, str(tmp_path / "warehouse"), channel_column="channel")
    assert sorted((r.sale_id, r.sales_channel) for r in store.current().fact.collect()) == [(1, 1), (2, 2)]
    (tmp_path / "sales.csv").write_text("t_dat,customer_id,article_id\n2020-01-01,c,1\n")
    with pytest.raises(MissingColumnError):
        build_from_files(spark, *paths, str(tmp_path / "other"))
    assert not (tmp_path / "other").exists()
