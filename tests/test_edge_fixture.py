"""A small hand-built source with dirty values, duplicates, orphans and rounding
edge cases, read from CSV text and carried through the whole star and reports.

Every value here is made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from loomstar.plans import reports
from loomstar.plans.star import build_star
from loomstar.sources.csv_files import read_csv_source
from loomstar.sources.tables import (
    ARTICLE_COLUMNS,
    ARTICLE_REQUIRED,
    CUSTOMER_COLUMNS,
    CUSTOMER_REQUIRED,
    TRANSACTION_COLUMNS,
    TRANSACTION_REQUIRED,
    conform,
)

ARTICLES = """Article_ID ,prod_name,product_type_name,index_group_name,department_name,department_no
101,Trail Coat,Coat,Outdoor,apparel,10
0000000101,Duplicate Coat,Coat,Outdoor,apparel,10
202,"Tee ""Max"", slim",Top,Basics,Basics,x1
303,,Sock,NA,Basics,
123456789012,Long Key,Hat,Outdoor,apparel,30.0
"""

CUSTOMERS = """customer_id,FN,Active,club_member_status,fashion_news_frequency,age,postal_code
c1,1.0,1.0,ACTIVE,Regularly,17,00100
c2,,,ACTIVE,None,18,
c3,,,,NONE,abc,00300
c4,1.0,,LEFT CLUB,,55,00400
c2,1.0,1.0,PRE-CREATE,Regularly,40,00200
c5,,,ACTIVE,,24.9,00500
"""

TRANSACTIONS = """t_dat,customer_id,article_id,price,sales_channel_rcd
2018-12-31,c1,101,0.01695,1
2018-12-31,c1,101,0.01695,1
2019-01-01,c2,202,0.1250,2
2019-01-05,c3,303,0.0100,
2019-01-07,c4,123456789012,-0.0200,3
2019-02-30,c1,101,0.05,1
2019-01-08,,101,0.05,1
2019-01-08,c1,101,free,1
2019-03-01,c9,101,0.05,1
2019-03-02,c1,999,0.05,2
"""


@pytest.fixture(scope="module")
def star(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("edge")
    for name, text in (("articles", ARTICLES), ("customers", CUSTOMERS), ("transactions", TRANSACTIONS)):
        os.makedirs(folder / name)
        (folder / name / f"{name}.csv").write_text(text)
    arts = conform(read_csv_source(spark, str(folder / "articles"), multi_line=True), ARTICLE_COLUMNS, ARTICLE_REQUIRED)
    custs = conform(read_csv_source(spark, str(folder / "customers")), CUSTOMER_COLUMNS, CUSTOMER_REQUIRED)
    sales = conform(read_csv_source(spark, str(folder / "transactions")), TRANSACTION_COLUMNS, TRANSACTION_REQUIRED)
    return build_star(arts, custs, sales)


def test_dim_articles(star):
    rows = {r.article_id: r for r in star.dim_articles.collect()}
    assert sorted(rows) == ["0000000101", "0000000202", "0000000303", "123456789012"]
    assert rows["0000000101"].prod_name == "Trail Coat"
    assert rows["0000000202"].prod_name == 'Tee "Max", slim'
    assert rows["0000000303"].prod_name == "Unknown"
    assert rows["0000000303"].index_group_name == "Unknown"
    assert [rows[k].department_no for k in sorted(rows)] == [10, None, None, 30]
    assert rows["0000000101"].product_code == "Unknown"


def test_dim_customers(star):
    rows = {r.customer_id: r for r in star.dim_customers.collect()}
    assert sorted(rows) == ["c1", "c2", "c3", "c4", "c5"]
    assert [rows[k].age_group for k in sorted(rows)] == ["Under 18", "18-24", "Unknown", "55+", "18-24"]
    assert rows["c2"].club_member_status == "ACTIVE"
    assert rows["c2"].fashion_news_frequency == "Unknown"
    assert rows["c3"].fashion_news_frequency == "NONE"
    assert rows["c2"].postal_code is None
    assert rows["c1"].postal_code == "00100"


def test_sales_counts_and_ids(star):
    assert star.raw_transactions.count() == 10
    assert star.clean_sales.count() == 7
    fact = star.fact.orderBy("sale_id").collect()
    assert [r.sale_id for r in fact] == [1, 2, 3, 4, 5]
    assert fact[0].price == Decimal("0.0170")
    assert fact[3].sales_channel is None


def test_dim_date(star):
    days = {r.date_id: r for r in star.dim_date.collect()}
    assert len(days) == 6
    weeks = [days[d].week for d in sorted(days)]
    assert weeks == [53, 0, 0, 1, 8, 8]
    assert days[dt.date(2019, 1, 5)].is_weekend and days[dt.date(2019, 3, 2)].is_weekend
    assert days[dt.date(2019, 1, 7)].day_name == "Monday"


def _tuples(df):
    return [tuple(r) for r in df.collect()]


def test_reports(star):
    wh = star.warehouse()
    D = Decimal
    assert _tuples(reports.category_price_by_year(wh)) == [
        (2018, "Outdoor", 2, D("0.0170"), D("0.03")),
        (2019, "Basics", 1, D("0.1250"), D("0.13")),
        (2019, "Unknown", 1, D("0.0100"), D("0.01")),
        (2019, "Outdoor", 1, D("-0.0200"), D("-0.02")),
    ]
    assert [r.article_id for r in reports.top_articles(wh).collect()] == [
        "0000000101",
        "0000000202",
        "0000000303",
        "123456789012",
    ]
    assert _tuples(reports.monthly_trend(wh)) == [
        (2018, 12, "December", 2, 1, D("0.03"), D("0.0170")),
        (2019, 1, "January", 3, 3, D("0.12"), D("0.0383")),
    ]
    assert _tuples(reports.customer_segments(wh)) == [
        ("18-24", "ACTIVE", 1, 1, D("0.13"), D("0.1250")),
        ("Under 18", "ACTIVE", 1, 2, D("0.03"), D("0.0170")),
        ("Unknown", "Unknown", 1, 1, D("0.01"), D("0.0100")),
        ("55+", "LEFT CLUB", 1, 1, D("-0.02"), D("-0.0200")),
    ]
    assert _tuples(reports.channel_by_department(wh)) == [
        ("apparel", "Online", 2, D("0.03"), D("0.0170")),
        ("apparel", "Unknown", 1, D("-0.02"), D("-0.0200")),
        ("Basics", "In-Store", 1, D("0.13"), D("0.1250")),
        ("Basics", "Unknown", 1, D("0.01"), D("0.0100")),
    ]
    assert _tuples(reports.customer_loyalty(wh)) == [
        ("18-24", "ACTIVE", 1, D("1.00"), D("0.13"), 0, 0),
        ("Under 18", "ACTIVE", 1, D("2.00"), D("0.03"), 1, 0),
        ("Unknown", "Unknown", 1, D("1.00"), D("0.01"), 0, 0),
        ("55+", "LEFT CLUB", 1, D("1.00"), D("-0.02"), 0, 0),
    ]


def test_key_check_sees_padding_collisions(star):
    from loomstar.operators.checks import primary_key_check

    got = {(r.table_name, r.key_value, r.problem, r.row_count, r.kept_line_no)
           for r in primary_key_check(star.clean_articles, star.clean_customers).collect()}
    assert got == {
        ("articles", "0000000101", "duplicate_key", 2, 1),
        ("customers", "c2", "duplicate_key", 2, 2),
    }


def test_rejects_give_the_first_failing_reason(star):
    from loomstar.operators.checks import transaction_rejects

    got = {(r.line_no, r.reason) for r in transaction_rejects(star.typed_sales, star.dim_articles, star.dim_customers).collect()}
    assert got == {
        (6, "bad_date"),
        (7, "missing_customer"),
        (8, "bad_price"),
        (9, "unknown_customer"),
        (10, "unknown_article"),
    }
