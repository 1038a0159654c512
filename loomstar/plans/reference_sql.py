"""Reference SQL for DuckDB: the same jobs, written independently as plain SQL.

Each constant is one SELECT over the raw tables registered as views under their
own names (articles, customers, transactions_train). The tests run these on
DuckDB and compare the results with the Spark jobs, so every parsing rule,
first-row-per-key choice and rounding rule is checked by a second engine.

Money means are computed in integer units of 0.0001 and rounded half away from
zero explicitly, because DuckDB divides decimals in floating point.
"""

from __future__ import annotations

from loomstar.functions.parsing import NULL_TOKENS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)
_NUM_RE = r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"


def _nt(x: str) -> str:
    return f"(CASE WHEN {x} IN ({_TOKENS}) THEN NULL ELSE {x} END)"


def _unknown(x: str) -> str:
    return f"(CASE WHEN {x} IS NULL OR {x} IN ({_TOKENS}) THEN 'Unknown' ELSE {x} END)"


def _num_text(x: str) -> str:
    return f"NULLIF(regexp_extract({x}, '{_NUM_RE}', 1), '')"


def _num(x: str) -> str:
    return f"TRY_CAST({_num_text(x)} AS DOUBLE)"


def _whole(x: str) -> str:
    n = _num(x)
    return f"(CASE WHEN {n} = floor({n}) AND {n} BETWEEN -2147483648 AND 2147483647 THEN CAST({n} AS INTEGER) END)"


def _date(x: str) -> str:
    y = f"regexp_extract({x}, '^([0-9]{{4}})-', 1)"
    m = f"lpad(regexp_extract({x}, '^[0-9]{{4}}-([0-9]{{1,2}})-', 1), 2, '0')"
    d = f"lpad(regexp_extract({x}, '^[0-9]{{4}}-[0-9]{{1,2}}-([0-9]{{1,2}})', 1), 2, '0')"
    ok = f"regexp_matches({x}, '(?s)^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}([ T].*)?$') AND {y} <> '0000'"
    return f"(CASE WHEN {ok} THEN TRY_CAST({y} || '-' || {m} || '-' || {d} AS DATE) END)"


def _pad(x: str) -> str:
    return (
        f"(CASE WHEN {x} IS NULL THEN NULL ELSE regexp_extract({x}, '^[+-]?', 0) || "
        f"repeat('0', greatest(10 - length({x}), 0)) || regexp_replace({x}, '^[+-]', '') END)"
    )


def _price_rounded(x: str) -> str:
    t = _num_text(x)
    digits = f"length(regexp_replace(regexp_replace({t}, '[+.-]', '', 'g'), '^0+', ''))"
    src = f"(CASE WHEN {digits} <= 17 THEN {t} ELSE CAST(TRY_CAST({t} AS DOUBLE) AS VARCHAR) END)"
    return f"round(TRY_CAST({src} AS DECIMAL(38,18)), 4)"


def _mean(total: str, n: str, places: int, typ: str) -> str:
    """Exact total / n rounded half away from zero to `places`, as `typ`."""
    unit = 10**places
    s = f"CAST(({total}) * {unit} AS HUGEINT)"
    q = f"(CASE WHEN {s} >= 0 THEN (2 * {s} + ({n})) // (2 * ({n})) ELSE -((-2 * {s} + ({n})) // (2 * ({n}))) END)"
    return f"CAST(CAST({q} AS DECIMAL(38,0)) * CAST({1 / unit:.{places}f} AS DECIMAL({places + 1},{places})) AS {typ})"


def _rev(total: str) -> str:
    return f"CAST(round({total}, 2) AS DECIMAL(20,2))"


_ARTICLE_TEXT = {
    "product_code": 20,
    "prod_name": 255,
    "product_type_name": 100,
    "product_group_name": 100,
    "graphical_appearance_name": 100,
    "colour_group_code": 10,
    "colour_group_name": 100,
    "perceived_colour_value_name": 100,
    "perceived_colour_master_name": 100,
    "department_name": 100,
    "index_code": 10,
    "index_name": 100,
    "index_group_name": 100,
    "section_name": 100,
    "garment_group_name": 100,
    "detail_desc": None,
}
_ARTICLE_ORDER = (
    "article_id product_code prod_name product_type_no product_type_name product_group_name "
    "graphical_appearance_no graphical_appearance_name colour_group_code colour_group_name "
    "perceived_colour_value_name perceived_colour_master_name department_no department_name "
    "index_code index_name index_group_no index_group_name section_no section_name "
    "garment_group_no garment_group_name detail_desc"
).split()
_ARTICLE_NUMBERS = {
    "product_type_no",
    "graphical_appearance_no",
    "department_no",
    "index_group_no",
    "section_no",
    "garment_group_no",
}


def _article_select() -> str:
    cols = []
    for c in _ARTICLE_ORDER:
        if c == "article_id":
            cols.append(f"{_pad(_nt('article_id'))} AS article_id")
        elif c in _ARTICLE_NUMBERS:
            cols.append(f"{_whole(c)} AS {c}")
        else:
            cols.append(f"{_unknown(c)} AS {c}")
    return ", ".join(cols)


_ARTICLE_VALID = " AND ".join(
    ["article_id IS NOT NULL", "length(article_id) <= 20"]
    + [f"length({c}) <= {n}" for c, n in _ARTICLE_TEXT.items() if n is not None]
)

_AGE = _num("age")

# The cleaned sources, the dimensions and the fact, shared by every query below.
STAR_CTES = f"""
WITH
tx AS (
  SELECT line_no,
         {_date('t_dat')} AS transaction_date,
         {_nt('customer_id')} AS customer_id,
         {_pad(_nt('article_id'))} AS article_id,
         {_num('price')} AS price,
         TRY_CAST(trunc({_num('sales_channel_rcd')}) AS INTEGER) AS sales_channel,
         'transactions_train.csv' AS source_file,
         {_price_rounded('price')} AS price_rounded,
         t_dat AS src_t_dat, customer_id AS src_customer_id, article_id AS src_article_id,
         price AS src_price, sales_channel_rcd AS src_sales_channel_rcd
  FROM transactions_train
),
clean AS (
  SELECT * FROM tx
  WHERE transaction_date IS NOT NULL AND customer_id IS NOT NULL
    AND article_id IS NOT NULL AND price IS NOT NULL
),
ca AS (SELECT {_article_select()}, line_no FROM articles),
dim_a AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY article_id ORDER BY line_no) AS rn
    FROM ca WHERE {_ARTICLE_VALID}
  ) WHERE rn = 1
),
cc AS (
  SELECT {_nt('customer_id')} AS customer_id,
         {_num('FN')} AS fn,
         {_num('Active')} AS active,
         {_unknown('club_member_status')} AS club_member_status,
         {_unknown('fashion_news_frequency')} AS fashion_news_frequency,
         {_AGE} AS age,
         {_nt('postal_code')} AS postal_code,
         CASE WHEN {_AGE} IS NULL THEN 'Unknown'
              WHEN {_AGE} < 18 THEN 'Under 18'
              WHEN {_AGE} < 25 THEN '18-24'
              WHEN {_AGE} < 35 THEN '25-34'
              WHEN {_AGE} < 45 THEN '35-44'
              WHEN {_AGE} < 55 THEN '45-54'
              ELSE '55+' END AS age_group,
         line_no
  FROM customers
),
dim_c AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY line_no) AS rn
    FROM cc
    WHERE customer_id IS NOT NULL AND length(customer_id) <= 80
      AND length(club_member_status) <= 255 AND length(fashion_news_frequency) <= 255
      AND coalesce(length(postal_code), 0) <= 255
  ) WHERE rn = 1
),
flagged AS (
  SELECT tx.*,
         tx.customer_id IN (SELECT customer_id FROM dim_c) AS known_customer,
         tx.article_id IN (SELECT article_id FROM dim_a) AS known_article
  FROM tx
),
fact AS (
  SELECT row_number() OVER (ORDER BY line_no) AS sale_id, customer_id, article_id,
         transaction_date, CAST(price_rounded AS DECIMAL(10,4)) AS price, sales_channel,
         source_file
  FROM flagged
  WHERE transaction_date IS NOT NULL AND customer_id IS NOT NULL AND article_id IS NOT NULL
    AND price IS NOT NULL AND coalesce(known_customer, false) AND coalesce(known_article, false)
    AND abs(price_rounded) < 1000000
),
lifetime AS (
  SELECT f.customer_id, c.age_group, c.club_member_status,
         count(*) AS total_purchases, sum(f.price) AS value_exact
  FROM fact f JOIN dim_c c USING (customer_id)
  GROUP BY f.customer_id, c.age_group, c.club_member_status
)
"""

CLEAN_TRANSACTIONS = STAR_CTES + """
SELECT line_no, transaction_date, customer_id, article_id, price, sales_channel, source_file
FROM clean
"""

DIM_ARTICLES = STAR_CTES + f"SELECT {', '.join(_ARTICLE_ORDER)} FROM dim_a"

DIM_CUSTOMERS = STAR_CTES + """
SELECT customer_id, fn, active, club_member_status, fashion_news_frequency, age, postal_code, age_group
FROM dim_c
"""

DIM_DATE = STAR_CTES + """
SELECT d AS date_id, CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
       CAST(month(d) AS INTEGER) AS month, monthname(d) AS month_name,
       CAST(strftime(d, '%W') AS INTEGER) AS week, CAST(isodow(d) - 1 AS INTEGER) AS day_of_week,
       dayname(d) AS day_name, isodow(d) >= 6 AS is_weekend
FROM (SELECT DISTINCT transaction_date AS d FROM clean)
"""

FACT_SALES = STAR_CTES + """
SELECT sale_id, customer_id, article_id, transaction_date, price, sales_channel, source_file FROM fact
"""

CATEGORY_PRICE_BY_YEAR = STAR_CTES + f"""
SELECT CAST(year(f.transaction_date) AS INTEGER) AS year, a.index_group_name AS category,
       count(*) AS num_transactions,
       {_mean('sum(f.price)', 'count(*)', 4, 'DECIMAL(10,4)')} AS avg_unit_price,
       {_rev('sum(f.price)')} AS total_revenue
FROM fact f JOIN dim_a a USING (article_id)
GROUP BY 1, 2
ORDER BY year, total_revenue DESC, category
"""

TOP_ARTICLES = STAR_CTES + f"""
SELECT f.article_id, a.prod_name, a.product_type_name, a.index_group_name,
       count(*) AS times_purchased,
       {_rev('sum(f.price)')} AS total_revenue,
       {_mean('sum(f.price)', 'count(*)', 4, 'DECIMAL(10,4)')} AS avg_price
FROM fact f JOIN dim_a a USING (article_id)
GROUP BY 1, 2, 3, 4
ORDER BY times_purchased DESC, article_id
LIMIT 20
"""

MONTHLY_TREND = STAR_CTES + f"""
SELECT CAST(year(transaction_date) AS INTEGER) AS year, CAST(month(transaction_date) AS INTEGER) AS month,
       monthname(min(transaction_date)) AS month_name,
       count(*) AS num_transactions, count(DISTINCT customer_id) AS unique_customers,
       {_rev('sum(price)')} AS total_revenue,
       {_mean('sum(price)', 'count(*)', 4, 'DECIMAL(10,4)')} AS avg_price
FROM fact
GROUP BY 1, 2
ORDER BY year, month
"""

CUSTOMER_SEGMENTS = STAR_CTES + f"""
SELECT c.age_group, c.club_member_status,
       count(DISTINCT f.customer_id) AS unique_customers, count(*) AS num_purchases,
       {_rev('sum(f.price)')} AS total_revenue,
       {_mean('sum(f.price)', 'count(*)', 4, 'DECIMAL(10,4)')} AS avg_spend_per_purchase
FROM fact f JOIN dim_c c USING (customer_id)
GROUP BY 1, 2
ORDER BY total_revenue DESC, age_group, club_member_status
"""

CHANNEL_BY_DEPARTMENT = STAR_CTES + f"""
SELECT a.department_name,
       CASE f.sales_channel WHEN 1 THEN 'Online' WHEN 2 THEN 'In-Store' ELSE 'Unknown' END AS channel_name,
       count(*) AS num_transactions,
       {_rev('sum(f.price)')} AS total_revenue,
       {_mean('sum(f.price)', 'count(*)', 4, 'DECIMAL(10,4)')} AS avg_price
FROM fact f JOIN dim_a a USING (article_id)
GROUP BY 1, 2
ORDER BY department_name, total_revenue DESC, channel_name
"""

SEGMENT_TREND = STAR_CTES + f"""
SELECT year(f.transaction_date)::INT AS year, month(f.transaction_date)::INT AS month, c.age_group, c.club_member_status,
       count(DISTINCT f.customer_id) AS unique_customers, count(*) AS num_purchases,
       {_rev('sum(f.price)')} AS total_revenue,
       {_mean('sum(f.price)', 'count(*)', 4, 'DECIMAL(10,4)')} AS avg_spend_per_purchase
FROM fact f JOIN dim_c c USING (customer_id)
GROUP BY ALL
ORDER BY 1, 2, total_revenue DESC, age_group, club_member_status
"""

BASKET_SIZE_BY_CHANNEL = STAR_CTES + f"""
SELECT a.department_name,
       CASE f.sales_channel WHEN 1 THEN 'Online' WHEN 2 THEN 'In-Store' ELSE 'Unknown' END AS channel_name,
       count(*) AS num_units, count(DISTINCT (f.customer_id, f.transaction_date)) AS num_customer_days,
       {_mean('count(*)', 'count(DISTINCT (f.customer_id, f.transaction_date))', 2, 'DECIMAL(20,2)')} AS avg_units
FROM fact f JOIN dim_a a USING (article_id)
GROUP BY 1, 2
"""

COHORT_RETENTION = STAR_CTES + f"""
, cohort AS (SELECT customer_id, date_trunc('month', min(transaction_date))::DATE AS cohort_month FROM fact GROUP BY 1)
, size AS (SELECT cohort_month, count(*) AS cohort_size FROM cohort GROUP BY 1)
SELECT cohort_month, date_diff('month', cohort_month, f.transaction_date)::INT AS months_since, cohort_size,
       count(DISTINCT f.customer_id) AS active_customers,
       {_mean('count(DISTINCT f.customer_id)', 'cohort_size', 4, 'DECIMAL(10,4)')} AS retention,
       {_rev('sum(f.price)')} AS total_revenue
FROM fact f JOIN cohort USING (customer_id) JOIN size USING (cohort_month)
GROUP BY 1, 2, 3
"""

BOUGHT_TOGETHER = STAR_CTES + """
, held AS (SELECT DISTINCT customer_id, transaction_date, article_id FROM fact)
, baskets AS (SELECT article_id, count(*) AS n FROM held GROUP BY 1)
, total AS (SELECT count(DISTINCT (customer_id, transaction_date)) AS n FROM fact)
, pairs AS (
  SELECT a.article_id, b.article_id AS partner_id, count(*) AS baskets_together
  FROM held a JOIN held b USING (customer_id, transaction_date)
  WHERE a.article_id != b.article_id GROUP BY 1, 2
)
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY article_id ORDER BY baskets_together DESC, partner_id) AS rank FROM pairs
)
SELECT article_id, rank, partner_id, baskets_together,
       (baskets_together * (SELECT n FROM total))::DOUBLE / (a.n::DOUBLE * b.n::DOUBLE) AS lift
FROM ranked JOIN baskets a USING (article_id) JOIN baskets b ON b.article_id = partner_id
WHERE rank <= 20
"""

CUSTOMER_LIFETIME_SUMMARY = STAR_CTES + f"""
SELECT customer_id, age_group, club_member_status, total_purchases,
       {_rev('value_exact')} AS lifetime_value
FROM lifetime
"""


def _loyalty(where: str = "") -> str:
    lv = "round(l.value_exact, 2)"
    return f"""
SELECT age_group, club_member_status, count(*) AS total_customers,
       {_mean('sum(total_purchases)', 'count(*)', 2, 'DECIMAL(20,2)')} AS avg_purchases,
       {_mean('sum(lv)', 'count(*)', 2, 'DECIMAL(20,2)')} AS avg_lifetime_value,
       count(*) FILTER (WHERE total_purchases > 1) AS repeat_buyers,
       count(*) FILTER (WHERE total_purchases > 5) AS loyal_buyers
FROM (SELECT l.*, {lv} AS lv FROM {where or 'lifetime'} l)
GROUP BY 1, 2
ORDER BY avg_lifetime_value DESC, age_group, club_member_status
"""


CUSTOMER_LOYALTY = STAR_CTES + _loyalty()

CUSTOMER_LOYALTY_2020 = STAR_CTES + _loyalty(
    """(SELECT f.customer_id, c.age_group, c.club_member_status,
              count(*) AS total_purchases, sum(f.price) AS value_exact
       FROM fact f JOIN dim_c c USING (customer_id)
       WHERE year(f.transaction_date) = 2020
       GROUP BY 1, 2, 3)"""
)

FOREIGN_KEY_CHECK = STAR_CTES + """
SELECT line_no, customer_id, article_id,
       NOT coalesce(known_customer, false) AS missing_customer,
       NOT coalesce(known_article, false) AS missing_article
FROM flagged
WHERE transaction_date IS NOT NULL AND customer_id IS NOT NULL AND article_id IS NOT NULL
  AND price IS NOT NULL AND NOT (coalesce(known_customer, false) AND coalesce(known_article, false))
"""

TRANSACTION_REJECTS = STAR_CTES + """
SELECT * FROM (
  SELECT line_no, src_t_dat AS t_dat, src_customer_id AS customer_id, src_article_id AS article_id,
         src_price AS price, src_sales_channel_rcd AS sales_channel_rcd,
         CASE WHEN transaction_date IS NULL THEN 'bad_date'
              WHEN customer_id IS NULL THEN 'missing_customer'
              WHEN article_id IS NULL THEN 'missing_article'
              WHEN price IS NULL THEN 'bad_price'
              WHEN NOT coalesce(known_customer, false) THEN 'unknown_customer'
              WHEN NOT coalesce(known_article, false) THEN 'unknown_article'
              WHEN price_rounded IS NULL OR abs(price_rounded) >= 1000000 THEN 'price_out_of_range'
         END AS reason
  FROM flagged
) WHERE reason IS NOT NULL
"""

TRANSACTIONS_HEAD_SAMPLE = """
SELECT line_no, t_dat, customer_id, article_id, price, sales_channel_rcd
FROM transactions_train ORDER BY line_no LIMIT 50000
"""

PRIMARY_KEY_CHECK = STAR_CTES + """
SELECT 'articles' AS table_name, NULL AS key_value, 'null_key' AS problem, count(*) AS row_count,
       CAST(NULL AS BIGINT) AS kept_line_no
FROM ca WHERE article_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'articles', article_id, 'duplicate_key', count(*), min(line_no)
FROM ca WHERE article_id IS NOT NULL GROUP BY article_id HAVING count(*) > 1
UNION ALL
SELECT 'customers', NULL, 'null_key', count(*), NULL
FROM cc WHERE customer_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'customers', customer_id, 'duplicate_key', count(*), min(line_no)
FROM cc WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
"""

LOAD_STAGE_COUNTS = STAR_CTES + f"""
, valid_a AS (SELECT * FROM ca WHERE {_ARTICLE_VALID}),
valid_c AS (
  SELECT * FROM cc
  WHERE customer_id IS NOT NULL AND length(customer_id) <= 80
    AND length(club_member_status) <= 255 AND length(fashion_news_frequency) <= 255
    AND coalesce(length(postal_code), 0) <= 255
),
known AS (
  SELECT * FROM flagged
  WHERE transaction_date IS NOT NULL AND customer_id IS NOT NULL AND article_id IS NOT NULL
    AND price IS NOT NULL
)
SELECT 'articles' AS table_name, 'read' AS stage, (SELECT count(*) FROM ca) AS row_count
UNION ALL SELECT 'articles', 'quarantined', (SELECT count(*) FROM ca) - (SELECT count(*) FROM valid_a)
UNION ALL SELECT 'articles', 'duplicate', (SELECT count(*) FROM valid_a) - (SELECT count(*) FROM dim_a)
UNION ALL SELECT 'articles', 'stored', (SELECT count(*) FROM dim_a)
UNION ALL SELECT 'customers', 'read', (SELECT count(*) FROM cc)
UNION ALL SELECT 'customers', 'quarantined', (SELECT count(*) FROM cc) - (SELECT count(*) FROM valid_c)
UNION ALL SELECT 'customers', 'duplicate', (SELECT count(*) FROM valid_c) - (SELECT count(*) FROM dim_c)
UNION ALL SELECT 'customers', 'stored', (SELECT count(*) FROM dim_c)
UNION ALL SELECT 'transactions', 'read', (SELECT count(*) FROM tx)
UNION ALL SELECT 'transactions', 'clean', (SELECT count(*) FROM known)
UNION ALL SELECT 'transactions', 'orphan',
  (SELECT count(*) FROM known WHERE NOT (coalesce(known_customer, false) AND coalesce(known_article, false)))
UNION ALL SELECT 'transactions', 'quarantined',
  (SELECT count(*) FROM known WHERE coalesce(known_customer, false) AND coalesce(known_article, false)
     AND (price_rounded IS NULL OR abs(price_rounded) >= 1000000))
UNION ALL SELECT 'transactions', 'stored', (SELECT count(*) FROM fact)
UNION ALL SELECT 'dates', 'stored', (SELECT count(DISTINCT transaction_date) FROM clean)
"""

LATE_ARRIVAL_PROFILE = f"""
WITH lines AS (
  SELECT batch_id, any_value(arrived_at) AS arrived_at, any_value(t_dat) AS t_dat
  FROM transaction_batches GROUP BY batch_id, line_no
),
d AS (SELECT batch_id, arrived_at, date_diff('day', {_date('t_dat')}, CAST(arrived_at AS DATE)) AS delay FROM lines)
SELECT batch_id, max(arrived_at) AS arrived_at, count(*) AS sale_rows,
       count(*) FILTER (WHERE delay IS NULL) AS undated,
       count(*) FILTER (WHERE delay BETWEEN 0 AND 1) AS on_time,
       count(*) FILTER (WHERE delay > 1) AS late,
       count(*) FILTER (WHERE delay < 0) AS future,
       CAST(max(delay) AS INTEGER) AS max_delay_days
FROM d GROUP BY batch_id
"""

PREPEND_NEW_TRANSACTIONS = """
WITH delivered AS (
  SELECT batch_id, line_no, any_value(arrived_at) AS arrived_at, any_value(t_dat) AS t_dat,
         any_value(customer_id) AS customer_id, any_value(article_id) AS article_id,
         any_value(price) AS price, any_value(sales_channel_rcd) AS sales_channel_rcd
  FROM transaction_batches GROUP BY batch_id, line_no
),
both_parts AS (
  SELECT 0 AS part, arrived_at, batch_id, line_no, t_dat, customer_id, article_id, price, sales_channel_rcd
  FROM delivered
  UNION ALL
  SELECT 1, NULL, NULL, line_no, t_dat, customer_id, article_id, price, sales_channel_rcd
  FROM transactions_train
)
SELECT row_number() OVER (ORDER BY part, arrived_at DESC, batch_id DESC, line_no) AS source_rank,
       batch_id, line_no, t_dat, customer_id, article_id, price, sales_channel_rcd
FROM both_parts
"""

APPEND_NEW_CUSTOMERS = STAR_CTES + f"""
, delivered AS (
  SELECT batch_id, line_no, any_value(arrived_at) AS arrived_at, any_value(customer_id) AS customer_id,
         any_value(FN) AS FN, any_value(Active) AS Active, any_value(club_member_status) AS club_member_status,
         any_value(fashion_news_frequency) AS fashion_news_frequency, any_value(age) AS age,
         any_value(postal_code) AS postal_code
  FROM customer_updates GROUP BY batch_id, line_no
),
dc AS (
  SELECT batch_id, arrived_at, line_no,
         {_nt('customer_id')} AS customer_id,
         {_num('FN')} AS fn, {_num('Active')} AS active,
         {_unknown('club_member_status')} AS club_member_status,
         {_unknown('fashion_news_frequency')} AS fashion_news_frequency,
         {_AGE} AS age, {_nt('postal_code')} AS postal_code,
         CASE WHEN {_AGE} IS NULL THEN 'Unknown' WHEN {_AGE} < 18 THEN 'Under 18'
              WHEN {_AGE} < 25 THEN '18-24' WHEN {_AGE} < 35 THEN '25-34'
              WHEN {_AGE} < 45 THEN '35-44' WHEN {_AGE} < 55 THEN '45-54' ELSE '55+' END AS age_group
  FROM delivered
),
added AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY arrived_at, batch_id, line_no) AS rn
    FROM dc
    WHERE customer_id IS NOT NULL AND length(customer_id) <= 80
      AND length(club_member_status) <= 255 AND length(fashion_news_frequency) <= 255
      AND coalesce(length(postal_code), 0) <= 255
      AND customer_id NOT IN (SELECT customer_id FROM dim_c)
  ) WHERE rn = 1
)
SELECT customer_id, fn, active, club_member_status, fashion_news_frequency, age, postal_code, age_group,
       CAST(NULL AS BIGINT) AS batch_id
FROM dim_c
UNION ALL
SELECT customer_id, fn, active, club_member_status, fashion_news_frequency, age, postal_code, age_group, batch_id
FROM added
"""


def _profile_sql() -> str:
    """Per raw column: rows, values counting as null, present values that do not parse."""
    numbers = {"price", "sales_channel_rcd", "age", "FN", "Active", *_ARTICLE_NUMBERS}
    tables = {
        "articles": _ARTICLE_ORDER,
        "customers": ["customer_id", "FN", "Active", "club_member_status", "fashion_news_frequency", "age", "postal_code"],
        "transactions_train": ["t_dat", "customer_id", "article_id", "price", "sales_channel_rcd"],
    }
    parts = []
    for table, cols in tables.items():
        for c in cols:
            missing = f"({c} IS NULL OR {c} IN ({_TOKENS}))"
            if c in numbers:
                bad = f"count(*) FILTER (WHERE NOT {missing} AND {_num_text(c)} IS NULL)"
            elif c == "t_dat":
                bad = f"count(*) FILTER (WHERE NOT {missing} AND {_date(c)} IS NULL)"
            else:
                bad = "CAST(NULL AS BIGINT)"
            parts.append(
                f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS row_count, "
                f"count(*) FILTER (WHERE {missing}) AS null_count, {bad} AS unparsable_count FROM {table}"
            )
    return "\nUNION ALL\n".join(parts)


SOURCE_QUALITY_PROFILE = _profile_sql()
