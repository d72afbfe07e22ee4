"""Result SQL (DuckDB dialect) for the reports in saleslake.queries.

Each constant states, in plain SQL over the tables as views named after them, what
the report of the same name returns. The test suite runs both and compares them.
Reports whose output is not fixed (approximate sketches, "any five rows", inferred
types) have no constant. Shared parse rules are written once below and spliced in.
"""

from __future__ import annotations


# -- shared parse rules ---------------------------------------------------------------

_QTY_OK = r"regexp_matches(quantity, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$')"
_QTY_DIGITS = r"regexp_extract(quantity, '^\s*[+-]?0*(\d*)', 1)"
_QTY_SIGN = r"regexp_extract(quantity, '^\s*([+-]?)', 1)"
_QTY_VALUE = (f"CASE WHEN NOT {_QTY_OK} OR length({_QTY_DIGITS}) > 10 THEN NULL "
              f"ELSE (CASE WHEN {_QTY_SIGN} = '-' THEN -1 ELSE 1 END) * "
              f"CAST(CASE WHEN {_QTY_DIGITS} = '' THEN '0' ELSE {_QTY_DIGITS} END AS BIGINT) END")
QTY = f"(CASE WHEN ({_QTY_VALUE}) BETWEEN -2147483648 AND 2147483647 THEN CAST(({_QTY_VALUE}) AS INTEGER) END)"


def number(col: str, special: bool = True) -> str:
    """Trimmed decimal with optional exponent; NaN/Infinity when `special`."""
    trimmed = rf"regexp_replace({col}, '^\s+|\s+$', '', 'g')"
    expr = (rf"CASE WHEN regexp_matches({col}, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') "
            f"THEN TRY_CAST({trimmed} AS DOUBLE) ")
    if special:
        expr += (rf"WHEN regexp_matches({col}, '(?i)^\s*[+-]?nan\s*$') THEN 'NaN'::DOUBLE "
                 rf"WHEN regexp_matches({col}, '(?i)^\s*[+-]?inf(inity)?\s*$') "
                 f"THEN CASE WHEN starts_with({trimmed}, '-') THEN '-Infinity'::DOUBLE ELSE 'Infinity'::DOUBLE END ")
    return f"({expr}END)"


PRICE = number("unit_price")
SALE_DATE = r"(CASE WHEN regexp_matches(date, '^\d{4}-\d{2}-\d{2}$') THEN TRY_CAST(TRY_STRPTIME(date, '%Y-%m-%d') AS DATE) END)"


def priced(source: str = "raw_sales") -> str:
    """Kept lines with quantity, unit_price, discount, net total_amount."""
    return f"""(SELECT *, quantity * (unit_price - discount) AS total_amount
  FROM (SELECT *, CASE WHEN quantity >= 10 THEN unit_price * 0.1::DOUBLE ELSE 0.0::DOUBLE END AS discount
        FROM (SELECT * EXCLUDE (total_amount) REPLACE ({QTY} AS quantity, {PRICE} AS unit_price)
              FROM {source}) WHERE quantity > 0))"""


def route(col: str) -> str:
    t = f"lower(coalesce({col}, ''))"
    return (f"(CASE WHEN contains({t}, 'pyspark') OR contains({t}, 'etl') THEN 'etl' "
            f"WHEN contains({t}, 'ge') OR contains({t}, 'expectation') OR contains({t}, 'great-expectations') THEN 'quality' "
            f"WHEN contains({t}, 'fastapi') OR contains({t}, 'api') THEN 'api' "
            f"WHEN contains({t}, 'streamlit') OR contains({t}, 'dashboard') THEN 'dashboard' "
            f"WHEN contains({t}, 'terraform') OR contains({t}, 'infra') THEN 'infra' ELSE 'etl' END)")


SPLIT_H = "('0x' || substr(md5('42:split:' || {key}), 1, 8))::BIGINT"

RUN_TIME = "TIMESTAMP '2027-01-01 00:00:00'"

# -- typing and pricing ---------------------------------------------------------------

CAST_SALES_NUMBERS = f"SELECT src_file, src_line, category, {QTY} AS quantity, {PRICE} AS unit_price FROM raw_sales"

PRICED_SALES = f"""SELECT src_file, src_line, category, quantity, unit_price, discount, total_amount,
  CASE WHEN total_amount > -1 THEN ln(1 + total_amount) END AS log_revenue FROM {priced()}"""

SALES_QUARANTINE = f"""SELECT src_file, src_line, quantity,
  CASE WHEN {QTY} IS NULL THEN 'unparseable_quantity' ELSE 'non_positive_quantity' END AS reason
FROM raw_sales WHERE {QTY} IS NULL OR {QTY} <= 0"""

SALES_ETL = f"SELECT category, sum(total_amount) AS revenue FROM {priced()} GROUP BY category"

REVENUE_BY_CATEGORY_DECIMAL = f"""SELECT category, CAST(sum(TRY_CAST(CASE WHEN isfinite(total_amount) THEN total_amount END
  AS DECIMAL(38,4))) AS DOUBLE) AS revenue FROM {priced()} GROUP BY category"""

REVENUE_CHART_SERIES = f"""SELECT category, coalesce(sum(CASE WHEN NOT isnan(total_amount) THEN total_amount END), 0.0) AS value
FROM {priced()} WHERE category IS NOT NULL GROUP BY category ORDER BY category"""

REVENUE_SHARE_BY_CATEGORY = f"""WITH r AS ({SALES_ETL}), k AS (SELECT * FROM r WHERE revenue IS NOT NULL AND NOT isnan(revenue))
SELECT category, revenue, CASE WHEN (SELECT sum(revenue) FROM k) <> 0 THEN revenue / (SELECT sum(revenue) FROM k) END AS share FROM k"""

DISCOUNT_TOTALS_BY_CATEGORY = f"""SELECT category, sum(quantity * unit_price) AS gross, sum(quantity * discount) AS discount_total,
  sum(total_amount) AS net, count(*) FILTER (WHERE quantity >= 10) AS discounted_lines FROM {priced()} GROUP BY category"""

# -- grouped revenue ------------------------------------------------------------------

PRODUCT_UNITS_REVENUE = f"""SELECT product_id, CAST(sum(quantity) AS BIGINT) AS units, sum(total_amount) AS revenue,
  count(*) AS lines FROM {priced()} GROUP BY product_id"""

REVENUE_BY_PRODUCT = PRODUCT_UNITS_REVENUE

REVENUE_BY_LANDING_DAY = f"""SELECT CAST(ingested_at AS DATE) AS landing_day, sum(total_amount) AS revenue, count(*) AS lines,
  count(DISTINCT src_file) AS files FROM {priced()} GROUP BY 1"""

REVENUE_BY_CATEGORY_DAY = f"""SELECT {SALE_DATE} AS sale_date, category, sum(total_amount) AS revenue, count(*) AS lines
FROM {priced()} GROUP BY 1, 2"""

RUNNING_REVENUE_BY_CATEGORY = f"""SELECT category, sale_date, revenue, sum(revenue) OVER (PARTITION BY category ORDER BY sale_date
  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_revenue
FROM ({REVENUE_BY_CATEGORY_DAY}) WHERE sale_date IS NOT NULL"""

HOT_PRODUCT_DAILY_REVENUE = f"""SELECT product_id, {SALE_DATE} AS sale_date, CAST(sum(quantity) AS BIGINT) AS units,
  sum(total_amount) AS revenue FROM {priced()} GROUP BY 1, 2"""

TOP_PRODUCTS_BY_REVENUE = f"""SELECT category, CAST(rank AS INTEGER) AS rank, product_id, revenue FROM (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY round(revenue, 6) DESC, product_id ASC NULLS LAST) AS rank
  FROM (SELECT category, product_id, sum(total_amount) AS revenue FROM {priced()} GROUP BY 1, 2)
  WHERE revenue IS NOT NULL AND NOT isnan(revenue)) WHERE rank <= 10"""

REVENUE_BY_CATEGORY_DEDUP = f"""SELECT category, sum(total_amount) AS revenue, count(*) AS lines
FROM {priced("(SELECT DISTINCT ON (src_file, src_line) * FROM raw_sales)")} GROUP BY category"""

DEDUP_LANDED_LINES = """SELECT src_file, src_line, min(ingested_at) AS ingested_at, min(date) AS date, min(product_id) AS product_id,
  min(product_name) AS product_name, min(category) AS category, min(quantity) AS quantity, min(unit_price) AS unit_price,
  min(total_amount) AS total_amount, count(*) AS copies FROM raw_sales GROUP BY src_file, src_line"""

# -- line checks -----------------------------------------------------------------------

TOTAL_AMOUNT_MISMATCH = f"""SELECT src_file, src_line, incoming_total, expected FROM (
  SELECT src_file, src_line, total_amount AS incoming_total, round({QTY} * {PRICE}, 2) AS expected,
         {number("total_amount")} AS t, {QTY} AS q, {PRICE} AS p FROM raw_sales)
WHERE q IS NOT NULL AND p IS NOT NULL AND (t IS NULL OR abs(t - expected) > 0.005)"""

LATE_SALES_LINES = f"""SELECT * FROM (SELECT src_file, src_line, {SALE_DATE} AS sale_date, CAST(ingested_at AS DATE) AS landing_day,
  CAST(date_diff('day', {SALE_DATE}, CAST(ingested_at AS DATE)) AS INTEGER) AS lag_days FROM raw_sales) WHERE lag_days > 29"""

FILE_LOAD_SUMMARY = f"""SELECT src_file, count(*) AS rows, count(DISTINCT src_line) AS distinct_lines,
  count(*) FILTER (WHERE coalesce(q > 0, false) = false) AS dropped,
  sum(CASE WHEN q > 0 THEN q * (p - CASE WHEN q >= 10 THEN p * 0.1::DOUBLE ELSE 0.0 END) END) AS revenue,
  min(ingested_at) AS first_ingested, max(ingested_at) AS last_ingested
FROM (SELECT *, {QTY} AS q, {PRICE} AS p FROM raw_sales) GROUP BY src_file"""

QUANTITY_VALUE_COUNTS = f"""SELECT {QTY} AS quantity, count(*) AS lines, coalesce({QTY} > 0, false) AS kept FROM raw_sales GROUP BY 1, 3"""

CATEGORY_SPELLING_VARIANTS = r"""WITH c AS (SELECT category, count(*) AS lines,
  lower(regexp_replace(category, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')) AS normalized
  FROM raw_sales WHERE category IS NOT NULL AND category <> '' GROUP BY category)
SELECT category, normalized, lines FROM c WHERE normalized IN (SELECT normalized FROM c GROUP BY 1 HAVING count(*) >= 2)"""

PRODUCT_ATTRIBUTE_CONFLICTS = """WITH s AS (SELECT * FROM raw_sales WHERE product_id IS NOT NULL),
cats AS (SELECT product_id, category, count(*) AS n FROM s WHERE category IS NOT NULL GROUP BY 1, 2),
top AS (SELECT product_id, category AS top_category FROM (SELECT *, row_number() OVER (PARTITION BY product_id
  ORDER BY n DESC, category) AS r FROM cats) WHERE r = 1),
g AS (SELECT product_id, count(DISTINCT product_name) AS names, count(DISTINCT category) AS categories FROM s GROUP BY 1)
SELECT g.product_id, names, categories, top_category FROM g LEFT JOIN top USING (product_id) WHERE names > 1 OR categories > 1"""

PREVIEW_FIRST_ROWS = "SELECT * FROM raw_sales ORDER BY ingested_at, src_file, src_line LIMIT 5"

# -- file sinks and round trips ---------------------------------------------------------

SALES_PARQUET_ROUNDTRIP = "SELECT * FROM raw_sales"

SALES_CSV_ROUNDTRIP = """SELECT src_file, CAST(src_line AS VARCHAR) AS src_line, strftime(ingested_at, '%Y-%m-%dT%H:%M:%S.%f') AS ingested_at,
  date, product_id, product_name, category, quantity, unit_price, total_amount FROM raw_sales"""

LEDGER_JSON_ROUNDTRIP = """SELECT row_number() OVER (ORDER BY completed_at, item_id NULLS FIRST, description NULLS FIRST,
  type NULLS FIRST, branch_name NULLS FIRST, branch NULLS FIRST) AS seq, item_id, description, type, branch_name, completed_at, branch
FROM ledger"""

# -- backlog and ledger ----------------------------------------------------------------

ROUTE_BACKLOG_TYPES = f"SELECT position, item_id, type, {route('type')} AS route FROM backlog"

_PENDING = "(SELECT * FROM backlog b WHERE NOT EXISTS (SELECT 1 FROM ledger l WHERE l.item_id IS NOT DISTINCT FROM b.item_id))"

PENDING_ITEMS = f"SELECT position, item_id, description, type, branch_name, created_at FROM {_PENDING}"

NEXT_BATCH = f"SELECT position, item_id, description, type, branch_name FROM {_PENDING} ORDER BY position LIMIT 3"

LEDGER_APPEND = f"""SELECT item_id, description, type, branch_name, completed_at, branch FROM ledger UNION ALL
SELECT item_id, description, type, branch_name, {RUN_TIME}, 'feature/' || item_id FROM ({NEXT_BATCH})"""

DAILY_TASK_CYCLE = f"""SELECT item_id, position, description, type, branch_name, {RUN_TIME} AS completed_at,
  'feature/' || item_id AS branch, {route('type')} AS route FROM ({NEXT_BATCH})"""

LEDGER_LATEST_COMPLETION = """SELECT item_id, description, type, branch_name, completed_at, branch, completions FROM (
  SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY completed_at DESC, description ASC NULLS LAST,
    type ASC NULLS LAST, branch_name ASC NULLS LAST, branch ASC NULLS LAST) AS r,
    count(*) OVER (PARTITION BY item_id) AS completions FROM ledger) WHERE r = 1"""

LEDGER_DUPLICATE_COMPLETIONS = """SELECT item_id, count(*) AS completions, min(completed_at) AS first_completed,
  max(completed_at) AS last_completed FROM ledger WHERE item_id IS NOT NULL GROUP BY item_id HAVING count(*) > 1"""

LEDGER_ORPHANS = """SELECT item_id, description, completed_at, branch FROM ledger l
WHERE NOT EXISTS (SELECT 1 FROM backlog b WHERE b.item_id IS NOT DISTINCT FROM l.item_id)"""

COMPLETIONS_BY_DAY_AND_ROUTE = f"""SELECT CAST(completed_at AS DATE) AS day, {route('type')} AS route, count(*) AS completions,
  count(DISTINCT item_id) AS items FROM ledger GROUP BY 1, 2"""

BACKLOG_ROUTE_COUNTS = f"""SELECT {route('type')} AS route, count(*) AS pending, min(position) AS oldest_position
FROM {_PENDING} GROUP BY 1"""

# -- data checks (suite raw_sales_landed against raw_sales) ------------------------------

_LANDED_COLUMNS = "['src_file', 'src_line', 'ingested_at', 'date', 'product_id', 'product_name', 'category', 'quantity', 'unit_price', 'total_amount']"


def _not_null_row(index: int, column: str) -> str:
    return (f"SELECT {index}::INTEGER AS check_index, 'expect_column_values_to_not_be_null' AS check_type, "
            f"'{column}' AS column_name, count(*) FILTER (WHERE {column} IS NULL) = 0 AS success, count(*) AS element_count, "
            f"count(*) FILTER (WHERE {column} IS NULL) AS unexpected_count, "
            f"CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE {column} IS NULL) / count(*) END AS unexpected_percent, "
            f"CAST(count(*) FILTER (WHERE {column} IS NULL) AS VARCHAR) || ' missing values' AS detail FROM raw_sales")


VALIDATE_SUITE = " UNION ALL ".join(
    ["SELECT 0::INTEGER, 'expect_table_columns_to_match_ordered_list', NULL::VARCHAR, true, 10::BIGINT, 0::BIGINT, 0.0::DOUBLE, 'columns match'"]
    + [_not_null_row(i, c) for i, c in enumerate(["src_file", "product_id", "date", "total_amount"], start=1)])

CHECK_COLUMN_ORDER = f"""SELECT suite_name, check_index, mismatches = 0 AS success, mismatches, 10 AS actual_count, expected_count FROM (
  SELECT suite_name, check_index, len(kwargs.column_list)::INTEGER AS expected_count,
    len(list_filter(range(1, greatest(len(kwargs.column_list), 10) + 1),
        lambda i: {_LANDED_COLUMNS}[i] IS DISTINCT FROM kwargs.column_list[i]))::INTEGER AS mismatches
  FROM check_suites WHERE expectation_type = 'expect_table_columns_to_match_ordered_list')"""

NULL_PROFILE = " UNION ALL ".join(
    f"SELECT {i}::INTEGER AS position, '{c}' AS column_name, count(*) AS element_count, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
    f"100.0 * count(*) FILTER (WHERE {c} IS NULL) / count(*) AS null_percent, count(*) FILTER (WHERE {c} IS NULL) = 0 AS passed FROM raw_sales"
    for i, c in enumerate(["src_file", "src_line", "ingested_at", "date", "product_id", "product_name", "category",
                           "quantity", "unit_price", "total_amount"], start=1))

FILE_QUALITY_REPORT = " UNION ALL ".join(
    f"SELECT src_file, {i}::INTEGER AS check_index, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) = 0 AS success, "
    f"count(*) AS element_count, count(*) FILTER (WHERE {c} IS NULL) AS unexpected_count, "
    f"100.0 * count(*) FILTER (WHERE {c} IS NULL) / count(*) AS unexpected_percent FROM raw_sales GROUP BY src_file"
    for i, c in enumerate(["src_file", "product_id", "date", "total_amount"], start=1))

_VALID = {
    "date": f"{SALE_DATE} IS NOT NULL",
    "quantity": f"{QTY} IS NOT NULL",
    "unit_price": r"regexp_matches(unit_price, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$')",
    "total_amount": r"regexp_matches(total_amount, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$')",
}

MALFORMED_VALUE_COUNTS = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
    rf"count(*) FILTER (WHERE regexp_matches({c}, '^\s*$')) AS empties, "
    rf"count(*) FILTER (WHERE NOT regexp_matches({c}, '^\s*$') AND NOT coalesce({v}, false)) AS malformed, "
    rf"count(*) FILTER (WHERE NOT regexp_matches({c}, '^\s*$') AND coalesce({v}, false)) AS valid FROM raw_sales"
    for c, v in _VALID.items())

# -- models ----------------------------------------------------------------------------

_PRODUCTS = f"(SELECT * FROM ({PRODUCT_UNITS_REVENUE}) WHERE product_id IS NOT NULL)"

TRAIN_TEST_SPLIT = f"""WITH p AS (SELECT DISTINCT product_id FROM raw_sales WHERE product_id IS NOT NULL),
h AS (SELECT product_id, {SPLIT_H.format(key='product_id')} AS h FROM p)
SELECT product_id, h, CASE WHEN row_number() OVER (ORDER BY h, product_id) <= ceil(0.2 * count(*) OVER ()) THEN 'test'
  ELSE 'train' END AS split FROM h"""

_UNITS_SPLIT = f"""(SELECT *, CASE WHEN row_number() OVER (ORDER BY h, product_id) <= ceil(0.2 * count(*) OVER ())
  THEN 'test' ELSE 'train' END AS split FROM (SELECT *, {SPLIT_H.format(key='product_id')} AS h FROM {_PRODUCTS}
  WHERE revenue IS NOT NULL AND NOT isnan(revenue)))"""

_UNITS_FIT = f"""(SELECT coalesce(regr_slope(revenue, units), 0.0) AS slope,
  coalesce(regr_intercept(revenue, units), avg(revenue)) AS intercept, count(*) AS train_rows
  FROM {_UNITS_SPLIT} WHERE split = 'train')"""


def _r2(scored: str) -> str:
    return f"""(SELECT count(*) AS test_rows, CASE WHEN count(*) < 2 THEN 'NaN'::DOUBLE
  WHEN var_pop(y) = 0 THEN CASE WHEN sum((y - p) * (y - p)) = 0 THEN 1.0 ELSE 0.0 END
  ELSE 1 - sum((y - p) * (y - p)) / (var_pop(y) * count(*)) END AS r2 FROM {scored})"""


TRAIN_UNITS_REVENUE_MODEL = f"""SELECT 'LinearRegression' AS model, f.slope, f.intercept, r.r2, f.train_rows, r.test_rows
FROM {_UNITS_FIT} f, {_r2(f"(SELECT revenue AS y, (SELECT slope FROM {_UNITS_FIT}) * units + (SELECT intercept FROM {_UNITS_FIT}) AS p FROM {_UNITS_SPLIT} WHERE split = 'test')")} r"""

_HOLDOUT_SCORED = f"""(SELECT revenue AS y, (SELECT slope FROM {_UNITS_FIT}) * units + (SELECT intercept FROM {_UNITS_FIT}) AS p
  FROM {_PRODUCTS} WHERE revenue IS NOT NULL AND NOT isnan(revenue)
  AND product_id IN (SELECT product_id FROM ({TRAIN_TEST_SPLIT}) WHERE split = 'test'))"""

HOLDOUT_R2 = f"SELECT * FROM {_r2(_HOLDOUT_SCORED)}"

MODEL_SAVE_LOAD_SCORING = f"""SELECT product_id, units, revenue, (SELECT slope FROM {_UNITS_FIT}) * units + (SELECT intercept FROM {_UNITS_FIT})
  AS prediction FROM {_PRODUCTS}"""

PRODUCT_REVENUE_PREDICTIONS = f"""SELECT *, row_number() OVER (ORDER BY round(residual, 6), product_id) AS shortfall_rank FROM (
  SELECT *, revenue - prediction AS residual FROM ({MODEL_SAVE_LOAD_SCORING})) WHERE residual IS NOT NULL AND NOT isnan(residual)"""

_CATEGORY_SPLIT = f"""(SELECT *, CASE WHEN row_number() OVER (ORDER BY h, coalesce(category, '')) <= ceil(0.2 * count(*) OVER ())
  THEN 'test' ELSE 'train' END AS split FROM (SELECT *, {SPLIT_H.format(key="coalesce(category, '')")} AS h
  FROM ({SALES_ETL}) WHERE revenue IS NOT NULL AND NOT isnan(revenue)))"""

_CATEGORY_FIT = f"""(SELECT coalesce(regr_slope(revenue, revenue), 0.0) AS slope,
  coalesce(regr_intercept(revenue, revenue), avg(revenue)) AS intercept, count(*) AS train_rows
  FROM {_CATEGORY_SPLIT} WHERE split = 'train')"""

TRAIN_CATEGORY_REVENUE_MODEL = f"""SELECT 'LinearRegression' AS model, f.slope, f.intercept, r.r2, f.train_rows, r.test_rows
FROM {_CATEGORY_FIT} f, {_r2(f"(SELECT revenue AS y, (SELECT slope FROM {_CATEGORY_FIT}) * revenue + (SELECT intercept FROM {_CATEGORY_FIT}) AS p FROM {_CATEGORY_SPLIT} WHERE split = 'test')")} r"""

# -- requests ----------------------------------------------------------------------------

_REV_TYPE = "json_type(jb, '$.revenue')"
_REV_TEXT = "json_extract_string(jb, '$.revenue')"
_REV_NUMBER = (f"CASE WHEN {_REV_TYPE} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST({_REV_TEXT} AS DOUBLE) "
               f"WHEN {_REV_TYPE} = 'BOOLEAN' THEN CASE WHEN {_REV_TEXT} = 'true' THEN 1.0 ELSE 0.0 END "
               f"WHEN {_REV_TYPE} = 'VARCHAR' THEN {number(_REV_TEXT, special=False)} END")
_STATUS = (f"CASE WHEN body IS NULL THEN 'null_body' WHEN jb IS NULL OR json_type(jb) <> 'OBJECT' THEN 'not_json' "
           f"WHEN {_REV_TYPE} IS NULL THEN 'missing' WHEN {_REV_TYPE} = 'NULL' THEN 'null_value' "
           f"WHEN ({_REV_NUMBER}) IS NULL THEN 'not_number' WHEN NOT isfinite({_REV_NUMBER}) THEN 'out_of_range' ELSE 'ok' END")

REQUEST_PARSE = f"""SELECT request_id, client_id, CASE WHEN status = 'ok' THEN r END AS revenue, status FROM (
  SELECT request_id, client_id, {_STATUS} AS status, {_REV_NUMBER} AS r FROM
  (SELECT *, CASE WHEN json_valid(body) THEN body END AS jb FROM score_requests))"""

BATCH_PREDICT_REQUESTS = f"""SELECT request_id, revenue, CASE WHEN status = 'ok' THEN (SELECT slope FROM {_CATEGORY_FIT}) * revenue
  + (SELECT intercept FROM {_CATEGORY_FIT}) END AS prediction, CASE WHEN status = 'ok' THEN 'ok' ELSE 'invalid' END AS status
FROM ({REQUEST_PARSE})"""

REQUEST_RETRIES = """SELECT request_id, client_id, prev_id AS previous_request_id, date_diff('microsecond', prev_at, received_at) AS gap_us
FROM (SELECT *, lag(body) OVER w AS prev_body, lag(request_id) OVER w AS prev_id, lag(received_at) OVER w AS prev_at
  FROM score_requests WINDOW w AS (PARTITION BY client_id ORDER BY received_at, request_id)) WHERE body = prev_body"""

REQUESTS_PER_CLIENT_DAY = f"""SELECT client_id, CAST(received_at AS DATE) AS day, count(*) AS requests,
  count(*) FILTER (WHERE status <> 'ok') AS invalid, avg(revenue) AS mean_revenue
FROM (SELECT p.*, s.received_at FROM ({REQUEST_PARSE}) p JOIN score_requests s USING (request_id)) GROUP BY 1, 2"""

APPROX_DISTINCT_CLIENTS_PER_DAY = """SELECT CAST(received_at AS DATE) AS day, count(DISTINCT client_id) AS clients, count(*) AS requests
FROM score_requests GROUP BY 1"""

FREQUENT_PRODUCTS = """SELECT product_id, count(*) AS lines, count(*) / (SELECT count(*) FROM raw_sales) AS share
FROM raw_sales WHERE product_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 0.01 * (SELECT count(*) FROM raw_sales)"""

# -- landed CSV files ------------------------------------------------------------------------

_HEADERS = r"""(SELECT src_file, regexp_replace(line, '\r$', '') AS header,
  string_split(regexp_replace(line, '\r$', ''), ',') AS names FROM landing_lines WHERE line_no = 0)"""

LANDING_HEADER_CHECK = f"""SELECT src_file, header,
  names = ['date', 'product_id', 'product_name', 'category', 'quantity', 'unit_price', 'total_amount'] AS exact_match,
  list_sort(list_distinct(list_transform(names, lambda x: lower(x)))) = ['category', 'date', 'product_id', 'product_name', 'quantity', 'total_amount', 'unit_price']
    AS same_names_ignoring_case_and_order,
  array_to_string(list_filter(['date', 'product_id', 'product_name', 'category', 'quantity', 'unit_price', 'total_amount'],
    lambda x: NOT list_contains(list_transform(names, lambda y: lower(y)), x)), ',') AS missing FROM {_HEADERS}"""

_RECORDS = rf"""(SELECT r.src_file, r.line_no, r.line, r.text, r.text = '' AS blank, h.names,
  regexp_extract_all(',' || r.text, ',("[^"]*(?:""[^"]*)*"|[^,]*)', 1) AS tokens
  FROM (SELECT *, regexp_replace(line, '\r$', '') AS text FROM landing_lines WHERE line_no > 0) r
  LEFT JOIN {_HEADERS} h USING (src_file))"""

LANDING_BROKEN_RECORDS = f"""SELECT src_file, line_no, CASE WHEN blank THEN 0 ELSE len(tokens) END::INTEGER AS fields,
  len(names)::INTEGER AS expected, CASE WHEN blank THEN 'blank' ELSE 'field_count' END AS reason
FROM {_RECORDS} WHERE blank OR names IS NULL OR len(tokens) <> len(names)"""

_VALUES = "list_transform(tokens, lambda t: CASE WHEN t = '' THEN NULL WHEN length(t) >= 2 AND starts_with(t, '\"') AND suffix(t, '\"') THEN replace(t[2:-2], '\"\"', '\"') ELSE t END)"


def _field(name: str) -> str:
    pos = f"list_position(list_transform(names, lambda x: lower(x)), '{name}')"
    return f"CASE WHEN {pos} > 0 THEN ({_VALUES})[{pos}] END AS {name}"


LANDING_CSV_RECORDS = ("SELECT src_file, line_no, " + ", ".join(_field(c) for c in
                       ["date", "product_id", "product_name", "category", "quantity", "unit_price", "total_amount"])
                       + f" FROM {_RECORDS} WHERE NOT blank AND names IS NOT NULL AND len(tokens) = len(names)")

LANDING_CSV_ETL = f"SELECT category, sum(total_amount) AS revenue FROM {priced(f'({LANDING_CSV_RECORDS})')} GROUP BY category"

# -- dashboard, incremental and streaming -------------------------------------------------

DASHBOARD_REVENUE_CHART = f"""SELECT category, coalesce(sum(CASE WHEN NOT isnan(revenue) THEN revenue END), 0.0) AS value
FROM ({SALES_ETL}) WHERE category IS NOT NULL GROUP BY category ORDER BY category"""

INCREMENTAL_CATEGORY_REVENUE = SALES_ETL

DAILY_REVENUE_UPSERT = f"""SELECT {SALE_DATE} AS sale_date, category, sum(total_amount) AS revenue, count(*) AS lines,
  max(CAST(ingested_at AS DATE)) AS last_landing_day FROM {priced()} GROUP BY 1, 2"""

STREAMING_CATEGORY_REVENUE = SALES_ETL

STREAMING_DAILY_REVENUE_DEDUP = f"""SELECT sale_date, category, sum(total_amount) AS revenue, count(*) AS lines FROM (
  SELECT *, {SALE_DATE} AS sale_date FROM {priced("(SELECT DISTINCT ON (src_file, src_line) * FROM raw_sales)")})
WHERE sale_date IS NULL OR date_diff('day', sale_date, CAST(ingested_at AS DATE)) <= 240 GROUP BY 1, 2"""

STREAMING_REQUEST_SCORING = BATCH_PREDICT_REQUESTS

STREAMING_LANDING_FILES = LANDING_CSV_RECORDS


# -- further reports -------------------------------------------------------------------------

_NORMALIZED = r"lower(regexp_replace(category, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'))"

REVENUE_BY_NORMALIZED_CATEGORY = f"""SELECT {_NORMALIZED} AS normalized, sum(total_amount) AS revenue,
  count(DISTINCT category) AS spellings, count(*) AS lines FROM {priced()} GROUP BY 1"""

MONTHLY_REVENUE_BY_CATEGORY = f"""SELECT CAST(date_trunc('month', {SALE_DATE}) AS DATE) AS month, category, sum(total_amount) AS revenue,
  count(*) AS lines FROM {priced()} GROUP BY 1, 2"""

BACKLOG_AGE_BY_ROUTE = f"""SELECT {route('type')} AS route, count(*) AS pending, min(created_at) AS oldest_created,
  avg(date_diff('second', created_at, {RUN_TIME}) / 86400.0) AS mean_age_days,
  max(date_diff('second', created_at, {RUN_TIME}) / 86400.0) AS max_age_days FROM {_PENDING} GROUP BY 1"""

QUARANTINE_REPLAY = f"""WITH latest AS (
  SELECT src_file, src_line, quantity AS fixed FROM quantity_fixes
  QUALIFY row_number() OVER (PARTITION BY src_file, src_line ORDER BY fix_id DESC) = 1),
bad AS (SELECT r.* REPLACE (fixed AS quantity), true AS quarantined
  FROM (SELECT * FROM raw_sales WHERE coalesce({QTY}, 0) <= 0) r LEFT JOIN latest USING (src_file, src_line))
SELECT category, n AS quarantined, coalesce(recovered, 0) AS recovered, added_revenue
FROM (SELECT category, count(*) AS n FROM bad GROUP BY 1) a
LEFT JOIN (SELECT category AS c, count(*) AS recovered, sum(total_amount) AS added_revenue
  FROM {priced('bad')} GROUP BY 1) b ON category IS NOT DISTINCT FROM c"""

DAILY_REVENUE_ANOMALIES = f"""WITH daily AS (
  SELECT category, {SALE_DATE} AS sale_date, coalesce(sum(total_amount) FILTER (NOT isnan(total_amount)), 0) AS revenue
  FROM {priced()} WHERE {SALE_DATE} IS NOT NULL GROUP BY 1, 2),
days AS (SELECT category, CAST(unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY)) AS DATE) AS sale_date
  FROM daily GROUP BY 1),
filled AS (SELECT d.category, d.sale_date, coalesce(revenue, 0.0) AS revenue FROM days d
  LEFT JOIN daily s ON d.category IS NOT DISTINCT FROM s.category AND d.sale_date = s.sale_date),
stats AS (SELECT *, CASE WHEN count(*) OVER w = 28 THEN avg(revenue) OVER w END AS expected,
    CASE WHEN count(*) OVER w = 28 THEN stddev_pop(revenue) OVER w END AS deviation
  FROM filled WINDOW w AS (PARTITION BY category ORDER BY sale_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT category, sale_date, revenue, expected, deviation, (revenue - expected) / nullif(deviation, 0) AS z_score,
  coalesce(abs((revenue - expected) / nullif(deviation, 0)) > 3, false) AS anomaly FROM stats"""

DASHBOARD_ANY_TABLE = f"""WITH lines AS (SELECT *, {SALE_DATE} AS day FROM {priced()}),
saved AS (
  SELECT 'category_revenue' AS source, category, sum(total_amount) AS revenue FROM lines GROUP BY category
  UNION ALL
  SELECT 'daily_revenue', nullif(category, ''), sum(total_amount) FROM lines GROUP BY day, category)
SELECT source, category, coalesce(sum(revenue) FILTER (NOT isnan(revenue)), 0.0) AS value
FROM saved WHERE category IS NOT NULL GROUP BY 1, 2"""


def _clean(column: str) -> str:
    space = "[\\s\\x{0B}\\x{85}\\p{Z}]+"
    return f"nullif(regexp_replace({column}, '^{space}|{space}$', '', 'g'), '')"


CLEAN_SALES_TABLE = f"""WITH lines AS (
  SELECT DISTINCT src_file, src_line, {SALE_DATE} AS sale_date, upper({_clean('product_id')}) AS product_id, product_name,
    lower({_clean('category')}) AS category, quantity, unit_price, total_amount FROM {priced()}),
usual AS (SELECT product_id, category AS usual FROM lines WHERE category IS NOT NULL GROUP BY product_id, category
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY count(*) DESC, category) = 1)
SELECT src_file, src_line, sale_date, product_id, product_name, coalesce(category, usual) AS category,
  category IS NULL AND usual IS NOT NULL AS category_filled, quantity, unit_price, total_amount
FROM lines LEFT JOIN usual USING (product_id)"""


MONTHLY_MODEL_BACKTEST = f"""WITH examples AS (
  SELECT * FROM (SELECT CAST(date_trunc('month', ingested_at) AS DATE) AS month, product_id, sum(quantity) AS x,
    sum(total_amount) AS y FROM {priced()} WHERE product_id IS NOT NULL GROUP BY 1, 2) WHERE y IS NOT NULL AND NOT isnan(y)),
models AS (SELECT m.month, coalesce(regr_slope(y, x), 0) AS slope, coalesce(regr_intercept(y, x), avg(y)) AS intercept,
    count(*) AS train_rows
  FROM (SELECT DISTINCT month FROM examples) m JOIN examples e ON e.month < m.month GROUP BY 1),
errors AS (SELECT month, slope, intercept, train_rows, count(*) AS test_rows, sum((y - slope * x - intercept) ** 2) AS res,
    var_pop(y) * count(*) AS tot
  FROM models JOIN examples USING (month) GROUP BY ALL)
SELECT month, slope, intercept, CASE WHEN test_rows < 2 THEN 'NaN'::DOUBLE WHEN tot > 0 THEN 1 - res / tot
  WHEN res = 0 THEN 1 ELSE 0 END AS r2, train_rows, test_rows FROM errors"""


LANDING_TO_SCORING_REFRESH = f"""WITH revenue AS ({LANDING_CSV_ETL}),
c AS (SELECT count(*) AS rows, count(category) AS charted, count(*) FILTER (NOT isnan(revenue)) AS usable,
  count(category) FILTER (NOT isnan(revenue)) AS whole FROM revenue)
SELECT 'etl' AS stage, (SELECT count(*) FROM landing_lines WHERE line_no > 0) AS rows_in, rows AS rows_out, true AS success FROM c
UNION ALL SELECT 'validate', rows, whole, rows = whole FROM c
UNION ALL SELECT 'train', usable, usable - CAST(ceil(0.2 * usable) AS BIGINT), true FROM c
UNION ALL SELECT 'score', count(*), count(*) FILTER (status = 'ok'), true FROM ({REQUEST_PARSE})
UNION ALL SELECT 'chart', rows, charted, true FROM c"""


PRODUCT_MASTER = f"""WITH lines AS (
  SELECT DISTINCT ON (src_file, src_line) product_id, replace(upper({_clean('product_id')}), '-', '') AS k,
    {_clean('product_name')} AS product_name, lower({_clean('category')}) AS category, {SALE_DATE} AS day FROM raw_sales),
keyed AS (SELECT * EXCLUDE (k), CASE WHEN regexp_full_match(k, 'P[0-9]+')
    THEN 'P' || lpad(ltrim(k[2:], '0'), CAST(greatest(5, length(ltrim(k[2:], '0'))) AS INTEGER), '0') ELSE k END AS product_key
  FROM lines WHERE k <> ''),
names AS (SELECT product_key, product_name FROM keyed WHERE product_name IS NOT NULL GROUP BY product_key, product_name
  QUALIFY row_number() OVER (PARTITION BY product_key ORDER BY count(*) DESC, product_name) = 1),
categories AS (SELECT product_key, category FROM keyed WHERE category IS NOT NULL GROUP BY product_key, category
  QUALIFY row_number() OVER (PARTITION BY product_key ORDER BY count(*) DESC, category) = 1)
SELECT product_key, any_value(n.product_name) AS product_name, any_value(c.category) AS category,
  count(DISTINCT product_id) AS written_ids, count(*) AS lines, min(day) AS first_sale, max(day) AS last_sale
FROM keyed LEFT JOIN names n USING (product_key) LEFT JOIN categories c USING (product_key) GROUP BY product_key"""


_LANDED_LINES = f"""(SELECT * FROM ({CLEAN_SALES_TABLE})
  JOIN (SELECT DISTINCT src_file, src_line, CAST(ingested_at AS DATE) AS landing_day FROM raw_sales) USING (src_file, src_line))"""

EXPECTED_MONTHLY_REVENUE = f"""WITH span AS (SELECT date_trunc('month', min(ingested_at)) AS f, date_trunc('month', max(ingested_at)) AS l FROM raw_sales),
lines AS (SELECT CAST(date_trunc('month', sale_date) AS DATE) AS s, category, total_amount AS x, landing_day,
    date_diff('month', sale_date, l) AS age
  FROM {_LANDED_LINES}, span WHERE isfinite(total_amount) AND date_trunc('month', sale_date) BETWEEN f AND l),
delays AS (SELECT unnest(range(0, date_diff('month', f, l))) AS d FROM span),
growth AS (SELECT d, sum(x) FILTER (date_diff('month', s, landing_day) <= d + 1) AS after,
    coalesce(sum(x) FILTER (date_diff('month', s, landing_day) <= d), 0) AS before
  FROM delays JOIN lines ON d + 1 <= age GROUP BY d),
totals AS (SELECT s, category, age, sum(x) AS landed FROM lines GROUP BY ALL)
SELECT s AS sale_month, category, landed,
  landed * coalesce((SELECT product(CASE WHEN before = 0 THEN 1 ELSE after / before END) FROM growth WHERE d >= age), 1) AS expected
FROM totals"""

PRODUCT_DEMAND_FORECAST = f"""WITH RECURSIVE last AS (SELECT max(CAST(ingested_at AS DATE)) AS day FROM raw_sales),
weekly AS (SELECT product_id, (day - landing_day) // 7 AS age, sum(quantity) AS u
  FROM {_LANDED_LINES}, last WHERE product_id IS NOT NULL GROUP BY ALL),
products AS (SELECT product_id, max(age) + 1 AS weeks, sum(u) AS units FROM weekly GROUP BY 1),
history AS (SELECT product_id, list(coalesce(u, 0)::DOUBLE ORDER BY age DESC) AS u
  FROM (SELECT product_id, unnest(range(0, weeks)) AS age FROM products) LEFT JOIN weekly USING (product_id, age) GROUP BY 1),
smoothed AS (
  SELECT product_id, a / 10 AS a, 0 AS t, units / weeks AS level, 0.0::DOUBLE AS error FROM products, range(1, 10) r(a)
  UNION ALL
  SELECT product_id, a, t + 1, a * u[t + 1] + (1 - a) * level, error + (u[t + 1] - level) ** 2
  FROM smoothed JOIN history USING (product_id) WHERE t < len(u))
SELECT product_id, weeks, CAST(units AS BIGINT) AS units, level AS forecast FROM smoothed JOIN products USING (product_id)
WHERE t = weeks QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY error, a) = 1"""

COMPARE_REVENUE_MODELS = f"""WITH products AS (SELECT product_id, right(product_id, 1) AS fold, sum(quantity)::DOUBLE AS units,
    count(*)::DOUBLE AS lines, avg(unit_price) AS mean_price, count(DISTINCT {SALE_DATE})::DOUBLE AS sale_days, sum(total_amount) AS y
  FROM {priced()} WHERE product_id IS NOT NULL GROUP BY 1),
examples AS (UNPIVOT (SELECT * FROM products WHERE y IS NOT NULL AND NOT isnan(y))
  ON units, lines, mean_price, sale_days INTO NAME feature VALUE x),
fits AS (SELECT f.feature, f.fold, coalesce(regr_slope(y, x), 0) AS slope, coalesce(regr_intercept(y, x), avg(y)) AS intercept
  FROM (SELECT DISTINCT feature, fold FROM examples) f JOIN examples e ON e.feature = f.feature AND e.fold <> f.fold GROUP BY 1, 2),
errors AS (SELECT feature, sum((y - slope * x - intercept) ** 2) AS error FROM examples JOIN fits USING (feature, fold) GROUP BY 1),
whole AS (SELECT feature, coalesce(regr_slope(y, x), 0) AS slope, coalesce(regr_intercept(y, x), avg(y)) AS intercept,
    var_pop(y) * count(*) AS total FROM examples GROUP BY 1),
scored AS (SELECT feature, 1 - error / nullif(total, 0) AS r2, slope, intercept FROM whole LEFT JOIN errors USING (feature))
SELECT feature, r2, r2 IS NOT NULL AND row_number() OVER (ORDER BY r2 DESC NULLS LAST, feature) = 1 AS best, slope, intercept FROM scored"""

SCORING_DRIFT_BY_MONTH = f"""WITH requests AS (SELECT CAST(date_trunc('month', received_at) AS DATE) AS month, p.revenue AS v
  FROM ({REQUEST_PARSE}) p JOIN score_requests USING (request_id)),
base AS (SELECT v FROM requests WHERE v IS NOT NULL AND month = (SELECT min(month) FROM requests WHERE v IS NOT NULL)),
ranked AS (SELECT v, row_number() OVER (ORDER BY v) AS i, count(*) OVER () AS n FROM base),
edges AS (SELECT k, min(v) AS edge FROM ranked, range(1, 10) r(k) WHERE 10 * i >= k * n GROUP BY k),
binned AS (SELECT month, v, (SELECT count(*) FROM edges WHERE edge < v) AS bin FROM requests),
months AS (SELECT month, count(*) AS requests, count(*) FILTER (v IS NULL) AS invalid, count(v) AS n FROM binned GROUP BY 1),
shares AS (SELECT m.month, b.bin, (count(x.v) + 0.5) / (any_value(n) + 5) AS share
  FROM months m CROSS JOIN range(0, 10) b(bin) LEFT JOIN binned x ON x.month = m.month AND x.bin = b.bin AND x.v IS NOT NULL
  WHERE n > 0 GROUP BY 1, 2),
drifts AS (SELECT s.month, sum((s.share - b.share) * ln(s.share / b.share)) AS drift
  FROM shares s JOIN shares b ON s.bin = b.bin AND b.month = (SELECT min(month) FROM shares) GROUP BY 1)
SELECT month, requests, invalid, drift FROM months LEFT JOIN drifts USING (month)"""

BACKLOG_BURNDOWN = f"""WITH items AS (SELECT item_id, CAST(min(created_at) AS DATE) AS opens, {route("arg_min(coalesce(type, ''), position)")} AS route
  FROM backlog GROUP BY 1),
done AS (SELECT item_id, CAST(min(completed_at) AS DATE) AS day FROM ledger GROUP BY 1),
lives AS (SELECT route, opens, CASE WHEN day IS NOT NULL THEN greatest(opens, day) END AS closes FROM items LEFT JOIN done USING (item_id)),
days AS (SELECT CAST(unnest(generate_series(min(opens), greatest(max(opens), max(closes)), INTERVAL 1 DAY)) AS DATE) AS day FROM lives)
SELECT day, route, count(*) FILTER (opens = day) AS opened, count(*) FILTER (closes = day) AS closed,
  count(*) FILTER (opens <= day AND (closes IS NULL OR closes > day)) AS still_open
FROM days CROSS JOIN lives GROUP BY day, route"""


def by_query() -> dict[str, str]:
    """Result SQL keyed by report name."""
    return {name.lower(): text for name, text in globals().items()
            if name.isupper() and not name.startswith("_") and isinstance(text, str)
            and name not in ("QTY", "PRICE", "SALE_DATE", "SPLIT_H", "RUN_TIME")}
