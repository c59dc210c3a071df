"""Reference SQL (DuckDB dialect) stating what each standard report returns.

The tests run these over the same Parquet tables, registered as views named after the
tables, and compare them with the Spark jobs row for row.  They are written for
clarity, not for scale: quantiles use a global ``row_number``, which a cluster job must
not do.
"""

from __future__ import annotations

_START = "TIMESTAMP '2023-01-01 00:00:00'"
_END = "TIMESTAMP '2024-01-01 00:00:00'"
_AS_OF = "TIMESTAMP '2024-01-01 00:00:00'"


def _days(earlier: str, later: str) -> str:
    return f"CAST(floor((epoch_us({later}) - epoch_us({earlier})) / 86400000000.0) AS BIGINT)"


_VALUE = "CAST(quantity * unit_price AS DECIMAL(38,4))"

_LINES_CTE = f"""
win AS (SELECT * FROM invoice_lines WHERE invoice_ts BETWEEN {_START} AND {_END}),
ident AS (SELECT * FROM win WHERE customer_id IS NOT NULL),
pur AS (SELECT * FROM ident WHERE invoice_no IS NOT NULL AND invoice_no NOT LIKE 'C%')"""

_RFM_CTE = f"""{_LINES_CTE},
rfm AS (
  SELECT customer_id, {_days('max(invoice_ts)', _AS_OF)} AS recency,
         CAST(count(DISTINCT invoice_no) AS BIGINT) AS frequency,
         CAST(sum({_VALUE}) AS DECIMAL(38,4)) AS monetary
  FROM pur GROUP BY customer_id)"""

_RFMC_CTE = f"""{_LINES_CTE},
rfmc AS (
  SELECT customer_id, country, {_days('max(invoice_ts)', _AS_OF)} AS recency,
         CAST(count(DISTINCT invoice_no) AS BIGINT) AS frequency,
         CAST(round(CAST(sum({_VALUE}) AS DECIMAL(38,4)), 2) AS DECIMAL(38,2)) AS monetary
  FROM pur GROUP BY customer_id, country)"""


def _cut_cte(name: str, source: str, column: str, prefix: str) -> str:
    """p25..p100 of one column at rank max(1, ceil(k * N / 100))."""
    return f"""{name} AS (
  SELECT max(CASE WHEN k = 25 THEN v END) AS {prefix}25, max(CASE WHEN k = 50 THEN v END) AS {prefix}50,
         max(CASE WHEN k = 75 THEN v END) AS {prefix}75, max(CASE WHEN k = 100 THEN v END) AS {prefix}100
  FROM (SELECT {column} AS v, row_number() OVER (ORDER BY {column}) AS rn, count(*) OVER () AS n
        FROM {source} WHERE {column} IS NOT NULL) s
  JOIN (VALUES (25), (50), (75), (100)) t(k) ON s.rn = greatest(1, (t.k * s.n + 99) // 100))"""


def _score(column: str, prefix: str, reverse: bool) -> str:
    scores = [4, 3, 2, 1] if reverse else [1, 2, 3, 4]
    parts = " ".join(f"WHEN {column} <= {prefix}{p} THEN {s}" for p, s in zip((25, 50, 75, 100), scores))
    return f"CAST(CASE {parts} END AS INTEGER)"


_SCORING = f"""{_cut_cte('rc', 'rfmc', 'recency', 'r')},
{_cut_cte('fc', 'rfmc', 'frequency', 'f')},
{_cut_cte('mc', 'rfmc', 'monetary', 'm')},
scored0 AS (
  SELECT customer_id, country, recency, frequency, monetary,
         {_score('recency', 'r', True)} AS r_score,
         {_score('frequency', 'f', False)} AS f_score,
         {_score('monetary', 'm', False)} AS m_score
  FROM rfmc, rc, fc, mc),
scored AS (
  SELECT *, CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_score,
         CAST((f_score + m_score + 1) // 2 AS INTEGER) AS fm_score
  FROM scored0)"""

_SCORES_CTE = f"""{_RFMC_CTE},
{_SCORING}"""

_DETAILED_CASE = """CASE
    WHEN r_score = 4 AND f_score = 4 AND m_score = 4 THEN 'Best Customers'
    WHEN r_score IN (3, 4) AND f_score = 4 AND m_score IN (2, 3, 4) THEN 'Loyal Customers'
    WHEN r_score = 4 AND f_score = 2 AND m_score IN (1, 2) THEN 'Promising Customers'
    WHEN r_score = 4 AND f_score IN (1, 2) AND m_score IN (1, 2, 3) THEN 'New Customers'
    WHEN r_score IN (3, 4) AND f_score IN (3, 4) AND m_score IN (2, 3) THEN 'Potential Loyalist'
    WHEN r_score IN (1, 2, 3) AND f_score IN (2, 3) AND m_score IN (3, 4) THEN 'Needs Attention'
    WHEN r_score = 1 AND f_score IN (3, 4) AND m_score IN (2, 3, 4) THEN 'At Risk'
    WHEN r_score = 1 AND f_score IN (2, 3) AND m_score IN (3, 4) THEN 'Cant Lose'
    WHEN r_score = 1 AND f_score IN (1, 2) AND m_score IN (1, 2) THEN 'Hibernating'
    WHEN r_score = 1 AND f_score = 1 THEN 'Slipping / Lost Customers'
    WHEN r_score = 2 AND f_score = 2 THEN 'About To Sleep'
    WHEN m_score = 4 THEN 'Big Spenders'
    ELSE 'Other Customers' END"""

_SIMPLIFIED_CASE = """CASE
    WHEN r_score = 4 AND fm_score = 4 THEN 'Best Customers'
    WHEN r_score IN (3, 4) AND fm_score IN (3, 4) THEN 'Loyal Customers'
    WHEN r_score = 3 AND fm_score = 1 THEN 'Promising Customers'
    WHEN r_score = 4 AND fm_score = 1 THEN 'New Customers'
    WHEN r_score IN (3, 4) AND fm_score = 2 THEN 'Potential Loyalist'
    WHEN r_score = 2 AND fm_score = 3 THEN 'Needs Attention'
    WHEN r_score = 1 AND fm_score IN (2, 3) THEN 'At Risk'
    WHEN r_score IN (1, 2) AND fm_score = 4 THEN 'Cant Lose'
    WHEN r_score = 1 AND fm_score = 1 THEN 'Lost Customers'
    WHEN r_score = 2 AND fm_score IN (1, 2) THEN 'About To Sleep'
    ELSE 'Other Customers' END"""

_SEGMENTS_CTE = f"""{_SCORES_CTE},
seg AS (
  SELECT customer_id, country, recency, frequency, monetary, r_score, f_score, m_score, rfm_score,
         {_DETAILED_CASE} AS rfm_segment
  FROM scored)"""

_LATEST_CTE = """latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY snapshot_date, customer_id, country
      ORDER BY written_at DESC, rfm_segment ASC, rfm_score ASC NULLS FIRST,
               recency, frequency, monetary NULLS FIRST) AS rn
    FROM segment_snapshots) WHERE rn = 1)"""

_LINE_COLS = "invoice_no, stock_code, description, quantity, invoice_ts, unit_price, customer_id, country, loaded_at"

IN_WINDOW_LINES = f"WITH {_LINES_CTE} SELECT * FROM win"
IDENTIFIED_LINES = f"WITH {_LINES_CTE} SELECT * FROM ident"
PURCHASE_LINES = f"WITH {_LINES_CTE} SELECT * FROM pur"
LINES_AT_INSTANT = f"SELECT * FROM invoice_lines WHERE invoice_ts = {_END}"
LINES_ON_DATE = (
    "SELECT * FROM invoice_lines WHERE invoice_ts >= TIMESTAMP '2024-01-01 00:00:00' "
    "AND invoice_ts < TIMESTAMP '2024-01-02 00:00:00'"
)

RANGE_PROFILE = """SELECT min(invoice_ts) AS min_date, max(invoice_ts) AS max_date, min(quantity) AS min_qty,
  max(quantity) AS max_qty, min(unit_price) AS min_price, max(unit_price) AS max_price FROM invoice_lines"""

NULL_PROFILE = f"""WITH {_LINES_CTE}
SELECT CAST(count(*) AS BIGINT) AS number_rows, min(invoice_ts) AS min_invoicedate, max(invoice_ts) AS max_invoicedate,
  CAST(sum(CASE WHEN quantity IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_quantity,
  CAST(sum(CASE WHEN invoice_ts IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_invoicedate,
  CAST(sum(CASE WHEN unit_price IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_unitprice,
  CAST(sum(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_customerid
FROM win"""

LINES_PER_CUSTOMER = f"""WITH {_LINES_CTE}
SELECT customer_id, CAST(count(*) AS BIGINT) AS records_per_customer,
  CAST(sum(count(*)) OVER () AS BIGINT) AS total_records
FROM win GROUP BY customer_id"""

ANONYMOUS_INVOICES = """SELECT CAST(NULL AS BIGINT) AS customer_id, invoice_no, invoice_ts, CAST(count(*) AS BIGINT) AS record_count
FROM invoice_lines WHERE customer_id IS NULL GROUP BY invoice_no, invoice_ts"""

NEGATIVE_QUANTITY_LINES = f"WITH {_LINES_CTE} SELECT * FROM ident WHERE quantity < 0"

CANCELLATION_CHECK = f"""WITH {_LINES_CTE}
SELECT starts_with(invoice_no, 'C') AS is_cancelled, quantity < 0 AS negative_quantity,
  unit_price < 0 AS negative_price, CAST(count(*) AS BIGINT) AS line_count
FROM ident GROUP BY ALL"""

DUPLICATE_LINES = """SELECT invoice_no, stock_code, description, quantity, invoice_ts, unit_price, customer_id, country,
  CAST(count(*) AS BIGINT) AS copies, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM invoice_lines GROUP BY ALL HAVING count(*) >= 2"""

CUSTOMER_COUNTRY_CONFLICTS = f"""WITH {_LINES_CTE}
SELECT customer_id,
  CAST(count(DISTINCT country) + max(CASE WHEN country IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS country_count,
  list_sort(list_distinct(list(country))) AS countries,
  bool_or(country IS NULL) AS has_null_country, CAST(count(*) AS BIGINT) AS lines
FROM pur GROUP BY customer_id
HAVING count(DISTINCT country) + max(CASE WHEN country IS NULL THEN 1 ELSE 0 END) >= 2"""


def _distinct_with_null(column: str) -> str:
    return f"CAST(count(DISTINCT {column}) + max(CASE WHEN {column} IS NULL THEN 1 ELSE 0 END) AS BIGINT)"


INVOICE_CONFLICTS = f"""SELECT * FROM (
  SELECT invoice_no, {_distinct_with_null('customer_id')} AS customers, {_distinct_with_null('country')} AS countries,
    {_distinct_with_null('invoice_ts')} AS stamps, CAST(count(*) AS BIGINT) AS lines
  FROM invoice_lines WHERE invoice_no IS NOT NULL GROUP BY invoice_no)
WHERE customers > 1 OR countries > 1 OR stamps > 1"""

LATE_LINES = f"""SELECT *, CAST(floor((epoch_us(loaded_at) - epoch_us(invoice_ts)) / 3600000000.0) AS BIGINT) AS delay_hours
FROM invoice_lines WHERE invoice_ts IS NOT NULL AND epoch_us(loaded_at) - epoch_us(invoice_ts) > 86400000000"""

COUNTRY_PROFILE = f"""WITH {_LINES_CTE}
SELECT country, CAST(count(*) AS BIGINT) AS lines,
  CAST(sum(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS guest_lines,
  CAST(count(DISTINCT customer_id) AS BIGINT) AS customers,
  CAST(sum(CASE WHEN customer_id IS NOT NULL AND invoice_no IS NOT NULL AND invoice_no NOT LIKE 'C%'
                THEN {_VALUE} END) AS DECIMAL(38,4)) AS purchase_value
FROM win GROUP BY country"""

QUARANTINE_INVALID_LINES = f"""SELECT * FROM (
  SELECT {_LINE_COLS}, CASE
    WHEN invoice_no IS NULL OR regexp_matches(invoice_no, '^\\s*$') THEN 'missing_invoice_no'
    WHEN invoice_ts IS NULL THEN 'missing_invoice_ts'
    WHEN quantity IS NULL THEN 'missing_quantity'
    WHEN unit_price IS NULL THEN 'missing_unit_price' END AS reason
  FROM invoice_lines) WHERE reason IS NOT NULL"""

PURCHASE_RECENCY = f"""WITH {_LINES_CTE}
SELECT DISTINCT customer_id, invoice_ts, {_AS_OF} AS reference, {_days('invoice_ts', _AS_OF)} AS recency FROM pur"""

RFM_BY_CUSTOMER = f"WITH {_RFM_CTE} SELECT * FROM rfm"
RFM_BY_CUSTOMER_COUNTRY = f"WITH {_RFMC_CTE} SELECT * FROM rfmc"

CUSTOMER_AUDIT = f"""WITH {_RFM_CTE}
SELECT pur.*, rfm.frequency, rfm.monetary FROM pur JOIN rfm USING (customer_id)
WHERE pur.customer_id IN (17841, 100000)"""

RETURNS_BY_CUSTOMER = f"""WITH {_LINES_CTE}
SELECT customer_id, CAST(count(DISTINCT invoice_no) AS BIGINT) AS cancelled_invoices,
  CAST(count(*) AS BIGINT) AS cancelled_lines, CAST(sum({_VALUE}) AS DECIMAL(38,4)) AS cancelled_value
FROM ident WHERE invoice_no LIKE 'C%' GROUP BY customer_id"""

NET_RFM_BY_CUSTOMER = f"""WITH {_LINES_CTE}
SELECT customer_id,
  {_days("max(CASE WHEN invoice_no NOT LIKE 'C%' THEN invoice_ts END)", _AS_OF)} AS recency,
  CAST(count(DISTINCT CASE WHEN invoice_no NOT LIKE 'C%' THEN invoice_no END) AS BIGINT) AS frequency,
  CAST(sum({_VALUE}) AS DECIMAL(38,4)) AS net_monetary
FROM ident WHERE invoice_no IS NOT NULL GROUP BY customer_id"""

CUSTOMER_FIRST_LAST_PURCHASE = f"""WITH {_LINES_CTE}
SELECT customer_id, min(invoice_ts) AS first_purchase_ts, max(invoice_ts) AS last_purchase_ts,
  {_days('min(invoice_ts)', 'max(invoice_ts)')} AS tenure_days,
  CAST(count(DISTINCT CAST(invoice_ts AS DATE)) AS BIGINT) AS purchase_days
FROM pur GROUP BY customer_id"""

INVOICE_TOTALS = f"""WITH {_LINES_CTE}
SELECT invoice_no, customer_id, CAST(count(*) AS BIGINT) AS lines, CAST(sum(quantity) AS BIGINT) AS units,
  CAST(sum({_VALUE}) AS DECIMAL(38,4)) AS value, min(invoice_ts) AS first_ts, max(invoice_ts) AS last_ts
FROM pur GROUP BY invoice_no, customer_id"""

MONTHLY_REVENUE_BY_COUNTRY = f"""WITH {_LINES_CTE}
SELECT CAST(date_trunc('month', invoice_ts) AS DATE) AS month, country, CAST(count(*) AS BIGINT) AS lines,
  CAST(count(DISTINCT invoice_no) AS BIGINT) AS invoices, CAST(count(DISTINCT customer_id) AS BIGINT) AS customers,
  CAST(sum({_VALUE}) AS DECIMAL(38,4)) AS revenue
FROM pur GROUP BY ALL"""

RFM_MONTHLY_SNAPSHOTS = f"""WITH months AS (
  SELECT CAST(range AS TIMESTAMP) AS as_of
  FROM range(TIMESTAMP '2023-02-01 00:00:00', TIMESTAMP '2024-01-02 00:00:00', INTERVAL 1 MONTH)),
pur AS (SELECT * FROM invoice_lines WHERE customer_id IS NOT NULL AND invoice_no IS NOT NULL
        AND invoice_no NOT LIKE 'C%' AND invoice_ts >= {_START})
SELECT as_of, customer_id, {_days('max(invoice_ts)', 'as_of')} AS recency,
  CAST(count(DISTINCT invoice_no) AS BIGINT) AS frequency, CAST(sum({_VALUE}) AS DECIMAL(38,4)) AS monetary
FROM pur JOIN months ON pur.invoice_ts <= months.as_of GROUP BY as_of, customer_id"""


def _exact_array(source: str, column: str, cast: str) -> str:
    return f"""(SELECT CASE WHEN count(*) = 0 THEN NULL ELSE list(CAST(v AS {cast}) ORDER BY k) END FROM (
      SELECT {column} AS v, row_number() OVER (ORDER BY {column}) AS rn, count(*) OVER () AS n
      FROM {source} WHERE {column} IS NOT NULL) s
    JOIN (VALUES (0), (1), (2), (3), (4)) t(k) ON s.rn = greatest(1, (t.k * s.n + 3) // 4))"""


QUARTILE_ARRAYS = f"""WITH {_RFM_CTE},
r1 AS (SELECT customer_id, recency, frequency, CAST(round(monetary, 1) AS DECIMAL(38,1)) AS monetary FROM rfm)
SELECT {_exact_array('r1', 'recency', 'BIGINT')} AS recency_quantiles,
  {_exact_array('r1', 'frequency', 'BIGINT')} AS frequency_quantiles,
  {_exact_array('r1', 'monetary', 'DECIMAL(38,1)')} AS monetary_quantiles"""


def _percentile_rows(metric: str) -> str:
    return f"""SELECT '{metric}' AS metric, CAST(t.k AS INTEGER) AS pct, CAST(s.v AS DOUBLE) AS value FROM (
    SELECT {metric} AS v, row_number() OVER (ORDER BY {metric}) AS rn, count(*) OVER () AS n
    FROM rfm WHERE {metric} IS NOT NULL) s
  JOIN range(0, 101) t(k) ON s.rn = greatest(1, (t.k * s.n + 99) // 100)"""


PERCENTILE_ARRAYS = f"""WITH {_RFM_CTE}
{_percentile_rows('recency')} UNION ALL {_percentile_rows('frequency')} UNION ALL {_percentile_rows('monetary')}"""

RFM_CUTPOINTS = f"""WITH {_RFM_CTE},
{_cut_cte('rc', 'rfm', 'recency', 'r')},
{_cut_cte('fc', 'rfm', 'frequency', 'f')},
{_cut_cte('mc', 'rfm', 'monetary', 'm')}
SELECT customer_id, recency, frequency, monetary, r25, r50, r75, r100, f25, f50, f75, f100,
  CAST(m25 AS DECIMAL(38,4)) AS m25, CAST(m50 AS DECIMAL(38,4)) AS m50, CAST(m75 AS DECIMAL(38,4)) AS m75,
  CAST(m100 AS DECIMAL(38,4)) AS m100
FROM rfm, rc, fc, mc"""

RFM_SCORES = f"""WITH {_SCORES_CTE}
SELECT customer_id, country, recency, frequency, monetary, r_score, f_score, m_score, rfm_score FROM scored"""

FM_SCORES = f"""WITH {_SCORES_CTE}
SELECT customer_id, country, recency, frequency, monetary, r_score, f_score, m_score, rfm_score, fm_score FROM scored"""

RFM_SCORE_GRID = f"""WITH {_SCORES_CTE}
SELECT r_score, f_score, m_score, CAST(count(*) AS BIGINT) AS customers,
  CAST(count(*) AS DOUBLE) / CAST(sum(count(*)) OVER () AS DOUBLE) AS share
FROM scored GROUP BY ALL"""

RF_GRID = f"""WITH {_SCORES_CTE}
SELECT r_score, f_score, CAST(count(*) AS BIGINT) AS customers, CAST(sum(monetary) AS DECIMAL(38,2)) AS total_monetary,
  CAST(sum(monetary) AS DOUBLE) / CAST(count(monetary) AS DOUBLE) AS avg_monetary
FROM scored GROUP BY ALL"""

CUSTOMER_SEGMENTS = f"WITH {_SEGMENTS_CTE} SELECT * FROM seg"

CUSTOMER_SEGMENTS_SIMPLIFIED = f"""WITH {_SCORES_CTE}
SELECT customer_id, country, recency, frequency, monetary, r_score, f_score, m_score, rfm_score, fm_score,
  {_SIMPLIFIED_CASE} AS rfm_segment
FROM scored"""

SEGMENT_COUNTS = f"""WITH {_SEGMENTS_CTE}
SELECT rfm_segment, CAST(count(*) AS BIGINT) AS customer_cnt, CAST(sum(count(*)) OVER () AS BIGINT) AS total_customers
FROM seg GROUP BY rfm_segment"""

SEGMENT_COUNTS_SIMPLIFIED = f"""WITH {_SCORES_CTE},
seg AS (SELECT {_SIMPLIFIED_CASE} AS rfm_segment FROM scored)
SELECT rfm_segment, CAST(count(*) AS BIGINT) AS customer_cnt, CAST(sum(count(*)) OVER () AS BIGINT) AS total_customers
FROM seg GROUP BY rfm_segment"""


def _summary(by: str) -> str:
    part = f"PARTITION BY {by}" if by else ""
    lead = f"{by}, " if by else ""
    return f"""WITH {_SEGMENTS_CTE},
g AS (SELECT {lead}rfm_segment, count(*) AS customer_cnt, sum(recency) AS sr, count(recency) AS nr,
        sum(frequency) AS sf, count(frequency) AS nf, CAST(sum(monetary) AS DECIMAL(38,2)) AS total_monetary,
        count(monetary) AS nm
      FROM seg GROUP BY ALL)
SELECT {lead}rfm_segment, CAST(customer_cnt AS BIGINT) AS customer_cnt,
  CAST(customer_cnt AS DOUBLE) / CAST(sum(customer_cnt) OVER ({part}) AS DOUBLE) AS customer_share,
  CAST(sr AS DOUBLE) / CAST(nr AS DOUBLE) AS avg_recency, CAST(sf AS DOUBLE) / CAST(nf AS DOUBLE) AS avg_frequency,
  CASE WHEN nm > 0 THEN CAST(total_monetary AS DOUBLE) / CAST(nm AS DOUBLE) END AS avg_monetary,
  total_monetary,
  CASE WHEN CAST(sum(total_monetary) OVER ({part}) AS DOUBLE) <> 0
       THEN CAST(total_monetary AS DOUBLE) / CAST(sum(total_monetary) OVER ({part}) AS DOUBLE) END AS monetary_share
FROM g"""


SEGMENT_SUMMARY = _summary("")
SEGMENT_SUMMARY_BY_COUNTRY = _summary("country")

SEGMENT_COUNTS_BY_COUNTRY = f"""WITH {_SEGMENTS_CTE}
SELECT country, rfm_segment, CAST(count(*) AS BIGINT) AS customer_cnt,
  CAST(sum(count(*)) OVER (PARTITION BY country) AS BIGINT) AS country_total
FROM seg GROUP BY country, rfm_segment"""

TOP_CUSTOMERS_BY_SEGMENT = f"""WITH {_SEGMENTS_CTE}
SELECT rfm_segment, CAST(rank AS INTEGER) AS rank, customer_id, country, recency, frequency, monetary FROM (
  SELECT *, row_number() OVER (PARTITION BY rfm_segment
    ORDER BY monetary DESC NULLS LAST, customer_id ASC, country ASC NULLS FIRST) AS rank FROM seg)
WHERE rank <= 10"""

SEGMENTS_BY_RULE_SET = f"""WITH {_SCORES_CTE},
sets AS (SELECT DISTINCT rule_set FROM segment_rules),
matches AS (
  SELECT sets.rule_set, s.customer_id, s.country, r.label, r.priority
  FROM scored s CROSS JOIN sets JOIN segment_rules r ON r.rule_set = sets.rule_set
  WHERE (r.r_scores IS NULL OR list_contains(r.r_scores, s.r_score))
    AND (r.f_scores IS NULL OR list_contains(r.f_scores, s.f_score))
    AND (r.m_scores IS NULL OR list_contains(r.m_scores, s.m_score))
    AND (r.fm_scores IS NULL OR list_contains(r.fm_scores, s.fm_score))),
best AS (
  SELECT rule_set, customer_id, country, label, priority FROM (
    SELECT *, row_number() OVER (PARTITION BY rule_set, customer_id, country ORDER BY priority, label) AS rn
    FROM matches) WHERE rn = 1)
SELECT sets.rule_set, s.customer_id, s.country, b.label, b.priority
FROM scored s CROSS JOIN sets
LEFT JOIN best b ON b.rule_set = sets.rule_set AND b.customer_id = s.customer_id
  AND b.country IS NOT DISTINCT FROM s.country"""

RULE_SET_COUNTS = f"""WITH q AS ({SEGMENTS_BY_RULE_SET})
SELECT rule_set, label, CAST(count(*) AS BIGINT) AS customer_cnt,
  CAST(sum(count(*)) OVER (PARTITION BY rule_set) AS BIGINT) AS set_total
FROM q GROUP BY rule_set, label"""

LATEST_SEGMENT_SNAPSHOTS = f"WITH {_LATEST_CTE} SELECT * FROM latest"

SNAPSHOT_SEGMENT_COUNTS = f"""WITH {_LATEST_CTE}
SELECT snapshot_date, rfm_segment, CAST(count(*) AS BIGINT) AS customer_cnt,
  CAST(sum(count(*)) OVER (PARTITION BY snapshot_date) AS BIGINT) AS snapshot_total,
  CAST(count(*) AS DOUBLE) / CAST(sum(count(*)) OVER (PARTITION BY snapshot_date) AS DOUBLE) AS share
FROM latest GROUP BY snapshot_date, rfm_segment"""

SEGMENT_CHANGES = f"""WITH {_SEGMENTS_CTE}, {_LATEST_CTE},
prev AS (SELECT * FROM latest WHERE snapshot_date = DATE '2023-12-01')
SELECT seg.customer_id, seg.country, prev.rfm_segment AS previous_segment, seg.rfm_segment AS current_segment,
  prev.rfm_score AS previous_score, seg.rfm_score AS current_score, seg.monetary
FROM prev JOIN seg ON prev.customer_id = seg.customer_id AND prev.country IS NOT DISTINCT FROM seg.country
WHERE prev.rfm_segment IS DISTINCT FROM seg.rfm_segment"""

SEGMENT_TRANSITIONS = f"""WITH {_SEGMENTS_CTE}, {_LATEST_CTE},
prev AS (SELECT * FROM latest WHERE snapshot_date = DATE '2023-12-01')
SELECT prev.rfm_segment AS from_segment, seg.rfm_segment AS to_segment, CAST(count(*) AS BIGINT) AS customers
FROM prev FULL OUTER JOIN seg ON prev.customer_id = seg.customer_id AND prev.country IS NOT DISTINCT FROM seg.country
GROUP BY ALL"""

_COUNTRY_CUT = """cut AS (
  SELECT country, metric,
    max(CASE WHEN k = 25 THEN v END) AS p25, max(CASE WHEN k = 50 THEN v END) AS p50,
    max(CASE WHEN k = 75 THEN v END) AS p75, max(CASE WHEN k = 100 THEN v END) AS p100
  FROM (
    SELECT country, metric, v, row_number() OVER (PARTITION BY country, metric ORDER BY v) AS rn,
           count(*) OVER (PARTITION BY country, metric) AS n
    FROM (SELECT country, 'r' AS metric, CAST(recency AS DECIMAL(38,2)) AS v FROM rfmc
          UNION ALL SELECT country, 'f', CAST(frequency AS DECIMAL(38,2)) FROM rfmc
          UNION ALL SELECT country, 'm', monetary FROM rfmc) u WHERE v IS NOT NULL) s
  JOIN (VALUES (25), (50), (75), (100)) t(k) ON s.rn = greatest(1, (t.k * s.n + 99) // 100)
  GROUP BY country, metric)"""

RFM_SCORES_BY_COUNTRY = f"""WITH {_RFMC_CTE}, {_COUNTRY_CUT},
sc AS (
  SELECT x.customer_id, x.country, x.recency, x.frequency, x.monetary,
    CAST(CASE WHEN x.recency <= r.p25 THEN 4 WHEN x.recency <= r.p50 THEN 3 WHEN x.recency <= r.p75 THEN 2
              WHEN x.recency <= r.p100 THEN 1 END AS INTEGER) AS r_score,
    CAST(CASE WHEN x.frequency <= f.p25 THEN 1 WHEN x.frequency <= f.p50 THEN 2 WHEN x.frequency <= f.p75 THEN 3
              WHEN x.frequency <= f.p100 THEN 4 END AS INTEGER) AS f_score,
    CAST(CASE WHEN x.monetary <= m.p25 THEN 1 WHEN x.monetary <= m.p50 THEN 2 WHEN x.monetary <= m.p75 THEN 3
              WHEN x.monetary <= m.p100 THEN 4 END AS INTEGER) AS m_score
  FROM rfmc x
  LEFT JOIN cut r ON r.metric = 'r' AND r.country IS NOT DISTINCT FROM x.country
  LEFT JOIN cut f ON f.metric = 'f' AND f.country IS NOT DISTINCT FROM x.country
  LEFT JOIN cut m ON m.metric = 'm' AND m.country IS NOT DISTINCT FROM x.country)
SELECT *, CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_score FROM sc"""

_WINDOW_SEG = f"""pur AS (SELECT * FROM invoice_lines WHERE customer_id IS NOT NULL AND invoice_no IS NOT NULL
                 AND invoice_no NOT LIKE 'C%'),
wl AS (SELECT w.window_id, w.window_name, w.as_of_ts, pur.* FROM pur
       JOIN report_windows w ON pur.invoice_ts BETWEEN w.start_ts AND w.end_ts),
rfmw AS (
  SELECT window_id, window_name, customer_id, country, {_days('max(invoice_ts)', 'as_of_ts')} AS recency,
    CAST(count(DISTINCT invoice_no) AS BIGINT) AS frequency,
    CAST(round(CAST(sum({_VALUE}) AS DECIMAL(38,4)), 2) AS DECIMAL(38,2)) AS monetary
  FROM wl GROUP BY window_id, window_name, as_of_ts, customer_id, country),
cut AS (
  SELECT window_id, metric,
    max(CASE WHEN k = 25 THEN v END) AS p25, max(CASE WHEN k = 50 THEN v END) AS p50,
    max(CASE WHEN k = 75 THEN v END) AS p75, max(CASE WHEN k = 100 THEN v END) AS p100
  FROM (
    SELECT window_id, metric, v, row_number() OVER (PARTITION BY window_id, metric ORDER BY v) AS rn,
           count(*) OVER (PARTITION BY window_id, metric) AS n
    FROM (SELECT window_id, 'r' AS metric, CAST(recency AS DECIMAL(38,2)) AS v FROM rfmw
          UNION ALL SELECT window_id, 'f', CAST(frequency AS DECIMAL(38,2)) FROM rfmw
          UNION ALL SELECT window_id, 'm', monetary FROM rfmw) u WHERE v IS NOT NULL) s
  JOIN (VALUES (25), (50), (75), (100)) t(k) ON s.rn = greatest(1, (t.k * s.n + 99) // 100)
  GROUP BY window_id, metric),
sc AS (
  SELECT x.*,
    CAST(CASE WHEN x.recency <= r.p25 THEN 4 WHEN x.recency <= r.p50 THEN 3 WHEN x.recency <= r.p75 THEN 2
              WHEN x.recency <= r.p100 THEN 1 END AS INTEGER) AS r_score,
    CAST(CASE WHEN x.frequency <= f.p25 THEN 1 WHEN x.frequency <= f.p50 THEN 2 WHEN x.frequency <= f.p75 THEN 3
              WHEN x.frequency <= f.p100 THEN 4 END AS INTEGER) AS f_score,
    CAST(CASE WHEN x.monetary <= m.p25 THEN 1 WHEN x.monetary <= m.p50 THEN 2 WHEN x.monetary <= m.p75 THEN 3
              WHEN x.monetary <= m.p100 THEN 4 END AS INTEGER) AS m_score
  FROM rfmw x
  LEFT JOIN cut r ON r.metric = 'r' AND r.window_id = x.window_id
  LEFT JOIN cut f ON f.metric = 'f' AND f.window_id = x.window_id
  LEFT JOIN cut m ON m.metric = 'm' AND m.window_id = x.window_id),
wseg AS (
  SELECT window_id, window_name, customer_id, country, recency, frequency, monetary, r_score, f_score, m_score,
    CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_score,
    {_DETAILED_CASE} AS rfm_segment
  FROM sc)"""

SEGMENT_REPORT_BY_WINDOW = f"WITH {_WINDOW_SEG} SELECT * FROM wseg"

SEGMENT_COUNTS_BY_WINDOW = f"""WITH {_WINDOW_SEG}
SELECT window_id, window_name, rfm_segment, CAST(count(*) AS BIGINT) AS customer_cnt,
  CAST(sum(count(*)) OVER (PARTITION BY window_id) AS BIGINT) AS total_customers
FROM wseg GROUP BY window_id, window_name, rfm_segment"""

#: Report name -> reference SQL.
SEGMENT_DWELL_TIME = f"""WITH {_LATEST_CTE},
dated AS (SELECT * FROM latest WHERE snapshot_date IS NOT NULL),
dates AS (SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS date_no
          FROM (SELECT DISTINCT snapshot_date FROM dated)),
isl AS (
  SELECT d.customer_id, d.country, d.rfm_segment, d.snapshot_date,
         n.date_no - row_number() OVER (PARTITION BY d.customer_id, d.country, d.rfm_segment
                                        ORDER BY d.snapshot_date) AS spell
  FROM dated d JOIN dates n USING (snapshot_date))
SELECT customer_id, country, rfm_segment, min(snapshot_date) AS first_snapshot,
  max(snapshot_date) AS last_snapshot, CAST(count(*) AS BIGINT) AS snapshot_count,
  max(snapshot_date) = (SELECT max(snapshot_date) FROM dates) AS is_open
FROM isl GROUP BY customer_id, country, rfm_segment, spell"""

SEGMENT_DWELL_SUMMARY = f"""WITH q AS ({SEGMENT_DWELL_TIME})
SELECT rfm_segment, CAST(count(*) AS BIGINT) AS spells,
  CAST(count(*) FILTER (WHERE NOT is_open) AS BIGINT) AS closed_spells,
  avg(snapshot_count) FILTER (WHERE NOT is_open) AS avg_closed_snapshots,
  CAST(max(snapshot_count) AS BIGINT) AS longest_spell
FROM q GROUP BY rfm_segment"""

SNAPSHOT_TRANSITIONS = f"""WITH {_LATEST_CTE},
dated AS (SELECT * FROM latest WHERE snapshot_date IS NOT NULL),
dates AS (SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS date_no
          FROM (SELECT DISTINCT snapshot_date FROM dated)),
r AS (SELECT d.customer_id, d.country, d.rfm_segment, n.date_no FROM dated d JOIN dates n USING (snapshot_date)),
j AS (
  SELECT coalesce(a.date_no, b.date_no - 1) AS pair, a.rfm_segment AS from_segment, b.rfm_segment AS to_segment,
         a.date_no IS NULL AS is_new, b.date_no IS NULL AS is_gone
  FROM r a FULL JOIN r b
    ON a.customer_id = b.customer_id AND a.country IS NOT DISTINCT FROM b.country AND b.date_no = a.date_no + 1)
SELECT f.snapshot_date AS from_snapshot, t.snapshot_date AS to_snapshot, from_segment, to_segment, is_new, is_gone,
  CAST(count(*) AS BIGINT) AS customers
FROM j JOIN dates f ON f.date_no = j.pair JOIN dates t ON t.date_no = j.pair + 1
GROUP BY ALL"""

CUSTOMER_COHORT_RETENTION = f"""WITH {_LINES_CTE},
act AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', invoice_ts) AS DATE) AS activity_month FROM pur),
coh AS (SELECT customer_id, min(activity_month) AS cohort_month FROM act GROUP BY customer_id),
size AS (SELECT cohort_month, CAST(count(*) AS BIGINT) AS cohort_size FROM coh GROUP BY cohort_month)
SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, a.activity_month) AS INTEGER) AS month_offset,
  s.cohort_size, CAST(count(*) AS BIGINT) AS active_customers,
  CAST(count(*) AS DOUBLE) / CAST(s.cohort_size AS DOUBLE) AS retention
FROM act a JOIN coh c USING (customer_id) JOIN size s USING (cohort_month)
GROUP BY c.cohort_month, month_offset, s.cohort_size"""

RFM_SCORES_BY_WINDOW = f"""WITH {_WINDOW_SEG}
SELECT w.window_id, w.window_name, c.customer_id, c.country, s.recency, s.frequency, s.monetary,
  s.r_score, s.f_score, s.m_score, s.rfm_score
FROM report_windows w CROSS JOIN (SELECT DISTINCT customer_id, country FROM wseg) c
LEFT JOIN wseg s ON s.window_id = w.window_id AND s.customer_id = c.customer_id AND s.country IS NOT DISTINCT FROM c.country"""

SEGMENT_BACKTEST = f"""WITH report_windows AS (
  SELECT month AS window_id, CAST(month AS VARCHAR) AS window_name, {_START} AS start_ts,
    make_timestamp(2023, month, 1, 0, 0, 0) AS end_ts, make_timestamp(2023, month, 1, 0, 0, 0) AS as_of_ts
  FROM (VALUES (4), (7), (10)) t(month)),
{_WINDOW_SEG},
later AS (
  SELECT w.window_id, pur.customer_id, pur.country, sum({_VALUE}) AS spend
  FROM pur JOIN report_windows w ON pur.invoice_ts > w.as_of_ts AND pur.invoice_ts <= w.as_of_ts + INTERVAL 3 MONTH
  GROUP BY ALL)
SELECT w.as_of_ts AS as_of, g.rfm_segment, count(*) AS customer_cnt, count(l.customer_id) AS returned,
  count(l.customer_id) / count(*) AS return_rate, CAST(sum(l.spend) AS DECIMAL(38,4)) AS next_spend
FROM wseg g JOIN report_windows w ON w.window_id = g.window_id
LEFT JOIN later l ON l.window_id = g.window_id AND l.customer_id = g.customer_id AND l.country IS NOT DISTINCT FROM g.country
GROUP BY w.as_of_ts, g.rfm_segment"""

SEGMENT_REVENUE_FORECAST = f"""WITH {_SEGMENTS_CTE},
recent AS (
  SELECT customer_id, country, count(DISTINCT invoice_no) AS n FROM pur
  WHERE invoice_ts >= TIMESTAMP '2023-10-01 00:00:00' GROUP BY ALL),
g AS (
  SELECT rfm_segment, count(*) AS customer_cnt, CAST(coalesce(sum(n), 0) AS BIGINT) AS recent_invoices,
    CAST(sum(monetary) AS DOUBLE) / sum(frequency) FILTER (monetary IS NOT NULL) AS avg_basket
  FROM seg LEFT JOIN recent r ON r.customer_id = seg.customer_id AND r.country IS NOT DISTINCT FROM seg.country
  GROUP BY rfm_segment)
SELECT rfm_segment, customer_cnt, recent_invoices, recent_invoices / customer_cnt AS recent_frequency, avg_basket,
  recent_invoices * avg_basket AS expected_spend
FROM g"""

CUSTOMER_CATEGORY_SEGMENTS = f"""WITH {_LINES_CTE},
spend AS (
  SELECT customer_id, coalesce(nullif(lower(trim(p.category)), ''), 'uncategorised') AS category,
    CAST(coalesce(sum({_VALUE}), 0) AS DECIMAL(38,4)) AS spend
  FROM pur LEFT JOIN products p ON p.stock_code = pur.stock_code
  WHERE NOT coalesce(p.is_service, false) GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY spend DESC, category) AS place,
    sum(greatest(spend, 0)) OVER (PARTITION BY customer_id) AS positive, count(*) OVER (PARTITION BY customer_id) AS category_cnt
  FROM spend)
SELECT customer_id, category AS main_category, spend AS main_spend,
  CASE WHEN spend > 0 THEN CAST(spend AS DOUBLE) / CAST(positive AS DOUBLE) END AS spend_share, category_cnt
FROM ranked WHERE place = 1"""

CANCELLATION_MATCHES = f"""WITH {_LINES_CTE},
gone AS (SELECT row_number() OVER () AS id, * FROM ident WHERE invoice_no LIKE 'C%' AND quantity < 0),
fit AS (
  SELECT g.id, p.invoice_no, p.invoice_ts, row_number() OVER (PARTITION BY g.id ORDER BY p.invoice_ts DESC, p.invoice_no) AS place
  FROM gone g JOIN pur p ON p.customer_id = g.customer_id AND p.stock_code = g.stock_code
    AND p.invoice_ts <= g.invoice_ts AND p.quantity >= -g.quantity)
SELECT g.invoice_no, g.stock_code, g.customer_id, g.invoice_ts, g.quantity, f.invoice_no AS purchase_invoice_no,
  f.invoice_ts AS purchase_ts, {_days('f.invoice_ts', 'g.invoice_ts')} AS days_kept
FROM gone g LEFT JOIN fit f ON f.id = g.id AND f.place = 1"""

NEXT_PRODUCT_OFFERS = f"""WITH {_SEGMENTS_CTE},
bought AS (SELECT DISTINCT customer_id, country, stock_code FROM pur JOIN products USING (stock_code) WHERE NOT is_service),
popular AS (
  SELECT rfm_segment, stock_code, count(*) AS segment_buyers FROM seg JOIN bought b
    ON b.customer_id = seg.customer_id AND b.country IS NOT DISTINCT FROM seg.country GROUP BY ALL),
sizes AS (SELECT rfm_segment, count(*) AS n FROM seg GROUP BY ALL)
SELECT customer_id, country, rfm_segment, CAST(row_number() OVER w AS INTEGER) AS offer_rank, stock_code, segment_buyers,
  segment_buyers / n AS segment_share
FROM seg JOIN popular USING (rfm_segment) JOIN sizes USING (rfm_segment)
WHERE NOT EXISTS (SELECT 1 FROM bought b WHERE b.customer_id = seg.customer_id AND b.stock_code = popular.stock_code)
WINDOW w AS (PARTITION BY customer_id, country ORDER BY segment_buyers DESC, stock_code)
QUALIFY row_number() OVER w <= 5"""

SNAPSHOT_HISTORY_AUDIT = f"""WITH {_LATEST_CTE},
report_windows AS (
  SELECT row_number() OVER (ORDER BY snapshot_date) AS window_id, CAST(snapshot_date AS VARCHAR) AS window_name,
    {_START} AS start_ts, CAST(snapshot_date AS TIMESTAMP) AS end_ts, CAST(snapshot_date AS TIMESTAMP) AS as_of_ts
  FROM (SELECT DISTINCT snapshot_date FROM segment_snapshots) d),
{_WINDOW_SEG.replace('w.end_ts)', 'w.end_ts AND pur.loaded_at <= w.end_ts)')},
rebuilt AS (SELECT CAST(window_name AS DATE) AS snapshot_date, customer_id, country, rfm_segment FROM wseg)
SELECT coalesce(s.snapshot_date, r.snapshot_date) AS snapshot_date, coalesce(s.customer_id, r.customer_id) AS customer_id,
  coalesce(s.country, r.country) AS country, s.rfm_segment AS stored_segment, r.rfm_segment AS rebuilt_segment,
  CASE WHEN s.snapshot_date IS NULL THEN 'missing' WHEN r.snapshot_date IS NULL THEN 'unsupported'
       WHEN s.rfm_segment = r.rfm_segment THEN 'same' ELSE 'different' END AS status
FROM latest s FULL JOIN rebuilt r ON s.snapshot_date = r.snapshot_date AND s.customer_id = r.customer_id
  AND s.country IS NOT DISTINCT FROM r.country"""

SEGMENT_PUBLICATION = f"""WITH {_SEGMENTS_CTE}
SELECT table_name, rfm_segment, count(*) AS customer_cnt
FROM seg, (VALUES ('customer_segments'), ('segment_counts'), ('segment_summary')) t(table_name) GROUP BY ALL"""

CUSTOMER_REVENUE_BRIDGE = f"""WITH {_LINES_CTE},
q AS (SELECT * FROM (VALUES (1, TIMESTAMP '2023-04-01'), (2, TIMESTAMP '2023-07-01'), (3, TIMESTAMP '2023-10-01'), (4, {_END})) t(no, quarter_end)),
own AS (
  SELECT customer_id, (SELECT min(no) FROM q WHERE quarter_end >= invoice_ts) AS no, coalesce(sum({_VALUE}), 0) AS spend
  FROM pur GROUP BY ALL),
pairs AS (
  SELECT q.quarter_end, c.customer_id, n.spend AS now, b.spend AS before, c.first_no < q.no AS known
  FROM q CROSS JOIN (SELECT customer_id, min(no) AS first_no FROM own GROUP BY ALL) c
  LEFT JOIN own n ON n.customer_id = c.customer_id AND n.no = q.no
  LEFT JOIN own b ON b.customer_id = c.customer_id AND b.no = q.no - 1)
SELECT quarter_end, CASE WHEN now IS NULL THEN 'lost' WHEN NOT known THEN 'new' WHEN before IS NULL THEN 'won back'
    WHEN now > before THEN 'grown' WHEN now < before THEN 'shrunk' ELSE 'same' END AS movement,
  count(*) AS customers, CAST(coalesce(sum(before), 0) AS DECIMAL(38,4)) AS spend_before, CAST(coalesce(sum(now), 0) AS DECIMAL(38,4)) AS spend
FROM pairs WHERE now IS NOT NULL OR before IS NOT NULL GROUP BY ALL"""



def _relabelled(lines: str, keys: str = "customer_id, country", counted: str = "true") -> str:
    """Labels from scratch over ``lines``; only ``counted`` lines give recency and frequency."""
    return f"""(WITH rfmc AS (
    SELECT customer_id, {'country' if 'country' in keys else 'NULL AS country'},
           {_days(f'max(invoice_ts) FILTER ({counted})', _AS_OF)} AS recency,
           count(DISTINCT invoice_no) FILTER ({counted}) AS frequency,
           CAST(round(CAST(sum({_VALUE}) AS DECIMAL(38,4)), 2) AS DECIMAL(38,2)) AS monetary
    FROM ({lines}) GROUP BY {keys} HAVING count(*) FILTER ({counted}) > 0), {_SCORING}
  SELECT customer_id, country, {_DETAILED_CASE} AS label FROM scored)"""


SEGMENT_SENSITIVITY = f"""WITH {_SEGMENTS_CTE},
l AS (
  SELECT seg.customer_id, seg.country, rfm_segment, a.label AS without_repeats, b.label AS without_negatives,
         c.label AS net_of_returns, d.label AS across_countries
  FROM seg
  LEFT JOIN {_relabelled('SELECT DISTINCT * EXCLUDE (loaded_at) FROM pur')} a
    ON a.customer_id = seg.customer_id AND a.country IS NOT DISTINCT FROM seg.country
  LEFT JOIN {_relabelled('SELECT * FROM pur WHERE coalesce(quantity, 0) >= 0 AND coalesce(unit_price, 0) >= 0')} b
    ON b.customer_id = seg.customer_id AND b.country IS NOT DISTINCT FROM seg.country
  LEFT JOIN {_relabelled('SELECT * FROM ident WHERE invoice_no IS NOT NULL', counted="invoice_no NOT LIKE 'C%'")} c
    ON c.customer_id = seg.customer_id AND c.country IS NOT DISTINCT FROM seg.country
  LEFT JOIN {_relabelled('SELECT * FROM pur', keys='customer_id')} d ON d.customer_id = seg.customer_id)
SELECT *, CAST((without_repeats IS DISTINCT FROM rfm_segment)::INT + (without_negatives IS DISTINCT FROM rfm_segment)::INT
  + (net_of_returns IS DISTINCT FROM rfm_segment)::INT + (across_countries IS DISTINCT FROM rfm_segment)::INT AS INT) AS changes
FROM l"""

#: Gaps of more than 90 days after a purchase, and customers who have not bought for 90 days at the end.
LAPSE_ALERTS = f"""WITH {_LINES_CTE},
n AS (
  SELECT customer_id, invoice_ts, lead(invoice_ts) OVER (PARTITION BY customer_id ORDER BY invoice_ts) AS returned_at
  FROM (SELECT DISTINCT customer_id, invoice_ts FROM pur))
SELECT customer_id, invoice_ts AS last_purchase_ts, invoice_ts + INTERVAL 90 DAY AS lapsed_at, returned_at
FROM n WHERE invoice_ts + INTERVAL 90 DAY <= {_AS_OF} AND (returned_at IS NULL OR returned_at > invoice_ts + INTERVAL 90 DAY)"""

REFERENCE_SQL = {
    "segment_sensitivity": SEGMENT_SENSITIVITY,
    "customer_revenue_bridge": CUSTOMER_REVENUE_BRIDGE,
    "cancellation_matches": CANCELLATION_MATCHES,
    "next_product_offers": NEXT_PRODUCT_OFFERS,
    "snapshot_history_audit": SNAPSHOT_HISTORY_AUDIT,
    "segment_publication": SEGMENT_PUBLICATION,
    "in_window_lines": IN_WINDOW_LINES,
    "identified_lines": IDENTIFIED_LINES,
    "purchase_lines": PURCHASE_LINES,
    "lines_at_instant": LINES_AT_INSTANT,
    "lines_on_date": LINES_ON_DATE,
    "range_profile": RANGE_PROFILE,
    "null_profile": NULL_PROFILE,
    "lines_per_customer": LINES_PER_CUSTOMER,
    "anonymous_invoices": ANONYMOUS_INVOICES,
    "negative_quantity_lines": NEGATIVE_QUANTITY_LINES,
    "cancellation_check": CANCELLATION_CHECK,
    "duplicate_lines": DUPLICATE_LINES,
    "customer_country_conflicts": CUSTOMER_COUNTRY_CONFLICTS,
    "invoice_conflicts": INVOICE_CONFLICTS,
    "late_lines": LATE_LINES,
    "country_profile": COUNTRY_PROFILE,
    "quarantine_invalid_lines": QUARANTINE_INVALID_LINES,
    "purchase_recency": PURCHASE_RECENCY,
    "rfm_by_customer": RFM_BY_CUSTOMER,
    "rfm_by_customer_country": RFM_BY_CUSTOMER_COUNTRY,
    "customer_audit": CUSTOMER_AUDIT,
    "returns_by_customer": RETURNS_BY_CUSTOMER,
    "net_rfm_by_customer": NET_RFM_BY_CUSTOMER,
    "customer_first_last_purchase": CUSTOMER_FIRST_LAST_PURCHASE,
    "invoice_totals": INVOICE_TOTALS,
    "monthly_revenue_by_country": MONTHLY_REVENUE_BY_COUNTRY,
    "rfm_monthly_snapshots": RFM_MONTHLY_SNAPSHOTS,
    "quartile_arrays": QUARTILE_ARRAYS,
    "percentile_arrays": PERCENTILE_ARRAYS,
    "rfm_cutpoints": RFM_CUTPOINTS,
    "rfm_scores": RFM_SCORES,
    "fm_scores": FM_SCORES,
    "rfm_score_grid": RFM_SCORE_GRID,
    "rf_grid": RF_GRID,
    "customer_segments": CUSTOMER_SEGMENTS,
    "customer_segments_simplified": CUSTOMER_SEGMENTS_SIMPLIFIED,
    "segment_counts": SEGMENT_COUNTS,
    "segment_counts_simplified": SEGMENT_COUNTS_SIMPLIFIED,
    "segment_summary": SEGMENT_SUMMARY,
    "segment_summary_by_country": SEGMENT_SUMMARY_BY_COUNTRY,
    "segment_counts_by_country": SEGMENT_COUNTS_BY_COUNTRY,
    "top_customers_by_segment": TOP_CUSTOMERS_BY_SEGMENT,
    "segments_by_rule_set": SEGMENTS_BY_RULE_SET,
    "rule_set_counts": RULE_SET_COUNTS,
    "latest_segment_snapshots": LATEST_SEGMENT_SNAPSHOTS,
    "snapshot_segment_counts": SNAPSHOT_SEGMENT_COUNTS,
    "segment_changes": SEGMENT_CHANGES,
    "segment_transitions": SEGMENT_TRANSITIONS,
    "rfm_scores_by_country": RFM_SCORES_BY_COUNTRY,
    "segment_report_by_window": SEGMENT_REPORT_BY_WINDOW,
    "segment_counts_by_window": SEGMENT_COUNTS_BY_WINDOW,
    "segment_dwell_time": SEGMENT_DWELL_TIME,
    "segment_dwell_summary": SEGMENT_DWELL_SUMMARY,
    "customer_cohort_retention": CUSTOMER_COHORT_RETENTION,
    "snapshot_transitions": SNAPSHOT_TRANSITIONS,
    "rfm_scores_by_window": RFM_SCORES_BY_WINDOW,
    "segment_backtest": SEGMENT_BACKTEST,
    "segment_revenue_forecast": SEGMENT_REVENUE_FORECAST,
    "customer_category_segments": CUSTOMER_CATEGORY_SEGMENTS,
}

#: Lines that pass every quarantine check, as the line table of the streaming ingestion.
VALID_LINES = f"""SELECT {_LINE_COLS} FROM (
  SELECT *, CASE
    WHEN invoice_no IS NULL OR regexp_matches(invoice_no, '^\\s*$') THEN 'missing_invoice_no'
    WHEN invoice_ts IS NULL THEN 'missing_invoice_ts'
    WHEN quantity IS NULL THEN 'missing_quantity'
    WHEN unit_price IS NULL THEN 'missing_unit_price' END AS reason
  FROM invoice_lines) WHERE reason IS NULL"""

#: Sales lines per invoice date and country that arrived within 48 hours after the day ended.
DAILY_SALES = f"""SELECT CAST(invoice_ts AS DATE) AS sales_date, country, CAST(count(*) AS BIGINT) AS lines,
  CAST(sum({_VALUE}) AS DECIMAL(38,4)) AS revenue
FROM invoice_lines
WHERE invoice_ts IS NOT NULL AND invoice_no IS NOT NULL AND quantity IS NOT NULL AND unit_price IS NOT NULL
  AND invoice_no NOT LIKE 'C%'
  AND loaded_at <= CAST(CAST(invoice_ts AS DATE) AS TIMESTAMP) + INTERVAL 3 DAY
GROUP BY ALL"""

#: The whole line table, as ingestion must reproduce it.
ALL_LINES = "SELECT * FROM invoice_lines"

