"""DuckDB reference SQL for the exact (non-approximate) ``profiles`` queries, used in parity tests."""

from stockcast.queries.sales_sql import MONTHLY_PANEL

DEMAND_HISTORY = f"""
SELECT item, year_month, pieces, if(year >= 2020, 'test', 'train') AS period,
    EXISTS (FROM excluded_items e WHERE e.item = p.item) AS sparse
FROM ({MONTHLY_PANEL}) p
"""

VOLATILITY_SHIFT = f"""
SELECT item, train / 100 AS std_train, test / 100 AS std_test,
    row_number() OVER (ORDER BY test - train DESC, item) AS rank
FROM (
    SELECT item, round_even(stddev_samp(pieces) FILTER (year < 2020) * 100, 0) AS train,
        round_even(stddev_samp(pieces) FILTER (year = 2020) * 100, 0) AS test
    FROM ({MONTHLY_PANEL}) GROUP BY item
)
"""

ZERO_DEMAND_SHARE = f"""
SELECT *, round(zero_months * 100 / 60, 2) AS zero_pct,
    row_number() OVER (ORDER BY zero_months DESC, item) AS rank
FROM (SELECT item, count(*) FILTER (pieces = 0) AS zero_months FROM ({MONTHLY_PANEL}) GROUP BY item)
"""

REVENUE_PARETO = f"""
SELECT item, amount, amount::DOUBLE / total::DOUBLE AS share,
    round_even((running * 100000)::DOUBLE / (total * 100)::DOUBLE, 0) / 10 AS cum_pct, rank
FROM (
    SELECT *, nullif(sum(amount) OVER (), 0) AS total, sum(amount) OVER ranked AS running,
        row_number() OVER ranked AS rank
    FROM (SELECT item, sum(amount)::DECIMAL(28, 2) AS amount FROM ({MONTHLY_PANEL}) GROUP BY item)
    WINDOW ranked AS (ORDER BY amount DESC, item)
)
"""

SPARSE_LIST_REVIEW = f"""
SELECT item, CASE
    WHEN zero_pct IS NULL THEN 'unknown'
    WHEN listed IS NULL THEN 'add'
    WHEN zero_pct > 75 THEN 'keep'
    ELSE 'remove' END AS verdict, zero_pct, amount
FROM ({ZERO_DEMAND_SHARE}) JOIN ({REVENUE_PARETO}) USING (item)
FULL JOIN (SELECT DISTINCT item, true AS listed FROM excluded_items WHERE item IS NOT NULL) USING (item)
WHERE listed OR zero_pct > 75
"""

ABC_XYZ_CLASSES = f"""
SELECT item, amount, variation,
    CASE WHEN before < 0.8 * total THEN 'A' WHEN before < 0.95 * total THEN 'B' ELSE 'C' END AS abc,
    CASE WHEN variation <= 0.5 THEN 'X' WHEN variation <= 1 THEN 'Y' ELSE 'Z' END AS xyz
FROM (
    SELECT *, sum(greatest(amount, 0)) OVER () AS total,
        sum(greatest(amount, 0)) OVER (ORDER BY rank) - greatest(amount, 0) AS before
    FROM ({REVENUE_PARETO})
) LEFT JOIN (
    SELECT item, stddev_samp(pieces) / avg(pieces) AS variation
    FROM ({MONTHLY_PANEL}) GROUP BY item HAVING sum(pieces) > 0
) USING (item)
"""

CENTERED_TREND = f"""
SELECT *, pieces - trend AS detrended FROM (
    SELECT item, year_month, pieces,
        CASE WHEN year_month BETWEEN DATE '2016-07-01' AND DATE '2020-06-01' THEN (
            sum(pieces) OVER (in_order ROWS BETWEEN 6 PRECEDING AND 5 FOLLOWING)
            + sum(pieces) OVER (in_order ROWS BETWEEN 5 PRECEDING AND 6 FOLLOWING)
        ) / 24 END AS trend
    FROM ({MONTHLY_PANEL}) WINDOW in_order AS (PARTITION BY item ORDER BY year_month)
)
"""

SEASONAL_COMPONENT = f"""
SELECT item, month(year_month)::INT AS month,
    avg(detrended) - avg(avg(detrended)) OVER (PARTITION BY item) AS seasonal
FROM ({CENTERED_TREND}) GROUP BY item, month(year_month)
"""

MONTH_OF_YEAR_MEAN = f"""
SELECT item, month, sum(pieces) / 5 AS mean_pieces FROM ({MONTHLY_PANEL}) GROUP BY item, month
"""
