"""DuckDB reference SQL for the ``forecasts`` queries that need no parameter search, used in parity tests."""

from stockcast.queries.sales_sql import MONTHLY_PANEL

PLANNED_PANEL = f"""
SELECT *, (year - 2016) * 12 + month - 1 AS t FROM ({MONTHLY_PANEL}) ANTI JOIN excluded_items USING (item)
"""

PLANNED_SERIES = (
    f"SELECT item, list(pieces ORDER BY t) AS y FROM ({PLANNED_PANEL}) GROUP BY item"
)

# Holt-Winters state after each month n of the "series" table, using the default weights. The list s
# grows by one value per month, so s[n + h] is the seasonal component h months ahead.
SMOOTHED_STATES = """
WITH RECURSIVE start AS (
    SELECT item, y, list_sum(y[1:12]) / 12 AS u1, list_sum(y[13:24]) / 12 AS u2,
        (u2 - u1) / 12 AS b, u1 - 6.5::DOUBLE * b AS l,
        0.3::DOUBLE AS alpha, 0.1::DOUBLE AS beta, 0.2::DOUBLE AS gamma
    FROM series WHERE len(y) >= 24
), state AS (
    SELECT item, y, alpha, beta, gamma, 0 AS n, l, b,
        list_transform(y[1:12], lambda v, i: v - l - i * b) AS s
    FROM start
    UNION ALL
    SELECT item, y, alpha, beta, gamma, n + 1, l + b + alpha * e, b + alpha * beta * e,
        list_append(s, s[n + 1] + gamma * e)
    FROM (SELECT *, y[n + 1] - (l + b + s[n + 1]) AS e FROM state WHERE n < len(y))
)
SELECT item, y, n, l, b, s FROM state
"""

LINEAR_TREND_FORECAST = f"""
SELECT item, year_month, slope, intercept, intercept + slope * t AS forecast FROM (
    SELECT *, regr_slope(pieces, t) FILTER (t < 48) OVER (PARTITION BY item) AS slope,
        regr_intercept(pieces, t) FILTER (t < 48) OVER (PARTITION BY item) AS intercept
    FROM ({PLANNED_PANEL})
) WHERE t >= 48
"""

HOLT_WINTERS_GIVEN_WEIGHTS = f"""
WITH series AS ({PLANNED_SERIES})
SELECT item, (DATE '2016-01-01' + to_months((n + h - 1)::INT))::DATE AS year_month,
    if(n < 60, 'fitted', 'forecast') AS kind, l + h * b + s[n + h] AS value
FROM (SELECT *, unnest(generate_series(1, if(n < 60, 1, 12))) AS h FROM ({SMOOTHED_STATES}))
"""

FORECAST_FROM_FIRST_SALE = f"""
WITH series AS (
    SELECT item, coalesce(list(pieces ORDER BY t) FILTER (launched), []) AS y
    FROM (
        SELECT *, bool_or(pieces != 0) OVER (PARTITION BY item ORDER BY t) AS launched
        FROM ({PLANNED_PANEL})
    ) GROUP BY item
)
SELECT item, make_date(2021, h, 1) AS year_month, months,
    CASE WHEN months = 0 THEN 'no_demand' WHEN months < 24 THEN 'too_short' ELSE 'ok' END AS status,
    l + h * b + s[n + h] AS forecast
FROM (SELECT item, len(y)::INT AS months, unnest(generate_series(1, 12)) AS h FROM series)
LEFT JOIN (SELECT * FROM ({SMOOTHED_STATES}) WHERE n = len(y)) USING (item)
"""

ARIMA_DIFFERENCING = f"""
WITH training AS (SELECT * FROM ({PLANNED_PANEL}) WHERE t < 48), tested AS (
    SELECT item, 0 AS times, t, pieces AS v FROM training
    UNION ALL
    SELECT item, 1, t, pieces - lag(pieces) OVER (PARTITION BY item ORDER BY t) FROM training
), centered AS (
    SELECT *, v - avg(v) OVER (PARTITION BY item, times) AS e FROM tested WHERE v IS NOT NULL
), terms AS (
    SELECT *, sum(e) OVER w AS walk,
        e * (e + 1.5 * lag(e, 1, 0) OVER w + lag(e, 2, 0) OVER w + 0.5 * lag(e, 3, 0) OVER w) AS term
    FROM centered WINDOW w AS (PARTITION BY item, times ORDER BY t)
), statistic AS (
    SELECT item, times, if(min(v) < max(v), sum(walk * walk) / (count(*) * sum(term)), NULL) AS kpss
    FROM terms GROUP BY item, times
)
SELECT item, max(kpss) FILTER (times = 0) AS kpss0, max(kpss) FILTER (times = 1) AS kpss1,
    CASE WHEN coalesce(kpss0, 0) <= 0.463 THEN 0 WHEN coalesce(kpss1, 0) <= 0.463 THEN 1 ELSE 2 END AS d
FROM statistic GROUP BY item
"""
