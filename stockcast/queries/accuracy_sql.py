"""DuckDB SQL versions of the ``accuracy`` queries that need no parameter search, for parity tests."""

from stockcast.queries.forecasts_sql import (
    PLANNED_PANEL,
    PLANNED_SERIES,
    SMOOTHED_STATES,
)
from stockcast.queries.sales_sql import RESAMPLE_MONTHLY

TEMPORAL_SPLIT = f"""
WITH life AS (
    SELECT item, date_trunc('month', month_end)::DATE AS year_month, pieces,
        row_number() OVER (PARTITION BY item ORDER BY month_end DESC) AS from_end,
        count(*) OVER (PARTITION BY item) AS n
    FROM ({RESAMPLE_MONTHLY})
), roles AS (
    SELECT item, year_month, if(from_end <= (n + 4) // 5, 'test', 'train') AS role, pieces FROM life
    UNION ALL
    SELECT item, (year_month + to_months(unnest(generate_series(1, 12))::INT))::DATE, 'future', NULL
    FROM life WHERE from_end = 1
)
SELECT item, year_month, role,
    (row_number() OVER (PARTITION BY item, role ORDER BY year_month))::INT AS step, pieces
FROM roles
"""

ROLLING_ORIGIN_BACKTEST = f"""
WITH series AS ({PLANNED_SERIES}), line AS (
    SELECT item, t + 1 AS n, regr_slope(pieces, t) OVER so_far AS slope,
        regr_intercept(pieces, t) OVER so_far AS intercept
    FROM ({PLANNED_PANEL}) WINDOW so_far AS (PARTITION BY item ORDER BY t)
), ahead AS (
    SELECT *, unnest(generate_series(1, least(12, 60 - n)))::INT AS step
    FROM ({SMOOTHED_STATES}) JOIN line USING (item, n) WHERE n BETWEEN 36 AND 59
), scored AS (
    SELECT item, 'holt_winters' AS model, step, y[n + step] AS actual,
        abs(actual - (l + step * b + s[n + step])) AS miss
    FROM ahead
    UNION ALL
    SELECT item, 'linear_trend', step, y[n + step] AS actual,
        abs(actual - (intercept + slope * (n + step - 1)))
    FROM ahead
)
SELECT item, model, step, count(*)::INT AS origins, avg(miss) AS mad, avg(miss * miss) AS mse,
    avg(if(actual = 0, 0, 100 * miss / abs(actual))) AS mape
FROM scored GROUP BY ALL
"""
