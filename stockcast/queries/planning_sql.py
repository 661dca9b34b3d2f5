"""DuckDB reference SQL for the ``planning`` queries that need no parameter search, used in parity tests."""

from stockcast.queries.forecasts_sql import HOLT_WINTERS_GIVEN_WEIGHTS
from stockcast.queries.sales_sql import MONTHLY_PANEL

_ELIGIBLE = "(year = 2020 OR EXISTS (FROM price_exceptions e WHERE e.item = p.item AND price_year = year))"

LATEST_UNIT_PRICE = f"""
SELECT item, max(year_month) FILTER (usable) AS price_month,
    arg_max(amount::DOUBLE / pieces, year_month) FILTER (usable) AS unit_price
FROM (SELECT *, pieces != 0 AND {_ELIGIBLE} AS usable FROM ({MONTHLY_PANEL}) p) GROUP BY item
"""

MONTHLY_UNIT_PRICES = f"""
SELECT item, year_month, unit_price, 100 * (unit_price - previous) / nullif(abs(previous), 0) AS change_pct,
    eligible, eligible AND year_month = max(year_month) OVER (PARTITION BY item, eligible) AS chosen
FROM (
    SELECT item, year_month, amount::DOUBLE / pieces AS unit_price, {_ELIGIBLE} AS eligible,
        lag(amount::DOUBLE / pieces) OVER (PARTITION BY item ORDER BY year_month) AS previous
    FROM ({MONTHLY_PANEL}) p WHERE pieces != 0
)
"""

UNPRICED_ITEMS = f"""
SELECT item, max(year_month) FILTER (pieces != 0) AS last_month,
    max(year) FILTER (pieces != 0) AS suggested_year,
    arg_max(amount::DOUBLE / pieces, year_month) FILTER (pieces != 0) AS fallback_price
FROM ({MONTHLY_PANEL}) JOIN ({LATEST_UNIT_PRICE}) USING (item) ANTI JOIN excluded_items USING (item)
WHERE unit_price IS NULL GROUP BY item
"""

_ANNUAL_DEMAND = f"""
SELECT item, pieces, unit_price, pieces * unit_price AS amount
FROM (
    SELECT item, sum(round_even(value, 0))::BIGINT AS pieces
    FROM ({HOLT_WINTERS_GIVEN_WEIGHTS}) WHERE kind = 'forecast' GROUP BY item
) JOIN ({LATEST_UNIT_PRICE}) USING (item)
"""

_ORDER_SQUARED = "2 * pieces::DOUBLE * order_cost / nullif(holding_cost, 0)"
_ORDER_QUANTITY = f"if({_ORDER_SQUARED} >= 0, round_even(sqrt(abs({_ORDER_SQUARED})) * 100, 0) / 100, NULL)"

INVENTORY_PLAN = f"""
SELECT *, round_even(pieces / 246, 0)::BIGINT AS daily_demand,
    unit_price * 0.3::DOUBLE AS holding_cost,
    round_even(amount * 0.05::DOUBLE, 0)::BIGINT AS order_cost,
    {_ORDER_QUANTITY} AS eoq, daily_demand * 31.5::DOUBLE AS rop
FROM ({_ANNUAL_DEMAND})
"""

INVENTORY_POLICY_SCENARIOS = f"""
SELECT policy_id, item, pieces,
    round_even(pieces / if(weekdays > holidays, weekdays - holidays, NULL), 0)::BIGINT AS daily_demand,
    unit_price * holding_rate AS holding_cost,
    coalesce(order_fee, round_even(amount * order_rate, 0)) AS order_cost,
    {_ORDER_QUANTITY} AS eoq, daily_demand * lead_days + daily_demand * safety_days AS rop
FROM (
    SELECT *, unnest((SELECT list(p) FROM planning_policies p), recursive := true)
    FROM ({_ANNUAL_DEMAND})
)
"""

# 1.6448536269514722 is the 95th percentile of the standard normal distribution.
SAFETY_STOCK_REVIEW = f"""
SELECT item, forecast_rmse, daily_demand * 1.5::DOUBLE AS policy_reserve,
    round_even(1.6448536269514722 * forecast_rmse * sqrt(30 / (246 / 12)), 0)::BIGINT AS safety_stock,
    safety_stock - policy_reserve AS shortfall
FROM ({INVENTORY_PLAN}) JOIN (
    SELECT item, sqrt(avg((pieces - value) ** 2)) AS forecast_rmse
    FROM ({HOLT_WINTERS_GIVEN_WEIGHTS}) JOIN ({MONTHLY_PANEL}) USING (item, year_month)
    WHERE year >= 2019 GROUP BY item
) USING (item)
"""
