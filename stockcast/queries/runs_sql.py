"""DuckDB reference SQL for the profiling stage summary, used in parity tests."""

from stockcast.queries.profiles_sql import (
    REVENUE_PARETO,
    VOLATILITY_SHIFT,
    ZERO_DEMAND_SHARE,
)

DESCRIPTIVE_ANALYSIS = f"""
SELECT item, std_train, std_test, zero_months, zero_pct, amount, share, cum_pct,
    if(EXISTS (FROM excluded_items e WHERE e.item = v.item), 0, 60)::BIGINT AS staged_months
FROM ({VOLATILITY_SHIFT}) v JOIN ({ZERO_DEMAND_SHARE}) USING (item) JOIN ({REVENUE_PARETO}) USING (item)
"""
