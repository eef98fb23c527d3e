"""DuckDB SQL equivalents of the model-independent parts of ``plans.history``."""

from tillwatch.plans.shared_sql import KNOWN_USERS, MEAN_PERIOD, PRICED_PAYMENTS

BACKFILL_PROFILE_HISTORY = f"""
WITH {PRICED_PAYMENTS},
snapshots AS (
    SELECT (unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))
            + INTERVAL 1 MONTH)::DATE AS as_of
    FROM priced
)
SELECT as_of, user_id, count(*) AS transaction_count, {MEAN_PERIOD} AS mean_transaction_period,
       coalesce(sum(dollars), 0) AS total_amount_usd, median(dollars) AS median_amount_usd
FROM priced JOIN snapshots ON created_date < as_of
GROUP BY as_of, user_id
"""

REPLAYED_PAYMENT_TOTALS = f"""
WITH {PRICED_PAYMENTS}, {KNOWN_USERS},
checks AS (
    SELECT unnest(generate_series(DATE '2017-02-01', DATE '2018-01-01', INTERVAL 1 MONTH))::DATE
           AS check_date
)
SELECT u.user_id, check_date, CASE WHEN u.is_fraudster THEN 1 ELSE -1 END AS label,
       nullif(count(*) FILTER (p.created_date < check_date), 0) AS transaction_count,
       sum(coalesce(dollars, 0)) FILTER (p.created_date < check_date) AS total_amount_usd,
       coalesce(sum(dollars) FILTER (p.created_date >= check_date), 0) AS later_usd
FROM known_users u
JOIN checks ON u.created_date < check_date
LEFT JOIN priced p ON p.user_id = u.user_id
WHERE u.created_date >= DATE '2017-01-01'
GROUP BY ALL
"""
