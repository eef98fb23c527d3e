"""DuckDB SQL equivalents of the queries in ``plans.profiles``."""

from tillwatch.plans.shared_sql import (
    COMPLETE_PROFILES,
    MEAN_PERIOD,
    PROFILES,
    STORED_STATISTICS,
)

USER_PROFILES = f"WITH {PROFILES} SELECT * FROM profiles"

USER_PAYMENT_STATS = f"""
WITH {STORED_STATISTICS}
SELECT * FROM stored_statistics WHERE user_id IN (SELECT id FROM users)
"""

COMPLETE_CASES = f"""
WITH {COMPLETE_PROFILES}
SELECT user_id, CASE WHEN is_fraudster THEN 'Fraudster' ELSE 'Normal' END AS class_name,
       transaction_count, mean_transaction_period, total_amount_usd, median_amount_usd
FROM complete_profiles
"""

PAYMENT_INTERVALS = """
SELECT id, user_id, lag(id) OVER in_time AS previous_id,
       epoch_us(created_date) - lag(epoch_us(created_date)) OVER in_time AS gap_us
FROM payments WINDOW in_time AS (PARTITION BY user_id ORDER BY created_date, id)
"""

MEAN_PERIOD_IN_FEED_ORDER = f"""
WITH bookings AS (
    SELECT *, epoch_us(created_date) AS micros FROM payment_feed
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY message_no) = 1
),
gaps AS (
    SELECT *, abs(micros - lag(micros) OVER (PARTITION BY user_id ORDER BY message_no)) AS gap
    FROM bookings
)
SELECT user_id, count(*) AS transaction_count,
       (sum(gap) // nullif(count(gap), 0) // 3600000000)::BIGINT AS period_feed_order,
       {MEAN_PERIOD} AS period_time_order
FROM gaps GROUP BY user_id
"""

SPEND_QUANTILES = f"""
WITH {STORED_STATISTICS}
SELECT unnest([25, 50, 75, 99]) AS percentile,
       unnest(quantile_cont(total_amount_usd, [0.25, 0.5, 0.75, 0.99])) AS total_amount_usd,
       count(*) AS payers
FROM stored_statistics
"""

TRIM_OUTLIERS = f"""
WITH {STORED_STATISTICS}
SELECT user_id, transaction_count, total_amount_usd, threshold FROM trimmed
"""
