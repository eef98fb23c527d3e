"""DuckDB SQL equivalents of the queries in ``plans.features``."""

from tillwatch.plans.shared_sql import LATEST_PAYMENTS, PROFILES, build_unpivot_query

_COLUMNS = "currency merchant_country source state"

_VOCABULARY = f"""
entries AS ({build_unpivot_query("payments", _COLUMNS, "id, user_id")}),
vocabulary AS (
    SELECT column_name, value, count(*) AS payment_count,
           sum(count(*)) OVER (PARTITION BY column_name) AS total
    FROM entries GROUP BY 1, 2 QUALIFY payment_count * 1000 > total
)"""

# Sorting by column_name preserves the column order only because _COLUMNS is alphabetical.
_ONE_HOT_INDEX = f"""{_VOCABULARY},
places AS (
    SELECT (row_number() OVER (ORDER BY column_name, value) - 1)::INTEGER AS place,
           column_name || '_' || value AS name, column_name, value
    FROM (SELECT DISTINCT column_name, value FROM entries)
)"""


def _build_shares_cte(users_table: str, unpivoted_table: str) -> str:
    """Build a ``shares`` CTE with the relative frequency of each vocabulary value per user."""
    return f"""
shares AS (
    SELECT user_id, column_name, value,
           coalesce(n, 0) / sum(n) OVER (PARTITION BY user_id, column_name) AS share
    FROM (
        SELECT user_id, unnest(
            (SELECT list(struct_pack(column_name, value)) FROM vocabulary), recursive := true
        )
        FROM (SELECT DISTINCT user_id FROM {users_table})
    )
    LEFT JOIN (SELECT user_id, column_name, value, count(*) AS n FROM {unpivoted_table} GROUP BY ALL)
        USING (user_id, column_name, value)
)"""


_FEATURES = f"""{PROFILES}, {_VOCABULARY}, {_build_shares_cte("profiles", "entries")},
encoded AS (
    SELECT user_id, CASE is_fraudster WHEN true THEN 1 WHEN false THEN -1 END AS label,
           has_email, birth_year, CASE WHEN kyc = 'PASSED' THEN 1 ELSE 0 END AS kyc,
           failed_sign_in_attempts, transaction_count, mean_transaction_period,
           total_amount_usd, median_amount_usd
    FROM profiles
),
features AS (
    SELECT user_id, feature, value, label
    FROM (SELECT user_id, label, COLUMNS(* EXCLUDE (user_id, label))::DOUBLE FROM encoded)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (user_id, label))))
    UNION ALL
    SELECT user_id, column_name || '_' || value, share, label
    FROM shares JOIN encoded USING (user_id)
),
names AS (
    SELECT unnest([
        'has_email', 'birth_year', 'kyc', 'failed_sign_in_attempts', 'transaction_count',
        'mean_transaction_period', 'total_amount_usd', 'median_amount_usd'
    ]) AS feature
    UNION ALL
    SELECT column_name || '_' || value FROM vocabulary
)"""

CATEGORY_VOCABULARY = f"""
WITH {_VOCABULARY}
SELECT column_name, value, payment_count, payment_count / total AS share,
       (row_number() OVER (PARTITION BY column_name ORDER BY value) - 1)::INTEGER AS value_no
FROM vocabulary
"""

ONE_HOT_PLACES = f"WITH {_ONE_HOT_INDEX} SELECT * FROM places"

ONE_HOT_PAYMENTS = f"""
WITH {_ONE_HOT_INDEX}
SELECT id, (SELECT count(*) FROM places)::INTEGER AS width, list(place ORDER BY place) AS ones
FROM entries JOIN places USING (column_name, value) GROUP BY id
"""

USER_CATEGORY_COUNTS = f"""
WITH {_VOCABULARY}
SELECT user_id, column_name, value, count(*) AS payment_count FROM entries GROUP BY ALL
"""

USER_CATEGORY_SHARES = f"""
WITH {_VOCABULARY}, {_build_shares_cte("payments", "entries")}
SELECT * FROM shares WHERE share > 0
"""

SHARES_WITH_SAVED_VOCABULARY = f"""
WITH {_VOCABULARY}, {LATEST_PAYMENTS},
new_entries AS ({build_unpivot_query("newest_payments", _COLUMNS, "user_id")}),
{_build_shares_cte("newest_payments", "new_entries")}
SELECT * FROM shares
"""

BUILD_FEATURE_STORE = f"WITH {_FEATURES} SELECT * FROM features"

READ_FEATURE_STORE = f"""
WITH {_FEATURES}
SELECT encoded.*, count(share)::INTEGER AS shares_filled,
       count(*) FILTER (share > 0)::INTEGER AS shares_used, sum(share * share) AS shares_squared
FROM encoded LEFT JOIN shares USING (user_id) GROUP BY ALL
"""

LOOKUP_USER_FEATURES = f"""
WITH {_FEATURES} SELECT * FROM features WHERE user_id IN (SELECT user_id FROM fraudsters)
"""

FEATURE_CSV_ROUND_TRIP = f"""
WITH {_FEATURES}
SELECT feature, count(user_id) AS user_count, count(value) AS filled,
       sum(value) AS total, min(value) AS lowest, max(value) AS highest
FROM (SELECT feature FROM names UNION ALL SELECT 'label')
LEFT JOIN (
    SELECT user_id, feature, value FROM features
    UNION ALL
    SELECT user_id, 'label', label FROM encoded
) USING (feature)
GROUP BY feature
"""

FEATURE_CLASS_CONTRAST = f"""
WITH {_FEATURES}
SELECT feature,
       count(value) FILTER (label = -1) AS normal_count,
       count(value) FILTER (label = 1) AS fraudster_count,
       avg(value) FILTER (label = -1) AS normal_mean,
       avg(value) FILTER (label = 1) AS fraudster_mean
FROM names LEFT JOIN features USING (feature) GROUP BY feature
"""
