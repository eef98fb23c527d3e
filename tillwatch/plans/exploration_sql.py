"""DuckDB SQL reference queries for ``plans.exploration``."""

from tillwatch.plans.quality_sql import LABEL_LEAKAGE, NULL_COUNTS
from tillwatch.plans.shared_sql import (
    COMPLETE_PROFILES,
    ENRICHED_PAYMENTS,
    FLAGGED_PAYMENTS,
    KNOWN_USERS,
    PRICED_PAYMENTS,
    STORED_STATISTICS,
    build_unpivot_query,
)

_PAYMENT_COLUMNS = (
    "state merchant_category merchant_country_name currency entry_method type source"
)

_TYPICAL_PROFILES = f"""{STORED_STATISTICS}, {KNOWN_USERS},
typical AS (SELECT * FROM known_users JOIN trimmed USING (user_id))"""


def _build_crosstab_cte(relation: str, columns: str) -> str:
    return f"""
crosstab AS (
    SELECT column_name, value, count(*) AS n,
           count(*) FILTER (NOT is_fraudster) AS normal_count,
           count(*) FILTER (is_fraudster) AS fraudster_count
    FROM ({build_unpivot_query(relation, columns, "is_fraudster")}) GROUP BY ALL
)"""


def _rank(count_col: str) -> str:
    row_number = (
        f"row_number() OVER (PARTITION BY column_name ORDER BY {count_col} DESC, value)"
    )
    return f"CASE WHEN {count_col} > 0 THEN {row_number} END::INTEGER"


_PAYMENT_CROSSTAB = (
    f"{ENRICHED_PAYMENTS}, {_build_crosstab_cte('enriched', _PAYMENT_COLUMNS)}"
)
_USER_CROSSTAB = f"{_TYPICAL_PROFILES}, {_build_crosstab_cte('typical', 'has_email kyc country_name')}"

_TOP_TEN = f"""
SELECT column_name, value, normal_count, fraudster_count,
       {_rank("normal_count")} AS normal_rank, {_rank("fraudster_count")} AS fraudster_rank
FROM crosstab QUALIFY normal_rank <= 10 OR fraudster_rank <= 10
"""

VALUE_FREQUENCIES = f"""
WITH {_PAYMENT_CROSSTAB}
SELECT column_name, value, n AS payment_count, {_rank("n")} AS value_rank FROM crosstab
"""

USER_VALUE_FREQUENCIES = f"""
WITH {_USER_CROSSTAB}
SELECT column_name, value, n AS user_count, {_rank("n")} AS value_rank FROM crosstab
"""

CLASS_CROSSTAB = f"WITH {_PAYMENT_CROSSTAB} SELECT * EXCLUDE (n) FROM crosstab"

TOP_PAYMENT_CATEGORIES = f"WITH {_PAYMENT_CROSSTAB} {_TOP_TEN}"

TOP_USER_CATEGORIES = f"WITH {_USER_CROSSTAB} {_TOP_TEN}"

MERGE_SMALL_CATEGORIES = f"""
WITH {_PAYMENT_CROSSTAB},
marked AS (SELECT *, n * 200 < sum(n) OVER (PARTITION BY column_name) AS rare FROM crosstab),
renamed AS (
    SELECT column_name, n,
           CASE WHEN rare AND count(*) OVER (PARTITION BY column_name, rare) > 1
                THEN 'OTHER' ELSE value END AS value
    FROM marked
)
SELECT column_name, value, sum(n)::BIGINT AS payment_count, count(*) AS source_values
FROM renamed GROUP BY ALL
"""

CLASS_SHARES = f"""
WITH {_PAYMENT_CROSSTAB},
marked AS (
    SELECT *, sum(n) OVER (PARTITION BY column_name, is_fraudster) AS total, n * 100 < total AS rare
    FROM (
        SELECT column_name, value, unnest([false, true]) AS is_fraudster,
               unnest([normal_count, fraudster_count]) AS n
        FROM crosstab
    )
),
renamed AS (
    SELECT column_name, is_fraudster, n, total,
           CASE WHEN rare AND count(*) OVER (PARTITION BY column_name, is_fraudster, rare) > 1
                THEN 'OTHER' ELSE value END AS value
    FROM marked
)
SELECT column_name, is_fraudster, value, sum(n)::BIGINT AS payment_count,
       100 * sum(n) / max(total) AS percentage
FROM renamed GROUP BY ALL HAVING sum(n) > 0
"""

CLASS_AMOUNT_SUMMARY = f"""
WITH {PRICED_PAYMENTS}
SELECT type, is_fraudster, count(*) AS payment_count, count(DISTINCT user_id) AS payers,
       count(dollars) AS priced, coalesce(sum(dollars), 0) AS total_usd,
       avg(dollars) AS mean_usd, median(dollars) AS median_usd
FROM priced GROUP BY ALL
"""

MONTHLY_CATEGORY_DRIFT = f"""
WITH {FLAGGED_PAYMENTS},
entries AS (
    SELECT *, date_trunc('month', created_date)::DATE AS month_start
    FROM (
        {build_unpivot_query("flagged", "currency merchant_country source state", "is_fraudster, created_date")}
    )
),
overall AS (
    SELECT column_name, is_fraudster, value,
           count(*) / sum(count(*)) OVER (PARTITION BY column_name, is_fraudster) AS share
    FROM entries GROUP BY 1, 2, 3
),
months AS (
    SELECT column_name, is_fraudster, month_start, count(*) AS payment_count
    FROM entries GROUP BY ALL
),
monthly AS (
    SELECT column_name, is_fraudster, month_start, value, count(*) AS n FROM entries GROUP BY ALL
)
SELECT column_name, is_fraudster, month_start, payment_count,
       sum(abs(coalesce(n, 0) / payment_count - share)) / 2 AS distance
FROM months
JOIN overall USING (column_name, is_fraudster)
LEFT JOIN monthly USING (column_name, is_fraudster, month_start, value)
GROUP BY ALL
"""

CLASS_BOX_STATS = f"""
WITH {_TYPICAL_PROFILES},
boxes AS (
    SELECT is_fraudster, quantile_cont(transaction_count, 0.25) AS q1,
           median(transaction_count) AS median, quantile_cont(transaction_count, 0.75) AS q3
    FROM typical GROUP BY ALL
),
placed AS (
    SELECT *, transaction_count BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM typical JOIN boxes USING (is_fraudster)
)
SELECT is_fraudster, count(*) AS user_count, q1, median, q3,
       least(q1, min(transaction_count) FILTER (inside)) AS whisker_low,
       greatest(q3, max(transaction_count) FILTER (inside)) AS whisker_high,
       count(*) FILTER (NOT inside) AS outliers
FROM placed GROUP BY is_fraudster, q1, median, q3
"""

CLASS_DENSITY = f"""
WITH {_TYPICAL_PROFILES},
measured AS (
    SELECT * FROM (
        SELECT is_fraudster, total_amount_usd, median_amount_usd, birth_year::DOUBLE AS birth_year
        FROM typical
    )
    UNPIVOT (v FOR measure IN (total_amount_usd, median_amount_usd, birth_year))
),
curves AS (
    SELECT measure, is_fraudster, stddev_samp(v) * pow(count(*), -0.2) AS h,
           min(v) - 2 * h AS low, max(v) + 2 * h AS high
    FROM measured GROUP BY 1, 2 HAVING min(v) < max(v)
),
points AS (
    SELECT *, low + (high - low) * point_no / 99 AS x
    FROM (SELECT *, unnest(range(100))::INTEGER AS point_no FROM curves)
),
estimated AS (
    SELECT measure, is_fraudster, point_no, x,
           avg(exp(-pow((x - v) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS density
    FROM points JOIN measured USING (measure, is_fraudster) GROUP BY ALL
)
SELECT * REPLACE (CASE WHEN density < 1e-30 THEN 0 ELSE density END AS density) FROM estimated
"""

CLASS_PAIR_BINS = f"""
WITH {COMPLETE_PROFILES},
binned AS (
    SELECT *, CASE WHEN v < 1 THEN -1 ELSE length(bin(floor(v)::HUGEINT)) - 1 END::INTEGER AS bin
    FROM (
        SELECT user_id, is_fraudster, unnest([1, 2, 3]) AS place,
               unnest(['transaction_count', 'total_amount_usd', 'median_amount_usd']) AS measure,
               unnest([transaction_count, total_amount_usd, median_amount_usd]) AS v
        FROM complete_profiles
    )
)
SELECT x.measure AS measure_x, y.measure AS measure_y, x.is_fraudster,
       x.bin AS bin_x, y.bin AS bin_y, count(*) AS user_count
FROM binned x JOIN binned y ON x.user_id = y.user_id AND x.place < y.place GROUP BY ALL
"""

# Maps each report section to its query and column count.
_SECTIONS = {
    "null_counts": (NULL_COUNTS, 3),
    "value_frequencies": (VALUE_FREQUENCIES, 4),
    "class_crosstab": (CLASS_CROSSTAB, 4),
    "top_payment_categories": (TOP_PAYMENT_CATEGORIES, 6),
    "class_shares": (CLASS_SHARES, 5),
    "top_user_categories": (TOP_USER_CATEGORIES, 6),
    "class_box_stats": (CLASS_BOX_STATS, 8),
    "class_density": (CLASS_DENSITY, 5),
    "class_pair_bins": (CLASS_PAIR_BINS, 6),
    "label_leakage": (LABEL_LEAKAGE, 5),
}

EXPLORATION_REPORT = " UNION ALL ".join(
    f"SELECT '{name}' AS section, count(*) AS row_count, {num_cols} AS column_count FROM ({query})"
    for name, (query, num_cols) in _SECTIONS.items()
)
