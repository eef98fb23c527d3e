"""Common table expressions and SQL builders shared by the DuckDB queries."""

# All stored payments with their USD cents (NaN as null) and a flag for known fraudsters.
FLAGGED_PAYMENTS = """
flagged AS (
    SELECT *,
           CASE WHEN NOT isnan(amount_usd) THEN amount_usd END AS cents,
           user_id IN (SELECT user_id FROM fraudsters) AS is_fraudster
    FROM payments
)"""

ENRICHED_PAYMENTS = f"""{FLAGGED_PAYMENTS},
enriched AS (
    SELECT id, user_id, currency, amount, state, created_date, merchant_category, merchant_country,
           entry_method, type, source, cents / 100 AS amount_usd,
           (SELECT min(name) FROM countries WHERE upper(code3) = upper(merchant_country))
               AS merchant_country_name,
           is_crypto, exponent, is_fraudster
    FROM flagged LEFT JOIN currency_details ON ccy = currency
)"""

PAGE_RATES = r"""
table_rows AS (
    SELECT rate_date, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place
    FROM (SELECT rate_date, string_split(html, '<tr>')[2:] AS pieces FROM rate_pages)
),
rate_cells AS (
    SELECT rate_date, place, regexp_extract(
        piece,
        '^<td><a href=''[^<>\r\n]*''>([^<>\r\n]*)</a></td><td>[^<>\r\n]*</td>'
            || '<td class="historicalRateTable-rateHeader">[^<>\r\n]*</td>'
            || '<td class="historicalRateTable-rateHeader">([0-9]*\.?[0-9]*)</td></tr>',
        ['code', 'rate']
    ) AS cells
    FROM table_rows
),
page_rates AS (
    SELECT rate_date, cells.code AS currency, arg_min(cells.rate, place)::DOUBLE AS usd_per_unit
    FROM rate_cells WHERE cells.rate NOT IN ('', '.') GROUP BY ALL
)"""

# Adds the monthly exchange rate and the USD amount, imputed where missing.
PRICED_PAYMENTS = f"""{FLAGGED_PAYMENTS}, {PAGE_RATES},
priced AS (
    SELECT f.*, date_trunc('month', created_date)::DATE AS month_start, usd_per_unit, exponent,
           coalesce(cents / 100, amount * usd_per_unit * pow(10, -exponent)) AS dollars
    FROM flagged f
    LEFT JOIN currency_details ON ccy = f.currency
    LEFT JOIN page_rates r
        ON r.currency = f.currency AND r.rate_date = date_trunc('month', created_date)
)"""

KNOWN_USERS = """
known_users AS (
    SELECT id AS user_id, * EXCLUDE (id),
           (SELECT min(name) FROM countries WHERE code = country) AS country_name
    FROM users WHERE country IN (SELECT code FROM countries)
)"""

LATEST_PAYMENTS = """
newest_payments AS (
    SELECT * EXCLUDE (sent_at) FROM payment_feed
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY message_no DESC) = 1
)"""

LATEST_SCORES = """
latest_scores AS (
    SELECT user_id, score_id, scored_at, score FROM model_scores
    WHERE score BETWEEN 0 AND 1 AND NOT isnan(score)
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY scored_at DESC, score_id DESC) = 1
)"""

MEAN_PERIOD = """
    (epoch_us(max(created_date)) - epoch_us(min(created_date)))
        // nullif(count(*) - 1, 0) // 3600000000"""


def build_user_stats_query(
    payments_table: str, amount_col: str, units_per_usd: int = 1
) -> str:
    """Build a query that aggregates payment statistics per user."""
    return f"""
    SELECT user_id, count({amount_col}) AS priced_count, count(*) AS transaction_count,
           {MEAN_PERIOD} AS mean_transaction_period,
           coalesce(sum({amount_col}), 0) / {units_per_usd} AS total_amount_usd,
           median({amount_col}) / {units_per_usd} AS median_amount_usd
    FROM {payments_table} GROUP BY user_id"""


def best_action(score: str, cost_fp: str = "-10", cost_fn: str = "-15") -> str:
    """Build a SQL expression for the highest-utility action, breaking ties by list order."""
    utilities = f"[(1 - {score}) * {cost_fn}, {score} * {cost_fn}, {score} * {cost_fp}]"
    best_index = f"list_position({utilities}, list_max({utilities}))"
    return f"['LOCK_USER', 'ALERT_AGENT', 'NONE'][{best_index}]"


def build_unpivot_query(relation: str, value_cols: str, id_cols: str = "") -> str:
    """Build a query that unpivots space-separated ``value_cols`` to one row per non-null value."""
    return " UNION ALL ".join(
        f"SELECT '{column}' AS column_name, {column}::VARCHAR AS value, {id_cols} "
        f"FROM {relation} WHERE {column} IS NOT NULL"
        for column in value_cols.split()
    )


# Per-user statistics from stored USD cents; ``trimmed`` keeps users below the outlier threshold.
STORED_STATISTICS = f"""{FLAGGED_PAYMENTS},
stored_statistics AS ({build_user_stats_query("flagged", "cents", 100)}),
trimmed AS (
    SELECT *, (SELECT quantile_cont(total_amount_usd, 0.99) FROM stored_statistics) AS threshold
    FROM stored_statistics WHERE total_amount_usd < threshold
)"""

COMPLETE_PROFILES = f"""{STORED_STATISTICS}, {KNOWN_USERS},
complete_profiles AS (
    SELECT * FROM (SELECT * FROM known_users JOIN stored_statistics USING (user_id))
    WHERE COLUMNS(*) IS NOT NULL
)"""

PROFILES = f"""{PRICED_PAYMENTS}, {KNOWN_USERS},
profiles AS (
    SELECT * EXCLUDE (priced_count)
    FROM known_users FULL JOIN ({build_user_stats_query("priced", "dollars")}) USING (user_id)
)"""
