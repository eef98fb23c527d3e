"""DuckDB SQL equivalents of the queries in ``plans.loading``.

Records are validated in long format, with one row per record and schema column.
"""

from tillwatch.plans.shared_sql import PAGE_RATES, build_user_stats_query
from tillwatch.schema import (
    COUNTRIES,
    CURRENCY_DETAILS,
    EXPORTED_TABLES,
    PAYMENTS,
    USERS,
    TableSpec,
)

_DECLARED_COLUMNS = ",\n".join(
    f"('{table.name}', {index}, '{column.name}', '{column.kind}', {column.required}, "
    f"{column.max_length or 'NULL'}, {column.name == table.key})"
    for table in EXPORTED_TABLES
    for index, column in enumerate(table.columns)
)

CHECKED_RECORDS = rf"""
declared (table_name, place, column_name, kind, required, max_length, is_key) AS (
    VALUES {_DECLARED_COLUMNS}
),
split_lines AS (
    SELECT *, CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
        nullif(CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
        FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
    ] END AS fields
    FROM csv_lines WHERE line <> ''
),
records AS (
    SELECT r.*, [lower(name) FOR name IN h.fields] AS names,
           coalesce(len(r.fields) <> len(h.fields), true) AS malformed
    FROM split_lines r LEFT JOIN split_lines h ON h.file_id = r.file_id AND h.line_no = 0
    WHERE r.line_no > 0 AND r.table_name IN (SELECT table_name FROM declared)
),
texts AS (
    SELECT file_id, line_no, declared.*, fields[list_position(names, column_name)] AS text
    FROM records JOIN declared USING (table_name) WHERE NOT malformed
),
cells AS (
    SELECT *, CASE
        WHEN kind = 'string' AND length(text) <= max_length THEN text
        WHEN kind = 'uuid' AND length(text) = 36 AND try_cast(text AS UUID)::VARCHAR = lower(text)
            THEN lower(text)
        WHEN kind = 'int' AND text SIMILAR TO '-?\d+' THEN try_cast(text AS INTEGER)::VARCHAR
        WHEN kind = 'bigint' AND text SIMILAR TO '-?\d+' THEN try_cast(text AS BIGINT)::VARCHAR
        WHEN kind = 'double' AND text SIMILAR TO '[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?'
            AND isfinite(try_cast(text AS DOUBLE)) THEN (try_cast(text AS DOUBLE) + 0)::VARCHAR
        WHEN kind = 'boolean' AND lower(text) IN ('true', 'false') THEN lower(text)
        WHEN kind = 'date' AND length(text) = 10 AND try_cast(text AS DATE)::VARCHAR = text
            THEN text
        WHEN kind = 'timestamp_ntz' AND text SIMILAR TO '.{{19}}(\.\d{{1,6}})?'
            AND try_cast(text[:19] AS TIMESTAMP)::VARCHAR = text[:19]
            THEN try_cast(text AS TIMESTAMP)::VARCHAR
    END AS value,
    CASE WHEN text IS NULL THEN CASE WHEN required THEN 'not_null' END
         WHEN value IS NULL THEN CASE WHEN kind = 'string' THEN 'length' ELSE 'type' END
    END AS rule_name
    FROM texts
),
checked AS (
    SELECT file_id, line_no, records.table_name, line, malformed,
           CASE WHEN malformed THEN '*:malformed'
                ELSE string_agg(column_name || ':' || rule_name, ',' ORDER BY place) END AS reason,
           list(value ORDER BY place) AS typed,
           max(value) FILTER (is_key) AS key_value,
           max(column_name) FILTER (is_key) AS key_name
    FROM records LEFT JOIN cells USING (file_id, line_no) GROUP BY 1, 2, 3, 4, 5
)"""

_OUTCOMES = f"""{CHECKED_RECORDS},
outcomes AS (
    SELECT *, CASE
        WHEN malformed THEN 'malformed'
        WHEN reason IS NOT NULL THEN 'invalid'
        WHEN count(key_value) OVER same_key > count(*) OVER same_values THEN 'conflict'
        WHEN row_number() OVER (same_values ORDER BY file_id::VARCHAR, line_no) > 1 THEN 'repeat'
        ELSE 'loaded' END AS outcome
    FROM checked
    WINDOW same_key AS (PARTITION BY table_name, reason, key_value),
           same_values AS (PARTITION BY table_name, reason, typed)
)"""


def _build_loaded_cte(table: TableSpec) -> str:
    """Build a ``loaded_<name>`` CTE of valid, deduplicated rows cast to the table's schema."""
    type_overrides = {"uuid": "VARCHAR", "timestamp_ntz": "TIMESTAMP"}
    select_list = ", ".join(
        f"typed[{index}]::{type_overrides.get(column.kind, column.kind)} AS {column.name}"
        for index, column in enumerate(table.columns, start=1)
    )
    return f"""
loaded_{table.name} AS MATERIALIZED (
    SELECT {select_list} FROM outcomes WHERE table_name = '{table.name}' AND outcome = 'loaded'
)"""


_PRICED_EXPORT = f"""{_OUTCOMES}, {PAGE_RATES},
{_build_loaded_cte(PAYMENTS)}, {_build_loaded_cte(USERS)}, {_build_loaded_cte(CURRENCY_DETAILS)}, {_build_loaded_cte(COUNTRIES)},
priced AS (
    SELECT p.*, is_crypto, usd_per_unit, amount * usd_per_unit * pow(10, -exponent) AS dollars
    FROM loaded_payments p
    JOIN loaded_currency_details ON ccy = p.currency
    LEFT JOIN page_rates r ON r.currency = p.currency AND r.rate_date = DATE '2016-01-01'
)"""

CHECK_CONSTRAINTS = f"""
WITH {CHECKED_RECORDS}
SELECT * FROM (
    SELECT table_name, '*' AS column_name, 'malformed' AS rule_name, count(*) AS violations
    FROM records WHERE malformed GROUP BY table_name
    UNION ALL
    SELECT table_name, column_name, rule_name, count(rule_name) FROM cells GROUP BY ALL
    UNION ALL
    SELECT table_name, column_name, 'unique',
           count(value) - count(DISTINCT if(column_name = 'code3', upper(value), value))
    FROM cells WHERE is_key OR column_name IN ('code', 'code3') GROUP BY 1, 2
)
WHERE violations > 0
"""

_OLD_SIZES = " UNION ALL ".join(
    f"SELECT '{table.name}' AS table_name, count(*) AS old_rows FROM {table.name}"
    for table in EXPORTED_TABLES
)

RELOAD_TABLES = f"""
WITH {CHECKED_RECORDS}
SELECT table_name, count(line) AS records, count(reason) AS invalid_records,
       count(key_value) FILTER (reason IS NULL) - count(DISTINCT key_value) FILTER (reason IS NULL)
           AS repeated_keys,
       records > 0 AND invalid_records = 0 AND repeated_keys = 0 AS replaced,
       CASE WHEN replaced THEN records ELSE old_rows END AS stored_rows
FROM ({_OLD_SIZES}) LEFT JOIN checked USING (table_name) GROUP BY table_name, old_rows
"""

LOAD_WITH_QUARANTINE = f"""
WITH {_OUTCOMES} SELECT table_name, outcome, count(*) AS records FROM outcomes GROUP BY ALL
"""

QUARANTINED_RECORDS = f"""
WITH {_OUTCOMES}
SELECT table_name, file_id::VARCHAR AS file, line_no, line, outcome,
       coalesce(reason, coalesce(key_name, '*') || ':unique') AS reason
FROM outcomes WHERE outcome <> 'loaded'
"""

LOAD_PAYMENTS_CSV = (
    f"WITH {_OUTCOMES}, {_build_loaded_cte(PAYMENTS)} SELECT * FROM loaded_payments"
)

LOAD_USERS_CSV = (
    f"WITH {_OUTCOMES}, {_build_loaded_cte(USERS)} SELECT * FROM loaded_users"
)

APPEND_PAYMENTS_CSV = f"""
WITH {_OUTCOMES}, {_build_loaded_cte(PAYMENTS)}
SELECT date_trunc('month', created_date)::DATE AS month_start,
       count(*) FILTER (NOT added) AS rows_before, count(*) FILTER (added) AS rows_added,
       count(*) AS rows_after, count(DISTINCT user_id) AS payers
FROM (
    SELECT user_id, created_date, false AS added FROM payments
    UNION ALL
    SELECT user_id, created_date, true FROM loaded_payments ANTI JOIN payments USING (id)
)
GROUP BY ALL
"""

DATABASE_ROUND_TRIP = """
SELECT * REPLACE (CASE WHEN NOT isnan(amount_usd) THEN amount_usd END AS amount_usd) FROM payments
"""

# Maximum lengths are doubled to match the embedded database, which counts UTF-16 code units.
CSV_TO_DATABASE = f"""
WITH {_OUTCOMES}
SELECT table_name, column_name, NOT required AS nullable, is_key, 2 * max_length AS max_length,
       count(line) AS row_count, count(typed[place + 1]) AS filled,
       count(DISTINCT typed[place + 1]) AS distinct_values
FROM declared LEFT JOIN (FROM outcomes WHERE outcome = 'loaded') USING (table_name) GROUP BY ALL
"""

PROFILES_FROM_CSV = f"""
WITH {_PRICED_EXPORT},
payers AS MATERIALIZED ({build_user_stats_query("priced", "dollars")})
SELECT user_id, is_fraudster,
       (SELECT left(min(name), 15) FROM loaded_countries WHERE code = country) AS country_name,
       CASE WHEN id IS NOT NULL THEN transaction_count END AS transaction_count,
       mean_transaction_period, total_amount_usd, median_amount_usd
FROM payers LEFT JOIN loaded_users ON id = user_id
WHERE total_amount_usd < (SELECT quantile_cont(total_amount_usd, 0.99) FROM payers)
"""

PRICED_PAYMENTS_FROM_CSV = f"""
WITH {_PRICED_EXPORT}
SELECT p.id, user_id, currency, is_crypto, usd_per_unit, dollars AS fixed_usd,
       (SELECT left(min(name), 15) FROM loaded_countries WHERE code3 = merchant_country)
           AS merchant_country_name,
       is_fraudster
FROM priced p LEFT JOIN loaded_users u ON u.id = user_id
"""
