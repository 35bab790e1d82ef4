"""DuckDB SQL for exact profiling of the loan book."""

from riskloom.plans.inputs_sql import (
    LOAN_BOOK,
    unpivot_sql,
    format_each,
    names_table_sql,
)
from riskloom.schema import CATEGORIES, LOAN_COLUMNS, OUTCOME, TEXT_COLUMNS


def histogram_sql(source: str) -> str:
    """Build a histogram subquery over column ``x``, with 100 equal-width bins per ``series``."""
    return f"""(
        WITH present AS (FROM {source} WHERE x IS NOT NULL),
        ranges AS (
            SELECT series, min(x) - if(min(x) = max(x), 0.5, 0) AS a,
                max(x) + if(min(x) = max(x), 0.5, 0) AS b
            FROM present GROUP BY series
        ), counts AS (
            SELECT series, least(floor(100 * (x - a) / (b - a)), 99)::INT AS bin_no, count(*) AS n
            FROM present JOIN ranges USING (series) GROUP BY ALL
        )
        SELECT series, bin_no, a + bin_no * (b - a) / 100 AS lo,
            a + (bin_no + 1) * (b - a) / 100 AS hi, coalesce(n, 0) AS n_rows
        FROM (SELECT *, unnest(range(100))::INT AS bin_no FROM ranges)
        LEFT JOIN counts USING (series, bin_no)
    )"""


PREVIEW_RECORDS = f"""
SELECT (dense_rank() OVER (ORDER BY row_id))::INT AS record_no, column_name, row_id,
    if(number_value IS NULL, level_text, NULL) AS text_value, number_value
FROM {unpivot_sql(f"(FROM {LOAN_BOOK} ORDER BY row_id LIMIT 5)", LOAN_COLUMNS)}
"""

COLUMN_PROFILE = f"""
SELECT column_name, if(column_name IN {TEXT_COLUMNS}, 'string', 'double') AS data_type,
    count(row_id) AS n_rows, count(level_text) AS n_present,
    count(DISTINCT level_text) AS n_distinct,
    if(data_type = 'double', count(*) FILTER (number_value < 0), NULL) AS n_negative,
    min(number_value) AS min_value, max(number_value) AS max_value
FROM {names_table_sql(LOAN_COLUMNS)} LEFT JOIN {unpivot_sql(LOAN_BOOK, LOAN_COLUMNS)} USING (column_name)
GROUP BY column_name
"""

_VALUE_COUNTS = f"""(
    SELECT column_name, level_text, count(*) AS n_rows,
        count(*) / (SELECT count(*) FROM loan_records) AS share,
        row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, level_text) AS level_rank
    FROM {unpivot_sql(LOAN_BOOK, [*CATEGORIES, OUTCOME])}
    WHERE level_text IS NOT NULL GROUP BY column_name, level_text
)"""

CATEGORY_VALUE_COUNTS = (
    f"SELECT * FROM {_VALUE_COUNTS} WHERE column_name <> 'target_event'"
)

CATEGORY_PROFILE = f"""
SELECT column_name, count(level_text) AS n_levels, arg_min(level_text, level_rank) AS top_level,
    {format_each("coalesce(sum(share) FILTER (level_rank <= {0}), 0) AS top{0}_share", ["1", "2", "12"])}
FROM {names_table_sql([*CATEGORIES, OUTCOME])} LEFT JOIN {_VALUE_COUNTS} USING (column_name)
GROUP BY column_name
"""

_MATURITIES = f"(SELECT 0 AS series, contract_maturity_date AS x FROM {LOAN_BOOK} WHERE target_event = '-')"

ACTIVE_MATURITY_HISTOGRAM = (
    f"SELECT * EXCLUDE (series) FROM {histogram_sql(_MATURITIES)}"
)
