"""DuckDB SQL for validating, ingesting and scoring CSV extracts."""

from riskloom.plans.inputs_sql import format_each
from riskloom.plans.scoring_sql import history_scores_sql
from riskloom.schema import LOAN_COLUMNS, LOAN_COLUMN_TYPES, NUMBER_COLUMNS
from riskloom.sources.loan_files import VALIDATION_STATUSES

_FIELD = '("(?:[^"]|"")*"|[^",]*)'
_IS_BAD_NUMBER = r"""(
    NOT regexp_full_match({0}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
    OR ({0} IS NOT NULL AND isfinite(TRY_CAST({0} AS DOUBLE)) IS NOT TRUE)
)"""

_VALIDATED_LINES_CTE = f"""
WITH split AS (
    SELECT *, CASE WHEN regexp_full_match(line_text || ',', '({_FIELD},)*') THEN [
        if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(line_text || ',', '{_FIELD},', 1)
    ] END AS fields
    FROM loan_file_lines
), files AS (
    SELECT file_name, any_value([lower(field) FOR field IN fields]) FILTER (line_no = 1) AS names,
        list_sort(names) IS NOT DISTINCT FROM {sorted(LOAN_COLUMNS)} AS header_ok
    FROM split GROUP BY file_name
), bound AS (
    SELECT *,
        [if(f IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null'), NULL, f) FOR f IN fields] AS texts,
        {format_each("texts[list_position(names, '{0}')] AS {0}", LOAN_COLUMNS)}
    FROM split JOIN files USING (file_name) WHERE line_no <> 1
), judged AS (
    SELECT *, CASE
        WHEN coalesce(line_text, '') = '' THEN 'blank'
        WHEN NOT header_ok THEN 'bad_header'
        WHEN len(fields) IS DISTINCT FROM 34 THEN 'bad_shape'
        WHEN {format_each(_IS_BAD_NUMBER, NUMBER_COLUMNS, " OR ")} THEN 'bad_number'
        ELSE 'accepted' END AS verdict
    FROM bound
)
"""

ACCEPTED_LINES = f"""{_VALIDATED_LINES_CTE}
SELECT file_name, line_no,
    {", ".join(f"TRY_CAST({name} AS {data_type}) AS {name}" for name, data_type in LOAN_COLUMN_TYPES.items())}
FROM judged WHERE verdict = 'accepted'
"""

STATUS_COUNTS_PER_FILE = f"""{_VALIDATED_LINES_CTE}
SELECT file_name, files.header_ok, count(verdict) AS n_lines,
    {format_each("count(*) FILTER (verdict = '{0}') AS n_{0}", VALIDATION_STATUSES)}
FROM files LEFT JOIN judged USING (file_name) GROUP BY ALL
"""

DELIVERED_BORROWER_RISK = f"""
WITH delivered AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY file_name, line_no) AS row_id, * FROM ({ACCEPTED_LINES})
)
SELECT borrower_id, count(*) AS n_records, count(DISTINCT file_name) AS n_files, 1 - product(1 - pred) AS pred
FROM {history_scores_sql("delivered")} WHERE borrower_id IS NOT NULL GROUP BY borrower_id
"""
