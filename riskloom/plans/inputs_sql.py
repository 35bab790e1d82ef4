"""DuckDB SQL subqueries for the input tables and populations shared across jobs."""

from collections.abc import Iterable

from riskloom.schema import AMOUNTS, NUMBER_COLUMNS


def format_each(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Format the template with each name as ``{0}`` and join the results."""
    return separator.join(template.format(name) for name in names)


def unpivot_sql(source: str, columns: Iterable[str], keep: str = "row_id") -> str:
    """Build a subquery that unpivots ``columns`` into ``level_text`` and ``number_value``."""
    selects = (
        f"SELECT {keep}, '{name}' AS column_name, {name}::VARCHAR AS level_text, "
        f"if(typeof({name}) = 'VARCHAR', NULL, {name})::DOUBLE AS number_value FROM cell_source"
        for name in columns
    )
    return f"(WITH cell_source AS (FROM {source}) {' UNION ALL '.join(selects)})"


def names_table_sql(names: Iterable[str], column: str = "column_name") -> str:
    """Build a subquery with one row per name."""
    return f"(SELECT unnest({list(names)}) AS {column})"


_NAN_TO_NULL = format_each("nullif({0}, 'NaN'::DOUBLE) AS {0}", NUMBER_COLUMNS)

LOAN_BOOK = f"(SELECT * REPLACE ({_NAN_TO_NULL}) FROM loan_records)"
UPDATES = f"(SELECT DISTINCT * REPLACE ({_NAN_TO_NULL}) FROM loan_updates)"

IS_LISTED = "EXISTS (FROM scoring_template t WHERE t.borrower_id IS NOT DISTINCT FROM r.borrower_id)"
LOG_AMOUNTS = format_each(
    "CASE WHEN {0} > 0 THEN ln(1 + {0}) ELSE 0 END AS log_{0}", AMOUNTS
)
ROW_LOG_LOSS = (
    "-ln(least(greatest(if(label = 1, pred, 1 - pred), 2 ** -52), 1 - 2 ** -52))"
)
CONFUSION_COUNTS = """
    count(*) FILTER (label = 1 AND pred > 0.5) AS tp,
    count(*) FILTER (label = 0 AND pred > 0.5) AS fp,
    count(*) FILTER (label = 1 AND pred <= 0.5) AS fn,
    count(*) FILTER (label = 0 AND pred <= 0.5) AS tn
"""

TRAINING = f"""(
    SELECT *, (target_event = 'K')::INT AS label
    FROM {LOAN_BOOK} r WHERE target_event IN ('K', 'E') AND NOT {IS_LISTED}
)"""

LABELLED_SCORES = """(
    SELECT row_id, pred, (target_event = 'K')::INT AS label
    FROM record_scores JOIN loan_records USING (row_id)
    WHERE pred IS NOT NULL AND target_event IN ('K', 'E')
)"""

SOFT_LABELLED = f"""(
    SELECT *,
        CASE WHEN borrower_id IS NOT NULL AND count(target_event) OVER borrower > 0
            THEN count(*) FILTER (target_event = 'K') OVER borrower
                / count(target_event) OVER borrower
            ELSE 0 END AS label
    FROM {LOAN_BOOK}
    WINDOW borrower AS (PARTITION BY borrower_id)
    QUALIFY bool_or(target_event IS DISTINCT FROM '-') OVER borrower
)"""

CURRENT_VERSIONS = f"""(
    FROM (FROM {LOAN_BOOK} UNION ALL BY NAME FROM {UPDATES})
    QUALIFY row_number() OVER (
        PARTITION BY row_id ORDER BY updated_at DESC NULLS LAST, update_id DESC
    ) = 1
)"""


def julian_to_timestamp_sql(julian_day: str) -> str:
    """Convert a Julian day to a timestamp, using integer arithmetic in units of 2^-31 days."""
    units = f"({julian_day} * 2147483648)::HUGEINT"
    microseconds = (
        f"({units} * 86400000000 + 1073741824) // 2147483648 - 210866760000000000"
    )
    return f"make_timestamp(({microseconds})::BIGINT)"
