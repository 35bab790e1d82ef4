"""DuckDB SQL for categorical vocabularies and encodings."""

from collections.abc import Sequence

from riskloom.learning.feature_sets import CATEGORICAL, SOFT_LABEL_ROLES
from riskloom.plans.inputs_sql import (
    LOAN_BOOK,
    LOG_AMOUNTS,
    SOFT_LABELLED,
    TRAINING,
    UPDATES,
    unpivot_sql,
    format_each,
)
from riskloom.schema import CATEGORIES, LARGE_CATEGORIES, SMALL_CATEGORIES

CODES = format_each("{0}_code", LARGE_CATEGORIES)


def levels(source: str, columns: Sequence[str]) -> str:
    """Return a subquery listing the categorical levels in ``source`` with their codes and row counts."""
    return f"""(
        SELECT column_name,
            row_number() OVER (
                PARTITION BY column_name ORDER BY number_value NULLS LAST, level_text NULLS LAST
            ) - 1 AS level_code,
            level_text, count(*) AS n_rows
        FROM {unpivot_sql(source, columns)} GROUP BY column_name, level_text, number_value
    )"""


def encoding_sql(
    source: str,
    fit_source: str,
    one_hot: Sequence[str],
    key: str = "row_id",
    first_code: int = 0,
) -> str:
    """Return a subquery that encodes ``source`` with the vocabulary of ``fit_source``.

    It has one row per ``key``, with ``n_indicators``, ``hot``, ``n_unseen`` and the four ordinal codes.
    """
    columns = list(dict.fromkeys([*one_hot, *LARGE_CATEGORIES]))
    is_indicator = f"column_name IN {list(one_hot)} AND level_code >= {first_code}"
    return f"""(
        WITH known AS (FROM {levels(fit_source, columns)} WHERE level_text IS NOT NULL),
        coded AS (
            SELECT *, coalesce(level_code, coalesce(k, 0) + (level_text IS NOT NULL)::INT) AS code
            FROM {unpivot_sql(source, columns, keep=key)}
            LEFT JOIN known USING (column_name, level_text)
            LEFT JOIN (SELECT column_name, count(*) AS k FROM known GROUP BY ALL) USING (column_name)
        )
        SELECT {key}, (SELECT count(*)::INT FROM known WHERE {is_indicator}) AS n_indicators,
            coalesce(string_agg(
                column_name || '_' || level_text, '|' ORDER BY column_name || '_' || level_text
            ) FILTER ({is_indicator}), '') AS hot,
            (count(level_text) - count(level_code))::INT AS n_unseen,
            {format_each("max(code) FILTER (column_name = '{0}') AS {0}_code", LARGE_CATEGORIES)}
        FROM coded GROUP BY {key}
    )"""


CATEGORY_VOCABULARIES = f"SELECT * FROM {levels(LOAN_BOOK, CATEGORIES)}"

ENCODED_UPDATES = f"""
SELECT update_id, row_id, n_indicators, hot, {CODES}, n_unseen, {LOG_AMOUNTS}
FROM {UPDATES} JOIN {encoding_sql(UPDATES, LOAN_BOOK, SMALL_CATEGORIES, key="update_id")} USING (update_id)
"""

ALIGNED_DROP_FIRST_INDICATORS = f"""
SELECT row_id, n_indicators, hot
FROM {encoding_sql(LOAN_BOOK, SOFT_LABELLED, SOFT_LABEL_ROLES.one_hot, first_code=1)}
"""

OUT_OF_FOLD_TARGET_STATISTICS = f"""
SELECT row_id, column_name, fold,
    (sum(label) OVER level - sum(label) OVER level_in_fold + coalesce(
        (sum(label) OVER every - sum(label) OVER in_fold)
            / nullif(count(*) OVER every - count(*) OVER in_fold, 0), 0
    )) / (count(*) OVER level - count(*) OVER level_in_fold + 1) AS rate
FROM (
    SELECT *, ((row_id % 5 + 5) % 5)::INT AS fold
    FROM {unpivot_sql(TRAINING, CATEGORICAL.roles.categorical, keep="row_id, label")}
)
WINDOW every AS (PARTITION BY column_name), in_fold AS (PARTITION BY column_name, fold),
    level AS (PARTITION BY column_name, level_text),
    level_in_fold AS (PARTITION BY column_name, level_text, fold)
"""
