"""DuckDB SQL for correlations and information gain, computed directly from row-level data."""

from riskloom.operators.history import CROSS
from riskloom.plans.features_sql import CROSSED_CATEGORY
from riskloom.plans.inputs_sql import TRAINING, unpivot_sql, names_table_sql
from riskloom.plans.relevance import NUMERIC_VARIABLES
from riskloom.schema import CATEGORIES, INTERMEDIARY, REFINANCED

_PEARSON_R = "CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS r"

CORRELATION_MATRIX = f"""
WITH present AS (FROM {unpivot_sql(TRAINING, NUMERIC_VARIABLES)} WHERE number_value IS NOT NULL),
shared AS (
    SELECT a.column_name AS column_a, b.column_name AS column_b,
        a.number_value AS x, b.number_value AS y
    FROM present a JOIN present b USING (row_id)
)
SELECT column_a, column_b, count(x) AS n_rows, {_PEARSON_R}
FROM (
    SELECT *, unnest({list(NUMERIC_VARIABLES)}) AS column_b
    FROM {names_table_sql(NUMERIC_VARIABLES, "column_a")}
)
LEFT JOIN shared USING (column_a, column_b) GROUP BY column_a, column_b
"""

TOP_LABEL_CORRELATIONS = f"""
SELECT column_a AS column_name, r, (row_number() OVER (ORDER BY r DESC, column_a))::INT AS column_rank
FROM ({CORRELATION_MATRIX}) WHERE column_b = 'label' AND r IS NOT NULL
QUALIFY column_rank <= 10
"""

BIRTH_YEAR_INDICATOR_CORRELATIONS = f"""
WITH born AS (
    SELECT row_id, label, coalesce(borrower_birth_year::VARCHAR, 'nan') AS level FROM {TRAINING}
), indicators AS (
    SELECT row_id, name, if(name = 'label', label, (name = level)::INT) AS is_set
    FROM (SELECT *, unnest((SELECT list(DISTINCT level) || ['label'] FROM born)) AS name FROM born)
)
SELECT variable_a, variable_b, {_PEARSON_R}
FROM (
    SELECT a.name AS variable_a, b.name AS variable_b, a.is_set AS x, b.is_set AS y
    FROM indicators a JOIN indicators b USING (row_id)
    UNION ALL SELECT 'label', 'label', NULL, NULL
)
GROUP BY variable_a, variable_b
"""

_TRAINING_WITH_CROSSED_CATEGORY = f"(SELECT *, {CROSSED_CATEGORY} FROM {TRAINING})"

CROSS_FEATURE_LABEL_CORRELATIONS = f"""
WITH own AS (
    SELECT column_name AS feature, coalesce(level_text, 'nan') AS own_level, label
    FROM {unpivot_sql(_TRAINING_WITH_CROSSED_CATEGORY, [INTERMEDIARY, REFINANCED, CROSS], keep="label")}
), indicators AS (
    SELECT feature, level_text, (own_level = level_text)::INT AS x, label AS y
    FROM own JOIN (SELECT DISTINCT feature, own_level AS level_text FROM own) USING (feature)
)
SELECT feature, level_text, sum(x)::BIGINT AS n_rows, sum(x * y)::BIGINT AS n_defaults, {_PEARSON_R}
FROM indicators GROUP BY feature, level_text
"""

CATEGORY_INFORMATION_GAIN = f"""
WITH joint AS (
    SELECT column_name, level_text, label,
        count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS p
    FROM {unpivot_sql(TRAINING, CATEGORIES, keep="label")} GROUP BY column_name, level_text, label
), terms AS (
    SELECT column_name, p * ln(p / sum(p) OVER (PARTITION BY column_name, level_text)
        / sum(p) OVER (PARTITION BY column_name, label)) AS term
    FROM joint
), gains AS (
    SELECT column_name, greatest(sum(term), 0) AS information
    FROM {names_table_sql(CATEGORIES)} LEFT JOIN terms USING (column_name) GROUP BY column_name
)
SELECT *, (row_number() OVER (ORDER BY round(information, 12) DESC, column_name))::INT AS column_rank
FROM gains
"""
