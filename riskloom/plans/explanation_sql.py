"""DuckDB SQL for the feature importance of saved models."""

FEATURE_IMPORTANCE = """
SELECT model_name, feature, count(*) AS n_splits, avg(gain) AS mean_gain,
    avg(gain) / sum(avg(gain)) OVER model AS importance,
    (row_number() OVER (model ORDER BY avg(gain) DESC, feature))::INT AS gain_rank,
    (row_number() OVER (model ORDER BY count(*) DESC, feature))::INT AS split_rank
FROM tree_nodes WHERE node_kind <> 'leaf' GROUP BY model_name, feature
WINDOW model AS (PARTITION BY model_name)
QUALIFY gain_rank <= 10 OR split_rank <= 20
"""
