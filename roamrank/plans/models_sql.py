"""DuckDB reference SQL for the train/test split and the mean-rating baseline."""

from roamrank.plans.shared_sql import SPLIT_RATINGS

TRAIN_TEST_SPLIT = f"SELECT * FROM {SPLIT_RATINGS}"

BASELINE_PREDICTIONS = f"""
SELECT user_id, movie_id, rating,
       (SELECT avg(rating) FROM {SPLIT_RATINGS} WHERE subset = 'train') AS prediction
FROM {SPLIT_RATINGS} WHERE subset = 'test'
"""

BASELINE_ERROR = f"""
SELECT count(*) AS n_test, sqrt(avg(pow(rating - prediction, 2))) AS baseline_rmse
FROM ({BASELINE_PREDICTIONS})
"""
