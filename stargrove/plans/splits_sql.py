"""DuckDB SQL for the split by id, the baseline and the class weights."""

from stargrove.plans.shared_sql import (
    RATED_REVIEWS,
    WHOLE_STAR_REVIEWS,
    metric_aggregates_sql,
)

STABLE_ID_SPLIT = f"SELECT record_no, review_id, side FROM {RATED_REVIEWS}"

SPLIT_LABEL_BALANCE = f"""
WITH used AS {RATED_REVIEWS},
labels AS (
    SELECT stars, count(*) AS reviews,
           count(*) FILTER (side = 'train') AS train, count(*) FILTER (side = 'test') AS test,
           count(*) FILTER (side = 'test' AND seen) AS test_seen
    FROM (SELECT *, text IN (SELECT text FROM used WHERE side = 'train') AS seen FROM used)
    GROUP BY stars
)
SELECT stars, reviews, train, test, train / nullif(sum(train) OVER (), 0) AS train_share,
       test / nullif(sum(test) OVER (), 0) AS test_share, test_seen
FROM labels
"""

MEAN_BASELINE_METRICS = f"""
WITH used AS (SELECT *, avg(stars) FILTER (side = 'train') OVER () AS prediction FROM {RATED_REVIEWS})
SELECT (SELECT count(*) FROM used WHERE side = 'train') AS train,
       (SELECT count(*) FROM used WHERE side = 'test') AS test,
       (SELECT max(prediction) FROM used) AS prediction, {metric_aggregates_sql("stars", "used.prediction")}
FROM used WHERE side = 'test' AND used.prediction IS NOT NULL
"""

CLASS_WEIGHTS = f"""
SELECT record_no, stars::INT AS stars, count(*) OVER (PARTITION BY stars) AS class_rows,
       count(*) OVER () / (count(DISTINCT stars) OVER () * class_rows) AS weight
FROM {WHOLE_STAR_REVIEWS}
"""
