"""Class weights that compensate for imbalanced star ratings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, col, count

from stargrove.functions.stars import is_whole_star


def class_weight_table(df: DataFrame, label_col: str) -> DataFrame:
    """Return ``class_rows`` and ``weight`` per observed whole-star rating (at most five rows).

    The weight is ``N / (K * class_rows)`` for N rows in K classes, so every class has the same
    total weight and the row weights sum to N.
    """
    mean_class_rows = avg("class_rows").over(Window.partitionBy())
    return (
        df.filter(is_whole_star(label_col))
        .groupBy(label_col)
        .agg(count("*").alias("class_rows"))
        .withColumn("weight", mean_class_rows / col("class_rows"))
    )


def fit_class_weights(df: DataFrame) -> dict[int, float]:
    """Return the class weight for each whole-star rating in the ``label`` column."""
    weight_rows = class_weight_table(df, "label").collect()
    return {int(row.label): row.weight for row in sorted(weight_rows)}
