"""Find the best decision stump for each slot using only aggregations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrays_zip,
    col,
    count,
    desc,
    greatest,
    inline,
    lead,
    lit,
    min_by,
    negative,
    struct,
    var_pop,
)

from stargrove.functions.metrics import split_gain
from stargrove.functions.vectors import vector_slots, vector_values
from stargrove.operators.features import ROW_COUNT_SLOT
from stargrove.runtime.storage import materialize


def find_best_split_per_slot(df: DataFrame) -> DataFrame:
    """Find the threshold for each slot of ``counts`` that most reduces the variance of ``stars``.

    A single pass aggregates label sums by slot and count; later steps use only that small table.
    """
    slots = array_append(vector_slots("counts"), ROW_COUNT_SLOT)
    counts = array_append(vector_values("counts").cast("array<int>"), 0)
    histogram_df = materialize(
        df.select("stars", inline(arrays_zip(slots, counts)).alias("slot", "count"))
        .groupBy("slot", "count")
        .agg(
            count("*").alias("n_rows"),
            F.sum("stars").alias("total"),
            var_pop("stars").alias("variance"),
        )
    )
    global_stats = (
        histogram_df.filter(col("slot") == ROW_COUNT_SLOT)
        .select("n_rows", "total", "variance")
        .first()
    )
    n_rows, total, variance = map(lit, global_stats or (0, 0.0, 0.0))

    slot_window = Window.partitionBy("slot").orderBy(desc("count"))
    right_rows = col("right_rows")
    right_total = col("right_total")
    candidates_df = histogram_df.select(
        "slot",
        lead("count", 1, 0).over(slot_window).alias("max_count"),
        F.sum("n_rows").over(slot_window).alias("right_rows"),
        F.sum("total").over(slot_window).alias("right_total"),
    ).filter(right_rows < n_rows)
    gain = split_gain(n_rows, total, right_rows, right_total)
    split = struct(
        "max_count",
        (n_rows - right_rows).alias("left_rows"),
        "right_rows",
        ((total - right_total) / (n_rows - right_rows)).alias("left_mean"),
        (right_total / right_rows).alias("right_mean"),
        greatest(variance - gain / n_rows, lit(0.0)).alias("remaining_variance"),
    )
    best_split = min_by(split, struct(negative(gain), "max_count"))
    return (
        candidates_df.groupBy("slot")
        .agg(best_split.alias("best"))
        .select("slot", "best.*")
    )
