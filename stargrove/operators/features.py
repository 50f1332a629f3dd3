"""From terms to sparse count vectors and their TF-IDF weights."""

from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, HashingTF
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_append, col, count, explode, get, lit

from stargrove.functions.draws import TEST
from stargrove.functions.vectors import vector_slots
from stargrove.operators.examples import filter_train_rows
from stargrove.operators.terms import (
    MAX_VOCABULARY_SIZE,
    inverse_document_frequency,
    learn_vocabulary,
)
from stargrove.runtime.bounded import collect_at_most
from stargrove.runtime.storage import scratch_table
from stargrove.settings import MAX_NUM_FEATURES

# A made-up slot that every row holds, so that its frequency is the number of rows.
ROW_COUNT_SLOT = -1
# A vector needs at least one slot. An empty vocabulary fills it with this, which no term equals.
_PLACEHOLDER_TERM = "\t"

Store = Callable[[DataFrame], DataFrame]


class Features(NamedTuple):
    """Stored rows with a ``side`` and ``counts``, and slot weights fitted on the train side."""

    rows: DataFrame
    weights: np.ndarray

    @property
    def train(self) -> DataFrame:
        """The rows to learn from."""
        return filter_train_rows(self.rows)

    @property
    def test(self) -> DataFrame:
        """The held-out rows."""
        return self.rows.filter(col("side") == TEST)


def store_by_side(rows: DataFrame) -> DataFrame:
    """Compute rows once into Parquet, so that later passes read only their side and columns."""
    return scratch_table(rows, by=["side"])


def hashed_features(
    rows: DataFrame, width: int, store: Store = store_by_side
) -> Features:
    """Replace ``terms`` by hashed ``counts``, computed once, and fit their IDF."""
    counted = store(hashed_counts(rows, width))
    return Features(counted, fit_slot_weights(counted, width))


def vocabulary_features(
    rows: DataFrame, size: int, store: Store = store_by_side
) -> Features:
    """Replace ``terms`` by ``counts`` of the commonest train terms; both are computed once."""
    rows = store(rows)
    terms, weights = collect_vocabulary(learn_vocabulary(filter_train_rows(rows), size))
    return Features(store(vocabulary_counts(rows, terms)), weights)


def hashed_counts(rows: DataFrame, width: int) -> DataFrame:
    """Replace ``terms`` by ``counts``, a vector in which terms that share a slot add up."""
    if width > MAX_NUM_FEATURES:
        raise ValueError(f"a feature vector has at most {MAX_NUM_FEATURES:,} slots")
    hashing = HashingTF(numFeatures=width, inputCol="terms", outputCol="counts")
    return hashing.transform(rows).drop("terms")


def with_slot(terms: DataFrame, width: int, name: str = "slot") -> DataFrame:
    """Add the slot of each row's ``term``. SQL's own ``hash`` would give other slots."""
    counted = hashed_counts(terms.withColumn("terms", array("term")), width)
    return counted.withColumn(name, get(vector_slots("counts"), 0)).drop("counts")


def collect_vocabulary(vocabulary: DataFrame) -> tuple[list[str], np.ndarray]:
    """The terms of a learned vocabulary and their IDF weights, in order of index."""
    columns = vocabulary.select("term_index", "term", "idf")
    table = collect_at_most(columns, MAX_VOCABULARY_SIZE, "terms").sort_by("term_index")
    return table["term"].to_pylist(), (
        table["idf"].to_numpy() if table.num_rows else np.zeros(1)
    )


def vocabulary_counts(rows: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Replace ``terms`` by ``counts`` with one slot per known term; other terms are ignored."""
    counter = CountVectorizerModel.from_vocabulary(
        list(terms) or [_PLACEHOLDER_TERM], "terms", "counts"
    )
    counted = counter.transform(rows)
    # The column's metadata describes every slot, and each later plan would carry it along.
    return counted.drop("terms").withMetadata("counts", {})


def with_tfidf(rows: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add ``features``: the counts times their slots' weights, not normalised."""
    scaling = Vectors.dense(weights)
    product = ElementwiseProduct(
        scalingVec=scaling, inputCol="counts", outputCol="features"
    )
    return product.transform(rows)


def slot_frequencies(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``doc_freq``, the rows that hold each ``slot``, including ``EVERY_ROW``. Works on streams."""
    slot = explode(array_append(vector_slots("counts"), ROW_COUNT_SLOT)).alias("slot")
    return rows.select(*by, slot).groupBy(*by, "slot").agg(count("*").alias("doc_freq"))


def slot_weights(frequencies: DataFrame, width: int) -> DataFrame:
    """``doc_freq`` and ``idf`` of all slots, also unused ones. Handles ``width + 1`` rows."""
    slots = frequencies.sparkSession.range(width, numPartitions=1)
    unused = slots.select(col("id").cast("int").alias("slot"), lit(0).alias("doc_freq"))
    all_rows = F.max("doc_freq").over(Window.partitionBy())
    return (
        frequencies.unionByName(unused)
        .groupBy("slot")
        .agg(F.sum("doc_freq").alias("doc_freq"))
        .withColumn("idf", inverse_document_frequency(all_rows))
        .filter(col("slot") != ROW_COUNT_SLOT)
    )


def fit_slot_weights(counted: DataFrame, width: int) -> np.ndarray:
    """The IDF of every slot over the train side."""
    return SlotFrequencies(
        filter_train_rows(counted).withColumn("part", lit(0)), width
    ).idf([0])


class SlotFrequencies:
    """Slot frequencies per ``part``, counted in one pass and good for any choice of train parts."""

    def __init__(self, rows: DataFrame, width: int) -> None:
        table = collect_at_most(
            slot_frequencies(rows, ["part"]), 2 * MAX_NUM_FEATURES, "frequencies"
        )
        self._part, self._slot, self._doc_freq = (
            column.to_numpy() for column in table.columns
        )
        self._width = width

    def idf(self, parts: Collection[int]) -> np.ndarray:
        """The IDF of every slot over the rows of these parts."""
        chosen = np.isin(self._part, list(parts))
        counted = np.bincount(
            self._slot[chosen] - ROW_COUNT_SLOT,
            self._doc_freq[chosen],
            minlength=self._width + 1,
        )
        return np.log((counted[0] + 1) / (counted[1:] + 1))
