"""Configuration for a training run."""

import re
from collections.abc import Sequence
from dataclasses import astuple, dataclass, fields, replace

from stargrove.functions.numbers import DECIMAL, INTEGER

# Model identifiers used in tables, metrics files and folder names.
TREE, FOREST = REGRESSORS = ("dt", "rf")
TREE_CLASSIFIER, FOREST_CLASSIFIER = CLASSIFIERS = ("dt_class", "rf_class")

# Setting names used on the command line and in metrics files, in positional argument order.
SETTING_KEYS = ("numFeatures", "trainFraction", "maxDepth", "numTrees", "seed")
LEARNER_KEY = "learner"

# Trees are trained either by this library's sparse-count learner or by MLlib's estimators.
SPARSE, MLLIB = LEARNERS = ("sparse", "mllib")

# Node IDs double with every level and must fit in 32 bits.
MAX_TREE_DEPTH = 30
# Slot weights are collected and broadcast, so the feature vector size is capped.
MAX_NUM_FEATURES = 2**24


@dataclass(frozen=True)
class Settings:
    """Training settings: feature count, train fraction, max depth, tree count, seed and learner."""

    num_features: int = 2048
    train_fraction: float = 0.8
    max_depth: int = 8
    num_trees: int = 20
    seed: int = 42
    learner: str = SPARSE

    def __post_init__(self) -> None:
        if not 1 <= self.num_features <= MAX_NUM_FEATURES:
            raise ValueError(f"numFeatures must lie between 1 and {MAX_NUM_FEATURES}")
        if not 0 < self.train_fraction < 1:
            raise ValueError("trainFraction must lie strictly between 0 and 1")
        if not 0 <= self.max_depth <= MAX_TREE_DEPTH:
            raise ValueError(f"maxDepth must lie between 0 and {MAX_TREE_DEPTH}")
        if self.num_trees < 1:
            raise ValueError("numTrees must be at least 1")
        if not -(2**63) <= self.seed < 2**63:
            raise ValueError("seed must fit 64 bits")
        if self.learner not in LEARNERS:
            raise ValueError(f"the learner must be one of {', '.join(LEARNERS)}")

    def with_arguments(self, arguments: Sequence[str]) -> "Settings":
        """Return a copy with the leading fields overridden by positional CLI arguments."""
        if len(arguments) > len(SETTING_KEYS):
            raise ValueError(f"there are only {len(SETTING_KEYS)} settings")
        overrides = {}
        for field, key, text in zip(fields(self), SETTING_KEYS, arguments):
            if not re.fullmatch(DECIMAL if field.type is float else INTEGER, text):
                raise ValueError(f"{text!r} is not a valid {key}")
            overrides[field.name] = field.type(text)
        return replace(self, **overrides)

    def by_key(self) -> dict[str, str]:
        """Return the settings as metrics file entries, omitting the default learner."""
        entries = {key: str(value) for key, value in zip(SETTING_KEYS, astuple(self))}
        return (
            entries if self.learner == SPARSE else entries | {LEARNER_KEY: self.learner}
        )


DEFAULT_SETTINGS = Settings()
LARGE_SETTINGS = Settings(num_features=8192, num_trees=50)
CLASSIFIER_SETTINGS = Settings(num_features=8192)
FULL_VOCABULARY_SETTINGS = Settings(num_features=65536)
