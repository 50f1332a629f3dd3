"""Language identification with a byte-level recurrent network.

The network is trained on a bounded sample of labelled documents. At inference it processes each
full text bidirectionally, window by window, and outputs per-byte language probabilities. These are
mean-pooled per document, so the result for a multilingual text reflects its language mix.

The network predicts a language even for scripts it was not trained on. Characters in those scripts
count towards no language, so a text written in an unseen script scores low for every language.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    greatest,
    isnotnull,
    length,
    lit,
    map_from_arrays,
    struct,
    substr,
    when,
)

from stargrove.functions.draws import uniform
from stargrove.llm import gru
from stargrove.llm.batches import list_array, text_chunks
from stargrove.llm.documents import text_or_empty, utf8_bytes
from stargrove.operators.ranking import top_n_per_group
from stargrove.runtime.bounded import collect_at_most, create_local_dataframe

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
# Below this score, no language accounts for a substantial fraction of the text.
MIN_SCORE = 1 / 3

# Sized so that the hidden states of one batch just fit in the CPU cache.
_WINDOWS_PER_BATCH = 1024
# In UTF-8, the leading byte of a non-ASCII character roughly identifies its script.
_FOLLOWING_BYTES = bytes(range(0x80, 0xC0))
_LEADING_BYTES = bytes(range(0xC0, 0x100))
# A script below this fraction of a language's bytes is assumed to appear only in quotations.
_MIN_SCRIPT_SHARE = 0.001


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling settings and training hyperparameters.

    The sample contains at most ``sample_rows`` documents, split equally across languages. Only an
    excerpt of ``excerpt_chars`` characters, taken at a random offset, is collected from each.
    """

    sample_rows: int = 4000
    excerpt_chars: int = 2000
    window_bytes: int = 64
    hidden: int = 16
    steps: int = 300
    windows_per_step: int = 96
    rate: float = 0.03
    seed: int = 42


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier: its labels, a network with one class per label, and its window size.

    ``foreign`` holds the UTF-8 leading bytes of scripts that none of the languages use.
    """

    languages: Sequence[str]
    network: gru.Network
    window_bytes: int
    foreign: bytes

    def pooled(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return mean-pooled language probabilities for each text, or zeros for an empty text."""
        windows, text_indices = gru.split_into_windows(texts, self.window_bytes)
        sums = np.zeros((len(texts), len(self.languages)))
        for start in range(
            0, len(text_indices) if self.languages else 0, _WINDOWS_PER_BATCH
        ):
            batch = slice(start, start + _WINDOWS_PER_BATCH)
            byte_probs = self.network.probabilities(
                np.ascontiguousarray(windows[:, batch], np.intp)
            )
            np.add.at(
                sums, text_indices[batch], byte_probs.sum(axis=0, dtype=np.float64).T
            )
        script_coverage = np.fromiter(
            map(self._familiar_share, texts), float, len(texts)
        )
        return (
            script_coverage[:, None]
            * sums
            / np.maximum(sums.sum(axis=1, keepdims=True), 0.5)
        )

    def _familiar_share(self, text: bytes) -> float:
        first_bytes = text.translate(None, _FOLLOWING_BYTES)
        # The epsilon keeps the fraction above zero, which preserves the network's top prediction.
        return (len(first_bytes.translate(None, self.foreign)) + 1e-9) / (
            len(first_bytes) + 1e-9
        )


def fit_language_model(
    labelled_docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a language classifier on ``text`` and ``lang``. ``doc_id`` is used only for sampling.

    Rows with a null language or no letters are skipped. If none remain, the model has no languages.
    Training is deterministic and independent of input partitioning.
    """
    sample = _sample(labelled_docs, config)
    languages, labels = np.unique(sample["lang"].to_pylist(), return_inverse=True)
    excerpts = sample["excerpt"].to_pylist()
    rng = np.random.default_rng(config.seed)
    network = gru.Network.untrained(config.hidden, len(languages), rng)
    if len(languages) > 1:
        batches = _training_batches(excerpts, labels, config, rng)
        network = gru.train(network, batches, config.steps, config.rate)
    unseen_scripts = _find_unseen_scripts(excerpts, labels, len(languages))
    return LanguageModel(
        languages.tolist(), network, config.window_bytes, unseen_scripts
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its probability as ``score``, and a map of all ``probabilities``.

    Uses only ``text``, without truncation, and needs no shuffle. A text that is null or has no
    letters gets ``und`` with score 0, as does every text if the model has no languages. Ties go to
    the language that sorts first. Rows are scored independently, so duplicate rows and ids do not
    matter. Existing columns with the same names are overwritten. Empty input gives empty output.
    """
    prediction = _predict_language(model)
    languages = array(*map(lit, model.languages)).cast("array<string>")
    return docs.withColumns(
        {
            "lang_pred": prediction["language"],
            "score": prediction["score"],
            "probabilities": map_from_arrays(languages, prediction["pooled"]),
        }
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Keep rows predicted to be in one of ``languages`` with a score of at least ``min_score``.

    Predictions match :func:`identify_languages`, and ``languages`` defaults to all of the model's.
    The schema is unchanged. If the model has no languages, only texts with no letters are dropped.
    """
    if not model.languages:
        return docs.filter(_has_letter())
    allowed_languages = list(model.languages if languages is None else languages)
    prediction = col("verdict")
    return (
        docs.select(struct("*").alias("row"), _predict_language(model).alias("verdict"))
        .filter(
            prediction["language"].isin(allowed_languages)
            & (prediction["score"] >= min_score)
        )
        .select("row.*")
    )


def _has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def _predict_language(model: LanguageModel) -> Column:
    labels = pa.array([UNDETERMINED, *model.languages])

    @arrow_udf("struct<language: string, score: double, pooled: array<double>>")
    def predict_batch(texts: pa.Array) -> pa.Array:
        probs = np.vstack([model.pooled(chunk) for chunk in text_chunks(texts, 2**21)])
        scores = np.column_stack([np.zeros(len(probs)), probs])
        prob_lists = list_array(probs.ravel(), [len(model.languages)] * len(probs))
        columns = [labels.take(scores.argmax(axis=1)), scores.max(axis=1), prob_lists]
        return pa.StructArray.from_arrays(columns, ["language", "score", "pooled"])

    return predict_batch(when(_has_letter(), utf8_bytes()).otherwise(lit(b"")))


def _sample(labelled_docs: DataFrame, config: TrainingConfig) -> pa.Table:
    """Collect ``lang`` and ``excerpt`` for a random sample of rows, stratified by language."""
    docs = labelled_docs.select(
        "doc_id", col("lang").cast("string"), text_or_empty().alias("text")
    )
    docs = docs.filter(isnotnull("lang"))
    lang_counts = collect_at_most(
        docs.groupBy("lang").count(), MAX_LANGUAGES, "languages"
    ).to_pylist()
    quota = max(config.sample_rows // max(len(lang_counts), 1), 1)
    # Downsample first to avoid sorting every row; the margin lets each language fill its quota.
    fractions = [(row["lang"], (2 * quota + 30) / row["count"]) for row in lang_counts]
    fractions = create_local_dataframe(
        labelled_docs.sparkSession, fractions, "lang string, share double"
    )

    max_offset = greatest(length("text") - config.excerpt_chars, lit(0))
    start = (uniform(config.seed + 1, "text") * (max_offset + 1)).cast("int") + 1
    excerpt = substr("text", start, lit(config.excerpt_chars)).cast("binary")
    candidates = (
        docs.withColumn("draw", uniform(config.seed, "doc_id", "text"))
        .join(broadcast(fractions), "lang")
        .filter(when(col("draw") < col("share"), _has_letter()))
        .select("lang", "draw", excerpt.alias("excerpt"))
    )
    sample = top_n_per_group(candidates, ["lang"], ["draw"], quota)
    table = collect_at_most(sample, quota * len(lang_counts), "sampled documents")
    return table.sort_by([("lang", "ascending"), ("place", "ascending")])


def _find_unseen_scripts(
    excerpts: Sequence[bytes], labels: np.ndarray, num_languages: int
) -> bytes:
    counts = np.zeros((num_languages, 256))
    for excerpt, label in zip(excerpts, labels):
        counts[label] += np.bincount(np.frombuffer(excerpt, np.uint8), minlength=256)
    is_used = (counts >= _MIN_SCRIPT_SHARE * counts.sum(axis=1, keepdims=True)).any(
        axis=0
    )
    return bytes(byte for byte in _LEADING_BYTES if not is_used[byte])


def _training_batches(
    excerpts: Sequence[bytes],
    labels: np.ndarray,
    config: TrainingConfig,
    rng: np.random.Generator,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield class-balanced batches of random windows, truncating some to simulate short texts."""
    windows, text_indices = gru.split_into_windows(excerpts, config.window_bytes)
    labels = labels[text_indices]
    class_counts = np.bincount(labels)
    batch_size = config.windows_per_step
    sorted_indices = np.argsort(labels, kind="stable")
    class_offsets = np.cumsum(class_counts) - class_counts
    positions = np.arange(config.window_bytes)[:, None]
    while True:
        batch_labels = rng.integers(len(class_counts), size=batch_size)
        batch_indices = sorted_indices[
            class_offsets[batch_labels] + rng.integers(class_counts[batch_labels])
        ]
        lengths = rng.integers(1, 3 * config.window_bytes, batch_size)
        yield np.where(
            positions < lengths, windows[:, batch_indices], gru.PAD
        ), batch_labels
