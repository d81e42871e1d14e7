"""fastText-style language identification using averaged embeddings of hashed subwords (Joulin et al., 2017).

A linear softmax classifier on the mean embedding is trained by stochastic gradient descent on a bounded
sample. Its probabilities are calibrated on held-out examples so low-confidence predictions can be rejected.
"""

import itertools
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dutyfree.llm.arrays import (
    GOLDEN_GAMMA,
    segment_offsets,
    sliding_uint64,
    segment_sums,
)
from dutyfree.llm.words import (
    LOWER_ALPHANUMERIC,
    TokenizedTexts,
    sliced_udf,
    text_string,
)

UNDETERMINED = "und"
SUBWORD_BYTES = (2, 3, 4)
BUCKET_BITS = 17
DIMENSIONS = 16
# Limits the size of the broadcast model, which takes 512 KB per language.
MAX_LANGUAGES = 256
_LEARNING_RATE = 2.0
_CALIBRATION_EXAMPLES = 2_000
_MIN_EXAMPLE_LENGTH = 8


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier whose logits are `weights` times the mean of a text's n subword `embeddings`.

    Calibration scales the logits by `sharpness` * n / (n + `caution`). `sharpness` is the inverse
    temperature, and `caution` lowers confidence on short texts, which carry less evidence.
    """

    languages: list[str]
    embeddings: np.ndarray
    weights: np.ndarray
    sharpness: float
    caution: float


def _has_letter() -> Column:
    return text_string().rlike(r"\p{L}")


def _hash_subwords(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the subword hash buckets at each byte position (one row per subword length) and the text offsets."""
    padding = b" " * (max(SUBWORD_BYTES) - 1)
    padded = [
        padding + text for text in TokenizedTexts(texts, LOWER_ALPHANUMERIC).respelled()
    ]
    windows = sliding_uint64(np.frombuffer(b"".join([*padded, padding]), np.uint8))[
        : -len(padding)
    ]
    hashes = [
        ((windows & np.uint64(256**length - 1)) + np.uint64(length)) * GOLDEN_GAMMA
        for length in SUBWORD_BYTES
    ]
    return (np.stack(hashes) >> (64 - BUCKET_BITS)).view(np.int64), segment_offsets(
        [len(text) for text in padded]
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _sample_by_language(
    docs: DataFrame, sample_rows: int, excerpt_chars: int, seed: int
) -> dict[str, list[bytes]]:
    """Collect a roughly balanced sample of excerpts per language, selected and ordered by content hash."""
    labelled = docs.filter(F.col("lang").isNotNull() & _has_letter()).select(
        F.col("lang").cast("string"), "text"
    )
    lang_counts = labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).toArrow()
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    uniform = F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(1 << 53)) / (1 << 53)
    start = F.pmod(
        F.xxhash64("text"), F.greatest(F.length("text") - excerpt_chars + 1, F.lit(1))
    ).cast("int")
    excerpt = F.lower(F.substring("text", start + 1, excerpt_chars)).cast("binary")
    sample_df = labelled.join(
        F.broadcast(docs.sparkSession.createDataFrame(lang_counts)), "lang"
    )
    sample_df = sample_df.select(
        (uniform * F.col("count")).alias("turn"), "lang", excerpt.alias("excerpt")
    )
    sample_df = sample_df.filter(
        F.col("turn") * len(lang_counts) <= sample_rows
    ).distinct()
    excerpts: dict[str, list[bytes]] = {}
    for row in sample_df.orderBy(*sample_df.columns).limit(sample_rows).collect():
        excerpts.setdefault(row.lang, []).append(bytes(row.excerpt))
    return dict(sorted(excerpts.items()))


def _sample_example(texts: list[np.ndarray], rng: np.random.Generator) -> np.ndarray:
    """Return the subwords of a random span of a random text, so the model also sees short inputs."""
    subwords = texts[rng.integers(len(texts))]
    size = subwords.shape[1]
    length = min(
        size, int(_MIN_EXAMPLE_LENGTH * (size / _MIN_EXAMPLE_LENGTH) ** rng.random())
    )
    start = rng.integers(size - length + 1)
    return subwords[:, start : start + length].ravel()


def _train_sgd(
    texts: list[list[np.ndarray]], steps: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Train embeddings and weights on `steps` examples, cycling through languages. Unseen subwords stay zero."""
    embeddings = np.zeros((1 << BUCKET_BITS, DIMENSIONS), np.float32)
    weights = rng.normal(size=(len(texts), DIMENSIONS)).astype(np.float32)
    for step, label in zip(range(steps), itertools.cycle(range(len(texts)))):
        buckets, counts = np.unique(
            _sample_example(texts[label], rng), return_counts=True
        )
        frequencies = (counts / counts.sum()).astype(np.float32)
        vectors = embeddings[buckets]
        hidden = frequencies @ vectors
        error = _softmax(weights @ hidden)
        error[label] -= 1
        error *= _LEARNING_RATE * (1 - step / steps)
        embeddings[buckets] = vectors - np.outer(frequencies, error @ weights)
        weights -= np.outer(error, hidden) / DIMENSIONS
    return embeddings, weights


def _calibrate(
    texts: list[list[np.ndarray]],
    embeddings: np.ndarray,
    weights: np.ndarray,
    rng: np.random.Generator,
) -> tuple[float, float]:
    """Grid search for the `sharpness` and `caution` that minimize log loss on held-out examples."""
    if not texts:
        return 1.0, 0.0
    labels = np.arange(_CALIBRATION_EXAMPLES) % len(texts)
    examples = [_sample_example(texts[label], rng) for label in labels]
    logits = np.array(
        [weights @ embeddings[example].mean(axis=0) for example in examples], np.float64
    )
    sizes = np.array([[len(example)] for example in examples])

    def log_loss(params: tuple[float, float]) -> float:
        inverse_temperature, length_smoothing = params
        probs = _softmax(
            logits * inverse_temperature * sizes / (sizes + length_smoothing)
        )
        return -np.log(probs[np.arange(len(labels)), labels] + 1e-12).mean()

    return min(
        itertools.product(
            np.geomspace(0.125, 4, 16).tolist(), (0.0, 8.0, 16.0, 32.0, 64.0, 128.0)
        ),
        key=log_loss,
    )


def train_language_model(
    docs: DataFrame,
    sample_rows: int = 6_000,
    excerpt_chars: int = 1_000,
    steps: int = 16_000,
    seed: int = 0,
) -> LanguageModel:
    """Train a classifier that predicts `lang` from `text`, skipping rows with no label or no letters.

    The model is fitted on at most `sample_rows` distinct rows, balanced across languages, using a
    random excerpt of at most `excerpt_chars` from each. Every fifth row is held out for calibration;
    a language with fewer than five rows is calibrated on its training rows. The result is independent
    of row order and partitioning. Empty input produces a model with no languages.
    """
    sample = _sample_by_language(docs, sample_rows, excerpt_chars, seed)
    texts = [
        [_hash_subwords([text])[0].astype(np.int32) for text in excerpts]
        for excerpts in sample.values()
    ]
    training = [
        [text for i, text in enumerate(lang_texts) if i % 5 != 4]
        for lang_texts in texts
    ]
    holdout = [lang_texts[4::5] or lang_texts for lang_texts in texts]
    rng = np.random.default_rng(seed)
    embeddings, weights = _train_sgd(training, steps, rng)
    return LanguageModel(
        list(sample),
        embeddings,
        weights,
        *_calibrate(holdout, embeddings, weights, rng),
    )


def _predict(
    votes: Broadcast, languages: list[str], caution: float, texts: list[bytes]
) -> pa.StructArray:
    buckets, offsets = _hash_subwords(texts)
    logit_sums = [
        segment_sums(logits.take(buckets).sum(axis=0, dtype=np.float64), offsets)
        for logits in votes.value
    ]
    probs = _softmax(
        np.column_stack(logit_sums)
        / (np.diff(offsets) * len(buckets) + caution)[:, None]
    )
    predicted_langs = pa.array(languages).take(probs.argmax(axis=1))
    return pa.StructArray.from_arrays(
        [predicted_langs, probs.max(axis=1)], ["lang", "chance"]
    )


def _prediction_columns(
    docs: DataFrame, model: LanguageModel, min_confidence: float
) -> dict[str, Column]:
    if not model.languages:
        return {
            "lang_pred": F.lit(UNDETERMINED),
            "score": F.lit(0.0),
            "rejected": ~_has_letter(),
        }
    # The output layer is linear, so precomputing logits per bucket gives the same scores with less work.
    bucket_logits = docs.sparkSession.sparkContext.broadcast(
        model.sharpness * model.weights @ model.embeddings.T
    )
    predict = partial(_predict, bucket_logits, model.languages, model.caution)
    prediction = sliced_udf(predict, "struct<lang: string, chance: double>")(
        F.lower(text_string()).cast("binary")
    )
    return {
        "lang_pred": F.when(_has_letter(), prediction["lang"]).otherwise(UNDETERMINED),
        "score": F.when(_has_letter(), prediction["chance"]).otherwise(0.0),
        "rejected": ~_has_letter() | (prediction["chance"] < min_confidence),
    }


def identify_language(
    docs: DataFrame, model: LanguageModel, min_confidence: float = 0.5
) -> DataFrame:
    """Add the predicted language `lang_pred`, its calibrated probability `score` and a `rejected` flag.

    Predictions depend only on the full `text`, so identical texts get the same result. Ties between
    languages are broken in code point order. Null texts and texts with no letters are labelled "und"
    with score 0 and rejected. Other texts are rejected if their score is below `min_confidence`.
    A model with no languages labels every text "und" and rejects only those with no letters.
    """
    return docs.withColumns(_prediction_columns(docs, model, min_confidence))


def drop_rejected(
    docs: DataFrame, model: LanguageModel, min_confidence: float = 0.5
) -> DataFrame:
    """Drop the rows that `identify_language` rejects, leaving the others unchanged."""
    return docs.filter(~_prediction_columns(docs, model, min_confidence)["rejected"])
