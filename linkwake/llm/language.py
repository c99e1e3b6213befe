"""Language identification by averaged embeddings of hashed subwords and a linear softmax (after Joulin et al. 2017)."""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkwake.llm.batches import to_byte_buffer, iter_strings, with_computed_columns
from linkwake.operators.ordering import top_per_group
from linkwake.sources.scratch import materialize_with_count

UNDETERMINED = "und"

_BUCKET_BITS = 17
_DIMENSIONS = 16
_LONGEST_SUBWORD = 4
_MAX_LANGUAGES = 1_000
_CALIBRATION_EVERY = 10
_DOCS_PER_SHARD = 1_000
_MODEL_PIECES = 32
_MIN_STEPS_PER_ROUND = 500
_TEMPERATURES = np.geomspace(0.25, 8, 61)
# Translation table that replaces every non-letter ASCII character with a space.
_BLANK_NON_LETTERS = bytes(
    value if value > 0x7F or chr(value).isalpha() else ord(" ") for value in range(256)
)


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier. Its size (about 8 MB) depends only on the number of buckets, dimensions and languages."""

    languages: list[str]
    embeddings: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0
    min_confidence: float = 0.5


def train_language_model(
    docs: DataFrame,
    max_docs: int = 10_000,
    num_rounds: int = 3,
    learning_rate: float = 0.2,
    target_precision: float = 0.99,
    seed: int = 0,
) -> LanguageModel:
    """Train on the full `text` and `lang` of up to `max_docs` distinct documents, with an equal quota per language.

    Documents are sampled by text hash and partitioned into shards. Each round runs stochastic gradient descent on
    every shard in a separate task and averages the parameters. A tenth of the sample is held out to calibrate the
    softmax temperature and the minimum confidence at which predictions reach `target_precision`.

    Rows with a null language or no letters are ignored, and duplicates count once. If no rows remain, the model has
    no languages. The result does not depend on row order or partitioning.
    """
    labelled = docs.select("lang", "text").filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    doc_counts = dict(
        labelled.groupBy("lang")
        .count()
        .orderBy("lang")
        .limit(_MAX_LANGUAGES + 1)
        .collect()
    )
    if len(doc_counts) > min(_MAX_LANGUAGES, max_docs):
        raise ValueError(
            f"cannot learn more than {min(_MAX_LANGUAGES, max_docs)} languages"
        )
    weights = (
        np.random.default_rng(seed)
        .normal(0, _DIMENSIONS**-0.5, (_DIMENSIONS, len(doc_counts)))
        .astype(np.float32)
    )
    model = LanguageModel(
        list(doc_counts),
        np.zeros((1 << _BUCKET_BITS, _DIMENSIONS), np.float32),
        weights,
    )
    if not doc_counts:
        return model

    sample, sample_size = materialize_with_count(
        _sample_per_language(labelled, doc_counts, max_docs // len(doc_counts), seed)
    )
    is_holdout = F.col("position") % _CALIBRATION_EVERY == 0
    num_shards = math.ceil(sample_size / _DOCS_PER_SHARD)
    training = sample.filter(~is_holdout).selectExpr(
        "*", f"INT(position DIV {_CALIBRATION_EVERY}) % {num_shards} AS shard"
    )
    for round_index in range(num_rounds if sample_size else 0):
        model = _train_round(
            training,
            model,
            learning_rate * (1 - round_index / num_rounds),
            seed + round_index,
        )
    return _calibrate(model, sample.filter(is_holdout), target_precision)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` (the most likely language of the full `text`), its calibrated `score` in [0, 1], and `rejected`.

    A prediction is rejected if its score does not exceed the model's `min_confidence`, as with mixed or unknown
    languages. If the text is null or has no letters, or the model has no languages, the result is `und` with score 0
    and is rejected. Ties go to the language that sorts first. Rows are processed independently, without a shuffle.
    Only `text` is read, and existing columns with the output names are replaced.
    """
    broadcast_params = docs.sparkSession.sparkContext.broadcast(
        (model.embeddings, model.weights)
    )
    languages = model.languages
    temperature = model.temperature
    min_confidence = model.min_confidence

    def classify(text: str) -> tuple[str, float, bool]:
        if not languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, True
        probabilities = _softmax(_logits(text, *broadcast_params.value) / temperature)
        return (
            languages[probabilities.argmax()],
            probabilities.max(),
            probabilities.max() <= min_confidence,
        )

    def predict(chunks: Iterator[pa.Array]) -> Iterator[list[tuple]]:
        return (list(zip(*map(classify, iter_strings(chunk)))) for chunk in chunks)

    return with_computed_columns(
        docs, "text", "lang_pred STRING, score DOUBLE, rejected BOOLEAN", predict
    )


def subword_bag(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hash buckets of a text's subwords and their relative frequencies.

    Subwords are the character n-grams (n = 1 to 4) of each lower-cased word, padded with a space on either side.
    """
    normalized = text.lower().encode().translate(_BLANK_NON_LETTERS).decode()
    code_points = np.frombuffer(f" {normalized} ".encode("utf-32-le"), np.uint32)
    in_word = code_points != ord(" ")
    hashes = code_points * np.uint32(0x9E3779B1)
    subword_hashes = [hashes[in_word]]
    is_valid = np.ones(len(code_points), bool)
    for offset in range(1, min(_LONGEST_SUBWORD, len(code_points))):
        hashes = ((hashes ^ hashes >> 15)[:-1] + code_points[offset:]) * np.uint32(
            0x85EBCA6B
        )
        is_valid = is_valid[:-1] & (
            in_word[offset - 1 : -1] if offset > 1 else in_word[:-1] | in_word[1:]
        )
        subword_hashes.append(hashes[is_valid])
    buckets, counts = np.unique(
        np.concatenate(subword_hashes) >> (32 - _BUCKET_BITS), return_counts=True
    )
    return buckets, (counts / max(counts.sum(), 1)).astype(np.float32)


def _sample_per_language(
    labelled: DataFrame, doc_counts: dict[str, int], max_per_language: int, seed: int
) -> DataFrame:
    """Return a stratified sample (label, text, position). Languages are downsampled before the shuffle, then capped."""
    label = F.array_position(F.lit(list(doc_counts)), F.col("lang")).cast("int") - 1
    fractions = F.lit([1.5 * max_per_language / count for count in doc_counts.values()])
    sample_key = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "text"), 11) / float(
        1 << 53
    )
    keyed = labelled.select(label.alias("label"), "text", sample_key.alias("draw"))
    downsampled = keyed.filter(F.col("draw") < F.get(fractions, "label")).distinct()
    return top_per_group(
        downsampled, ["label"], ["draw", "text"], max_per_language
    ).drop("draw")


def _train_round(
    training: DataFrame, model: LanguageModel, learning_rate: float, seed: int
) -> LanguageModel:
    broadcast_params = training.sparkSession.sparkContext.broadcast(
        (model.embeddings, model.weights)
    )

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("position", "ascending"), ("label", "ascending")])
        bags = [subword_bag(text) for text in iter_strings(shard["text"])]
        labels = shard["label"].to_pylist()
        embeddings, weights = (array.copy() for array in broadcast_params.value)
        num_steps = len(bags) * math.ceil(_MIN_STEPS_PER_ROUND / len(bags))
        for example in np.random.default_rng(seed).permutation(num_steps) % len(bags):
            buckets, freqs = bags[example]
            vectors = embeddings.take(buckets, axis=0)
            hidden = freqs @ vectors
            error = _softmax(hidden @ weights)
            error[labels[example]] -= 1
            # Divide by the squared norm of the frequencies so the mean embedding's step is independent of text length.
            embeddings[buckets] = vectors - np.outer(
                freqs * (learning_rate / (freqs @ freqs)), weights @ error
            )
            weights -= learning_rate * np.outer(hidden, error)
        pieces = np.array_split(np.append(embeddings, weights), _MODEL_PIECES)
        key_columns = {
            "shard": [shard["shard"][0]] * _MODEL_PIECES,
            "piece": range(_MODEL_PIECES),
        }
        return pa.table(
            {**key_columns, "values": [piece.tobytes() for piece in pieces]}
        )

    def average_params(piece: pa.Table) -> pa.Table:
        values = np.frombuffer(
            to_byte_buffer(piece.sort_by("shard")["values"])[0], np.float32
        ).reshape(len(piece), -1)
        return pa.table(
            {"piece": piece["piece"][:1], "values": [values.mean(axis=0).tobytes()]}
        )

    trained = training.groupBy("shard").applyInArrow(
        train_shard, "shard INT, piece BIGINT, values BINARY"
    )
    averaged = (
        trained.groupBy("piece")
        .applyInArrow(average_params, "piece BIGINT, values BINARY")
        .toArrow()
        .sort_by("piece")
    )
    broadcast_params.destroy()
    values = np.frombuffer(to_byte_buffer(averaged["values"])[0], np.float32)
    embeddings, weights = np.split(values, [model.embeddings.size])
    return replace(
        model,
        embeddings=embeddings.reshape(-1, _DIMENSIONS),
        weights=weights.reshape(_DIMENSIONS, -1),
    )


def _calibrate(
    model: LanguageModel, holdout: DataFrame, target_precision: float
) -> LanguageModel:
    broadcast_params = holdout.sparkSession.sparkContext.broadcast(
        (model.embeddings, model.weights)
    )

    def predict(chunks: Iterator[pa.Array]) -> Iterator[list[list]]:
        return (
            [[_logits(text, *broadcast_params.value) for text in iter_strings(chunk)]]
            for chunk in chunks
        )

    rows = sorted(
        with_computed_columns(holdout, "text", "logits ARRAY<DOUBLE>", predict)
        .select("label", "logits")
        .collect()
    )
    if not rows:
        return model
    labels, logits = (np.array(column) for column in zip(*rows))
    # Label smoothing keeps an error-free sample from driving every score to 1.
    smoothing = 1 / (len(rows) + 2)
    targets = np.eye(len(model.languages))[labels] * (1 - smoothing) + smoothing / len(
        model.languages
    )
    temperature = min(
        _TEMPERATURES,
        key=lambda t: -(targets * np.log(_softmax(logits / t) + 1e-300)).sum(),
    )

    confidence = _softmax(logits / temperature).max(axis=1)
    descending_order = np.argsort(-confidence, kind="stable")
    precision = np.cumsum(
        (logits.argmax(axis=1) == labels)[descending_order]
    ) / np.arange(1, len(rows) + 1)
    num_accepted = np.flatnonzero(precision >= target_precision).max(initial=-1) + 1
    threshold = confidence[descending_order[num_accepted:]].max(
        initial=model.min_confidence
    )
    return replace(
        model, temperature=float(temperature), min_confidence=float(threshold)
    )


def _logits(text: str, embeddings: np.ndarray, weights: np.ndarray) -> np.ndarray:
    buckets, freqs = subword_bag(text)
    return (freqs @ embeddings.take(buckets, axis=0) @ weights).astype(np.float64)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
