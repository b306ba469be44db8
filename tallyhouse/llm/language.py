"""Language identification using averaged hashed-subword embeddings and a linear softmax classifier.

See Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017).
"""

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import sample_texts, text_bytes, whole_text
from tallyhouse.llm.tasks import map_values

UNDETERMINED = "und"
MIN_SCORE = 0.9

_BUCKET_BITS = 17
_MAX_SUBWORD_CHARS = 4
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CHUNK_CHARS = 1 << 15
_LEARNING_RATE = 0.5
_MIN_STEPS = 8000
_CALIBRATION_EVERY = 8
_CALIBRATION_TEXTS = 3000
# Lookup table of letters and combining marks, indexed by code point. Nearly all code points beyond it are ideographs.
_IS_WORD_CHAR = np.array(
    [unicodedata.category(chr(code))[0] in "LM" for code in range(0x20001)]
)


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier. ``seen`` flags subword buckets seen in training; calibration sets the last three fields."""

    languages: Sequence[str]
    embeddings: np.ndarray
    weights: np.ndarray
    seen: np.ndarray
    sharpness: float = 1.0
    doubt: float = 0.0
    min_familiarity: float = 0.0

    def read(self, text: str) -> tuple[np.ndarray, int, float]:
        """Return the text's logits, its subword count, and the fraction of its subwords seen in training."""
        total = np.zeros(len(self.weights))
        count = 0
        seen_count = 0
        for start in range(0, len(text), _CHUNK_CHARS):
            buckets = hash_subwords(text[start : start + _CHUNK_CHARS])
            total += np.einsum("ij->j", self.embeddings.take(buckets, axis=0))
            count = count + len(buckets)
            seen_count = seen_count + np.count_nonzero(self.seen.take(buckets))
        return total / max(count, 1) @ self.weights, count, seen_count / max(count, 1)

    def probabilities(self, logits: np.ndarray, count: np.ndarray | int) -> np.ndarray:
        """Apply softmax with a lower temperature for longer texts, since averaging discards the sample size."""
        return _softmax(
            logits * self.sharpness * count / np.maximum(count + self.doubt, 1)
        )

    def predict(
        self, text: str, min_score: float = MIN_SCORE
    ) -> tuple[str, float, bool]:
        if not self.languages or not _has_letter(text):
            return UNDETERMINED, 0.0, False
        logits, count, seen_ratio = self.read(text)
        probs = self.probabilities(logits, count)
        score = float(probs.max())
        accepted = score >= min_score and seen_ratio >= self.min_familiarity
        return self.languages[probs.argmax()], score, bool(accepted)


def train_language_model(
    labelled_df: DataFrame,
    per_language: int = 1000,
    dimensions: int = 16,
    epochs: int = 2,
    excerpts: int = 4,
    excerpt_chars: int = 200,
) -> LanguageModel:
    """Train a classifier on the ``text`` and ``lang`` columns, holding out an eighth of the sample for calibration.

    Samples about ``per_language`` distinct texts per language, and never more than that on average. Each text yields
    up to ``excerpts`` excerpts of ``excerpt_chars`` characters, spread over its full length. Together these three
    parameters bound the data collected to the driver.

    Rows with a null language or no letters are ignored, and texts are deduplicated.
    """
    if min(per_language, excerpts, excerpt_chars) < 1:
        raise ValueError("per_language, excerpts and excerpt_chars must be at least 1")
    texts_df = labelled_df.select(
        F.col("lang").cast("string"), whole_text().alias("text")
    )
    texts_df = texts_df.filter(F.isnotnull("lang") & F.col("text").rlike(r"\p{L}"))
    sample_df, languages = sample_texts(texts_df, per_language, F.col("lang"))
    text = F.make_valid_utf8("text")
    stride = F.greatest(F.lit(excerpt_chars), (F.length(text) / excerpts).cast("int"))
    parts = F.array(
        *(F.substring(text, stride * i + 1, excerpt_chars) for i in range(excerpts))
    ).alias("parts")
    sample_df = (
        sample_df.select("draw", "lang", parts).distinct().orderBy("draw", "lang")
    )

    training = []
    calibration = []
    language_counts = dict.fromkeys(languages, 0)
    for _, language, row_excerpts in sample_df.take(per_language * len(languages)):
        language_counts[language] += 1
        examples = (
            training if language_counts[language] % _CALIBRATION_EVERY else calibration
        )
        examples += [
            (excerpt.split(), languages.index(language))
            for excerpt in row_excerpts
            if _has_letter(excerpt)
        ]
    rng = np.random.default_rng(0)
    return _calibrate(
        _train_sgd(training, languages, dimensions, epochs, rng), calibration, rng
    )


def identify_language(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = MIN_SCORE,
    output: str = "language",
) -> DataFrame:
    """Add a struct column with the predicted ``lang``, its calibrated ``score``, and an ``accepted`` flag.

    A prediction is rejected if its probability is below ``min_score`` or if too few of the text's subwords were seen
    in training, e.g. for an unknown language. Texts that are null or have no letters get "und" with score 0, as do all
    texts if the model is empty. Long texts are not truncated, and ties are broken by language name. Predictions depend
    only on the text, so ids, duplicate rows and empty input need no special handling. Other columns are preserved.
    """
    # Safe to broadcast: the model size depends on the bucket count, not the corpus size.
    broadcast_model = documents.sparkSession.sparkContext.broadcast(vars(model))

    def predict(data: bytes) -> tuple[str, float, bool]:
        return LanguageModel(**broadcast_model.value).predict(
            data.decode(errors="replace"), min_score
        )

    prediction = map_values(
        predict, "struct<lang string, score double, accepted boolean>", text_bytes()
    )
    return documents.withColumn(output, prediction)


def hash_subwords(text: str) -> np.ndarray:
    """Return the hash buckets of each lower-cased word's character n-grams (n <= 4), including word boundaries."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    in_word = _IS_WORD_CHAR.take(codes, mode="clip")
    codes = codes * in_word + np.uint32(1)
    hashes = codes * _HASH_MULTIPLIER
    ngram_hashes = [hashes[in_word]]
    interior_mask = in_word[1:]
    for offset in range(1, _MAX_SUBWORD_CHARS):
        hashes = ((hashes[:-1] ^ hashes[:-1] >> 15) + codes[offset:]) * _HASH_MULTIPLIER
        if offset == 1:
            ngram_hashes.append(hashes[in_word[:-1] | in_word[1:]])
        else:
            interior_mask = interior_mask[:-1] & in_word[offset - 1 : -1]
            ngram_hashes.append(hashes[interior_mask])
    return np.concatenate(ngram_hashes) >> (32 - _BUCKET_BITS)


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _random_crop(words: Sequence[str], rng: np.random.Generator) -> str:
    """Return a random span of log-uniform length, so the model also sees very short texts."""
    length = int((len(words) + 1) ** rng.random())
    start = int(rng.random() * (len(words) - length + 1))
    return " ".join(words[start : start + length])


def _train_sgd(
    examples: Sequence[tuple],
    languages: Sequence[str],
    dimensions: int,
    epochs: int,
    rng: np.random.Generator,
) -> LanguageModel:
    """Minimize cross-entropy with SGD, one example per step, decaying the learning rate linearly to zero."""
    embeddings = np.zeros((1 << _BUCKET_BITS, dimensions), np.float32)
    weights = rng.normal(0, dimensions**-0.5, (dimensions, len(languages))).astype(
        np.float32
    )
    seen = np.zeros(len(embeddings), bool)
    steps = max(epochs * len(examples), _MIN_STEPS) if examples else 0
    for step, index in enumerate(rng.permutation(steps).tolist()):
        words, label = examples[index % len(examples)]
        buckets, counts = np.unique(
            hash_subwords(_random_crop(words, rng)), return_counts=True
        )
        frequencies = (counts / max(counts.sum(), 1)).astype(np.float32)
        bucket_embeddings = embeddings[buckets]
        mean_embedding = frequencies @ bucket_embeddings
        error = _softmax(mean_embedding @ weights)
        error[label] -= 1
        error *= _LEARNING_RATE * (1 - step / steps)
        embeddings[buckets] = bucket_embeddings - frequencies[:, None] * (
            weights @ error
        )
        weights -= mean_embedding[:, None] * error
        seen[buckets] = True
    return LanguageModel(languages, embeddings, weights, seen)


def _calibrate(
    model: LanguageModel, examples: Sequence[tuple], rng: np.random.Generator
) -> LanguageModel:
    """Fit the temperature by maximum likelihood and set the minimum seen-subword ratio near its 1st percentile."""
    sampled = (
        [
            examples[index]
            for index in rng.integers(len(examples), size=_CALIBRATION_TEXTS)
        ]
        if examples
        else []
    )
    texts = [
        (text, label)
        for words, label in sampled
        if _has_letter(text := _random_crop(words, rng))
    ]
    if not texts:
        return model
    logits, counts, seen_ratios = map(
        np.array, zip(*(model.read(text) for text, _ in texts))
    )
    labels = np.array([label for _, label in texts])

    def loss(candidate: LanguageModel) -> float:
        return -np.log(
            candidate.probabilities(logits, counts[:, None])[
                np.arange(len(labels)), labels
            ]
            + 1e-12
        ).sum()

    grid = product(np.geomspace(0.25, 32, 22).tolist(), (0, 10, 30, 100, 300))
    model = min(
        (replace(model, sharpness=scale, doubt=smoothing) for scale, smoothing in grid),
        key=loss,
    )
    return replace(model, min_familiarity=0.9 * float(np.quantile(seen_ratios, 0.01)))
