"""Toxicity scoring with weak supervision.

Lexicon and pattern labeling functions (voters) vote on every text. A generative label model estimates voter
accuracies and correlations from the votes across the corpus. A logistic regression over words and stems is then
trained on the label model's posteriors, so it also learns terms that no voter covers.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import fsum
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import sample_texts, text_bytes, whole_text
from tallyhouse.llm.label_model import LabelModel, fit_label_model, sigmoid
from tallyhouse.llm.tasks import (
    map_values,
    materialize_in_small_batches,
    use_small_batches,
)
from tallyhouse.llm.terms import Vocabulary, opening, select_predictive_terms
from tallyhouse.llm.voters import VOTERS, Voter, cast_votes
from tallyhouse.operators.lookups import semi_join
from tallyhouse.session import create_literal_df
from tallyhouse.storage.scratch import materialize, short_lived_scratch

# Limits the vote patterns collected to the driver to 2 ** 20, regardless of corpus size.
_MAX_VOTERS = 20
# Mined terms are grouped into voters by their precision on the labeled texts.
_PRECISION_TIERS = (0.97, 0.9)
_FEATURE_PRECISION = 0.5
_ITERATIONS = 400
_LASSO, _RIDGE = 0.5, 0.05
_DROPOUT, _DROPOUT_COPIES = 0.3, 3


@dataclass(frozen=True)
class ToxicityModel:
    """Trained toxicity classifier. Scoring uses only ``weights`` and ``bias``; the other fields describe the voters."""

    weights: Mapping[str, float]
    bias: float
    voters: Sequence[Voter]
    label_model: LabelModel


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame | None = None,
    voters: Sequence[Voter] = VOTERS,
    sample_size: int = 20_000,
    max_labels: int = 250_000,
) -> ToxicityModel:
    """Train a model from the votes on all documents and optional ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    The label model is fitted on all rows, treating provided labels as ground truth. Additional lexicons are mined from
    the documents of up to ``max_labels`` labels, and the regression is fitted on up to ``sample_size`` distinct texts.
    Both use every predictive term in their sample, counting duplicates and near-duplicates of a text only once per
    term. Only the texts in these two samples are shuffled.

    Labels containing nulls are ignored, and the highest label is used if a document has several. If the corpus is
    empty or has no toxic documents, the model assigns the same low score to every text.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("bigint"), whole_text().alias("text"))
    labels = (
        create_literal_df(spark, [], "doc_id bigint, toxic int")
        if labels is None
        else labels
    )
    gold_labels = labels.select(
        F.col("doc_id").cast("bigint"),
        (F.col("toxic").cast("int") > 0).alias("positive"),
    ).dropna()

    with short_lived_scratch(spark), use_small_batches(spark):
        gold_labels = gold_labels.groupBy("doc_id").agg(
            F.max("positive").alias("positive")
        )
        gold_labels = materialize(semi_join(gold_labels, texts, ["doc_id"]))
        sampled_labels = F.broadcast(sample_labels(gold_labels, max_labels))
        labeled_texts = materialize_in_small_batches(
            spark,
            lambda: texts.join(sampled_labels, "doc_id").drop("doc_id").distinct(),
        )
        voters = [*voters, *_mine_voters(labeled_texts)]
        if len(voters) > _MAX_VOTERS:
            raise ValueError(
                f"there may be {_MAX_VOTERS} voters, up to {2 * len(_PRECISION_TIERS)} of them mined"
            )
        votes = cast_votes(F.col("text"), voters)

        doc_votes = texts.select("doc_id", votes.alias("votes")).join(
            gold_labels, "doc_id", "left"
        )
        vote_counts = doc_votes.groupBy("votes", "positive").count().toArrow()
        vote_counts = vote_counts.sort_by(
            [("votes", "ascending"), ("positive", "ascending")]
        )
        vote_matrix = _unpack_votes(vote_counts["votes"], len(voters))
        observed_labels = _labels_to_numpy(vote_counts["positive"])
        label_model = fit_label_model(
            vote_matrix,
            vote_counts["count"].to_numpy(),
            observed_labels,
            [voter.toxic for voter in voters],
        )

        sample = (
            sample_texts(texts, sample_size)[0]
            .groupBy("draw", "text")
            .agg(F.min("doc_id").alias("doc_id"))
        )
        sample = sample.join(gold_labels, "doc_id", "left")
        sample = materialize(
            sample.select(
                "draw", "text", _posterior(label_model, votes).alias("target")
            )
        )
        weights, bias = _fit_classifier(sample, voters, sample_size)
    return ToxicityModel(weights, bias, voters, label_model)


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.3,
    output: str = "toxicity",
) -> DataFrame:
    """Add a struct with a ``score`` from 0 to 1 and a ``toxic`` flag, set when the score is at least ``threshold``.

    Each term counts once, wherever it occurs, so text length does not dilute the score. Null and empty texts score
    the same as a text with no known terms. Scores depend only on the text, so ids, duplicate rows and an empty corpus
    need no special handling. Other columns pass through.
    """
    weights = model.weights
    bias = model.bias
    vocabulary = Vocabulary(model.weights)

    def score_text(data: bytes) -> tuple[float, bool]:
        score = float(
            sigmoid(bias + fsum(weights[term] for term in vocabulary.found_in(data)))
        )
        return score, score >= threshold

    return documents.withColumn(
        output,
        map_values(score_text, "struct<score double, toxic boolean>", text_bytes()),
    )


def sample_labels(labels: DataFrame, max_labels: int) -> DataFrame:
    """Sample up to ``max_labels`` labels uniformly by ``doc_id`` hash, keeping all of them if within the limit."""
    hash_bucket = F.pmod(F.xxhash64("doc_id"), F.lit(max(labels.count(), 1)))
    return (
        labels.filter(hash_bucket < max_labels)
        .orderBy(hash_bucket, "doc_id")
        .limit(max_labels)
    )


def _mine_voters(labeled_texts: DataFrame) -> list[Voter]:
    terms_by_voter = {}
    for term, precision in select_predictive_terms(
        labeled_texts, _PRECISION_TIERS[-1]
    ).items():
        tier = next(tier for tier in _PRECISION_TIERS if precision >= tier)
        terms_by_voter.setdefault(
            f"mined_{'stems' if term.endswith('*') else 'words'}_{tier:.0%}", set()
        ).add(term)
    return [
        Voter(name, frozenset(terms)) for name, terms in sorted(terms_by_voter.items())
    ]


def _unpack_votes(votes: pa.Array | pa.ChunkedArray, num_voters: int) -> np.ndarray:
    return votes.to_numpy()[:, None] >> np.arange(num_voters) & 1


def _labels_to_numpy(is_positive: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return is_positive.cast(pa.float64()).fill_null(np.nan).to_numpy()


def _posterior(label_model: LabelModel, votes: Column) -> Column:
    def compute_posterior(votes: pa.Array, is_positive: pa.Array) -> pa.Array:
        labels = _labels_to_numpy(is_positive)
        probabilities = label_model.posterior(
            _unpack_votes(votes, len(label_model.parents))
        )
        return pa.array(np.where(np.isnan(labels), probabilities, labels))

    return F.arrow_udf(compute_posterior, "double")(votes, "positive")


def _fit_classifier(
    sample: DataFrame, voters: Sequence[Voter], sample_size: int
) -> tuple[dict[str, float], float]:
    pseudo_labeled = sample.withColumn("positive", F.col("target") >= 0.5)
    predictive_terms = select_predictive_terms(pseudo_labeled, _FEATURE_PRECISION)
    terms = sorted(
        set(predictive_terms).union(*(voter.terms for voter in voters if voter.toxic))
    )
    vocabulary = Vocabulary(terms)
    term_to_index = {term: index for index, term in enumerate(terms)}
    term_indices = map_values(
        lambda data: sorted(map(term_to_index.get, vocabulary.found_in(data))),
        "array<int>",
        text_bytes(),
    )
    examples = materialize(sample.select("draw", "target", term_indices.alias("terms")))
    examples = examples.orderBy("draw").limit(sample_size).toArrow().combine_chunks()
    coo_indices = (
        pc.list_parent_indices(examples["terms"]).to_numpy(),
        pc.list_flatten(examples["terms"]).to_numpy(),
    )
    weights, bias = _fit_logistic_regression(
        *_apply_word_dropout(*coo_indices, examples["target"].to_numpy(), terms),
        len(terms),
    )
    return {
        term: weight for term, weight in zip(terms, weights.tolist()) if weight
    }, bias


def _apply_word_dropout(
    rows: np.ndarray, columns: np.ndarray, targets: np.ndarray, terms: Sequence[str]
) -> tuple:
    """Return copies of the examples with words randomly dropped, along with their stems and other forms.

    The voters' own terms fully explain the posteriors, so without dropout no other term would get a nonzero weight.
    """
    prefix_hashes = np.array(
        [crc32(opening(term).encode()) for term in terms], np.int64
    )
    rows = np.concatenate(
        [rows + copy_index * len(targets) for copy_index in range(_DROPOUT_COPIES)]
    )
    columns = np.tile(columns, _DROPOUT_COPIES)
    dropout_groups, group_indices = np.unique(
        rows << 32 | prefix_hashes[columns], return_inverse=True
    )
    keep_mask = (np.random.default_rng(0).random(len(dropout_groups)) >= _DROPOUT)[
        group_indices
    ]
    return rows[keep_mask], columns[keep_mask], np.tile(targets, _DROPOUT_COPIES)


def _fit_logistic_regression(
    rows: np.ndarray, columns: np.ndarray, targets: np.ndarray, num_features: int
) -> tuple[np.ndarray, float]:
    """Fit an elastic net logistic regression with AdaGrad, given soft targets and a binary matrix in COO format.

    Weights are constrained to be non-negative so that benign text cannot offset toxic content.
    """
    weights, bias = np.zeros(num_features), -3.0
    grad_sq_sum = np.full(num_features, 1e-8)
    bias_grad_sq_sum = 1e-8
    for _ in range(_ITERATIONS):
        errors = (
            sigmoid(bias + np.bincount(rows, weights[columns], len(targets))) - targets
        )
        gradients = (
            np.bincount(columns, errors[rows], num_features) + _LASSO + _RIDGE * weights
        )
        grad_sq_sum += gradients**2
        bias_grad_sq_sum += errors.sum() ** 2
        weights = np.maximum(weights - gradients / np.sqrt(grad_sq_sum), 0)
        bias -= float(errors.sum() / np.sqrt(bias_grad_sq_sum))
    return weights, bias
