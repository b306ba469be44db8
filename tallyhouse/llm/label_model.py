"""A generative label model over noisy labelling functions (LFs) for two classes, fitted by expectation maximisation.

Given the class, each LF depends on at most one other. The dependency tree maximises conditional mutual
information, so correlated LFs are not counted as independent evidence. See Ratner et al.,
"Data Programming" (2016), and Friedman, Geiger and Goldszmidt, "Bayesian Network Classifiers" (1997).
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_ITERATIONS = 300
# Prior pseudocounts for an LF firing on the class it votes for and on the opposite class.
_ASSUMED_RIGHT, _ASSUMED_WRONG = 1.0, 0.25
_LONE_VOTE_PSEUDOCOUNT = 10


@dataclass(frozen=True)
class LabelModel:
    """Fitted label model parameters.

    ``firing[y, lf, p]`` is the probability that an LF fires in class ``y``, given that its parent fired (p = 1) or
    did not. ``parents`` is -1 for an LF with no parent. ``accuracies`` holds the probability that each LF is correct
    when it fires, and ``correlations`` holds the pairwise within-class correlations between LFs.
    """

    prior: float
    parents: np.ndarray
    firing: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the positive class for each row of 0/1 votes."""
        parent_votes = np.where(self.parents >= 0, votes[:, self.parents], 0)
        probs = self.firing[:, np.arange(votes.shape[1]), parent_votes]
        log_lik_neg, log_lik_pos = np.log(np.where(votes == 1, probs, 1 - probs)).sum(
            axis=2
        )
        return sigmoid(
            log_lik_pos - log_lik_neg + np.log(self.prior / (1 - self.prior))
        )


def sigmoid(logits: np.ndarray | float) -> np.ndarray | float:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray, lf_classes: Sequence[int]
) -> LabelModel:
    """Fit the model to distinct vote rows weighted by ``counts``. ``labels`` are 0 or 1 where known, otherwise NaN.

    ``lf_classes`` gives the class each LF votes for, which is the only supervision required. Agreement between LFs is
    least informative for rows with a single vote, so if there are no labels, a few of those rows are pseudo-labelled
    with that vote.
    """
    lf_classes = np.asarray(lf_classes, int)
    single_idx = np.flatnonzero((votes.sum(axis=1) == 1) & np.isnan(labels))
    pseudocounts = (
        np.minimum(counts[single_idx] / 2, _LONE_VOTE_PSEUDOCOUNT)
        * np.isnan(labels).all()
    )
    counts = np.concatenate(
        [counts - np.bincount(single_idx, pseudocounts, len(counts)), pseudocounts]
    )
    votes, labels = np.concatenate([votes, votes[single_idx]]), np.concatenate(
        [labels, votes[single_idx] @ lf_classes]
    )
    posterior = sigmoid(4.0 * votes @ (2 * lf_classes - 1) - 3)
    for _ in range(_ITERATIONS):
        posterior = np.where(np.isnan(labels), posterior, labels)
        model = _m_step(
            votes, np.stack([1 - posterior, posterior]) * counts, lf_classes
        )
        posterior = model.posterior(votes)
    return model


def _m_step(
    votes: np.ndarray, weights: np.ndarray, lf_classes: np.ndarray
) -> LabelModel:
    lf_idx = np.arange(votes.shape[1])
    class_counts = weights.sum(axis=1)
    fire_counts = weights @ votes + np.where(
        np.arange(2)[:, None] == lf_classes, _ASSUMED_RIGHT, _ASSUMED_WRONG
    )
    rates = fire_counts / (class_counts[:, None] + 2 * _ASSUMED_RIGHT)

    # joint[y, i, j, a, b] counts the texts of class y for which LF i output a and LF j output b,
    # smoothed with one pseudo-observation in which the two are independent.
    states = np.stack([1 - votes, votes], axis=2)
    marginals = np.stack([1 - rates, rates], axis=2)
    joint = np.stack(
        [
            np.einsum("n,nia,njb->ijab", row, states, states, optimize=True)
            for row in weights
        ]
    )
    joint += np.einsum("yia,yjb->yijab", marginals, marginals)
    independent = joint.sum(axis=4, keepdims=True) * joint.sum(axis=3, keepdims=True)
    independent /= joint.sum(axis=(3, 4), keepdims=True)
    mutual_info = (joint * np.log(joint / independent)).sum(axis=(0, 3, 4))
    covariances = (joint - independent)[..., 1, 1].sum(axis=0)
    std_devs = np.sqrt(independent[:, lf_idx, lf_idx, 0, 1].sum(axis=0))

    # Each edge adds two parameters, so its gain must exceed the Bayesian information criterion (BIC) penalty.
    parents = _max_spanning_forest(mutual_info - np.log(class_counts.sum() + 2))
    parent_joint = joint[:, lf_idx, parents]
    firing = np.where(
        (parents >= 0)[:, None],
        parent_joint[:, :, 1] / parent_joint.sum(axis=2),
        rates[..., None],
    )
    return LabelModel(
        prior=(class_counts[1] + 0.5) / (class_counts.sum() + 5),
        parents=parents,
        firing=firing.clip(1e-15, 1 - 1e-15),
        accuracies=fire_counts[lf_classes, lf_idx] / fire_counts.sum(axis=0),
        correlations=covariances / np.outer(std_devs, std_devs),
    )


def _max_spanning_forest(gains: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning forest over positive gains, using Prim's algorithm."""
    parents = np.full(len(gains), -1)
    best_gains = np.zeros(len(gains))
    unvisited = np.ones(len(gains), bool)
    for _ in range(len(gains)):
        node = np.where(unvisited, best_gains, -1).argmax()
        unvisited[node] = False
        improved = unvisited & (gains[node] > best_gains)
        parents[improved], best_gains[improved] = node, gains[node, improved]
    return parents
