"""A generative label model for noisy, possibly correlated labelling functions (voters).

Given the true class, vote dependencies form a forest: each voter has at most one parent, chosen to
maximise mutual information (Chow and Liu, 1968). Ten voters that always agree therefore count
roughly as one. Expectation maximisation estimates the forest and all rates from the frequency of
each vote pattern. Ground-truth labels are optional and anchor the meaning of the classes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from saldoflow.llm.training import softmax

UNKNOWN = -1
_PSEUDO_COUNT = 0.25
# Prune weaker dependencies, which would explain away the agreement used to estimate accuracy.
_MIN_CORRELATION = 0.5


@dataclass(frozen=True)
class LabelModel:
    """`pairs[y, i, j, a, b]` is the joint probability P(class = y, vote i = a, vote j = b).

    `parents` maps each dependent voter to its parent in the dependency forest.
    """

    pairs: np.ndarray
    parents: dict[int, int]

    @property
    def rates(self) -> np.ndarray:
        """Each voter's positive rate by class: false positive rate in row 0, recall in row 1."""
        marginals = self.pairs[:, :, 0].sum(axis=-1)
        return marginals[..., 1] / marginals.sum(axis=-1)

    @property
    def accuracies(self) -> np.ndarray:
        """The probability that each voter agrees with the true class."""
        return self.pairs[0, :, 0, 0].sum(axis=-1) + self.pairs[1, :, 0, 1].sum(axis=-1)

    @property
    def correlations(self) -> np.ndarray:
        """Pairwise correlations between voters, controlling for the class."""
        priors = self.pairs[:, 0, 0].sum(axis=(1, 2))
        rates = self.rates
        covariance = self.pairs[..., 1, 1].sum(axis=0) - (priors * rates.T) @ rates
        std_devs = np.sqrt(priors @ (rates * (1 - rates)))
        return covariance / np.outer(std_devs, std_devs)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of class 1 for each row of binary votes."""
        log_probs = np.log(self.pairs[:, 0, 0].sum(axis=(1, 2)))[:, None]
        for voter, voter_votes in enumerate(votes.T):
            if (parent := self.parents.get(voter)) is not None:
                joint = self.pairs[:, parent, voter]
                parent_votes = votes[:, parent]
            else:
                joint = self.pairs[:, 0, voter].sum(axis=1, keepdims=True)
                parent_votes = 0
            log_probs = (
                log_probs
                + np.log(joint / joint.sum(axis=-1, keepdims=True))[
                    :, parent_votes, voter_votes
                ]
            )
        return softmax(log_probs.T)[:, 1]


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray, num_iterations: int = 30
) -> LabelModel:
    """Fit a model to distinct rows of binary `votes`, their `counts` and `labels` (or `UNLABELLED`).

    Labelled rows get at least as much total weight as the rest, so a large corpus cannot dominate.
    """
    is_labelled = labels != UNKNOWN
    labelled_weight = max(
        1, counts[~is_labelled].sum() / max(counts[is_labelled].sum(), 1)
    )
    weights = counts * np.where(is_labelled, labelled_weight, 1)
    positive_probs = 1 - 0.5 ** votes.sum(axis=1)
    for _ in range(num_iterations):
        positive_probs = np.where(is_labelled, labels, positive_probs)
        pairs = np.stack(
            [
                _count_vote_pairs(votes, weights * probs)
                for probs in (1 - positive_probs, positive_probs)
            ]
        )
        # Smooth in proportion to class size, so a voter that never fires contributes no evidence.
        class_sizes = pairs[:, :1, :1].sum(axis=(3, 4), keepdims=True) + 1
        pairs += _PSEUDO_COUNT * class_sizes / class_sizes.sum()
        pairs /= pairs[:, 0, 0].sum()
        is_correlated = np.abs(LabelModel(pairs, {}).correlations) >= _MIN_CORRELATION
        model = LabelModel(
            pairs,
            dict(edge for edge in _build_dependency_tree(pairs) if is_correlated[edge]),
        )
        positive_probs = model.posterior(votes)
    return model


def _count_vote_pairs(votes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    both = (votes.T * weights) @ votes
    only_first = np.diag(both)[:, None] - both
    neither = weights.sum() - both - only_first - only_first.T
    contingency_table = np.array([[neither, only_first.T], [only_first, both]])
    return contingency_table.transpose(2, 3, 0, 1).clip(0)


def _build_dependency_tree(pairs: np.ndarray) -> Iterator[tuple[int, int]]:
    """Yield the (voter, parent) edges of the spanning tree maximising conditional mutual information."""
    first_marginal = pairs.sum(axis=4, keepdims=True)
    second_marginal = pairs.sum(axis=3, keepdims=True)
    independent_joint = (
        first_marginal * second_marginal / first_marginal.sum(axis=3, keepdims=True)
    )
    mutual_info = (pairs * np.log(pairs / independent_joint)).sum(axis=(0, 3, 4))
    in_tree = np.arange(len(mutual_info)) == 0
    while not in_tree.all():
        candidate_edges = np.where(np.outer(~in_tree, in_tree), mutual_info, -np.inf)
        voter, parent = divmod(int(candidate_edges.argmax()), len(in_tree))
        in_tree[voter] = True
        yield voter, parent
