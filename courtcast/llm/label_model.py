"""A generative model of noisy labeling functions (LFs), fitted on mostly unlabeled data (Ratner et al. 2016).

Given the latent class, each LF fires with its own probability, which may also depend on one other LF. These
dependencies form the tree with maximum mutual information (Chow and Liu 1968), so correlated LFs are not counted as
independent evidence. Fitting requires only the frequency of each vote pattern.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from courtcast.llm.descent import sigmoid

# Per-class prior probabilities of an LF not firing and firing. The prior has the weight of one document.
_EXPECTED_VOTES = np.array([[0.999, 0.001], [0.9, 0.1]])
# Drop dependencies below this threshold (in nats), as they would absorb agreement that the latent class should explain.
_MIN_MUTUAL_INFORMATION = 0.002
# Shrinkage strength: a dependency gets half weight at this many supporting documents, so a few documents are not
# mistaken for correlated false positives.
_DOUBT = 20


class LabelModel(NamedTuple):
    """Class y has `sizes[y]` documents, in which LFs i and j vote a and b with probability `joint[y, i, a, j, b]`.

    An LF with no dependency is its own parent.
    """

    sizes: np.ndarray
    joint: np.ndarray
    parents: np.ndarray

    @property
    def prior(self) -> np.ndarray:
        return self.sizes / self.sizes.sum()

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        counts: np.ndarray,
        labels: np.ndarray,
        iterations: int = 30,
    ) -> LabelModel:
        """Fit by expectation maximisation on binary `votes` patterns with frequencies `counts`.

        `labels` holds each pattern's label, or NaN if unlabeled. Labeled patterns fix the meaning of the classes, so they
        are upweighted to at least the total weight of the unlabeled ones. Three runs initialize unlabeled patterns as
        positive at thresholds of one, two and three votes, and the fit with the highest likelihood is returned.
        """
        is_labeled = ~np.isnan(labels)
        labeled_weight = max(
            counts[~is_labeled].sum() / max(counts[is_labeled].sum(), 1), 1
        )
        weights = counts * np.where(is_labeled, labeled_weight, 1)

        def run_em(positive_probs: np.ndarray) -> LabelModel:
            for _ in range(iterations):
                positive_probs = np.where(is_labeled, labels, positive_probs)
                model = cls._from_weights(
                    votes, weights * np.stack([1 - positive_probs, positive_probs])
                )
                positive_probs = model.posterior(votes)
            return model

        def log_likelihood(model: LabelModel) -> float:
            log_negative, log_positive = model._log_joint(votes)
            return weights @ np.select(
                [labels == 0, labels == 1],
                [log_negative, log_positive],
                np.logaddexp(log_negative, log_positive),
            )

        return max(
            (run_em(votes.sum(axis=1) >= min_votes) for min_votes in (1, 2, 3)),
            key=log_likelihood,
        )

    @classmethod
    def _from_weights(
        cls, votes: np.ndarray, weights_by_class: np.ndarray
    ) -> LabelModel:
        num_lfs = votes.shape[1]
        one_hot = np.eye(2)[votes].reshape(len(votes), 2 * num_lfs)
        cooccurrences = np.stack(
            [(one_hot.T * weights) @ one_hot for weights in weights_by_class]
        ).reshape(2, num_lfs, 2, num_lfs, 2)
        class_sizes = weights_by_class.sum(axis=1) + 1
        cooccurrences += np.einsum("ya,yb->yab", _EXPECTED_VOTES, _EXPECTED_VOTES)[
            :, None, :, None, :
        ]
        joint_probs = cooccurrences / cooccurrences.sum(axis=(2, 4), keepdims=True)
        marginal_products = joint_probs.sum(axis=2, keepdims=True) * joint_probs.sum(
            axis=4, keepdims=True
        )
        mutual_info = np.einsum(
            "y,yiajb->ij",
            class_sizes / class_sizes.sum(),
            joint_probs * np.log(joint_probs / marginal_products),
        )
        parents = _build_max_spanning_tree(mutual_info)
        lf_indices = np.arange(num_lfs)
        return cls(
            class_sizes,
            joint_probs,
            np.where(
                mutual_info[parents, lf_indices] >= _MIN_MUTUAL_INFORMATION,
                parents,
                lf_indices,
            ),
        )

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the positive class for each vote pattern."""
        log_negative, log_positive = self._log_joint(votes)
        return sigmoid(log_positive - log_negative)

    def _log_joint(self, votes: np.ndarray) -> np.ndarray:
        lf_indices = np.arange(len(self.parents))
        rates = self.firing_rates()[:, None]
        marginal_probs = np.where(votes, rates, 1 - rates)
        class_sizes = self.sizes[:, None, None]
        joint_probs = self.joint[
            :, lf_indices, votes, self.parents, votes[:, self.parents]
        ]
        conditional_probs = (class_sizes * joint_probs + _DOUBT * marginal_probs) / (
            class_sizes * marginal_probs[:, :, self.parents] + _DOUBT
        )
        vote_probs = np.where(
            self.parents == lf_indices, marginal_probs, conditional_probs
        )
        return np.log(vote_probs).sum(axis=2) + np.log(self.prior)[:, None]

    def firing_rates(self) -> np.ndarray:
        """Return the probability of a positive vote, indexed by [class, LF]."""
        return np.einsum("yiib->yi", self.joint[:, :, 1])

    def accuracies(self) -> np.ndarray:
        """Return each LF's estimated accuracy, treating not firing as a vote for the negative class."""
        false_positive_rates, true_positive_rates = self.firing_rates()
        return (
            self.prior[0] * (1 - false_positive_rates)
            + self.prior[1] * true_positive_rates
        )

    def correlations(self) -> np.ndarray:
        """Return pairwise within-class LF correlations, i.e. agreement beyond what their accuracies explain."""
        rates = self.firing_rates()
        covariance = np.einsum(
            "y,yij->ij",
            self.prior,
            self.joint[:, :, 1, :, 1] - rates[:, :, None] * rates[:, None],
        )
        stddev = np.sqrt(self.prior @ (rates * (1 - rates)))
        return covariance / np.outer(stddev, stddev)


def _build_max_spanning_tree(edge_weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning tree rooted at node 0."""
    parents = np.zeros(len(edge_weights), int)
    in_tree = np.arange(len(edge_weights)) == 0
    while not in_tree.all():
        parent, child = divmod(
            np.where(np.outer(in_tree, ~in_tree), edge_weights, -np.inf).argmax(),
            len(edge_weights),
        )
        parents[child], in_tree[child] = parent, True
    return parents
