"""A weak supervision label model that estimates the accuracy of labelling functions without ground truth.

See Dawid and Skene, "Maximum Likelihood Estimation of Observer Error-Rates Using the EM Algorithm"
(1979). A vote is 1 for good, -1 for bad and 0 to abstain. Labelling functions are assumed to be
conditionally independent given the true class, and abstentions are assumed to be uninformative.
"""

from dataclasses import dataclass

import numpy as np

from stockroom.llm.learning import sigmoid

# Pseudo-counts of correct and incorrect votes per labelling function. They break the symmetry between the classes.
_PRIOR_RIGHT, _PRIOR_WRONG = 4.0, 1.0
_MAX_ITERATIONS = 10_000


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of a good document, and each labelling function's per-class accuracy."""

    good_share: float
    right_on_good: np.ndarray
    right_on_bad: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that the document is good for each row of ``votes``."""
        pos_weights = np.log(self.right_on_good / (1 - self.right_on_bad))
        neg_weights = np.log(self.right_on_bad / (1 - self.right_on_good))
        return sigmoid(
            np.log(self.good_share / (1 - self.good_share))
            + (votes > 0) @ pos_weights
            - (votes < 0) @ neg_weights
        )


def fit_label_model(votes: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Fit a label model by expectation-maximisation on distinct rows of ``votes``, weighted by document ``counts``.

    A document with any negative vote is initialized as probably bad, since each heuristic detects only some defects.
    """
    pos_votes = (votes > 0).astype(float)
    neg_votes = (votes < 0).astype(float)
    has_vote = pos_votes + neg_votes

    def estimate_accuracy(weights: np.ndarray, is_correct: np.ndarray) -> np.ndarray:
        return (weights @ is_correct + _PRIOR_RIGHT) / (
            weights @ has_vote + _PRIOR_RIGHT + _PRIOR_WRONG
        )

    p_good = 0.3 ** neg_votes.sum(axis=1)
    for _ in range(_MAX_ITERATIONS):
        prior = (counts @ p_good + 1) / (counts.sum() + 2)
        model = LabelModel(
            prior,
            estimate_accuracy(counts * p_good, pos_votes),
            estimate_accuracy(counts * (1 - p_good), neg_votes),
        )
        p_good, prev_p_good = model.posterior(votes), p_good
        if np.allclose(p_good, prev_p_good, rtol=0, atol=1e-6):
            return model
    raise ArithmeticError(
        f"The label model didn't converge in {_MAX_ITERATIONS:,} iterations"
    )
