"""Noisy-OR multiple-instance learning: a bag is positive if any of its instances is positive.

An instance's *evidence* is the sum of its feature weights and determines its probability ``p``. A
bag's probability is ``1 - (1 - leak) * product(1 - p)``, where the leak accounts for positive labels
that no instance explains. Computation uses *hazards*, ``-log(1 - p)``, because they are additive.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Evidence at which an instance's probability is approximately 0.5.
EVIDENCE_MIDPOINT = 3.0
INITIAL_WEIGHT = 1.0
LEARNING_RATE = 0.2
# Adam's decay rates for the first and second moment estimates (beta1 and beta2).
MOMENTUM, MEMORY = 0.8, 0.9


@dataclass(frozen=True)
class Bags:
    """Labeled bags in sparse format. Instances with no features may be omitted.

    Attributes:
        features: Feature index of each feature occurrence.
        instances: Instance index of each feature occurrence.
        owners: Bag index of each instance.
        labels: Whether each bag is positive.
    """

    features: np.ndarray
    instances: np.ndarray
    owners: np.ndarray
    labels: np.ndarray


def evidence_to_hazard(evidence: np.ndarray) -> np.ndarray:
    """Return the logistic hazard, shifted to 0 at zero evidence so bag size alone has no effect."""
    return np.logaddexp(0, evidence - EVIDENCE_MIDPOINT) - np.logaddexp(
        0, -EVIDENCE_MIDPOINT
    )


def hazard_to_probability(hazards: np.ndarray) -> np.ndarray:
    """Convert a hazard, or a sum of hazards, to a probability."""
    return -np.expm1(-hazards)


def fit(
    bags: Bags, n_features: int, l1_penalty: float, n_steps: int
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and the leak hazard with projected Adam on `loss_and_gradient`."""
    base_rate = (bags.labels.sum() + 0.5) / (len(bags.labels) + 2)
    params = np.append(np.full(n_features, INITIAL_WEIGHT), np.log(base_rate))
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, n_steps + 1):
        _, gradient = loss_and_gradient(bags, params, l1_penalty)
        first_moment += (1 - MOMENTUM) * (gradient - first_moment)
        second_moment += (1 - MEMORY) * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - MOMENTUM**step)
            / (np.sqrt(second_moment / (1 - MEMORY**step)) + 1e-9)
        )
        params -= LEARNING_RATE * min(1, 2 * (1 - step / n_steps)) * direction
        np.maximum(params[:-1], 0, out=params[:-1])
    return params[:-1], float(np.exp(params[-1]))


def loss_and_gradient(
    bags: Bags, params: np.ndarray, l1_penalty: float
) -> tuple[float, np.ndarray]:
    """Return the L1-regularized negative log-likelihood and its gradient with respect to `params`.

    `params` holds the feature weights followed by the log of the leak hazard. The leak has a prior
    of one positive and two negative empty bags.
    """
    weights, leak = params[:-1], np.exp(params[-1])
    labels = np.append(bags.labels, [True, False, False])
    evidence = np.bincount(bags.instances, weights[bags.features], len(bags.owners))
    hazards = leak + np.bincount(bags.owners, evidence_to_hazard(evidence), len(labels))
    bag_probs = hazard_to_probability(hazards)
    loss = (
        np.where(labels, -np.log(bag_probs), hazards).sum() + l1_penalty * weights.sum()
    )

    grad_hazards = 1 - labels / bag_probs
    grad_evidence = grad_hazards[bags.owners] / (
        1 + np.exp(EVIDENCE_MIDPOINT - evidence)
    )
    grad_weights = (
        np.bincount(bags.features, grad_evidence[bags.instances], len(weights))
        + l1_penalty
    )
    return loss, np.append(grad_weights, leak * grad_hazards.sum())
