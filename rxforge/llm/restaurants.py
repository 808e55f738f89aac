"""Gibbs sampling for the Chinese restaurant representation of a Pitman-Yor process.

Predictions depend on the seating arrangement only through each dish's table count. These counts
are conditionally independent given one auxiliary variable per restaurant and each dish's parent
probability. Each count can therefore be resampled in a single step, vectorized across dishes.
"""

from dataclasses import dataclass

import numpy as np

from rxforge.llm.arrays import run_starts

# Up to this many customers, table counts are sampled exactly from tabulated weights. Above it,
# they are drawn from a binomial distribution with the saddle-point mean and variance. The error is
# about 1% at worst, which changes a prediction by a fraction of a percent.
TABULATED_CUSTOMERS = 512


@dataclass(frozen=True)
class PitmanYorPrior:
    """The prior shared by all restaurants at one level of the hierarchy."""

    discount: float = 0.8
    strength: float = 10.0

    def __post_init__(self):
        if not (0 < self.discount < 1 and self.strength > 0):
            raise ValueError("Need 0 < discount < 1 and strength > 0")

    def predictive(
        self,
        customers: np.ndarray,
        tables: np.ndarray,
        total_customers: np.ndarray | float,
        total_tables: np.ndarray | float,
        parent_probs: np.ndarray | float,
    ) -> np.ndarray:
        """Return each dish's predictive probability, summed over existing and new tables."""
        new_table_mass = (self.strength + self.discount * total_tables) * parent_probs
        return (customers - self.discount * tables + new_table_mass) / (
            self.strength + total_customers
        )

    def draw_openness(
        self, total_tables: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample each restaurant's auxiliary variable (new-table weight) given its table count."""
        return rng.gamma(self.strength / self.discount + total_tables, self.discount)

    def draw_tables(
        self, customers: np.ndarray, weight: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample the table count of each dish, given its customer count and per-table `weight`.

        The probability of t tables is proportional to S(customers, t) * weight^t. S is the
        generalised Stirling number: the total weight of all partitions of customers into t tables.
        """
        tables = np.minimum(customers, 1)
        exact_indices = np.flatnonzero(
            (customers > 1) & (customers <= TABULATED_CUSTOMERS)
        )
        exact_indices = exact_indices[
            np.argsort(customers[exact_indices].astype(np.uint16), kind="stable")
        ]
        log_stirling = self._log_stirling(customers[exact_indices].max(initial=1))
        for indices in np.split(exact_indices, run_starts(customers[exact_indices]))[
            1:
        ]:
            count = customers[indices[0]]
            support = np.arange(1, count + 1)
            log_weights = log_stirling[count, support, None] + np.outer(
                support, np.log(weight[indices])
            )
            cum_weights = np.exp(log_weights - log_weights.max(0)).cumsum(0)
            tables[indices] = 1 + (
                cum_weights < cum_weights[-1] * rng.random(len(indices))
            ).sum(0)
        approx_indices = np.flatnonzero(customers > TABULATED_CUSTOMERS)
        tables[approx_indices] = 1 + self._draw_further_tables(
            customers[approx_indices] - 1, weight[approx_indices], rng
        )
        return tables

    def _log_stirling(self, max_customers: int) -> np.ndarray:
        log_stirling = np.full((max_customers + 1,) * 2, -np.inf)
        log_stirling[1, 1] = 0
        for n in range(1, max_customers):
            row = log_stirling[n, : n + 1]
            next_row = log_stirling[n + 1, : n + 2]
            next_row[:-1] = row + np.log(n - self.discount * np.arange(n + 1))
            next_row[1:] = np.logaddexp(next_row[1:], row)
        return log_stirling

    def _draw_further_tables(
        self,
        remaining_customers: np.ndarray,
        weight: np.ndarray,
        rng: np.random.Generator,
    ) -> np.ndarray:
        # The saddle point z solves weight * z * (1 - z)^(discount - 1) = customers. In log-odds
        # space the function is concave and nearly linear, so Newton's method converges quickly.
        exponent = 1 - self.discount
        target = np.log(remaining_customers / weight.astype(float))
        log_odds = target.copy()
        for _ in range(12):
            log_z = -np.logaddexp(0, -log_odds)
            log_one_minus_z = -np.logaddexp(0, log_odds)
            log_odds -= (log_z - exponent * log_one_minus_z - target) / (
                np.exp(log_one_minus_z) + exponent * np.exp(log_z)
            )
        mean = -weight / self.discount * np.expm1(self.discount * log_one_minus_z)
        underdispersion = remaining_customers / (
            1 + exponent * np.exp(np.minimum(log_odds, 300))
        )
        trials = (
            np.ceil(mean**2 / underdispersion)
            .clip(1, remaining_customers)
            .astype(np.int64)
        )
        return rng.binomial(trials, np.minimum(mean / trials, 1))
