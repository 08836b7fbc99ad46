"""Deterministic random sampling based on a seed and a row key.

``rand(seed)`` depends on partitioning, so a retried task or a different cluster would produce
different values. Hashing the key gives each row the same value wherever it is computed.
"""

import math
from dataclasses import dataclass
from itertools import accumulate

from lanecost.functions.columns import Sql, double, comma_separated

DEFAULT_SEED = 42

# CDF of Poisson(1) at 0, 1, ..., truncated where the tail probability is below 1e-14.
_UNIT_POISSON_CDF = list(
    accumulate(math.exp(-1) / math.factorial(count) for count in range(17))
)


@dataclass(frozen=True)
class RandomStream:
    """A hash-based random number stream. Streams with a different purpose or seed are independent."""

    purpose: str
    seed: int = DEFAULT_SEED

    def bits(self, *key: Sql) -> Sql:
        """Sample a uniform signed 64-bit integer."""
        return f"xxhash64('{self.purpose}:{self.seed}', {comma_separated(key)})"

    def below(self, upper_bound: int, *key: Sql) -> Sql:
        """Sample a uniform integer from 0 to ``upper_bound - 1``."""
        return f"pmod({self.bits(*key)}, {upper_bound})"

    def uniform(self, *key: Sql) -> Sql:
        """Sample a uniform double from the open interval (0, 1)."""
        return (
            f"((shiftrightunsigned({self.bits(*key)}, 12) + 0.5D) * {double(2.0**-52)})"
        )

    def normal(self, *key: Sql) -> Sql:
        """Sample a standard normal double using the Box-Muller transform."""
        return f"(sqrt(-2 * ln({self.uniform(*key, '1')})) * cos(2 * pi() * {self.uniform(*key, '2')}))"

    def poisson(self, mean: Sql, cdf: Sql, *key: Sql) -> Sql:
        """Sample a Poisson count by binary search in a precomputed, reusable ``unnormalized_poisson_cdf(mean)``."""
        target = f"{self.uniform(*key)} * element_at({cdf}, -1)"
        next_offset = "passed + shiftleft(1, bit)"
        step = f"(passed, bit) -> if(get({cdf}, {next_offset} - 1) < {target}, {next_offset}, passed)"
        return f"({_poisson_lower_bound(mean)} + aggregate(sequence(int(log2(size({cdf}))), 0), 0, {step}))"


def unnormalized_poisson_cdf(mean: Sql) -> Sql:
    """Return the unnormalized Poisson CDF over all counts with non-negligible probability in double precision.

    Uses the recurrence ``P(k) = P(k - 1) * mean / k``, accumulating the ratios in log space.
    """
    counts = (
        f"sequence({_poisson_lower_bound(mean)}, ceil({mean} + 9 * sqrt({mean}) + 16))"
    )
    log_ratios = f"transform({counts}, (k, i) -> if(i = 0, 0D, coalesce(ln(({mean}) / k), double('-Infinity'))))"
    return _prefix_sums(
        f"transform({_prefix_sums(log_ratios)}, log_odds -> exp(log_odds))"
    )


def _poisson_lower_bound(mean: Sql) -> Sql:
    return f"greatest(floor({mean} - 9 * sqrt({mean})), 0)"


def _prefix_sums(values: Sql) -> Sql:
    """Compute inclusive prefix sums with a Hillis-Steele scan, doubling the offset on each pass."""
    step = (
        "transform(sums, (x, i) -> x + coalesce(get(sums, i - shiftleft(1, pass)), 0D))"
    )
    return f"aggregate(sequence(0, 30), {values}, (sums, pass) -> if(shiftleft(1, pass) < size(sums), {step}, sums))"


def unit_poisson_quantile(probability: Sql) -> Sql:
    """Map a uniform sample to a Poisson(1) count using the inverse CDF."""
    cases = (
        f"WHEN {probability} < {double(threshold)} THEN {n}"
        for n, threshold in enumerate(_UNIT_POISSON_CDF)
    )
    return f"CASE {' '.join(cases)} ELSE {len(_UNIT_POISSON_CDF)} END"
