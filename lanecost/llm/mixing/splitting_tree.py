"""Assign each source's blocks to shards as a global shuffle would, without performing one.

The root of the splitting tree holds every source's block quota. Each node samples a proportional
share of its blocks, without replacement, for the first half of its shards, so the per-source counts
are multivariate hypergeometric (Sanders et al., 2018). Quotas are met exactly, and shard sizes differ
by at most one block. Every draw is derived from a hash of the seed and the node, so results are
deterministic across reruns and task retries.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    call_function,
    ceil,
    col,
    collect_list,
    concat,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    ln,
    pmod,
    posexplode,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    xxhash64,
)

# A prime larger than any quota, so multiplying by it modulo the quota permutes [0, quota).
_PRIME = 2**61 - 1
# Tail cutoff in standard deviations; the probability beyond it is negligible at double precision.
_TAIL = 9
_LEVELS_PER_SHUFFLE = 6


def shard_quotas(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """Split rows of ``source_no`` (0, 1, ...) and ``quota`` by ``shard``, adding ``first_draw`` and ``draws``.

    Each source's draw ranges are disjoint and together cover ``[0, quota)``.
    """
    sorted_quotas = sort_array(
        collect_list(struct("source_no", col("quota").cast("long").alias("quota")))
    )
    nodes = quotas.agg(sorted_quotas["quota"].alias("quota")).select(
        "quota",
        lit(0).alias("shard"),
        lit(shards).alias("width"),
        col("quota").alias("draws"),
        transform("quota", lambda quota: quota * 0).alias("first_draw"),
    )
    left_draws = _left_draws(seed)
    children = _child_nodes()
    for level in range(1, (shards - 1).bit_length() + 1):
        nodes = (
            nodes.withColumn("left", left_draws)
            .select("quota", inline(children))
            .filter("width > 0")
        )
        if level % _LEVELS_PER_SHUFFLE == 0:
            nodes = nodes.repartition(
                min(2**level, nodes.sparkSession.sparkContext.defaultParallelism),
                "shard",
            )
    ranges = posexplode(arrays_zip("quota", "first_draw", "draws")).alias(
        "source_no", "range"
    )
    return (
        nodes.select("shard", ranges)
        .select("shard", "source_no", "range.*")
        .filter("draws > 0")
    )


def assign_blocks_to_shards(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """Return ``source_no``, ``block`` and ``shard`` for every block. A seeded permutation maps draws to blocks."""
    ranges = shard_quotas(quotas, shards, seed)
    draws = ranges.withColumn(
        "draw", explode(expr("sequence(first_draw, first_draw + draws - 1)"))
    )
    permuted = col("draw").cast("decimal(18, 0)") * _PRIME + xxhash64(
        lit(seed), "source_no"
    )
    return draws.select(
        "source_no", pmod(permuted, "quota").cast("long").alias("block"), "shard"
    )


def sample_hypergeometric(
    population: Column, successes: Column, sample_size: Column, key: Column
) -> Column:
    """Sample how many of the ``successes`` in ``population`` appear in ``sample_size`` draws without replacement.

    Uses the Gumbel-max trick: a single pass over the possible counts tracks their log probability,
    adds Gumbel noise hashed from ``key`` to each, and returns the argmax.
    """
    success_rate = successes / greatest(population, lit(1))
    margin = _TAIL * (sqrt(sample_size * success_rate * (1 - success_rate)) + 1)
    lower_bound = greatest(
        lit(0),
        sample_size - (population - successes),
        floor(sample_size * success_rate - margin),
    )
    upper_bound = least(
        sample_size, successes, ceil(sample_size * success_rate + margin)
    )

    def update_argmax(state: Column, count: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(key, count), 12) + 0.5) / 2.0**52
        candidate = struct(
            (state["log_odds"] - ln(-ln(uniform))).alias("noisy"), count.alias("count")
        )
        pmf_ratio = (
            (successes - count)
            / (count + 1)
            * (sample_size - count)
            / (population - successes - sample_size + count + 1)
        )
        best = greatest(state["best"], candidate)
        return struct(
            (state["log_odds"] + ln(pmf_ratio)).alias("log_odds"), best.alias("best")
        )

    initial_best = lit(None).cast("struct<noisy: double, count: long>")
    initial_state = struct(lit(0.0).alias("log_odds"), initial_best.alias("best"))
    return aggregate(sequence(lower_bound, upper_bound), initial_state, update_argmax)[
        "best"
    ]["count"]


def _left_draws(seed: int) -> Column:
    """Sample per-source block counts for a node's left child. Each source samples from the remaining population."""
    total_blocks = aggregate(
        "draws", lit(0).cast("long"), lambda acc, draws: acc + draws
    )
    left_blocks = call_function("div", total_blocks * expr("width div 2"), col("width"))

    def make_state(population: Column, sample_size: Column, counts: Column) -> Column:
        return struct(
            population.alias("pool"), sample_size.alias("wanted"), counts.alias("taken")
        )

    def sample_source(state: Column, successes: Column) -> Column:
        population = state["pool"]
        sample_size = state["wanted"]
        counts = state["taken"]
        sample = sample_hypergeometric(
            population,
            successes,
            sample_size,
            xxhash64(lit(seed), "shard", "width", size(counts)),
        )
        return _let(
            sample,
            lambda count: make_state(
                population - successes,
                sample_size - count,
                concat(counts, array(count)),
            ),
        )

    return aggregate(
        "draws",
        make_state(total_blocks, left_blocks, array().cast("array<long>")),
        sample_source,
    )["taken"]


def _child_nodes() -> Column:
    return expr(
        """array(
        struct(shard, int(width div 2) AS width, left AS draws, first_draw),
        struct(int(shard + width div 2) AS shard, int(width - width div 2) AS width,
               zip_with(draws, left, (held, given) -> held - given) AS draws,
               zip_with(first_draw, left, (first, given) -> first + given) AS first_draw))"""
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, regardless of how often ``body`` references it."""
    return transform(array(value), body)[0]
