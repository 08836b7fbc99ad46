"""Executor-side evaluation of candidate warehouse networks on product-region aggregates."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

TOTALS_SCHEMA = (
    "network bigint, site_no bigint, products bigint, items bigint, net_saving double"
)
# The smallest amount that is positive when rounded to four decimal places.
_MIN_SAVING = 0.00005


def site_totals(
    batches: Iterable[pa.RecordBatch], stocking_costs: Sequence[float]
) -> Iterator[pa.RecordBatch]:
    """Yield the number of profitable products, their item count and net saving per batch, network and open site."""
    site_count = len(stocking_costs)
    for batch in filter(len, batches):
        regions = batch["regions"].flatten()
        product_indices = np.repeat(
            np.arange(len(batch)), batch["regions"].value_lengths().to_numpy()
        )
        preferences, gains = (
            regions.field(name).flatten().to_numpy().reshape(-1, site_count)
            for name in ("preference", "gains")
        )
        site_bits = 1 << (preferences - 1)
        nearer_site_masks = site_bits.cumsum(axis=1) - site_bits
        totals = []
        for site, cost in enumerate(stocking_costs):
            is_candidate = (
                np.bincount(product_indices, gains[:, site].clip(0)) > cost
            )[product_indices]
            candidate_indices = product_indices[is_candidate]
            site_gains = gains[is_candidate, site]
            items = regions.field("items").to_numpy()[is_candidate]
            nearer_sites = nearer_site_masks[site_bits == 1 << site][is_candidate]
            for network in (
                network for network in range(2**site_count) if network >> site & 1
            ):
                is_served = nearer_sites & network == 0
                net_savings = (
                    np.bincount(candidate_indices, site_gains * is_served) - cost
                )
                item_counts = np.bincount(candidate_indices, items * is_served)
                if (
                    is_stocked := (net_savings >= _MIN_SAVING) & (item_counts > 0)
                ).any():
                    totals.append(
                        (
                            network,
                            site + 1,
                            is_stocked.sum(),
                            int(item_counts[is_stocked].sum()),
                            net_savings[is_stocked].sum(),
                        )
                    )
        if totals:
            yield pa.record_batch(
                list(zip(*totals)),
                names=["network", "site_no", "products", "items", "net_saving"],
            )
