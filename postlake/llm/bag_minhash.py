"""BagMinHash (Ertl, 2018): signatures whose match probability is the weighted Jaccard similarity.

A weight is an integer number of levels. Each level of each element has a rate-1 Poisson process
whose points are assigned to random slots. A slot's value is the earliest point it receives from
the levels in the bag. Two bags match in a slot if and only if the earliest point of their union
comes from a shared level, which makes the estimate unbiased.

The levels are the leaves of a binary tree, and a node's process is the sum of its children's. The
tree's left spine is pre-split into nodes for levels 1, 2, 3-4, 5-8 and so on. A point is sampled
at one of these nodes and routed to a leaf using one random bit per step, so the cost is
logarithmic in the weight. A process stops once its time passes the earliest arrival in every slot
of its bag.
"""

from __future__ import annotations

import numpy as np

from postlake.llm.arrays import positions_in_runs, splitmix64_finalize

# Odd increments that separate the random streams of an element's nodes and of a node's points.
_NODE_STEP = np.uint64(0xD1B54A32D192ED03)
_POINT_STEP = np.uint64(0x9E3779B97F4A7C15)


def compute_signatures(
    bag_ids: np.ndarray,
    elements: np.ndarray,
    weights: np.ndarray,
    n_bags: int,
    n_slots: int,
) -> np.ndarray:
    """Return a signature of ``n_slots`` unsigned integers per bag, all zeros for an empty bag.

    The parallel input arrays hold bag indices, 64-bit elements (distinct within each bag) and
    their positive weights.
    """
    nodes_per_element = np.frexp(weights - 1)[1] + 1
    element_idx = np.repeat(np.arange(len(elements)), nodes_per_element)
    height = positions_in_runs(element_idx).astype(np.uint64)
    level_offset = (np.uint64(1) << height) >> 1
    rate = np.maximum(level_offset, 1)
    leaf_limit = weights[element_idx].astype(np.uint64) - level_offset
    seed = splitmix64_finalize(elements[element_idx] + height * _NODE_STEP)
    bag = bag_ids[element_idx]

    min_times = np.full(n_bags * n_slots, np.inf)
    signatures = np.zeros(n_bags * n_slots, np.uint64)
    last_time = np.zeros(len(element_idx))
    n_sampled = 0
    while len(seed):
        # Grow the number of points sampled by each active process by about 50% per iteration.
        point_idx = np.arange(
            n_sampled, n_sampled + 1 + n_sampled // 2, dtype=np.uint64
        )
        points = splitmix64_finalize(seed + (point_idx * _POINT_STEP)[:, None])
        uniform = ((points >> 11) + 1).view(np.int64) * 2.0**-53
        times = last_time - np.cumsum(np.log(uniform), axis=0) / rate
        random_bits = splitmix64_finalize(points)
        leaves = random_bits & (rate - 1)
        slot_idx = bag * n_slots + ((random_bits >> 32) * n_slots >> 32).view(np.int64)

        is_candidate = (leaves < leaf_limit) & (times < min_times[slot_idx])
        candidate_slots = slot_idx[is_candidate]
        candidate_times = times[is_candidate]
        np.minimum.at(min_times, candidate_slots, candidate_times)
        is_earliest = candidate_times == min_times[candidate_slots]
        signatures[candidate_slots[is_earliest]] = points[is_candidate][is_earliest]

        active = np.flatnonzero(
            times[-1] < min_times.reshape(n_bags, n_slots).max(axis=1)[bag]
        )
        seed = seed[active]
        bag = bag[active]
        rate = rate[active]
        leaf_limit = leaf_limit[active]
        last_time = times[-1, active]
        n_sampled = n_sampled + len(point_idx)
    return signatures.reshape(n_bags, n_slots)
