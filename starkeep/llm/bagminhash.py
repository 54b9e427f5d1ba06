"""BagMinHash signatures of weighted sets (Ertl, "BagMinHash: minwise hashing algorithm for weighted
sets", 2018).

Weights are counts, so they are discretised without loss into levels 1, 2, 3 and so on. Each level
of each element has a Poisson process of rate 1, whose points are assigned to random slots. Each
signature slot holds its minimum point over all levels up to each element's weight. Two signatures
therefore agree in a slot with a probability equal to the weighted Jaccard similarity.

Levels are not processed individually. A range of levels is one process with the summed rate, which
is bisected only while its first point could still affect the signature. All randomness comes from
hashing the element and the range, so an element has the same points in every bag.
"""

from typing import NamedTuple

import numpy as np

from starkeep.llm.arrays import GOLDEN_GAMMA, Ragged, mix64, run_offsets

_POINTS_PER_BATCH = 1 << 15


class _Processes(NamedTuple):
    """Poisson processes for the level ranges `(low, low + width]`, with their first points."""

    bag: np.ndarray
    weight: np.ndarray
    low: np.ndarray
    width: np.ndarray
    seed: np.ndarray
    point: np.ndarray

    def where(self, mask: np.ndarray) -> "_Processes":
        indices = np.flatnonzero(mask)
        return _Processes(*(column[indices] for column in self))


def count_elements(bags: Ragged) -> tuple[Ragged, np.ndarray]:
    """Return the distinct elements of each bag and their counts."""
    sorted_bags = bags.holding(bags.values.copy())
    for bag in sorted_bags:
        bag.sort()
    runs = run_offsets(sorted_bags.values, sorted_bags.owners())
    return Ragged(
        sorted_bags.values[runs[:-1]], np.searchsorted(runs, bags.offsets)
    ), np.diff(runs)


def compute_signatures(
    elements: Ragged, weights: np.ndarray, num_slots: int
) -> np.ndarray:
    """Compute a signature of `num_slots` values per bag. An empty bag's values are all infinite.

    Points are sampled up to a time horizon by which most bags have filled every slot. The remaining
    bags are retried with a doubled horizon, so the horizon never affects a signature.
    """
    signatures = np.full((len(elements), num_slots), np.inf)
    total_weights = elements.holding(weights).sums()
    horizon = num_slots * (np.log(num_slots) + 2) / np.maximum(total_weights, 1)
    roots = _doubling_ranges(elements, weights)
    while len(roots.bag):
        _draw_points(_split_to_single_levels(roots, horizon), horizon, signatures)
        roots = roots.where(np.isinf(signatures).any(axis=1)[roots.bag])
        horizon *= 2
    # Round to float32 because the last digit of a logarithm can differ across platforms.
    return signatures.astype(np.float32)


def _doubling_ranges(elements: Ragged, weights: np.ndarray) -> _Processes:
    """Build the root processes for level ranges 1, 2, 3-4, 5-8 and so on, covering each weight."""
    ranges = Ragged.counting(np.frexp(weights - 1)[1] + 1)
    element_idx = ranges.owners()
    high = 1 << ranges.values
    low = high >> 1
    seed = mix64(elements.values[element_idx] + high.view(np.uint64))
    point = _exponential_from_bits(seed) / (high - low)
    return _Processes(
        elements.owners()[element_idx],
        weights[element_idx],
        low,
        high - low,
        seed,
        point,
    )


def _split_to_single_levels(processes: _Processes, horizon: np.ndarray) -> _Processes:
    """Bisect ranges into single levels, pruning those above the weight or past the horizon."""
    levels = []
    while len(processes.bag):
        is_relevant = (processes.low < processes.weight) & (
            processes.point <= horizon[processes.bag]
        )
        levels.append(processes.where(is_relevant & (processes.width == 1)))
        splittable = processes.where(is_relevant & (processes.width > 1))
        processes = _concat_processes(
            [_split_half(splittable, upper=0), _split_half(splittable, upper=1)]
        )
    return _concat_processes(levels)


def _split_half(parent: _Processes, upper: int) -> _Processes:
    """Return the lower or upper half of each level range.

    A seed bit selects which half inherits the parent's first point. The other samples a later one.
    """
    width = parent.width >> 1
    seed = mix64(parent.seed + np.uint64(1 + upper))
    point = parent.point + np.where(
        parent.seed & 1 == upper, 0, _exponential_from_bits(seed) / width
    )
    return parent._replace(
        low=parent.low + upper * width, width=width, seed=seed, point=point
    )


def _draw_points(
    levels: _Processes, horizon: np.ndarray, signatures: np.ndarray
) -> None:
    """Sample all points up to the horizon and update each slot's minimum in place.

    As fewer processes remain active, each iteration samples more points per process.
    """
    bag = levels.bag
    seed = levels.seed
    point = levels.point
    num_slots = signatures.shape[1]
    while len(bag):
        steps = np.arange(
            1, 2 + min(_POINTS_PER_BATCH // len(bag), num_slots), dtype=np.uint64
        )
        seeds = seed + steps[:, None] * GOLDEN_GAMMA
        random_bits = mix64(seeds)
        points = np.vstack([point, _exponential_from_bits(random_bits)])
        for step in range(len(steps)):
            points[step + 1] += points[step]
        slot_idx = bag * num_slots + ((random_bits & 0xFFFFFF) * num_slots >> 24).view(
            np.int64
        )
        in_horizon = points <= horizon[bag]
        np.minimum.at(
            signatures.ravel(), slot_idx[in_horizon[:-1]], points[:-1][in_horizon[:-1]]
        )
        active_idx = np.flatnonzero(in_horizon[-1])
        bag = bag[active_idx]
        seed = seeds[-1, active_idx]
        point = points[-1, active_idx]


def _exponential_from_bits(bits: np.ndarray) -> np.ndarray:
    """Convert the upper 40 bits to exponentially distributed samples with mean 1."""
    return -np.log(((bits >> 24).view(np.int64) + 0.5) / 2**40)


def _concat_processes(parts: list[_Processes]) -> _Processes:
    return _Processes(*map(np.concatenate, zip(*parts)))
