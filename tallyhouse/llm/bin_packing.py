"""Best-fit-decreasing bin packing on a histogram of item sizes.

The best-fit bin for an item remains the best fit for items of the same size until it is full.
Equal-sized items are therefore placed in runs, so runtime scales with the number of distinct sizes
and bins rather than the number of items. The result is the same as placing items one at a time.
"""

from bisect import insort
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from math import prod
from typing import NamedTuple

# (size, item count) pairs, sorted by descending size. Sizes must be positive.
Histogram = Sequence[tuple[int, int]]
# (remaining capacity, bin ID)
Bin = tuple[int, int]

# The search for a balanced capacity stops at a relative tolerance of 1 / PRECISION.
PRECISION = 10_000


class ItemRun(NamedTuple):
    """A run of ``items`` equal-sized items in one bin, indexed from ``first`` within that size."""

    size: int
    first: int
    items: int
    bin: int


class _Tree(NamedTuple):
    """A node in an AVL tree of open bins, ordered by remaining capacity."""

    left: "_Tree | None"
    bin: Bin
    right: "_Tree | None"
    height: int


def _height(tree: _Tree | None) -> int:
    return tree.height if tree else 0


def _node(left: _Tree | None, entry: Bin, right: _Tree | None) -> _Tree:
    return _Tree(left, entry, right, max(_height(left), _height(right)) + 1)


def _rotate_left(tree: _Tree) -> _Tree:
    return _node(
        _node(tree.left, tree.bin, tree.right.left), tree.right.bin, tree.right.right
    )


def _rotate_right(tree: _Tree) -> _Tree:
    return _node(
        tree.left.left, tree.left.bin, _node(tree.left.right, tree.bin, tree.right)
    )


def _rebalance(left: _Tree | None, entry: Bin, right: _Tree | None) -> _Tree:
    if _height(left) > _height(right) + 1:
        double_rotation = _height(left.right) > _height(left.left)
        return _rotate_right(
            _node(_rotate_left(left) if double_rotation else left, entry, right)
        )
    if _height(right) > _height(left) + 1:
        double_rotation = _height(right.left) > _height(right.right)
        return _rotate_left(
            _node(left, entry, _rotate_right(right) if double_rotation else right)
        )
    return _node(left, entry, right)


def _insert(tree: _Tree | None, entry: Bin) -> _Tree:
    if tree is None:
        return _node(None, entry, None)
    if entry < tree.bin:
        return _rebalance(_insert(tree.left, entry), tree.bin, tree.right)
    return _rebalance(tree.left, tree.bin, _insert(tree.right, entry))


def _pop_best_fit(tree: _Tree | None, size: int) -> tuple[Bin | None, _Tree | None]:
    """Return the bin with the smallest remaining capacity >= ``size``, and the tree without it."""
    if tree is None:
        return None, None
    if tree.bin[0] < size:
        best_fit, right = _pop_best_fit(tree.right, size)
        return best_fit, _rebalance(tree.left, tree.bin, right)
    best_fit, left = _pop_best_fit(tree.left, size)
    if best_fit:
        return best_fit, _rebalance(left, tree.bin, tree.right)
    successor, right = _pop_best_fit(tree.right, size)
    return tree.bin, _rebalance(left, successor, right) if successor else left


def best_fit_decreasing(histogram: Histogram, capacity: int) -> Iterator[ItemRun]:
    """Assign each item to its best-fit bin, opening a new bin if none fits.

    Ties go to the lowest bin ID. An item larger than ``capacity`` gets its own bin.
    """
    tree, num_bins = None, 0
    for size, count in histogram:
        num_placed = 0
        while num_placed < count:
            best_fit, tree = _pop_best_fit(tree, size)
            if best_fit is None:
                best_fit = (max(capacity, size), num_bins)
                num_bins = num_bins + 1
            free_space, bin_id = best_fit
            num_items = min(count - num_placed, free_space // size)
            yield ItemRun(size, num_placed, num_items, bin_id)
            num_placed += num_items
            if free_space > num_items * size:
                tree = _insert(tree, (free_space - num_items * size, bin_id))


def find_balanced_capacity(histogram: Histogram, num_bins: int) -> int:
    """Find the approximate minimum capacity that packs the items into at most ``num_bins`` bins.

    Items larger than the average load get their own bins, and the rest share the remaining bins.
    Their average load plus their largest size is always enough, which bounds the binary search.
    """
    total_size = sum(size * count for size, count in histogram)
    free_bins = num_bins
    max_size = 0
    for size, count in histogram:
        if size * free_bins <= total_size:
            max_size = size
            break
        total_size = total_size - size * count
        free_bins = free_bins - count
    low = -(-total_size // free_bins)
    high = low + max_size
    while high - low > low // PRECISION:
        mid = (low + high) // 2
        if all(run.bin < num_bins for run in best_fit_decreasing(histogram, mid)):
            high = mid
        else:
            low = mid + 1
    return max(high, 1)


def rebalance_bins(runs: Iterable[ItemRun], num_bins: int) -> Iterator[ItemRun]:
    """Move items from the heaviest bins to the lightest for as long as that reduces skew.

    Best fit fills bins to capacity, so with few items the last bins can be underfilled or empty.
    """
    bins: list[Counter] = [Counter() for _ in range(num_bins)]
    for run in runs:
        bins[run.bin][run.size] += run.items
    loads = sorted(
        (sum(map(prod, counts.items())), bin_id) for bin_id, counts in enumerate(bins)
    )
    while (
        len(loads) > 1
        and (gap := loads[-1][0] - loads[0][0]) > loads[0][0] // PRECISION
    ):
        max_load, heaviest = loads.pop()
        movable_sizes = [
            size for size, count in bins[heaviest].items() if count and size < gap
        ]
        if movable_sizes:
            size = min(movable_sizes, key=lambda size: abs(2 * size - gap))
            num_items = min(bins[heaviest][size], max(gap // (2 * size), 1))
            min_load, lightest = loads.pop(0)
            bins[heaviest][size] -= num_items
            bins[lightest][size] += num_items
            insort(loads, (max_load - num_items * size, heaviest))
            insort(loads, (min_load + num_items * size, lightest))
    placed_by_size: Counter = Counter()
    for bin_id, counts in enumerate(bins):
        for size, num_items in (+counts).items():
            yield ItemRun(size, placed_by_size[size], num_items, bin_id)
            placed_by_size[size] += num_items
