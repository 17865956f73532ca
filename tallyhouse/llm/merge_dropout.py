"""Batched byte-pair encoding (BPE) merges with seeded dropout.

A priority queue holds every adjacent symbol pair that forms a vocabulary piece. The best-ranked
pair, leftmost on ties, is popped and merged, unless a hash of the text's key, the position and the
piece selects it for dropout (Provilkov et al., 2020). A dropped pair is not requeued, but its
symbols can still merge with other neighbours. Dropout is stateless, so the result does not depend
on processing order.

Texts are split into runs wherever no piece could span two adjacent characters. The many short runs
are vectorised, each popping one queue entry per iteration. Long runs use a heap.
"""

import heapq
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd

# A queue entry is a packed integer that sorts by merge rank, then cell index, then piece id.
FIELD_BITS = 20
FIELD_MASK = 2**FIELD_BITS - 1
NO_MERGE = 2**62
# Marks a cell that was merged into its left neighbour or is padding outside a run.
TOMBSTONE = FIELD_MASK

# Runs are padded to the next of these lengths and batched into grids that fit in the CPU cache.
GRID_HEIGHTS = (4, 7, 10, 16, 64)
GRID_CELLS = 2**17

# The increment and multipliers of the SplitMix64 hash.
GOLDEN = 0x9E3779B97F4A7C15
FIRST_MIX = 0xBF58476D1CE4E5B9
SECOND_MIX = 0x94D049BB133111EB
UINT64_MASK = 2**64 - 1


@dataclass(frozen=True)
class MergeTable:
    """A lookup from packed piece id ``pairs`` to queue entries (``offers``) with the cell unset.

    Two characters that are adjacent within a piece but do not form one map to ``NO_MERGE``. A
    trailing ``NO_MERGE`` sentinel in ``offers`` covers all pairs missing from the table.
    """

    pairs: pd.Index
    offers: np.ndarray

    @classmethod
    def of(cls, ids: dict[str, int], scores: dict[str, float]) -> "MergeTable":
        """Build the table from piece ids and scores. Higher scores merge first."""
        ranks = {
            score: rank
            for rank, score in enumerate(sorted(set(scores.values()), reverse=True))
        }
        entries = {}
        for piece, piece_id in ids.items():
            for split in range(1, len(piece)):
                entries.setdefault(
                    ids[piece[split - 1]] << FIELD_BITS | ids[piece[split]], NO_MERGE
                )
                if piece[:split] in ids and piece[split:] in ids:
                    pair = ids[piece[:split]] << FIELD_BITS | ids[piece[split:]]
                    entries[pair] = ranks[scores[piece]] << 2 * FIELD_BITS | piece_id
        return cls(pd.Index(list(entries)), np.array([*entries.values(), NO_MERGE]))

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's index in ``offers``, or -1 if it is not in the table."""
        return self.pairs.get_indexer(left << FIELD_BITS | right)

    @cached_property
    def merges(self) -> dict[int, int]:
        """Queue entries of valid merges, keyed by packed pair for scalar lookups."""
        items = zip(self.pairs.tolist(), self.offers.tolist())
        return {pair: entry for pair, entry in items if entry != NO_MERGE}


def position_salts(keys: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Derive a salt for each character of concatenated texts from its text's key and its offset."""
    starts = (np.cumsum(lengths) - lengths).astype(np.uint64)
    offsets = np.arange(lengths.sum(), dtype=np.uint64) * GOLDEN
    return np.repeat(keys.astype(np.uint64) - starts * GOLDEN, lengths) + offsets


def draw(salt: np.ndarray | int, piece: np.ndarray | int) -> np.ndarray | int:
    """Hash a position salt and piece id to a uniform 32-bit value for the dropout decision."""
    mixed = (salt ^ piece) * FIRST_MIX & UINT64_MASK
    return ((mixed ^ mixed >> 31) * SECOND_MIX & UINT64_MASK) >> 32


def _merge_grid(
    table: MergeTable,
    grid: np.ndarray,
    queues: np.ndarray,
    salt_grid: np.ndarray,
    threshold: int,
) -> None:
    """Apply merges in place to a grid with one run per column, between two ``TOMBSTONE`` rows.

    ``queues`` holds the initial queue entries of each run.
    """
    cells = np.arange(grid.size)
    prev_cell = cells - grid.shape[1]
    next_cell = cells + grid.shape[1]
    symbols = grid.ravel()
    entries = queues.ravel()
    salts = salt_grid.ravel()
    entries |= cells << FIELD_BITS
    while len(best := (heads := queues.min(axis=0))[heads < NO_MERGE]):
        cell = best >> FIELD_BITS & FIELD_MASK
        piece = best & FIELD_MASK
        entries[cell] = NO_MERGE
        should_merge = draw(salts[cell], piece.view(np.uint64)) >= threshold
        cell = cell[should_merge]
        piece = piece[should_merge]
        left, removed = prev_cell[cell], next_cell[cell]
        right = next_cell[removed]
        symbols[cell], symbols[removed], entries[removed] = piece, TOMBSTONE, NO_MERGE
        next_cell[cell], prev_cell[right] = right, cell
        starts = np.concatenate([left, cell])
        right_symbols = np.concatenate([piece, symbols[right]])
        entries[starts] = (
            table.offers[table.find(symbols[starts], right_symbols)]
            | starts << FIELD_BITS
        )


def _merge_run(
    table: MergeTable, run: list[int], salts: list[int], threshold: int
) -> list[int]:
    """Apply merges to a single run of any length using a heap."""
    symbols, heap = [*run, TOMBSTONE], []
    prev_cell = list(range(-1, len(run)))
    next_cell = list(range(1, len(run) + 2))

    def push_candidate(left: int, right: int) -> None:
        if entry := table.merges.get(symbols[left] << FIELD_BITS | symbols[right]):
            rank = entry >> 2 * FIELD_BITS
            piece = entry & FIELD_MASK
            heapq.heappush(heap, (rank, left, right, symbols[right], piece))

    for cell in range(len(run) - 1):
        push_candidate(cell, cell + 1)
    while heap:
        _, cell, removed, expected, piece = heapq.heappop(heap)
        is_stale = symbols[cell] == TOMBSTONE or symbols[removed] != expected
        if is_stale or draw(salts[cell], piece) < threshold:
            continue
        right = next_cell[removed]
        symbols[cell], symbols[removed], next_cell[cell], prev_cell[right] = (
            piece,
            TOMBSTONE,
            right,
            cell,
        )
        push_candidate(prev_cell[cell], cell)
        push_candidate(cell, right)
    return symbols[:-1]


def merge_symbols(
    table: MergeTable,
    symbols: np.ndarray,
    lengths: np.ndarray,
    keys: np.ndarray,
    dropout: float,
) -> np.ndarray:
    """Return the id of the piece starting at each character of concatenated texts.

    The remaining positions within a piece hold ``TOMBSTONE``.
    """
    threshold = round(dropout * 2**32)
    pad_index = len(symbols)
    symbols = np.append(symbols.astype(np.int64), TOMBSTONE)
    salts = np.append(position_salts(keys, lengths), np.uint64(0))
    pair_indices = np.append(table.find(symbols[:-1], symbols[1:]), -1)
    pair_indices[np.cumsum(lengths) - 1] = -1
    entries = table.offers[pair_indices]
    stops = np.flatnonzero(pair_indices < 0) + 1
    sizes = np.diff(stops, prepend=0)
    starts = stops - sizes

    for prev_height, height in zip((1, *GRID_HEIGHTS), GRID_HEIGHTS):
        runs = np.flatnonzero((sizes > prev_height) & (sizes <= height))
        rows = np.arange(-1, height + 1)[:, None]
        batch_size = GRID_CELLS // (height + 2)
        for offset in range(0, len(runs), batch_size):
            batch = runs[offset : offset + batch_size]
            positions = np.where(rows < sizes[batch], starts[batch] + rows, pad_index)
            positions[0] = pad_index
            grid = symbols[positions]
            _merge_grid(table, grid, entries[positions], salts[positions], threshold)
            symbols[positions] = grid
    for run in np.flatnonzero(sizes > GRID_HEIGHTS[-1]):
        positions = slice(starts[run], stops[run])
        symbols[positions] = _merge_run(
            table, symbols[positions].tolist(), salts[positions].tolist(), threshold
        )
    return symbols[:-1]
