"""The CGK embedding of edit distance into Hamming distance (Chakraborty, Goldenberg and Koucký, 2016), with LSH.

A random walk emits the word at its pointer, then advances or stays based on a random bit derived from that word and
the step. Walks over two similar sequences diverge at an edit and soon resynchronise, so their outputs agree in many
positions. Each hash table is keyed by the output at a few sampled steps (Zhang and Zhang, 2017).

Words are non-zero 64-bit hashes; windows are zero-padded past the end of their text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from lakescope.llm.arrays import splitmix64_mix

SAMPLED_STEPS = 3
TABLES_PER_WALK = 4
MAX_WALKS = 1024
RECALL_TRIALS = 500


@dataclass(frozen=True)
class CgkHasher:
    """CGK-based LSH. `factors[step, walk]` generates the random bits; `samples[walk, table]` lists the sampled steps."""

    factors: np.ndarray
    samples: np.ndarray

    @classmethod
    def draw(cls, length: int, num_walks: int, rng: np.random.Generator) -> CgkHasher:
        # A walk takes about 2 * length steps to traverse a window. Later steps would mostly emit padding.
        num_steps = max(SAMPLED_STEPS, 3 * length // 2)
        factors = rng.integers(
            0, 2**64, (num_steps, num_walks), np.uint64
        ) | np.uint64(1)
        return cls(
            factors,
            rng.random((num_walks, TABLES_PER_WALK, num_steps)).argsort(axis=2)[
                :, :, :SAMPLED_STEPS
            ],
        )

    @classmethod
    def for_recall(
        cls, length: int, num_edits: int, recall: float, seed: int = 0
    ) -> CgkHasher:
        """Build a hasher with enough walks to reach `recall` on windows with `num_edits` random edits."""
        rng = np.random.default_rng([seed, length])
        originals = rng.integers(
            1, 2**64, (RECALL_TRIALS, length + num_edits), np.uint64
        )
        edited = _apply_random_edits(originals, length, num_edits, rng)
        num_walks = 1
        while num_walks <= MAX_WALKS:
            hasher = cls.draw(length, num_walks, rng)
            if (hasher.keys(originals[:, :length]) == hasher.keys(edited)).any(
                axis=1
            ).mean() >= recall:
                return hasher
            num_walks += max(1, num_walks // 2)
        raise ValueError(
            f"{MAX_WALKS} walks do not reach a recall of {recall} at {num_edits} edits in {length} words"
        )

    def embed(self, windows: np.ndarray) -> np.ndarray:
        """Return the output of every walk over every window, indexed by [step, walk, window]."""
        num_windows, length = windows.shape
        num_steps, num_walks = self.factors.shape
        padded = np.pad(windows, ((0, 0), (0, max(0, num_steps - length))))
        pointers = np.tile(np.arange(num_windows) * padded.shape[1], (num_walks, 1))
        embeddings = np.empty((num_steps, num_walks, num_windows), np.uint64)
        for step, factors in enumerate(self.factors):
            embeddings[step] = padded.reshape(-1)[pointers]
            pointers += (embeddings[step] * factors[:, None] >> 63).view(np.int64)
        return embeddings

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Return one row per window with its key in each hash table. Keys are salted so they differ across tables."""
        embeddings, (num_walks, num_tables, _) = self.embed(windows), self.samples.shape
        keys = splitmix64_mix(
            np.arange(1, num_walks * num_tables + 1, dtype=np.uint64)
        ).reshape(num_walks, num_tables, 1)
        for steps in np.moveaxis(self.samples, 2, 0):
            keys = (
                keys * np.uint64(0x9E3779B97F4A7C15)
                + embeddings[steps, np.arange(num_walks)[:, None]]
            )
        return keys.reshape(num_walks * num_tables, len(windows)).T


def best_alignments(
    patterns: np.ndarray, lengths: np.ndarray, regions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per row, the minimum edit distance from the pattern to any span of the region, and that span's end.

    A pattern is the first `lengths[row]` words of its row.
    """
    columns = np.arange(regions.shape[1] + 1, dtype=np.int16)[:, None]
    costs = np.zeros((len(columns), len(regions)), np.int16)
    regions = np.ascontiguousarray(regions.T)
    final_costs = costs.copy()
    for prefix_length, word in enumerate(patterns.T[: lengths.max(initial=0)], 1):
        costs[1:] = np.minimum(costs[:-1] + (regions != word), costs[1:] + 1)
        costs[0] = prefix_length
        costs = np.minimum.accumulate(costs - columns) + columns
        final_costs[:, lengths == prefix_length] = costs[:, lengths == prefix_length]
    return final_costs.min(axis=0), final_costs.argmin(axis=0)


def _apply_random_edits(
    words: np.ndarray, length: int, num_edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Return each row's first `length` words after `num_edits` random insertions, deletions or substitutions in them."""
    rows = np.arange(len(words))
    columns = np.arange(words.shape[1])
    for _ in range(num_edits):
        position = rng.integers(0, length, len(words))
        shift = rng.integers(-1, 2, len(words))
        source_indices = np.clip(
            columns + shift[:, None] * (columns >= position[:, None]), 0, columns[-1]
        )
        words = np.take_along_axis(words, source_indices, axis=1)
        words[rows[shift < 1], position[shift < 1]] = rng.integers(
            1, 2**64, (shift < 1).sum(), np.uint64
        )
    return words[:, :length]
