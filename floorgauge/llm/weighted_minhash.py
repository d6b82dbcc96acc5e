"""Weighted MinHash signatures using improved consistent weighted sampling (Ioffe, 2010).

The probability that two texts match on a signature entry equals their weighted Jaccard
similarity. An LSH band of several entries therefore rarely matches except for near duplicates.
"""

from dataclasses import dataclass

import numpy as np

from floorgauge.llm.arrays import combine_hashes, mix64

# Random numbers per sampling batch, sized to fit in the CPU cache.
_SAMPLING_CELLS = 1 << 14


@dataclass(frozen=True)
class BandingConfig:
    """LSH banding parameters: a signature has ``bands`` bands of ``rows`` samples each.

    With the defaults, two texts with a similarity of 0.8 match on no band once in 17,000 times.
    """

    bands: int = 32
    rows: int = 6
    seed: int = 0

    def keys(
        self, shingles: np.ndarray, weights: np.ndarray, unshared_weight: float
    ) -> np.ndarray:
        """Return an LSH key for each band that samples only shingles shared with other texts."""
        n_shared = len(shingles)
        shape = (self.bands, self.rows)
        # Unshared shingles never match, so one placeholder with their total weight replaces them.
        if unshared_weight > 0:
            placeholder = mix64(
                np.array([unshared_weight]).view(np.uint64)
                + shingles.view(np.uint64).sum()
            )
            shingles = np.append(shingles, placeholder.view(np.int64))
            weights = np.append(weights, unshared_weight)
        indices, hashes = compute_signature(
            shingles, weights, self.bands * self.rows, self.seed
        )
        positions = np.arange(len(hashes), dtype=np.uint64)
        keys = mix64(combine_hashes(hashes, positions)).reshape(shape).sum(axis=1)
        return keys[(indices < n_shared).reshape(shape).all(axis=1)].view(np.int64)


def compute_signature(
    elements: np.ndarray, weights: np.ndarray, size: int, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Draw ``size`` consistent weighted samples and return each sample's element index and hash.

    Random numbers are derived from each element's hash, so they are the same across texts.
    """
    salts = mix64(mix64(np.arange(2 * size, dtype=np.uint64)) + np.uint64(seed))
    sample_ids = np.arange(size)
    min_log_rank = np.full(size, np.inf)
    indices = np.zeros(size, int)
    levels = np.zeros(size, np.int64)
    log_weights = np.log(weights, dtype=np.float32)[:, None]
    batch_size = max(1, _SAMPLING_CELLS // size)
    for start in range(0, len(elements), batch_size):
        bits = mix64(elements[start : start + batch_size, None].view(np.uint64) ^ salts)
        uniform_23bit = _uniform(bits[:, :size].view(np.uint32) >> 9, 23).reshape(
            -1, 2, size
        )
        uniform_16bit = _uniform(bits[:, size:].view(np.uint16)[:, size:], 16).reshape(
            -1, 3, size
        )
        # Both c and r follow a gamma distribution with shape 2.
        c, r = (-np.log(u[:, 0] * u[:, 1]) for u in (uniform_23bit, uniform_16bit))
        beta = uniform_16bit[:, 2]
        level = np.floor(log_weights[start : start + batch_size] / r + beta)
        log_rank = np.log(c) - r * (level - beta + 1)
        batch_argmin = log_rank.argmin(axis=0)
        is_new_min = log_rank[batch_argmin, sample_ids] < min_log_rank
        min_coords = batch_argmin[is_new_min], sample_ids[is_new_min]
        min_log_rank[is_new_min], levels[is_new_min] = (
            log_rank[min_coords],
            level[min_coords],
        )
        indices[is_new_min] = start + batch_argmin[is_new_min]
    return indices, mix64(
        combine_hashes(elements[indices].view(np.uint64), levels.view(np.uint64))
    )


def _uniform(integers: np.ndarray, n_bits: int) -> np.ndarray:
    return (integers.astype(np.float32) + 0.5) * 2.0**-n_bits
