"""Deterministic keyed random numbers, so all tasks draw the same values without coordination."""

import numpy as np


def keyed_uniform(keys: np.ndarray, width: int, seed: int) -> np.ndarray:
    """Draw ``width`` uniform samples from (0, 1) per integer key."""
    key_seeds = _splitmix64(
        keys.astype(np.uint64) ^ _splitmix64(np.array([seed], np.uint64))
    )
    bits = _splitmix64(key_seeds[:, None] + np.arange(width, dtype=np.uint64))
    return ((bits >> np.uint64(41)).astype(np.float32) + 0.5) / 2**23


def keyed_normal(keys: np.ndarray, width: int, seed: int) -> np.ndarray:
    """Draw ``width`` standard normal samples per integer key using the Box-Muller transform. ``width`` must be even."""
    u1, u2 = np.hsplit(keyed_uniform(keys, width, seed), 2)
    radius = np.sqrt(-2 * np.log(u1))
    angle = 2 * np.pi * u2
    return np.hstack([radius * np.cos(angle), radius * np.sin(angle)])


def _splitmix64(state: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 output function (Steele, Lea and Flood, 2014)."""
    state = state + np.uint64(0x9E3779B97F4A7C15)
    state = (state ^ (state >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    state = (state ^ (state >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return state ^ (state >> np.uint64(31))
