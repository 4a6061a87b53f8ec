"""MinHash signatures of 64-bit hash sets, vectorised with numpy inside tasks.

Each hash function is ``x * a + b`` modulo 2^64 with odd ``a``, a bijection of
the 64-bit values, so the signature of a set is the per-function minimum.
The parameters come from a fixed seed, so signatures agree across tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def parameters(n_hash: int, seed: int = 20240601) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(seed)
    a = rng.integers(1, 2**63 - 1, n_hash, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    b = rng.integers(0, 2**63 - 1, n_hash, dtype=np.uint64)
    return a, b


def signatures(sets: pa.ListArray, a: np.ndarray, b: np.ndarray) -> pa.Array:
    offsets = sets.offsets.to_numpy()
    values = sets.values.to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
    out = np.empty((len(sets), len(a)), dtype=np.uint64)
    with np.errstate(over="ignore"):
        for i in range(len(sets)):
            chunk = values[offsets[i]:offsets[i + 1]]
            if len(chunk) == 0:
                out[i] = np.iinfo(np.uint64).max
            else:
                out[i] = (np.multiply.outer(a, chunk) + b[:, None]).min(axis=1)
    flat = pa.array(out.view(np.int64).ravel(), pa.int64())
    return pa.ListArray.from_arrays(pa.array(np.arange(0, out.size + 1, len(a), dtype=np.int32)), flat)
