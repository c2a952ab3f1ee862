"""NumPy arithmetic of the convolutional sentiment classifier.

The model: a trainable embedding of each id, ``F`` ReLU filters over each pair
of adjacent positions, the maximum of each filter over positions, a ReLU
hidden layer and a sigmoid output.  Padding is not masked.

Weights are a dict of arrays, named like the rows of a weights table:

============== ============ ===========================================
tensor          shape        table rows
============== ============ ===========================================
embedding       (E, D)       row = id
conv_kernel     (2D, F)      row = k*D + d for offset k in {0, 1}
conv_bias       (F,)         one row
hidden_kernel   (F, H)       row = input unit
hidden_bias     (H,)         one row
output_kernel   (H, 1)       row = input unit
output_bias     (1,)         one row
============== ============ ===========================================

These functions run inside Spark tasks on Arrow or pandas batches; Spark does
the partitioning, shuffling and aggregation around them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

TENSORS = (
    "embedding",
    "conv_kernel",
    "conv_bias",
    "hidden_kernel",
    "hidden_bias",
    "output_kernel",
    "output_bias",
)
VECTOR_TENSORS = ("conv_bias", "hidden_bias", "output_bias")
DENSE_TENSORS = tuple(t for t in TENSORS if t != "embedding")
CLIP = 1e-7


def sigmoid(x: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1.0 / (1.0 + np.exp(-x))


def check_ids(ids: np.ndarray, rows: int) -> None:
    if ids.size and (ids.min() < 0 or ids.max() >= rows):
        bad = ids[(ids < 0) | (ids >= rows)][0]
        raise ValueError(f"no embedding row for id {int(bad)}; the table has {rows} rows")


def document_vectors(w: dict[str, np.ndarray], ids: np.ndarray) -> np.ndarray:
    """Max-pooled ReLU filter responses, shape (B, F), in float64."""
    check_ids(ids, w["embedding"].shape[0])
    pairs, starts = windows(ids)
    x = w["embedding"][pairs].astype(np.float64).reshape(len(pairs), 2 * w["embedding"].shape[1])
    z = x @ w["conv_kernel"].astype(np.float64) + w["conv_bias"].astype(np.float64)
    return np.maximum(np.maximum.reduceat(z, starts, axis=0), 0.0)


def probabilities(w: dict[str, np.ndarray], ids: np.ndarray) -> np.ndarray:
    """Positive-sentiment probability per row, shape (B,)."""
    m = document_vectors(w, ids)
    h = np.maximum(m @ w["hidden_kernel"].astype(np.float64) + w["hidden_bias"], 0.0)
    o = h @ w["output_kernel"].astype(np.float64) + w["output_bias"]
    return sigmoid(o[:, 0])


def cross_entropy(p: np.ndarray, y: np.ndarray) -> np.ndarray:
    q = np.clip(p, CLIP, 1 - CLIP)
    return -(y * np.log(q) + (1 - y) * np.log(1 - q))


def windows(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of adjacent ids, shape (N, 2), and where those of each row start.

    A pair equal to the one before it, as in padding, has the same filter
    responses and cannot hold the first maximum, so it is left out.
    """
    same = ids[:, 1:] == ids[:, :-1]
    keep = np.ones(same.shape, bool)
    keep[:, 1:] = ~(same[:, 1:] & same[:, :-1])
    kept = keep.sum(axis=1)
    return np.column_stack([ids[:, :-1][keep], ids[:, 1:][keep]]), np.cumsum(kept) - kept


def loss_and_gradients(
    emb: np.ndarray, dense: dict[str, np.ndarray], local_ids: np.ndarray, y: np.ndarray
) -> tuple[float, np.ndarray, dict[str, np.ndarray]]:
    """Mean cross-entropy of one batch and its gradients.

    ``emb`` holds only the embedding rows the caller works with and
    ``local_ids`` index into it.  Returns the loss, the gradient of ``emb``
    (same shape) and the gradients of the dense tensors.
    """
    return window_gradients(emb, dense, *windows(local_ids), y)


def window_gradients(
    emb: np.ndarray, dense: dict[str, np.ndarray], local_pairs: np.ndarray, starts: np.ndarray, y: np.ndarray
) -> tuple[float, np.ndarray, dict[str, np.ndarray]]:
    """:func:`loss_and_gradients` of a batch given by its :func:`windows`."""
    b, n = len(starts), len(local_pairs)
    d = emb.shape[1]
    k = dense["conv_kernel"]
    # Each position's window is the concatenation of two adjacent embedding
    # rows, so the convolution is one matrix product in each direction.
    pairs = emb[local_pairs].reshape(n, 2 * d)
    z = pairs @ k + dense["conv_bias"]
    zmax = np.maximum.reduceat(z, starts, axis=0)
    m = np.maximum(zmax, 0.0)
    hp = m @ dense["hidden_kernel"] + dense["hidden_bias"]
    h = np.maximum(hp, 0.0)
    o = h @ dense["output_kernel"] + dense["output_bias"]
    p = sigmoid(o[:, 0])
    loss = float(cross_entropy(p, y).mean())

    do = ((p - y) / b)[:, None].astype(z.dtype)
    grads = {
        "output_kernel": h.T @ do,
        "output_bias": do.sum(axis=0),
    }
    dhp = (do @ dense["output_kernel"].T) * (hp > 0)
    grads["hidden_kernel"] = m.T @ dhp
    grads["hidden_bias"] = dhp.sum(axis=0)
    g = (dhp @ dense["hidden_kernel"].T) * (zmax > 0)
    # Each (row, filter) routes its gradient to the first window holding the
    # maximum, so the scatter below has no repeated index.
    row = np.repeat(np.arange(b), np.diff(starts, append=n))
    below = z < zmax[row]
    first = np.minimum.reduceat(np.where(below, n, np.arange(n)[:, None]), starts, axis=0)
    dz = np.zeros_like(z)
    dz[first, np.arange(z.shape[1])] = g
    grads["conv_kernel"] = pairs.T @ dz
    grads["conv_bias"] = g.sum(axis=0)
    # Sum the window gradients into embedding rows, one column at a time.
    ids = local_pairs.ravel()
    flat_dx = (dz @ k.T).reshape(-1, d)
    demb = np.stack(
        [np.bincount(ids, weights=flat_dx[:, j], minlength=emb.shape[0]) for j in range(d)], axis=1
    ).astype(emb.dtype)
    return loss, demb, grads


@dataclass(frozen=True)
class AdamSettings:
    learning_rate: float = 0.001
    beta1: float = 0.9
    beta2: float = 0.999
    epsilon: float = 1e-7

    def step(self, w, g, m, v, t: int) -> None:
        """One in-place Adam update of ``w`` and its moments ``m``, ``v``."""
        m *= self.beta1
        m += (1 - self.beta1) * g
        v *= self.beta2
        v += (1 - self.beta2) * g * g
        rate = self.learning_rate * np.sqrt(1 - self.beta2**t) / (1 - self.beta1**t)
        w -= rate * m / (np.sqrt(v) + self.epsilon)


def glorot_uniform(rng: np.random.Generator, fan_in: int, fan_out: int, shape) -> np.ndarray:
    limit = np.sqrt(6.0 / (fan_in + fan_out))
    return rng.uniform(-limit, limit, size=shape)


def initial_dense(dim: int, filters: int, hidden: int, seed: int) -> dict[str, np.ndarray]:
    """Glorot-uniform kernels and zero biases, from a seeded generator."""
    rng = np.random.default_rng(seed)
    return {
        "conv_kernel": glorot_uniform(rng, 2 * dim, 2 * filters, (2 * dim, filters)),
        "conv_bias": np.zeros(filters),
        "hidden_kernel": glorot_uniform(rng, filters, hidden, (filters, hidden)),
        "hidden_bias": np.zeros(hidden),
        "output_kernel": glorot_uniform(rng, hidden, 1, (hidden, 1)),
        "output_bias": np.zeros(1),
    }


def tensor_rows(name: str, array: np.ndarray) -> np.ndarray:
    """A tensor as table rows: 2-D, one row per table row."""
    return array.reshape(1, -1) if name in VECTOR_TENSORS else array


def _joined(tensors: dict[str, np.ndarray]) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Copies of the dense tensors, as views of one flat array, and that array."""
    flat = np.concatenate([tensors[name].ravel() for name in DENSE_TENSORS])
    parts = np.split(flat, np.cumsum([tensors[name].size for name in DENSE_TENSORS])[:-1])
    return {name: part.reshape(tensors[name].shape) for name, part in zip(DENSE_TENSORS, parts)}, flat


def train_shard(
    batches: list[tuple[np.ndarray, np.ndarray]],
    state: dict,
    adam: AdamSettings,
) -> tuple[dict, np.ndarray, int]:
    """Run Adam over ``batches`` (ids, labels) in order, starting from ``state``.

    ``state`` holds the dense weights and moments (``w``, ``m``, ``v`` dicts),
    the shard's embedding rows (``emb``, ``emb_m``, ``emb_v``), ``row_ids``
    mapping them to global ids, and the step count ``t``.  Embedding rows are
    updated lazily: only rows of the current batch take an Adam step.
    Returns the updated state, per-batch losses and the number of steps.
    """
    # One run of numbers for all dense tensors, so that a step updates them at once.
    (w, w_all), (m, m_all), (v, v_all) = (_joined(state[part]) for part in "wmv")
    emb, emb_m, emb_v = state["emb"].copy(), state["emb_m"].copy(), state["emb_v"].copy()
    lookup = state["row_ids"]
    t = state["t"]
    losses = []
    for ids, labels in batches:
        t += 1
        pairs, starts = windows(ids)
        used, local = np.unique(pairs, return_inverse=True)
        touched = np.searchsorted(lookup, used)
        e, em, ev = emb[touched], emb_m[touched], emb_v[touched]
        loss, demb, grads = window_gradients(e, w, local.reshape(pairs.shape), starts, labels)
        losses.append(loss)
        adam.step(w_all, np.concatenate([grads[name].ravel() for name in DENSE_TENSORS]), m_all, v_all, t)
        adam.step(e, demb, em, ev, t)
        emb[touched], emb_m[touched], emb_v[touched] = e, em, ev
    out = {"w": w, "m": m, "v": v, "emb": emb, "emb_m": emb_m, "emb_v": emb_v, "row_ids": lookup, "t": t}
    return out, np.asarray(losses), t - state["t"]
