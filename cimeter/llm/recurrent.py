"""A small bidirectional gated recurrent network with attention pooling, in numpy.

Arrays are time first: (steps, directions, windows, features).  Both directions
run in one loop, the second over the reversed window.
"""

import numpy as np

Weights = dict[str, np.ndarray]


def new_weights(inputs: int, hidden: int, rng: np.random.Generator) -> Weights:
    """Small random weights for one input vector per step and ``hidden`` units per direction."""
    scale = 1 / np.sqrt(hidden)
    shapes = {"into": (2, inputs, 3 * hidden), "back": (2, hidden, 3 * hidden), "bias": (2, 1, 3 * hidden),
              "attend": (2 * hidden,), "out": (2 * hidden,), "shift": (1,)}
    return {name: rng.normal(0, scale, shape).astype(np.float32) * (name not in ("bias", "shift"))
            for name, shape in shapes.items()}


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def forward(weights: Weights, x: np.ndarray, keep: bool = False):
    """The probability of each window of ``x`` (steps, windows, inputs); with ``keep`` also what training needs."""
    steps, windows, _ = x.shape
    hidden = weights["back"].shape[1]
    both = np.stack([x, x[::-1]], axis=1)
    gates = both @ weights["into"] + weights["bias"]
    state = np.zeros((2, windows, hidden), np.float32)
    states = np.zeros((steps + 1, 2, windows, hidden), np.float32)
    trace = []
    for t in range(steps):
        fed = state @ weights["back"]
        update, reset = np.split(_sigmoid(gates[t, ..., :2 * hidden] + fed[..., :2 * hidden]), 2, axis=-1)
        proposal = np.tanh(gates[t, ..., 2 * hidden:] + reset * fed[..., 2 * hidden:])
        if keep:
            trace.append((update, reset, proposal, fed[..., 2 * hidden:]))
        state = proposal + update * (state - proposal)
        states[t + 1] = state
    seen = np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=-1)
    scores = seen @ weights["attend"]
    share = np.exp(scores - scores.max(axis=0))
    share /= share.sum(axis=0)
    pooled = (share[..., None] * seen).sum(axis=0)
    chance = _sigmoid(pooled @ weights["out"] + weights["shift"])
    return (chance, (both, states, trace, seen, share, pooled)) if keep else chance


def gradients(weights: Weights, x: np.ndarray, labels: np.ndarray, importance: np.ndarray) -> Weights:
    """Gradients of the weighted mean logistic loss, by backpropagation through time."""
    chance, (both, states, trace, seen, share, pooled) = forward(weights, x, keep=True)
    hidden = weights["back"].shape[1]
    error = ((chance - labels) * importance / importance.sum()).astype(np.float32)
    to_pooled = error[:, None] * weights["out"]
    to_share = (seen * to_pooled).sum(axis=-1)
    to_score = share * (to_share - (share * to_share).sum(axis=0))
    to_seen = share[..., None] * to_pooled + to_score[..., None] * weights["attend"]
    slope = {name: np.zeros_like(w) for name, w in weights.items()}
    slope["out"] = pooled.T @ error
    slope["shift"] = error.sum(keepdims=True)
    slope["attend"] = np.einsum("tb,tbh->h", to_score, seen)
    to_states = np.stack([to_seen[..., :hidden], to_seen[::-1, :, hidden:]], axis=1)
    carried = np.zeros_like(states[0])
    for t in range(len(trace) - 1, -1, -1):
        update, reset, proposal, fed = trace[t]
        before, total = states[t], to_states[t] + carried
        to_proposal = total * (1 - update) * (1 - proposal ** 2)
        to_update = total * (before - proposal) * update * (1 - update)
        to_reset = to_proposal * fed * reset * (1 - reset)
        to_fed = np.concatenate([to_update, to_reset, to_proposal * reset], axis=-1)
        to_gates = np.concatenate([to_update, to_reset, to_proposal], axis=-1)
        slope["back"] += before.transpose(0, 2, 1) @ to_fed
        slope["into"] += both[t].transpose(0, 2, 1) @ to_gates
        slope["bias"] += to_gates.sum(axis=1, keepdims=True)
        carried = total * update + to_fed @ weights["back"].transpose(0, 2, 1)
    return slope


def train(weights: Weights, x: np.ndarray, labels: np.ndarray, importance: np.ndarray, rng: np.random.Generator,
          rounds: int = 250, batch: int = 256, rate: float = 0.01) -> Weights:
    """Adam over random batches of the windows ``x``."""
    mean = {name: np.zeros_like(w) for name, w in weights.items()}
    square = {name: np.zeros_like(w) for name, w in weights.items()}
    for step in range(1, rounds + 1):
        rows = rng.integers(0, x.shape[1], min(batch, x.shape[1]))
        for name, g in gradients(weights, x[:, rows], labels[rows], importance[rows]).items():
            mean[name] = 0.9 * mean[name] + 0.1 * g
            square[name] = 0.999 * square[name] + 0.001 * g * g
            moved = mean[name] / (1 - 0.9 ** step) / (np.sqrt(square[name] / (1 - 0.999 ** step)) + 1e-8)
            weights[name] = (weights[name] - rate * moved).astype(np.float32)
    return weights
