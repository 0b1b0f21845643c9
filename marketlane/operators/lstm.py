"""A small LSTM encoder-decoder forecaster in NumPy, evaluated inside Spark tasks.

Encoder: one LSTM layer over the input steps. Decoder: one LSTM layer seeded
with the encoder's final state and the last input row; a linear head gives the
change from a step's input to its output, so that an untrained head repeats the
last bar. Each step's input is the previous prediction, or in training
the true previous target with probability ``teacher_force``. Gradients are
computed by backpropagation through time (Hochreiter and Schmidhuber 1997;
Gers et al. 2000; Sutskever et al. 2014; Bengio et al. 2015 for scheduled
teacher forcing). All is computed in the precision of the weights.
"""

from __future__ import annotations

import zlib
from typing import NamedTuple

import numpy as np

PARAM_NAMES = ["enc_wx", "enc_wh", "enc_b", "dec_wx", "dec_wh", "dec_b", "head_w", "head_b"]


def init_params(features: int = 6, hidden: int = 32, seed: int = 0,
                zero_head: bool = True) -> dict[str, np.ndarray]:
    """Uniform(-1/sqrt(H), 1/sqrt(H)) weights; by default a zero head, so training starts from repeating the last bar."""
    rng = np.random.default_rng(seed)
    k = 1.0 / np.sqrt(hidden)

    def u(*shape):
        return rng.uniform(-k, k, size=shape)
    return {
        "enc_wx": u(features, 4 * hidden), "enc_wh": u(hidden, 4 * hidden), "enc_b": u(4 * hidden),
        "dec_wx": u(features, 4 * hidden), "dec_wh": u(hidden, 4 * hidden), "dec_b": u(4 * hidden),
        "head_w": np.zeros((hidden, features)) if zero_head else u(hidden, features),
        "head_b": np.zeros(features) if zero_head else u(features),
    }


def flatten(params: dict[str, np.ndarray]) -> np.ndarray:
    return np.concatenate([params[n].ravel() for n in PARAM_NAMES])


def unflatten(vec: np.ndarray, features: int = 6, hidden: int = 32) -> dict[str, np.ndarray]:
    shapes = {
        "enc_wx": (features, 4 * hidden), "enc_wh": (hidden, 4 * hidden), "enc_b": (4 * hidden,),
        "dec_wx": (features, 4 * hidden), "dec_wh": (hidden, 4 * hidden), "dec_b": (4 * hidden,),
        "head_w": (hidden, features), "head_b": (features,),
    }
    out, i = {}, 0
    for n in PARAM_NAMES:
        size = int(np.prod(shapes[n]))
        out[n] = np.asarray(vec[i:i + size]).reshape(shapes[n])
        i += size
    return out


def keep_freed_memory():
    """Free a large array once, after which the C library keeps the memory of smaller ones for the next, not the system."""
    np.empty(2_000_000)


class _Run(NamedTuple):
    """A layer over some steps. Every array holds steps, then values, then a window per column."""

    weights: np.ndarray
    reads: np.ndarray  # input, hidden state and a one
    gates: np.ndarray
    cells: np.ndarray
    squashed: np.ndarray  # tanh of the new cells


def _prepared(params, layer, steps, windows):
    """Weights of a layer as one matrix, and room for its steps."""
    weights = np.concatenate([params[f"{layer}_wx"], params[f"{layer}_wh"], params[f"{layer}_b"][None]]).T
    n, kind = len(weights) // 4, weights.dtype
    run = _Run(weights, np.empty((steps + 1, weights.shape[1], windows), kind), np.empty((steps, 4 * n, windows), kind),
               np.zeros((steps + 1, n, windows), kind), np.empty((steps, n, windows), kind))
    run.reads[:, -1] = 1.0
    # sigmoid(z) = (1 + tanh(z / 2)) / 2
    halved = weights * 0.5
    halved[2 * n:3 * n] = weights[2 * n:3 * n]
    return run, halved


def _step(run, halved, t):
    """Fill in step ``t`` and the hidden state that the next one reads; returns that state."""
    n, gates = run.cells.shape[1], run.gates[t]
    np.tanh(halved @ run.reads[t], out=gates)
    for part in (gates[:2 * n], gates[3 * n:]):
        part += 1.0
        part *= 0.5
    np.add(gates[n:2 * n] * run.cells[t], gates[:n] * gates[2 * n:3 * n], out=run.cells[t + 1])
    np.tanh(run.cells[t + 1], out=run.squashed[t])
    return np.multiply(gates[3 * n:], run.squashed[t], out=run.reads[t + 1, -n - 1:-1])


def _slopes(run):
    """How the cell follows each gate's sum, the hidden state the last gate's, and the hidden state the cell, at all steps."""
    steps, n, m = run.squashed.shape
    i, f, g, o = run.gates.reshape(steps, 4, n, m).transpose(1, 0, 2, 3)
    cell = np.stack([g * i * (1 - i), run.cells[:-1] * f * (1 - f), i * (1 - g * g)], axis=1)
    return cell, run.squashed * o * (1 - o), o * (1 - run.squashed * run.squashed), f


def _step_back(slopes, weights, dz, t, dh, dc):
    """Gradients of what step ``t`` read and of its cell; ``dz`` takes those of the gates' sums."""
    cell, last, through, kept = slopes
    n, m = dh.shape
    dc = dc + dh * through[t]
    np.multiply(cell[t], dc, out=dz[t, :3 * n].reshape(3, n, m))
    np.multiply(last[t], dh, out=dz[t, 3 * n:])
    return weights.T @ dz[t], dc * kept[t]


def _weight_grads(run, dz, layer, features):
    g = (run.reads[:-1] @ dz.transpose(0, 2, 1)).sum(axis=0)
    return {f"{layer}_wx": g[:features], f"{layer}_wh": g[features:-1], f"{layer}_b": g[-1]}


def encode(params, inputs):
    """Per-step outputs ``(m, steps, H)`` and final ``h``, ``c`` of the encoder."""
    m, steps, feats = inputs.shape
    run, halved = _prepared(params, "enc", steps, m)
    run.reads[:-1, :feats], run.reads[0, feats:-1] = inputs[:, :steps].transpose(1, 2, 0), 0.0
    for t in range(steps):
        _step(run, halved, t)
    return run.reads[1:, feats:-1].transpose(2, 0, 1), run.reads[-1, feats:-1].T, run.cells[-1].T, run


def decode(params, h, c, seed_row, horizon, targets=None, forced=None):
    """Predictions ``(m, horizon, F)``; ``forced[k]`` feeds the true target ``k`` to step ``k + 1``."""
    m, feats = seed_row.shape
    run, halved = _prepared(params, "dec", horizon, m)
    run.reads[0, :feats], run.reads[0, feats:-1], run.cells[0] = seed_row.T, h.T, c.T
    head, bias, preds = params["head_w"].T, params["head_b"][:, None], np.empty((horizon, feats, m), run.reads.dtype)
    for k in range(horizon):
        preds[k] = run.reads[k, :feats] + head @ _step(run, halved, k) + bias
        true = targets is not None and forced is not None and k + 1 < horizon and forced[k]
        run.reads[k + 1, :feats] = targets[:, k].T if true else preds[k]
    return preds.transpose(2, 0, 1), run


def forecast(params, inputs, horizon):
    _, h, c, _ = encode(params, inputs)
    preds, _ = decode(params, h, c, inputs[:, -1], horizon)
    return preds


def loss_and_grads(params, inputs, targets, forced):
    """Mean squared error over windows, steps and features, and its gradient."""
    (_, horizon, feats), steps = targets.shape, inputs.shape[1]
    _, h, c, encoder = encode(params, inputs)
    preds, decoder = decode(params, h, c, inputs[:, -1], horizon, targets, forced)
    diff = np.ascontiguousarray((preds - targets).transpose(1, 2, 0))
    loss, dy = float(np.mean(diff * diff)), diff * (2.0 / diff.size)
    dh, dc = np.zeros_like(decoder.cells[0]), np.zeros_like(decoder.cells[0])
    slopes, dz = _slopes(decoder), np.empty_like(decoder.gates)
    for k in reversed(range(horizon)):
        if k + 1 < horizon and not forced[k]:
            dy[k] += dread[:feats] + dy[k + 1]
        dread, dc = _step_back(slopes, decoder.weights, dz, k, params["head_w"] @ dy[k] + dh, dc)
        dh = dread[feats:-1]
    g = _weight_grads(decoder, dz, "dec", feats)
    g["head_w"] = (decoder.reads[1:, feats:-1] @ dy.transpose(0, 2, 1)).sum(axis=0)
    g["head_b"] = dy.sum(axis=(0, 2))
    slopes, dz = _slopes(encoder), np.empty_like(encoder.gates)
    for t in reversed(range(steps)):
        dread, dc = _step_back(slopes, encoder.weights, dz, t, dh, dc)
        dh = dread[feats:-1]
    return loss, g | _weight_grads(encoder, dz, "enc", feats)


def forcing_mask(key: str, horizon: int, prob: float) -> list[bool]:
    """Seeded teacher-forcing draws for one batch, fixed by the batch's first window."""
    rng = np.random.default_rng(zlib.crc32(key.encode("utf-8")))
    return list(rng.random(max(horizon - 1, 0)) < prob)
