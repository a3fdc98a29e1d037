"""A gated recurrent unit (Cho et al., 2014) under a class-factored softmax (Goodman, 2001).

These routines run inside a task, on a bounded run of symbols. Symbol s is member `s % size` of
class `s // size`, and its probability is that of its class times that of the member. Activations
are laid out as [step, feature, lane], where a lane is one of the sequences that are read side by
side.
"""

from typing import NamedTuple

import numpy as np

# Closes every document. It is also the input, with a state of zeros, before the first word.
END = 0

MAX_LANES = 512
SYMBOLS_PER_WINDOW = 8192

# Short runs get fewer lanes, so that they still make this many updates.
MIN_UPDATES = 48


class Weights(NamedTuple):
    """All parameters, or their gradients. Gates are stacked as reset, update and candidate."""

    embedding: np.ndarray
    input: np.ndarray
    recurrent: np.ndarray
    gate_bias: np.ndarray
    classes: np.ndarray
    class_bias: np.ndarray
    members: np.ndarray
    member_bias: np.ndarray

    @classmethod
    def initial(cls, counts: np.ndarray, hidden: int, seed: int) -> "Weights":
        """Start as the unigram model of these counts, which have one row per class.

        The update gates start with different biases, so that some units remember for long.
        """
        random = np.random.default_rng(seed)
        n_classes, size = counts.shape
        parts = (
            random.normal(0, 0.3, (counts.size, hidden)),
            random.normal(0, hidden**-0.5, (3 * hidden, hidden)),
            random.normal(0, 0.5 * hidden**-0.5, (3 * hidden, hidden)),
            np.pad(np.linspace(-1, 3, hidden), hidden)[:, None],
            np.zeros((n_classes, hidden)),
            np.log(counts.sum(axis=1, keepdims=True) / counts.sum()),
            np.zeros((n_classes, size, hidden)),
            np.log(counts / counts.sum(axis=1, keepdims=True))[:, :, None],
        )
        return cls(*[part.astype(np.float32) for part in parts])

    def flat(self) -> np.ndarray:
        """Copy all parameters into one vector."""
        return np.concatenate([part.ravel() for part in self])

    def viewing(self, vector: np.ndarray) -> "Weights":
        """View a vector in the shapes of these weights."""
        parts = np.split(vector, np.cumsum([part.size for part in self])[:-1])
        return Weights(
            *[values.reshape(part.shape) for values, part in zip(parts, self)]
        )


def train(
    weights: Weights, symbols: np.ndarray, window: int, learning_rate: float
) -> Weights:
    """Take one pass of Adam over documents that each close with `END`.

    The run is cut into lanes and the lanes into windows. The state passes from window to window,
    and gradients stop at a window's start. The rate falls to zero over the pass.
    """
    n_lanes = min(max(len(symbols) // (window * MIN_UPDATES), 1), MAX_LANES)
    n_steps = -(-len(symbols) // n_lanes)
    # The last lane is filled up from the start of the run.
    targets = np.resize(symbols, n_lanes * n_steps)
    inputs = np.append(END, targets[:-1]).astype(symbols.dtype)
    inputs, targets = (
        one.reshape(n_lanes, n_steps).T.copy() for one in (inputs, targets)
    )

    vector = weights.flat()
    weights = weights.viewing(vector)
    mean = np.zeros_like(vector)
    square = np.zeros_like(vector)
    state = np.zeros((weights.recurrent.shape[1], n_lanes), dtype=vector.dtype)
    for count, start in enumerate(range(0, n_steps, window), start=1):
        steps = slice(start, start + window)
        slopes, state = gradients(weights, inputs[steps], targets[steps], state)
        slope = slopes.flat() / (window * n_lanes)
        mean += (slope - mean) * max(1 / count, 0.1)
        square += (slope * slope - square) * max(1 / count, 0.01)
        vector -= (
            learning_rate * (1 - start / n_steps) * mean / (np.sqrt(square) + 1e-5)
        )
    return weights


def gradients(
    weights: Weights, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Backpropagate the summed negative log-likelihood of a window, and give its last state."""
    hidden, tape = len(state), []
    states = _forward(weights, inputs, state, tape)
    slopes = Weights(*map(np.zeros_like, weights))
    _, from_outputs = _compute_output_log_probs(weights, states, targets, slopes)

    d_gates = np.empty((len(inputs), 3 * hidden, state.shape[1]), dtype=state.dtype)
    d_state = np.zeros_like(state)
    for step, (goes_on, before, gates, recalled, candidate) in reversed(
        list(enumerate(tape))
    ):
        d_state += from_outputs[step]
        d_gate = d_gates[step]
        d_kept = d_state * gates[hidden:]
        d_candidate = (d_state - d_kept) * (1 - candidate * candidate)
        np.multiply(d_candidate, recalled, out=d_gate[:hidden])
        np.multiply(d_state, before - candidate, out=d_gate[hidden:-hidden])
        d_gate[:-hidden] *= gates - gates * gates
        np.multiply(d_candidate, gates[:hidden], out=d_gate[-hidden:])
        slopes.recurrent[:] += d_gate @ before.T
        d_state = (d_kept + weights.recurrent.T @ d_gate) * goes_on
        d_gate[-hidden:] = d_candidate

    slopes.gate_bias[:] = d_gates.sum(axis=0).sum(axis=1, keepdims=True)
    slopes.input[:] = (d_gates @ weights.embedding.take(inputs, axis=0)).sum(axis=0)
    symbols = inputs.ravel().astype(np.intp)
    n_symbols = len(slopes.embedding)
    for feature, d_embedded in enumerate((weights.input.T @ d_gates).swapaxes(0, 1)):
        slopes.embedding[:, feature] = np.bincount(
            symbols, d_embedded.ravel(), n_symbols
        )
    return slopes, states[-1]


def compute_log_likelihoods(weights: Weights, symbols: np.ndarray) -> np.ndarray:
    """Give the natural log-probability of each whole document in a run.

    Documents of similar length are read side by side, window by window. The state is carried over,
    so the result does not depend on where the windows end.
    """
    ends = np.flatnonzero(symbols == END) + 1
    lengths = np.diff(ends, prepend=0)
    totals = np.zeros(len(ends))
    longest_first = np.argsort(-lengths)
    for first in range(0, len(ends), MAX_LANES):
        docs = longest_first[first : first + MAX_LANES]
        done = 0
        state = np.zeros(
            (weights.recurrent.shape[1], len(docs)), dtype=weights.recurrent.dtype
        )
        while len(docs := docs[lengths[docs] > done]):
            n_steps = min(SYMBOLS_PER_WINDOW // len(docs), lengths[docs[0]] - done)
            places = ends[docs] - lengths[docs] + done + np.arange(n_steps)[:, None]
            inputs, targets = (
                symbols.take(at, mode="wrap") for at in (places - 1, places)
            )
            states = _forward(weights, inputs, state[:, : len(docs)])
            scores, _ = _compute_output_log_probs(weights, states, targets)
            totals[docs] += (scores * (places < ends[docs])).sum(
                axis=0, dtype=np.float64
            )
            state, done = states[-1], done + n_steps
    return totals


def _forward(
    weights: Weights, inputs: np.ndarray, state: np.ndarray, tape: list | None = None
) -> np.ndarray:
    """Give the state after each input, and note on the tape what backpropagation needs."""
    hidden = len(state)
    states = np.empty((len(inputs), *state.shape), dtype=state.dtype)
    driven = weights.input @ weights.embedding.take(inputs, axis=0).swapaxes(1, 2)
    driven += weights.gate_bias
    for step, goes_on in enumerate((inputs != END).astype(state.dtype)):
        before = state * goes_on
        recalled = weights.recurrent @ before
        gates = _sigmoid(driven[step, :-hidden] + recalled[:-hidden])
        candidate = np.tanh(
            gates[:hidden] * recalled[-hidden:] + driven[step, -hidden:]
        )
        state = np.add(
            candidate, gates[hidden:] * (before - candidate), out=states[step]
        )
        if tape is not None:
            tape.append((goes_on, before, gates, recalled[-hidden:], candidate))
    return states


def _sigmoid(values: np.ndarray) -> np.ndarray:
    values *= 0.5
    np.tanh(values, out=values)
    values *= 0.5
    values += 0.5
    return values


def _compute_output_log_probs(
    weights: Weights,
    states: np.ndarray,
    targets: np.ndarray,
    slopes: Weights | None = None,
) -> tuple[np.ndarray, np.ndarray | None]:
    """Give the targets' log-probabilities.

    With `slopes`, fill in those of the output layer and also give the slopes of the states.
    """
    n_classes, size, hidden = weights.members.shape
    order = np.argsort((targets // size).ravel(), kind="stable")
    classes, members = np.divmod(targets.ravel()[order], size)
    rows = states.swapaxes(1, 2).reshape(-1, hidden).take(order, axis=0)
    bounds = np.searchsorted(classes, np.arange(n_classes + 1)).tolist()
    runs = [
        (k, slice(*bounds[k : k + 2]))
        for k in range(n_classes)
        if bounds[k] < bounds[k + 1]
    ]

    of_classes = weights.classes @ rows.T
    of_classes += weights.class_bias
    of_members = np.empty((size, len(rows)), dtype=rows.dtype)
    for k, run in runs:
        np.add(
            weights.members[k] @ rows[run].T,
            weights.member_bias[k],
            out=of_members[:, run],
        )
    scores = _gather_log_softmax(
        of_classes, classes, bool(slopes)
    ) + _gather_log_softmax(of_members, members, bool(slopes))
    back = np.empty_like(order)
    back[order] = np.arange(len(order))
    if slopes is None:
        return scores[back].reshape(targets.shape), None

    slopes.classes[:] = of_classes @ rows
    slopes.class_bias[:] = of_classes.sum(axis=1, keepdims=True)
    d_rows = of_classes.T @ weights.classes
    for k, run in runs:
        slopes.members[k] = of_members[:, run] @ rows[run]
        slopes.member_bias[k] = of_members[:, run].sum(axis=1, keepdims=True)
        d_rows[run] += of_members[:, run].T @ weights.members[k]
    d_states = d_rows.take(back, axis=0).reshape(*targets.shape, hidden).swapaxes(1, 2)
    return scores[back].reshape(targets.shape), d_states


def _gather_log_softmax(
    logits: np.ndarray, chosen: np.ndarray, leave_slopes: bool
) -> np.ndarray:
    """Give the log-softmax of one entry per column. The logits are overwritten."""
    cells = chosen.astype(np.intp) * len(chosen) + np.arange(len(chosen))
    logits -= logits.max(axis=0)
    picked = logits.ravel()[cells]
    sums = np.exp(logits, out=logits).sum(axis=0)
    if leave_slopes:
        logits *= 1 / sums
        logits.ravel()[cells] -= 1
    return picked - np.log(sums)
