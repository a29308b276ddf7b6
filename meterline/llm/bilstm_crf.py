"""A character-level BiLSTM-CRF: forward pass, gradients and Viterbi decoding.

Arrays have shape (time, feature, window), so each time step is vectorized across windows. Both directions run in the
same loop, the second on the reversed text. Gates use the softsign activation, which is much cheaper than tanh.
"""

from dataclasses import dataclass

import numpy as np

from meterline.llm.words import find_true_runs

_CHARACTER_LOSS_WEIGHT = 0.3


@dataclass
class Weights:
    """Model parameters. Tag 0 is the outside tag, for characters that belong to no span.

    `gates` maps the embedding, hidden state and bias input to the input, forget and output gates and cell candidate.
    """

    embedding: np.ndarray
    gates: np.ndarray
    emission: np.ndarray
    emission_bias: np.ndarray
    transitions: np.ndarray

    @classmethod
    def initial(
        cls,
        embedding: np.ndarray,
        hidden_dim: int,
        n_tags: int,
        rng: np.random.Generator,
    ) -> "Weights":
        input_dim = len(embedding) + hidden_dim + 1
        gates = rng.normal(0, input_dim**-0.5, (2, 4 * hidden_dim, input_dim))
        gates[:, hidden_dim : 2 * hidden_dim, -1] = 2
        bias = np.zeros((n_tags, 1))
        bias[0] = 3
        params = (
            embedding,
            gates,
            rng.normal(0, 0.1, (n_tags, 2 * hidden_dim)),
            bias,
            np.zeros((n_tags, n_tags)),
        )
        return cls(*(param.astype(np.float32) for param in params))


def compute_tag_scores(
    weights: Weights, char_ids: np.ndarray, cache: list | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the tag scores and hidden states for `char_ids` of shape (time, window).

    If `cache` is a list, the activations that `compute_gradients` needs are appended to it at each time step.
    """
    (seq_len, n_windows), embed_dim, hidden_dim = (
        char_ids.shape,
        len(weights.embedding),
        weights.gates.shape[1] // 4,
    )
    inputs = np.zeros((2, embed_dim + hidden_dim + 1, n_windows), np.float32)
    inputs[:, -1] = 1
    state = inputs[:, embed_dim:-1]
    cell = np.zeros((2, hidden_dim, n_windows), np.float32)
    gates, scale = np.empty((2, 2, 4 * hidden_dim, n_windows), np.float32)
    input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=1)
    ifo_gates = gates[:, : 3 * hidden_dim]
    states = np.empty((seq_len, 2 * hidden_dim, n_windows), np.float32)
    for t in range(seq_len):
        weights.embedding.take(
            char_ids[t], axis=1, out=inputs[0, :embed_dim], mode="clip"
        )
        weights.embedding.take(
            char_ids[~t], axis=1, out=inputs[1, :embed_dim], mode="clip"
        )
        np.matmul(weights.gates, inputs, out=gates)
        np.abs(gates, out=scale)
        scale += 1
        gates /= scale
        ifo_gates += 1
        ifo_gates *= 0.5
        prev_cell = cell
        cell = forget_gate * cell + input_gate * candidate
        cell_activation = cell / (np.abs(cell) + 1)
        if cache is not None:
            cache.append(
                (inputs.copy(), gates.copy(), scale.copy(), prev_cell, cell_activation)
            )
        np.multiply(output_gate, cell_activation, out=state)
        states[t, :hidden_dim], states[~t, hidden_dim:] = state
    scores = weights.emission @ states
    scores += weights.emission_bias
    return scores, states


def compute_gradients(
    weights: Weights, char_ids: np.ndarray, tags: np.ndarray
) -> tuple[float, Weights]:
    """Compute the loss for the gold `tags` and its gradients, using backpropagation through time.

    The loss is the CRF negative log-likelihood plus a weighted per-character cross-entropy. The second term gives
    tag 0 a clear margin on plain text, which lets `ViterbiDecoder` skip nearly all positions.
    """
    cache = []
    scores, states = compute_tag_scores(weights, char_ids, cache)
    scores -= scores.max(axis=1, keepdims=True)
    scores -= np.log(np.exp(scores).sum(axis=1, keepdims=True))
    targets = (tags[:, np.newaxis] == np.arange(scores.shape[1])[:, np.newaxis]).astype(
        np.float32
    )
    loss, d_scores, d_transitions = _compute_crf_gradients(
        scores, weights.transitions, targets
    )
    loss -= _CHARACTER_LOSS_WEIGHT * float((scores * targets).sum())
    d_scores += _CHARACTER_LOSS_WEIGHT * (np.exp(scores) - targets)

    inputs, gates, scale, prev_cell, cell_activation = (
        np.stack(values) for values in zip(*cache)
    )
    input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=2)
    embed_dim = len(weights.embedding)

    d_forward, d_backward = np.split(weights.emission.T @ d_scores, 2, axis=1)
    d_states = np.stack([d_forward, d_backward[::-1]], axis=1)
    d_gates = (
        np.concatenate(
            [candidate / 2, prev_cell / 2, cell_activation / 2, input_gate], axis=2
        )
        / scale**2
    )
    d_state_d_cell = output_gate * (1 - np.abs(cell_activation)) ** 2
    d_inputs = np.zeros((len(char_ids) + 1, *inputs.shape[1:]), np.float32)
    transposed_weights = np.ascontiguousarray(weights.gates.swapaxes(1, 2))
    d_cell = 0
    for t in reversed(range(len(char_ids))):
        d_state = d_states[t] + d_inputs[t + 1, :, embed_dim:-1]
        d_cell = d_cell + d_state * d_state_d_cell[t]
        d_gates[t] *= np.concatenate([d_cell, d_cell, d_state, d_cell], axis=1)
        np.matmul(transposed_weights, d_gates[t], out=d_inputs[t])
        d_cell = d_cell * forget_gate[t]

    d_embedded = (
        d_inputs[:-1, 0, :embed_dim] + d_inputs[-2::-1, 1, :embed_dim]
    ).swapaxes(0, 1)
    return loss, Weights(
        embedding=np.stack(
            [
                np.bincount(char_ids.ravel(), row.ravel(), weights.embedding.shape[1])
                for row in d_embedded
            ]
        ),
        gates=(d_gates @ inputs.swapaxes(2, 3)).sum(axis=0),
        emission=(d_scores @ states.swapaxes(1, 2)).sum(axis=0),
        emission_bias=d_scores.sum(axis=(0, 2))[:, np.newaxis],
        transitions=d_transitions,
    )


def _compute_crf_gradients(
    scores: np.ndarray, transitions: np.ndarray, targets: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Run the scaled forward-backward algorithm. The gradients are expected counts minus gold path counts."""
    exp_scores = np.exp(scores, dtype=np.float64)
    exp_transitions = np.exp(transitions, dtype=np.float64)
    forward = exp_scores.copy()
    backward = np.ones_like(exp_scores)
    normalizers = np.empty((len(exp_scores), 1, exp_scores.shape[2]))
    for t in range(len(exp_scores)):
        if t:
            forward[t] *= exp_transitions.T @ forward[t - 1]
        normalizers[t] = forward[t].sum(axis=0)
        forward[t] /= normalizers[t]
    exp_scores /= normalizers
    for t in reversed(range(1, len(exp_scores))):
        backward[t - 1] = exp_transitions @ (exp_scores[t] * backward[t])

    gold_counts = (targets[:-1] @ targets[1:].swapaxes(1, 2)).sum(axis=0)
    expected_counts = exp_transitions * (
        forward[:-1] @ (exp_scores * backward)[1:].swapaxes(1, 2)
    ).sum(axis=0)
    loss = (
        np.log(normalizers).sum()
        - (scores * targets).sum()
        - (transitions * gold_counts).sum()
    )
    return (
        float(loss),
        (forward * backward - targets).astype(np.float32),
        expected_counts - gold_counts,
    )


class ViterbiDecoder:
    """Finds the highest-scoring tag sequence for a text that begins and ends outside a span.

    A run of non-zero tags can beat tag 0 only if an upper bound on its score gain is positive. The Viterbi algorithm
    runs only on those candidate ranges, which gives the same path as decoding the full text.
    """

    def __init__(self, transitions: np.ndarray):
        self._transitions = transitions - transitions[0, 0]
        # A transition between non-zero tags scores at most its source's outgoing plus its target's incoming bound.
        outgoing = self._transitions[1:, 1:].max(axis=1)
        incoming = (self._transitions[1:, 1:] - outgoing[:, np.newaxis]).max(axis=0)
        self._best_passage = incoming + outgoing
        self._best_detour = (self._transitions[0, 1:] - incoming).max() + (
            self._transitions[1:, 0] - outgoing
        ).max()

    def gains(self, scores: np.ndarray) -> np.ndarray:
        """Return each position's maximum possible gain over tag 0, for `scores` of shape (time, tag, window)."""
        best_scores = scores[:, 1] + self._best_passage[0]
        for tag, transition_bound in enumerate(self._best_passage[1:], 2):
            np.maximum(best_scores, scores[:, tag] + transition_bound, out=best_scores)
        return best_scores - scores[:, 0]

    def open_stretches(self, gains: np.ndarray) -> np.ndarray:
        """Return the candidate ranges to decode. The best path has tag 0 everywhere else."""
        if gains.max() + max(self._best_detour, 0) < 0:
            return np.empty((0, 2), np.int64)
        prefix_sums = np.concatenate([[0], gains.cumsum(dtype=np.float64)])
        max_range_gain = np.maximum.accumulate(prefix_sums[:0:-1])[
            ::-1
        ] - np.minimum.accumulate(prefix_sums[:-1])
        return find_true_runs(max_range_gain + self._best_detour >= 0)

    def best_path(self, scores: np.ndarray) -> np.ndarray:
        """Run Viterbi decoding on `scores` of shape (time, tag), assuming tag 0 before and after the sequence."""
        path_scores = np.empty(scores.shape)
        path_scores[0] = self._transitions[0] + scores[0]
        for t in range(1, len(scores)):
            path_scores[t] = (
                path_scores[t - 1, :, np.newaxis] + self._transitions
            ).max(axis=0) + scores[t]
        path = np.empty(len(scores), np.int64)
        next_tag = 0
        for t in reversed(range(len(scores))):
            path[t] = next_tag = (
                path_scores[t] + self._transitions[:, next_tag]
            ).argmax()
        return path
