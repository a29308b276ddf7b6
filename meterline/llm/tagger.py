"""Train a character-level span tagger on labelled examples and apply it to texts of any length."""

from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from string import ascii_lowercase, ascii_uppercase, digits, whitespace
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from meterline.llm.bilstm_crf import (
    ViterbiDecoder,
    Weights,
    compute_gradients,
    compute_tag_scores,
)

# Each ASCII character has its own id, and all other characters share the last id.
_VOCAB_SIZE = 129
_PADDING = ord("\n")
_WINDOWS_PER_BATCH = 384


class Span(NamedTuple):
    """A labelled range of code points, [`start`, `end`)."""

    kind: str
    start: int
    end: int


Example = tuple[str, Sequence[Span]]


def _encode_chars(text: str) -> np.ndarray:
    return np.minimum(
        np.frombuffer(text.encode("utf-32-le"), np.uint32), _VOCAB_SIZE - 1
    ).astype(np.uint8)


@dataclass(frozen=True)
class SpanTagger:
    """A trained BiLSTM-CRF with BIO tags. For `kinds[k]`, tag 2k + 1 begins a span and tag 2k + 2 continues it."""

    kinds: tuple[str, ...]
    weights: Weights
    window: int = 512
    margin: int = 24

    def tag(self, texts: Sequence[str]) -> list[list[Span]]:
        """Predict the spans in each text, independently of the other texts in the batch.

        The model runs on overlapping windows. Each character is scored by the window that gives it at least `margin`
        characters of context on both sides. A single Viterbi path is decoded over the whole text, so a span can
        cross any number of windows.
        """
        stride = self.window - 2 * self.margin
        decoder = ViterbiDecoder(self.weights.transitions)
        windows = [self._windows(text, stride) for text in texts]
        scored_windows = self._scored(np.concatenate(windows), decoder)
        spans = []
        for text, text_windows in zip(texts, windows):
            scores, gains = zip(*(next(scored_windows) for _ in text_windows))
            spans.append([])
            for start, end in (
                decoder.open_stretches(np.concatenate(gains)[: len(text)]).tolist()
                if text
                else ()
            ):
                segment_scores = np.concatenate(
                    scores[start // stride : -(-end // stride)]
                )[start % stride :][: end - start]
                spans[-1] += self._spans(decoder.best_path(segment_scores), start)
        return spans

    def _windows(self, text: str, stride: int) -> np.ndarray:
        padded = np.full(
            max(-(-len(text) // stride), 1) * stride + 2 * self.margin,
            _PADDING,
            np.uint8,
        )
        padded[self.margin : self.margin + len(text)] = _encode_chars(text)
        return sliding_window_view(padded, self.window)[::stride]

    def _scored(
        self, windows: np.ndarray, decoder: ViterbiDecoder
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the tag scores and gains for each window, with the margins trimmed."""
        for batch in np.array_split(windows, -(-len(windows) // _WINDOWS_PER_BATCH)):
            scores = compute_tag_scores(
                self.weights, np.ascontiguousarray(batch.T, np.intp)
            )[0]
            scores = scores[self.margin : self.window - self.margin]
            yield from zip(
                np.moveaxis(scores, 2, 0), np.ascontiguousarray(decoder.gains(scores).T)
            )

    def _spans(self, path: np.ndarray, offset: int) -> list[Span]:
        kind_ids = (path - 1) // 2
        starts = np.flatnonzero(
            (path % 2 == 1) | (np.diff(kind_ids, prepend=-2) != 0)
        ).tolist()
        return [
            Span(self.kinds[kind_ids[start]], offset + start, offset + end)
            for start, end in zip(starts, [*starts[1:], len(path)])
            if path[start]
        ]


def train_tagger(
    examples: Sequence[Example],
    kinds: Sequence[str],
    *,
    embedding_dim: int = 7,
    hidden_size: int = 8,
    steps: int = 500,
    batch_shape: tuple[int, int] = (96, 32),
    learning_rate: float = 0.04,
    seed: int = 0,
) -> SpanTagger:
    """Train a tagger with Adam on random windows of the examples. `batch_shape` is (window length, batch size)."""
    char_ids = _encode_chars(" ".join(text for text, _ in examples))
    tags = np.zeros(len(char_ids), np.int64)
    offset = 0
    for text, spans in examples:
        for kind, start, end in spans:
            tags[offset + start : offset + end] = 2 * kinds.index(kind) + 2
            tags[offset + start] -= 1
        offset += len(text) + 1

    rng = np.random.default_rng(seed)
    weights = Weights.initial(
        _initial_embedding(embedding_dim, rng), hidden_size, 2 * len(kinds) + 1, rng
    )
    params = list(vars(weights).values())
    first_moments, second_moments = (
        [np.zeros_like(param) for param in params] for _ in range(2)
    )
    seq_len, batch_size = batch_shape
    for step in range(1, steps + 1):
        positions = (
            rng.integers(len(char_ids), size=batch_size)
            + np.arange(seq_len)[:, np.newaxis]
        ) % len(char_ids)
        grads = astuple(
            compute_gradients(
                weights, char_ids[positions].astype(np.intp), tags[positions]
            )[1]
        )
        clip_scale = min(
            1, 2 * batch_size / (np.sqrt(sum((grad**2).sum() for grad in grads)) + 1e-8)
        )
        step_size = (
            learning_rate
            * min(1, 2 * (1 - step / (steps + 1)))
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for param, grad, first_moment, second_moment in zip(
            params, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (clip_scale * grad - first_moment)
            second_moment += 0.01 * ((clip_scale * grad) ** 2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-6)
    return SpanTagger(tuple(kinds), weights)


def _initial_embedding(embedding_dim: int, rng: np.random.Generator) -> np.ndarray:
    """Initialise random embeddings, with the same starting vector for every character in a class.

    The classes are digits, uppercase letters, other letters and whitespace, so rare members need no training examples.
    """
    embedding = rng.normal(0, 1.5, (embedding_dim, _VOCAB_SIZE))
    for char_class in (digits, ascii_uppercase, ascii_lowercase + "é", whitespace):
        embedding[:, _encode_chars(char_class)] = embedding[
            :, _encode_chars(char_class[0])
        ]
    return embedding
