"""Batched Viterbi decoding of word sequences, with a fixed penalty for switching labels."""

import numpy as np

CHUNK_WORDS = 128


def decode_spans(
    scores: np.ndarray, is_first: np.ndarray, penalty: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starting word index and the label of each span on the Viterbi paths.

    ``scores`` is an integer matrix with one row per word and one column per label. ``is_first`` marks the start
    of each sequence. Ties favour keeping the current label, and then the lowest label.
    """
    path_scores = _forward_pass(scores, is_first, penalty)
    best_labels = path_scores.argmax(axis=1)
    is_span_start = is_first[:, None] | (np.roll(path_scores, 1, axis=0) < -penalty)
    position = np.arange(len(scores), dtype=np.int32)
    backpointers = np.maximum.accumulate(is_span_start * position[:, None], axis=0)[
        position, best_labels
    ]
    starts, end = [], len(scores)
    while end:
        starts.append(end := backpointers[end - 1])
    starts = np.array(starts[::-1], dtype=np.int64)
    return starts, best_labels[np.append(starts, len(scores))[1:] - 1]


def _forward_pass(scores: np.ndarray, is_first: np.ndarray, penalty: int) -> np.ndarray:
    """Return the score of the best path ending at each word and label, relative to the best score at that word.

    The words are split into chunks that are processed in lockstep, each from a guessed initial state. Chunks with
    a wrong guess are recomputed. Relative scores are clamped at ``-penalty`` before each step, so the effect of a
    wrong guess fades quickly, and the exact result is usually reached in the second pass.
    """
    n_words, n_labels = scores.shape
    padding = -n_words % CHUNK_WORDS
    emissions = (
        np.pad(scores, ((0, padding), (0, 0)))
        .reshape(-1, CHUNK_WORDS, n_labels)
        .transpose(1, 2, 0)
        .copy()
    )
    floors = (
        np.where(np.pad(is_first, (0, padding)), 0, -penalty)
        .astype(scores.dtype)
        .reshape(-1, CHUNK_WORDS)
        .T
    )
    path_scores = np.empty_like(emissions)
    initial_states = np.zeros(emissions.shape[1:], scores.dtype)
    stale_chunks = np.arange(emissions.shape[2])
    while len(stale_chunks):
        state = initial_states[:, stale_chunks]
        for step in range(CHUNK_WORDS):
            state = np.maximum(state, floors[step, stale_chunks]) + emissions[
                step
            ].take(stale_chunks, axis=1)
            state -= state.max(axis=0)
            path_scores[step][:, stale_chunks] = state
        stale_chunks = 1 + np.flatnonzero(
            (initial_states[:, 1:] != path_scores[-1, :, :-1]).any(axis=0)
        )
        initial_states[:, 1:] = path_scores[-1, :, :-1]
    return path_scores.transpose(2, 0, 1).reshape(-1, n_labels)[:n_words]
