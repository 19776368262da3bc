"""Exact forward-backward inference for linear-chain models over concatenated sequences."""

from math import isqrt

import numpy as np

# Keep every path's probability positive so that messages cannot underflow to zero.
_MIN_LOG_POTENTIAL = -200.0
# At this many labels or more, a matrix product per position costs more than the calls it saves.
MANY_LABELS = 24


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, is_first: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-position label marginals and expected transition counts.

    ``emissions`` (position, label) and ``transitions`` (from, to) are log potentials. ``is_first``
    marks the start of each sequence.
    """
    shifted_emissions = emissions - emissions.max(axis=1, keepdims=True)
    potentials = np.exp(
        np.maximum(shifted_emissions, _MIN_LOG_POTENTIAL), dtype=np.float64
    )
    transition_potentials = np.exp(transitions - transitions.max(), dtype=np.float64)
    compute_messages = (
        _forward_messages_by_chunk
        if len(transition_potentials) < MANY_LABELS
        else _forward_messages_by_sequence
    )
    forward = compute_messages(potentials, transition_potentials, is_first) * potentials
    backward = compute_messages(
        potentials[::-1], transition_potentials.T, np.roll(is_first, -1)[::-1]
    )[::-1]
    marginals = forward * backward
    marginals /= marginals.sum(axis=1, keepdims=True)

    from_scores = forward[:-1]
    to_scores = (potentials * backward)[1:]
    weights = ~is_first[1:] / np.einsum(
        "ij,ij->i", from_scores @ transition_potentials, to_scores
    )
    return marginals, transition_potentials * (from_scores.T * weights @ to_scores)


def _forward_messages_by_sequence(
    potentials: np.ndarray, moves: np.ndarray, is_first: np.ndarray
) -> np.ndarray:
    """Compute the incoming forward message at each position, up to a scaling factor.

    ``moves`` holds the transition potentials. The recursion is vectorized across sequences, so the
    number of steps is set by the longest sequence.
    """
    messages = np.ones_like(potentials)
    has_next = np.append(~is_first[1:], False)
    positions = np.flatnonzero(is_first)
    while len(positions := positions[has_next[positions]]):
        message = (messages[positions] * potentials[positions]) @ moves
        positions += 1
        messages[positions] = message / message.sum(axis=1, keepdims=True)
    return messages


def _forward_messages_by_chunk(
    potentials: np.ndarray, moves: np.ndarray, is_first: np.ndarray
) -> np.ndarray:
    """Compute the same forward messages in far fewer steps, at a cost cubic in the label count.

    Positions are split into equal chunks and vectorized across chunks, which takes about
    sqrt(n_positions) NumPy calls regardless of sequence length. The first pass computes each
    chunk's transfer matrix. These give each chunk's incoming message, which the second pass
    propagates through the chunk.
    """
    n_positions, n_labels = potentials.shape
    chunk_size = isqrt(n_positions) // 2 + 1
    n_chunks = n_positions // chunk_size + 1
    padding = n_chunks * chunk_size - n_positions
    padded = np.pad(potentials, [(0, padding), (0, 0)], constant_values=1)
    chunked_potentials = np.ascontiguousarray(
        padded.reshape(n_chunks, chunk_size, n_labels).transpose(1, 2, 0)
    )
    resets_by_step = list(
        map(
            np.flatnonzero,
            np.pad(is_first, (0, padding)).reshape(n_chunks, chunk_size).T,
        )
    )

    transfers = np.repeat(np.eye(n_labels)[:, :, None], n_chunks, axis=2)
    for step_potentials, reset_chunks in zip(
        chunked_potentials, resets_by_step, strict=True
    ):
        transfers[:, :, reset_chunks] = 1
        transfers = moves.T @ (transfers * step_potentials)
        transfers /= transfers.sum(axis=(0, 1))

    message = np.ones((n_labels, n_chunks))
    for chunk in range(1, n_chunks):
        incoming = message[:, chunk - 1] @ transfers[:, :, chunk - 1]
        message[:, chunk] = incoming / incoming.sum()

    messages = np.empty_like(chunked_potentials)
    for step, (step_potentials, reset_chunks) in enumerate(
        zip(chunked_potentials, resets_by_step, strict=True)
    ):
        message[:, reset_chunks] = 1
        messages[step] = message
        message = moves.T @ (message * step_potentials)
        message /= message.sum(axis=0)
    return messages.transpose(2, 0, 1).reshape(-1, n_labels)[:n_positions]
