"""Deficit round-robin scheduling (Shreedhar and Varghese, 1996) over token queues.

In every round, each queue is credited its quantum, which is its share of one window. It emits as many whole
tokens as its credit allows and carries the fraction over as its deficit. When a queue is exhausted, its
share is redistributed among the others. Credit grows linearly between two such events, so the deficits
before any round can be computed from the round index. Each partition can therefore resume the schedule
exactly where the preceding tokens leave off, without waiting for other partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

# Credit is stored in fixed point with this many fractional bits, which leaves room for 10**14 tokens per queue.
FRACTION_BITS = 16


def compute_quanta(weights: np.ndarray, window: int) -> np.ndarray:
    """Split one window's worth of credit in proportion to the weights."""
    return np.ceil(weights / weights.sum() * (window << FRACTION_BITS)).astype(np.int64)


class RoundRobinSchedule:
    """Maps the tokens of queues with known ``sizes`` and positive ``weights`` to positions in one output stream."""

    def __init__(
        self, sizes: Sequence[int], weights: Sequence[float], window: int
    ) -> None:
        self._sizes = np.array(sizes, np.int64)
        required_credit = self._sizes << FRACTION_BITS
        # A phase lasts until the next queue is exhausted. Record each phase's start round, starting credit and quanta.
        start_rounds = [0]
        credits = [np.zeros_like(required_credit)]
        quanta = []
        while (active := credits[-1] < required_credit).any():
            quanta.append(compute_quanta(np.where(active, weights, 0.0), window))
            phase_length = int(
                (-((credits[-1] - required_credit)[active] // quanta[-1][active])).min()
            )
            start_rounds.append(start_rounds[-1] + phase_length)
            credits.append(credits[-1] + phase_length * quanta[-1])
        self._turns = np.array(start_rounds)
        self._credits = np.array(credits)
        self._quanta = np.array([*quanta, np.zeros_like(required_credit)])

    def _phases(self, rounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        phases = np.searchsorted(self._turns, rounds, "right") - 1
        return phases, rounds - self._turns[phases]

    def _sent(
        self, queues: np.ndarray | int, phases: np.ndarray, elapsed: np.ndarray
    ) -> np.ndarray:
        credit = self._credits[phases, queues] + elapsed * self._quanta[phases, queues]
        return np.minimum(credit >> FRACTION_BITS, self._sizes[queues])

    def sent_before(self, queues: np.ndarray, rounds: np.ndarray) -> np.ndarray:
        """Return the number of tokens each queue has emitted before the given round."""
        return self._sent(queues, *self._phases(rounds))

    def turn_of(self, queues: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the round in which each queue emits the token at the given zero-based position."""
        required_credit = positions + 1 << FRACTION_BITS
        phases = sum(
            (credit[queues] < required_credit).astype(np.int64)
            for credit in self._credits[1:]
        )
        return (
            self._turns[phases]
            + (required_credit - self._credits[phases, queues] - 1)
            // self._quanta[phases, queues]
        )

    def stream_position(self, queues: np.ndarray, rounds: np.ndarray) -> np.ndarray:
        """Return the stream offset at which each queue starts emitting in the given round."""
        phases, elapsed = self._phases(rounds)
        return sum(
            self._sent(other, phases, elapsed + (other < queues))
            for other in range(len(self._sizes))
        )
