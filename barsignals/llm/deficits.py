"""Deficit round-robin scheduling of token queues, in a closed form that lets a task start at any round.

In each round, a queue's deficit grows by its quantum. The queue then emits that many whole tokens and carries the
remaining fraction over (Shreedhar and Varghese, 1995). After any number of rounds, its emitted token count and its
deficit are therefore the integer and fractional parts of the sum of its quanta. Each task can compute these
independently for its own rows, with exactly the same result as a sequential pass.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Fixed-point scale: quanta and deficits are stored in units of 1 / PARTS tokens.
PARTS = 1 << 12


@dataclass(frozen=True)
class RoundSchedule:
    """A schedule split into phases. A phase ends when a queue is exhausted and its share is redistributed.

    Each phase stores its ``first`` round and, per queue, the ``credit`` accumulated before it and its ``quantum``.
    """

    totals: np.ndarray
    first: np.ndarray
    credit: np.ndarray
    quantum: np.ndarray

    @classmethod
    def plan(
        cls, totals: np.ndarray, weights: np.ndarray, tokens_per_round: int
    ) -> RoundSchedule:
        """Build a schedule that serves queues of ``totals`` tokens in proportion to ``weights``."""
        phases = []
        first_round = 0
        credit = np.zeros(len(totals), np.int64)
        while (remaining := totals * PARTS - credit).max() > 0:
            quantum = allocate_quanta(
                np.where(remaining > 0, weights, 0), tokens_per_round
            )
            phases.append((first_round, credit, quantum))
            num_rounds = int(
                (-(-remaining[remaining > 0] // quantum[remaining > 0])).min()
            )
            first_round = first_round + num_rounds
            credit = credit + num_rounds * quantum
        return cls(totals, *map(np.array, zip(*phases)))

    def turns(
        self, queue_idx: int, start: int, end: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the turns that serve a queue's tokens in the range ``[start, end)``.

        Return each turn's first token within the range, and that token's position in the interleaved output stream.
        """
        first_round, last_round = (
            self.round_serving(queue_idx, token_idx) for token_idx in (start, end - 1)
        )
        if last_round - first_round < end - start:
            rounds = np.arange(first_round, last_round + 1)
        else:
            rounds = np.unique(self.round_serving(queue_idx, np.arange(start, end)))
        served_before = self._served(rounds)
        served_after = self._served(rounds + 1)
        turn_starts = np.maximum(served_before[:, queue_idx], start)
        positions = (
            served_after[:, :queue_idx].sum(axis=1)
            + turn_starts
            + served_before[:, queue_idx + 1 :].sum(axis=1)
        )
        has_tokens = served_after[:, queue_idx] > served_before[:, queue_idx]
        return turn_starts[has_tokens], positions[has_tokens]

    def _served(self, rounds: np.ndarray) -> np.ndarray:
        """Return the number of tokens each queue has emitted before each of ``rounds``."""
        phase = np.searchsorted(self.first, rounds, side="right") - 1
        credit = (
            self.credit[phase]
            + (rounds - self.first[phase])[:, None] * self.quantum[phase]
        )
        return np.minimum(credit // PARTS, self.totals)

    def round_serving(
        self, queue_idx: int, token_idx: int | np.ndarray
    ) -> int | np.ndarray:
        required_credit = (token_idx + 1) * PARTS
        phase = np.searchsorted(self.credit[:, queue_idx], required_credit) - 1
        return (
            self.first[phase]
            + (required_credit - 1 - self.credit[phase, queue_idx])
            // self.quantum[phase, queue_idx]
        )


def allocate_quanta(weights: np.ndarray, tokens_per_round: int) -> np.ndarray:
    """Split one round into quanta that sum to it exactly, with a nonzero quantum for every positive weight."""
    quanta = np.ceil(weights / weights.sum() * tokens_per_round * PARTS).astype(
        np.int64
    )
    quanta[quanta.argmax()] -= quanta.sum() - tokens_per_round * PARTS
    return quanta
