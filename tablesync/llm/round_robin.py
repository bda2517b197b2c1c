"""Closed-form deficit round-robin scheduling of token queues."""

from collections.abc import Sequence

import numpy as np

from tablesync.llm.arrays import run_indices, concat_ranges

# Fixed-point scale for quanta and deficits: the number of credits per token.
CREDIT = 1 << 16


class DeficitRoundRobin:
    """A schedule that interleaves token queues into a single stream.

    In each round, every queue in turn adds its quantum to its deficit, emits as many whole tokens as the deficit
    covers, and carries over the remainder. Exhausted queues are skipped. After r rounds an active queue has
    emitted `r * quantum // CREDIT` tokens, so a task can compute the exact deficits at any round without
    replaying the earlier ones.
    """

    def __init__(
        self, totals: Sequence[int], weights: Sequence[float], tokens_per_round: int
    ):
        normalized_weights = np.array(weights, float) / sum(weights)
        self.totals = np.array(totals, np.int64)
        self.quanta = np.maximum(
            1,
            np.diff(
                np.rint(np.cumsum(normalized_weights) * tokens_per_round * CREDIT),
                prepend=0,
            ),
        ).astype(int)
        self.rounds = -(-self.totals * CREDIT // self.quanta)

    def sent(self, queue_ids: np.ndarray | int, rounds: np.ndarray) -> np.ndarray:
        """Return the number of tokens each queue has emitted after the given number of rounds."""
        total_credits = (
            np.minimum(rounds, self.rounds[queue_ids]) * self.quanta[queue_ids]
        )
        return np.minimum(total_credits // CREDIT, self.totals[queue_ids])

    def round_of(self, queue_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the zero-based round in which the token at each queue position is emitted."""
        return ((positions + 1) * CREDIT - 1) // self.quanta[queue_ids]

    def turns(
        self, queue_ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Split runs of queued tokens into segments at round boundaries.

        Return each segment's run index, offset within the run, length, and position in the output stream.
        """
        first_round = self.round_of(queue_ids, starts)
        # A quantum smaller than one token leaves some rounds idle, in which case each token is its own segment.
        segment_counts = np.minimum(
            lengths, self.round_of(queue_ids, starts + lengths - 1) - first_round + 1
        )
        run_ids = run_indices(segment_counts)
        segment_indices = concat_ranges(0, segment_counts)
        queue_ids = queue_ids[run_ids]
        starts = starts[run_ids]
        segment_starts = np.maximum(
            starts + segment_indices,
            self.sent(queue_ids, first_round[run_ids] + segment_indices),
        )
        rounds = self.round_of(queue_ids, segment_starts)
        segment_ends = np.minimum(
            starts + lengths[run_ids], self.sent(queue_ids, rounds + 1)
        )
        stream_positions = segment_starts - self.sent(queue_ids, rounds)
        for queue_id in range(len(self.totals)):
            stream_positions += self.sent(queue_id, rounds + (queue_id < queue_ids))
        return (
            run_ids,
            segment_starts - starts,
            segment_ends - segment_starts,
            stream_positions,
        )
