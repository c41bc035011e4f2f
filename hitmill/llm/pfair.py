"""Earliest-deadline-first scheduling of a Pfair cycle, in independently computed chunks.

The backlog at a slot is the number of blocks released before it that are still pending. It depends
only on the weights, and its earlier minima determine which blocks are pending. Each chunk can
therefore start from exactly the state that scheduling all preceding slots would have produced.
"""

import heapq
from collections.abc import Iterator, Sequence
from itertools import accumulate


def schedule_slots(
    weights: Sequence[int], scheduled_counts: Sequence[int], slots: range
) -> Iterator[tuple[int, int]]:
    """Yield (source, block) for each slot, given each source's count of already scheduled blocks."""
    period, scheduled_counts = sum(weights), list(scheduled_counts)
    release_heap = sorted(
        (scheduled_counts[i] * period // weight, i) for i, weight in enumerate(weights)
    )
    deadline_heap: list[tuple[int, int]] = []
    for slot in slots:
        while release_heap and release_heap[0][0] <= slot:
            _, source = heapq.heappop(release_heap)
            heapq.heappush(
                deadline_heap,
                (deadline(scheduled_counts[source], weights[source], period), source),
            )
        _, source = heapq.heappop(deadline_heap)
        yield source, scheduled_counts[source]
        scheduled_counts[source] += 1
        heapq.heappush(
            release_heap, (scheduled_counts[source] * period // weights[source], source)
        )


def deadline(block: int, weight: int, period: int) -> int:
    """Return the slot before which a block must be scheduled."""
    return -(-(block + 1) * period // weight)


def compute_backlogs(
    weights: Sequence[int], chunk_id: int, chunk_size: int
) -> list[int]:
    """Return the backlog at each slot of a chunk, assuming all chunks have `chunk_size` slots."""
    period = sum(weights)
    start = chunk_id * chunk_size
    start_counts = _count_released_blocks(weights, start)
    end_counts = _count_released_blocks(weights, start + chunk_size)
    deltas = [-1] * chunk_size
    for weight, start_block, end_block in zip(weights, start_counts, end_counts):
        for block in range(start_block, end_block):
            deltas[block * period // weight - start] += 1
    return list(accumulate(deltas[:-1], initial=sum(start_counts) - start))


def count_scheduled_blocks(
    weights: Sequence[int], min_backlogs: Sequence[int], chunk_size: int
) -> list[int]:
    """Count the blocks scheduled per source, given the minimum backlog of each preceding chunk."""
    period = sum(weights)
    start = len(min_backlogs) * chunk_size
    scheduled_counts = _count_released_blocks(weights, start)
    latest_releases = sorted(
        ((scheduled_counts[i] - 1) * period // weight, i)
        for i, weight in enumerate(weights)
    )
    deadline_max_heap: list[tuple[int, int]] = []
    # Each unit of backlog growth since a slot means one block released since then is still pending.
    for slot in _find_backlog_crossings(
        weights, min_backlogs, chunk_size, sum(scheduled_counts) - start
    ):
        while latest_releases and latest_releases[-1][0] >= slot:
            _, source = latest_releases.pop()
            block_deadline = deadline(
                scheduled_counts[source] - 1, weights[source], period
            )
            heapq.heappush(deadline_max_heap, (-block_deadline, -source))
        scheduled_counts[-heapq.heappop(deadline_max_heap)[1]] -= 1
    return scheduled_counts


def _count_released_blocks(weights: Sequence[int], slot: int) -> list[int]:
    period = sum(weights)
    return [-(-weight * slot // period) for weight in weights]


def _find_backlog_crossings(
    weights: Sequence[int], min_backlogs: Sequence[int], chunk_size: int, level: int
) -> Iterator[int]:
    """For each value from `level` down to 1, yield the last slot where the backlog was below it."""
    for chunk_id in reversed(range(len(min_backlogs))):
        if min_backlogs[chunk_id] < level:
            for offset_from_end, backlog in enumerate(
                reversed(compute_backlogs(weights, chunk_id, chunk_size)), 1
            ):
                while backlog < level:
                    level -= 1
                    yield (chunk_id + 1) * chunk_size - offset_from_end
