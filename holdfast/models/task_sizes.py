"""Task sizing for iterative estimators that scan the same data hundreds of times."""

from __future__ import annotations

import math

TASKS_PER_CORE = 2
# Approximate number of feature values that one core can cache in memory between iterations.
MAX_VALUES_PER_TASK = 40_000_000
# Boosters cache bin indices, which use half the memory of raw values.
MAX_BINS_PER_TASK = 2 * MAX_VALUES_PER_TASK
# Approximate size, in bins, of a booster's per-row state: label, weight, gradient and last three predictions.
STATE_BINS_PER_ROW = 50
# Every tree level is a Spark job in which each task sends one histogram per node and feature. Together these are the
# size of a few thousand binned rows regardless of feature count, so a task should process many times that number.
MIN_BOOSTED_ROWS = 25_000
# At this many rows per task, startup and histogram transfer overhead is negligible, even when fits compete for cores.
AMPLE_BOOSTED_ROWS = 200_000


def task_count(num_rows: int, num_cols: int, num_cores: int, min_rows: int) -> int:
    """Return a task count of a few per core, since every task sends a fixed-size summary on every iteration.

    The count is reduced if a task would get fewer than ``min_rows`` rows, and increased only to fit in memory.
    """
    parallelism = min(TASKS_PER_CORE * num_cores, num_rows // min_rows)
    return max(parallelism, math.ceil(num_rows * num_cols / MAX_VALUES_PER_TASK), 1)


def booster_task_count(
    num_rows: int, num_cols: int, num_cores: int, core_share: float = 1.0
) -> int:
    """Return a task count of one per allocated core, or more once there are enough rows to amortize the histograms.

    Each tree level blocks on its slowest task. If memory limits require more tasks than cores, the count is rounded
    up to a multiple of the core count.
    """
    base_tasks = min(math.ceil(num_cores * core_share), num_rows // MIN_BOOSTED_ROWS)
    num_tasks = max(
        base_tasks,
        min(num_cores, num_rows // AMPLE_BOOSTED_ROWS),
        math.ceil(num_rows * num_cols / MAX_BINS_PER_TASK),
        1,
    )
    return (
        num_tasks
        if num_tasks <= num_cores
        else math.ceil(num_tasks / num_cores) * num_cores
    )


def booster_memory_share(num_rows: int, num_cols: int, num_cores: int) -> float:
    """Estimate the memory a booster holds throughout training, as a fraction of the cores' total cache capacity."""
    return num_rows * (num_cols + STATE_BINS_PER_ROW) / (num_cores * MAX_BINS_PER_TASK)
