"""Submit independent Spark jobs side by side, so that small ones don't leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Collection
from concurrent.futures import Future, ThreadPoolExecutor
from functools import partial, wraps
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def run_concurrently(spark: SparkSession, *tasks: Callable[[], Any]) -> list[Any]:
    """Call a handful of tasks, each from its own thread, and return their results in order.

    A failure is raised only after every call has ended, so nothing is still writing when the
    caller cleans up. The threads inherit the caller's job group and can be cancelled with it.
    """
    with ThreadPoolExecutor(max_workers=max(len(tasks), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
    return [future.result() for future in futures]


def parallel_map(
    spark: SparkSession, work: Callable[[Item], Result], items: Collection[Item]
) -> dict[Item, Result]:
    """Map each item to the result of `work` for it, computed `side_by_side`."""
    return dict(
        zip(items, run_concurrently(spark, *(partial(work, item) for item in items)))
    )


def once(outcomes: dict[str, Any], key: str, compute: Callable[[], Result]) -> Result:
    """Compute the outcome for a key a single time, even if several threads ask together or it fails."""
    mine: Future[Result] = Future()
    shared = outcomes.setdefault(key, mine)
    if shared is mine:
        try:
            mine.set_result(compute())
        except BaseException as error:
            mine.set_exception(error)
    return shared.result()


def shared_property(compute: Callable[[Any], Result]) -> property:
    """A property that is computed `once` per instance."""

    @wraps(compute)
    def outcome(instance: Any) -> Result:
        return once(
            vars(instance),
            f"_outcome_of_{compute.__name__}",
            partial(compute, instance),
        )

    return property(outcome)
