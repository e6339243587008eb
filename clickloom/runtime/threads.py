"""Submit independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor, as_completed

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently[Item, Result](
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int,
) -> Iterator[tuple[Item, Result]]:
    """Run ``job`` on each item in ``at_once`` threads, yielding (item, result) as jobs complete.

    A failed job doesn't cancel the others; the first exception is raised after all have finished.
    """
    pool, errors = ThreadPoolExecutor(at_once), []
    try:
        futures = {
            pool.submit(inheritable_thread_target(spark)(job), item): item
            for item in items
        }
        for future in as_completed(futures):
            item = futures.pop(future)
            if error := future.exception():
                errors.append(error)
            else:
                yield item, future.result()
    finally:
        pool.shutdown(cancel_futures=True)
    if errors:
        raise errors[0]
