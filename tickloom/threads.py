"""Run independent Spark jobs concurrently to use cores that would otherwise be idle."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, jobs: Sequence[Callable]) -> list:
    """Run ``jobs`` concurrently and return their results in input order.

    If a job fails, its exception is raised only after all jobs have finished.
    """
    first_job, *other_jobs = jobs
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job)) for job in other_jobs
        ]
        return [first_job(), *(future.result() for future in futures)]
