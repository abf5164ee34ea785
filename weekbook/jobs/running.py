"""Helpers for running independent job steps concurrently and making long jobs resumable."""

import logging
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession
from pyspark.sql.functions import bit_xor, count, xxhash64

from weekbook.sources import files

log = logging.getLogger(__name__)

MAX_CONCURRENT_STEPS = 8

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, steps: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run independent steps in a thread pool so that a small write does not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(step))
            for name, step in steps.items()
        }
    return {name: future.result() for name, future in futures.items()}


def fingerprint_paths(spark: SparkSession, paths: Sequence[str]) -> str:
    """Return a fingerprint that changes when any file under ``paths`` changes. Only file metadata is read."""
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    file_count, digest = listing.agg(
        count("*"), bit_xor(xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{file_count} files, digest {digest}"


def run_stages(
    spark: SparkSession,
    stages: Mapping[str, Callable[[], object]],
    progress_file: str,
    input_fingerprint: str,
) -> None:
    """Run the stages in order, skipping those completed by an earlier run with the same ``input_fingerprint``.

    Each stage must overwrite its outputs so that it is safe to rerun after a failure.
    """
    progress = files.read_text(spark, progress_file).splitlines()
    if progress[:1] != [input_fingerprint]:
        progress = [input_fingerprint]
        files.write_text(spark, progress_file, input_fingerprint)
    for name, stage in stages.items():
        if name in progress:
            log.info("stage %s is already finished", name)
            continue
        log.info("stage %s starts", name)
        stage()
        progress.append(name)
        files.write_text(spark, progress_file, "\n".join(progress))
