"""File-based leases for mutual exclusion across processes and machines that share only a folder.

A run acquires the lease by atomically creating the next numbered file. It renews that file with a
heartbeat and marks it as released on exit, so a crashed run blocks others only until its lease
expires. Lease files are never deleted.
"""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from barsieve.sources.files import (
    get_file_age_seconds,
    try_create_marker,
    list_folder,
    path_exists,
    touch,
)

LEASE_SETTING = "spark.barsieve.leaseSeconds"
DEFAULT_LEASE_SECONDS = 120
RENEWALS_PER_LEASE = 6


class LeaseHeldError(RuntimeError):
    """Another run holds the lease."""


class LeaseLostError(RuntimeError):
    """The lease expired while this run was stalled, and another run has acquired it."""


@contextmanager
def lease(spark: SparkSession, folder: str) -> Iterator[Callable[[], None]]:
    """Acquire the lease in `folder`, or raise `LeaseHeldError` immediately.

    Yields an ownership check to call before any step that must not overlap with the next holder.
    """
    ttl_seconds = float(spark.conf.get(LEASE_SETTING, str(DEFAULT_LEASE_SECONDS)))
    last_number = _get_last_sequence_number(spark, folder)
    previous_path, lease_path, next_path = (
        _sequence_path(folder, last_number + i) for i in range(3)
    )
    is_held = last_number and not path_exists(spark, f"{previous_path}.released")
    if (
        is_held and get_file_age_seconds(spark, previous_path) < ttl_seconds
    ) or not try_create_marker(spark, lease_path):
        raise LeaseHeldError(f"another run holds the lease in {folder}")
    stop_event = threading.Event()

    def renew_lease() -> None:
        while not stop_event.wait(ttl_seconds / RENEWALS_PER_LEASE):
            touch(spark, lease_path)

    def check_ownership() -> None:
        if path_exists(spark, next_path):
            raise LeaseLostError(f"another run has taken over the lease in {folder}")

    threading.Thread(target=renew_lease, daemon=True).start()
    try:
        yield check_ownership
    finally:
        stop_event.set()
        try_create_marker(spark, f"{lease_path}.released")


def allocate_sequence_number(spark: SparkSession, folder: str) -> int:
    """Allocate the next sequence number in `folder`, starting at 1 and unique across callers."""
    number = _get_last_sequence_number(spark, folder) + 1
    while not try_create_marker(spark, _sequence_path(folder, number)):
        number += 1
    return number


def _get_last_sequence_number(spark: SparkSession, folder: str) -> int:
    return max(
        (int(name) for name in list_folder(spark, folder) if name.isdigit()), default=0
    )


def _sequence_path(folder: str, number: int) -> str:
    return f"{folder}/{number:08d}"
