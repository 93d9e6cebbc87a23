"""Fault injection helpers that simulate an application crash at a chosen point in a job."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

from trendlake.sources import files, staging


class SimulatedInterruption(Exception):
    """Raised when a test interrupts a job."""


@contextmanager
def interrupted_before_write(*numbers: int) -> Iterator[None]:
    """Fail the given table writes (numbered from 1) after their files are staged but before they are committed."""
    write_counter = count(1)
    original_swap_in = staging.swap_in

    def swap_or_fail(*args):
        if next(write_counter) in numbers:
            raise SimulatedInterruption("interrupted by the test")
        original_swap_in(*args)

    with patch.object(staging, "swap_in", swap_or_fail):
        yield


@contextmanager
def interrupted_after_each_write() -> Iterator[None]:
    """Fail immediately after each table write is committed."""
    original_swap_in = staging.swap_in

    def swap_and_fail(*args):
        original_swap_in(*args)
        raise SimulatedInterruption("interrupted by the test")

    with patch.object(staging, "swap_in", swap_and_fail):
        yield


@contextmanager
def interrupted_before_move(number: int) -> Iterator[None]:
    """Fail partway through a swap, just before the given file or directory move (numbered from 1)."""
    move_counter, original_move = count(1), files.move

    def move_or_fail(*args):
        if next(move_counter) == number:
            raise SimulatedInterruption("interrupted by the test")
        original_move(*args)

    with patch.object(files, "move", move_or_fail):
        yield


@contextmanager
def as_another_process() -> Iterator[None]:
    """Write table files with a different prefix, so they appear to come from another process."""
    with patch.object(staging, "_OWN_PREFIX", "part-earlier-"):
        yield
