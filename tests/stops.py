"""Fault injection that simulates a job crashing between file renames."""

from collections.abc import Callable
from itertools import count
from pathlib import Path

import pytest

from tillwatch.sources.files import Location


class _SimulatedCrash(Exception):
    """Raised to simulate a crash of the writer process."""


def completes_within_renames(
    job: Callable[[], object], max_renames: int, root_dir: Path
) -> bool:
    """Return whether ``job`` completes within ``max_renames`` renames under ``root_dir``.

    If it attempts another rename there, it is aborted with a simulated crash.
    """
    original_move = Location.move_to
    rename_counter = count()

    def move_or_crash(source: Location, target: Location) -> None:
        if (
            str(source).startswith(str(root_dir))
            and next(rename_counter) >= max_renames
        ):
            raise _SimulatedCrash
        original_move(source, target)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Location, "move_to", move_or_crash)
        try:
            job()
        except _SimulatedCrash:
            return False
    return True
