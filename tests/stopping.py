"""Fault injection that crashes a job after its rows are written but before they are published."""

from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

from runrate.storage.files import Folder


class Stopped(Exception):
    """Raised to simulate a killed process."""


@contextmanager
def stop_before_publishing(after: int):
    """Allow the first `after` publish attempts, then raise Stopped on every later one."""
    create_text = Folder.create_text
    attempts = count()

    def create_text_or_crash(folder, name, text):
        if next(attempts) >= after:
            raise Stopped("stopped by the test")
        create_text(folder, name, text)

    with patch.object(Folder, "create_text", create_text_or_crash):
        yield
