"""Fault injection helpers that interrupt a job between writes."""

import itertools

from skyledger.storage.extract import Extract
from skyledger.storage.table import Table


class Interrupted(Exception):
    """Raised to simulate a job interruption."""


def interrupt_after(monkeypatch, max_publishes: int) -> None:
    """Allow ``max_publishes`` table or extract publishes, then raise ``Interrupted`` on the rest."""
    call_counter = itertools.count()

    def inject_failure(publish):
        def wrapper(*args, **kwargs):
            if next(call_counter) >= max_publishes:
                raise Interrupted
            publish(*args, **kwargs)

        return wrapper

    monkeypatch.setattr(Table, "publish", inject_failure(Table.publish))
    monkeypatch.setattr(Extract, "replace", inject_failure(Extract.replace))
