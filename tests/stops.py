"""Fault injection helpers that simulate a node failure at a chosen point in a job."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from fnmatch import fnmatch
from unittest import mock


class Stop(Exception):
    pass


@contextmanager
def stopping_at(
    owner: object, name: str, when: Callable[..., bool] | None = None
) -> Iterator[None]:
    """Patch ``owner.name`` to raise :class:`Stop` on calls matching ``when`` (default: all)."""
    original = getattr(owner, name)

    def raise_or_delegate(*args, **kwargs):
        if when is None or when(*args, **kwargs):
            raise Stop(name)
        return original(*args, **kwargs)

    with mock.patch.object(owner, name, raise_or_delegate):
        yield


def match_commit_marker_write(table: str, load_no: int) -> Callable[..., bool]:
    """Return a predicate matching the ``files.write_text`` call that commits this table load."""
    return lambda spark, path, *args: fnmatch(
        path, f"*/{table}/_loads/*/{load_no:010}.json"
    )
