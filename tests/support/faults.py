"""Fault injection helpers that fail a job at a chosen point."""

from pkgutil import resolve_name
from unittest.mock import patch


class Stopped(Exception):
    """Simulates the process being killed."""


def fail_before(target, predicate):
    """Patch ``target`` to raise ``Stopped`` instead of running when its positional arguments satisfy ``predicate``."""
    original = resolve_name(target)

    def wrapper(*args, **kwargs):
        if predicate(*args):
            raise Stopped(target)
        return original(*args, **kwargs)

    return patch(target, wrapper)


def fail_after(target, predicate=lambda *args: True):
    """Patch ``target`` to raise ``Stopped`` after running when its positional arguments satisfy ``predicate``."""
    original = resolve_name(target)

    def wrapper(*args, **kwargs):
        result = original(*args, **kwargs)
        if predicate(*args):
            raise Stopped(target)
        return result

    return patch(target, wrapper)
