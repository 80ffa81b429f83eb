"""Intermediate tables in the folder that all executors share."""

from tessera.session import stored

__all__ = ["stored"]
