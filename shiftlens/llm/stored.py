"""Intermediate tables on the shared checkpoint folder."""

from shiftlens.session import write_aside

__all__ = ["write_aside"]
