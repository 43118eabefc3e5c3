"""Readers for every supported source kind, and the result sinks."""

__all__ = []
