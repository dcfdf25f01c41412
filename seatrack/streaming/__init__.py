"""Structured Streaming loader for arriving report archives."""

__all__ = []
