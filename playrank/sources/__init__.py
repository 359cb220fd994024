"""Sources and sinks: the interaction export, guarded table writes and SQL views."""

__all__ = [
]
