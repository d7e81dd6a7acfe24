"""Column-level building blocks: each returns a Spark ``Column`` made of built-in expressions."""

from profileflow.functions import crypto, derive, payload, timestamps

__all__ = ["crypto", "derive", "payload", "timestamps"]
