"""Hash-based pseudorandom values that are deterministic across task retries and repartitioning."""

from __future__ import annotations

from brandledger.functions.expressions import literal


def exponential_from_hash(hash_inputs: str) -> str:
    """Hash comma-separated SQL expressions to a positive, exponentially distributed value."""
    uniform = (
        f"(shiftrightunsigned(xxhash64({hash_inputs}), 12) + 0.5D) / {literal(2.0**52)}"
    )
    return f"(-ln({uniform}))"
