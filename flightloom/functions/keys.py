"""Hash-based keys that can be assigned without a lookup or a shuffle."""

from collections.abc import Sequence

MAX_BIGINT = 2**63 - 1


def surrogate_key(code: str) -> str:
    """Return the MD5 of a cleaned code (32 hex digits) as a dimension key, or null if the code is null."""
    return f"md5({code})"


def row_hash(columns: Sequence[str]) -> str:
    """Return a deterministic, uniformly distributed, non-negative 63-bit hash of the given columns.

    Spark's hash skips nulls, so null flags are also hashed to keep (null, 5) and (5, null) from colliding.
    """
    null_flags = [f"({column}) IS NULL" for column in columns]
    return f"(xxhash64({', '.join([*columns, *null_flags])}) & {MAX_BIGINT})"
