"""Row hashes for change detection and surrogate keys."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import sha2, struct, substring, to_json

from laketier.functions.clock import JSON_TIMESTAMP_OPTIONS


def fingerprint(columns: Sequence[str]) -> Column:
    """Return the SHA-256 hash of the columns as 64 hex digits.

    The values are hashed as a JSON object. Unlike concatenation, this distinguishes null from an
    empty string and detects a value moving to an adjacent column.
    """
    return sha2(to_json(struct(*columns), JSON_TIMESTAMP_OPTIONS), 256)


def surrogate_key(key_columns: Sequence[str]) -> Column:
    """Return a 128-bit surrogate key for the record version identified by ``key_columns``.

    The key is deterministic, so a retried task or batch produces the same keys.
    """
    return substring(fingerprint(key_columns), 1, 32)
