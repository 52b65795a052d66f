"""A many-to-one join that handles data skew by salting hot keys."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendframe.frames import can_broadcast, estimate_input_bytes
from lendframe.session import get_shuffle_partitions

# Number of keys returned by the top-k sketch. Any other key accounts for less than 0.1% of the rows.
MAX_HOT_KEYS = 1000

# A key is hot if it exceeds this fraction of an average task's rows. It is then split into salt buckets of that size.
SALT_BUCKET_TASK_FRACTION = 0.25


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    row_id: str,
    hot_keys_of: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts`` to a ``lookup`` with one or a few rows per key; ``how`` is inner, left, left_semi or left_anti.

    The lookup is broadcast if its input is within the broadcast threshold. Otherwise hot keys, such as a dealer
    account, are salted by ``row_id``, and only their lookup rows are replicated. Adaptive query execution is not
    enough on its own: it does not split a skewed join that reads directly from an aggregation.

    Hot keys are detected in ``facts``. If that is expensive to compute, pass a cheaper table as ``hot_keys_of``.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if can_broadcast(lookup):
        return facts.join(F.broadcast(lookup), join_keys, how)

    # Equal keys produce the same hash only if they have the same type on both sides.
    typed_keys = [
        f"try_cast({name} AS {dtype})"
        for name, dtype in facts.select(*join_keys).dtypes
    ]
    key_hash = f"xxhash64({', '.join(typed_keys)})"
    salt_buckets = _estimate_salt_buckets(
        facts if hot_keys_of is None else hot_keys_of, key_hash
    )
    if not salt_buckets:
        return facts.join(lookup, join_keys, how)

    # Spark map lookups are linear, so check set membership first to skip the lookup for non-hot keys.
    map_entries = ", ".join(
        f"{hash_value}L, {count}" for hash_value, count in salt_buckets.items()
    )
    num_buckets_sql = f"IF({key_hash} IN ({', '.join(map(str, salt_buckets))}), map({map_entries})[{key_hash}], 1)"
    salted_facts = facts.withColumn(
        "salt", F.expr(f"pmod(hash({row_id}), {num_buckets_sql})")
    )
    replicated_lookup = lookup.withColumn(
        "salt", F.expr(f"explode(sequence(0, {num_buckets_sql} - 1))")
    )
    return salted_facts.join(replicated_lookup, [*join_keys, "salt"], how).drop("salt")


def is_hot_key(df: DataFrame, key: str) -> Column:
    """Return a non-null boolean column that flags keys with too many rows in ``df`` for a single task."""
    # Use the same hash expression as ``lookup_join`` so that both share one cached key scan.
    key_hash = f"xxhash64(try_cast({key} AS {dict(df.dtypes)[key]}))"
    return F.expr(key_hash).isin(list(_estimate_salt_buckets(df, key_hash)))


@dataclass(frozen=True)
class _KeyScan:
    """Cache key for a scan of key hashes, compared by query plan, input size and task count."""

    hashes: DataFrame = field(compare=False)
    plan: int
    size: int
    tasks: int


def _estimate_salt_buckets(df: DataFrame, key_hash: str) -> dict[int, int]:
    """Estimate the salt bucket count per hot key. Stale or inexact estimates affect load balance, not correctness."""
    hashes = df.selectExpr(f"{key_hash} AS key")
    scan = _KeyScan(
        hashes,
        hashes.semanticHash(),
        estimate_input_bytes(df),
        get_shuffle_partitions(df.sparkSession),
    )
    return _scan_for_pieces(scan)


@lru_cache(maxsize=64)
def _scan_for_pieces(scan: _KeyScan) -> dict[int, int]:
    total_rows, top_keys = scan.hashes.selectExpr(
        "count(*)", f"approx_top_k(key, {MAX_HOT_KEYS})"
    ).first()
    bucket_size = max(SALT_BUCKET_TASK_FRACTION * total_rows / scan.tasks, 1)
    return {
        hash_value: math.ceil(count / bucket_size)
        for hash_value, count in top_keys
        if count > bucket_size
    }
