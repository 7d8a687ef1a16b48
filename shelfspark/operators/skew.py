"""Joins and rankings that stay parallel under key skew."""

import math
from collections.abc import Callable, Sequence
from copy import copy
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.operators.tables import unique_column_name
from shelfspark.storage.scratch import materialise
from shelfspark.storage.sizes import broadcast_if_small, is_broadcastable

RANKING_SHARDS = 256
# Target rows per salt. A key with more rows than this is treated as hot.
ROWS_PER_SALT = 1_000_000
# Approximate number of rows sampled per salt when detecting hot keys.
SAMPLED_PER_SALT = 100
# Maximum hot keys inlined in a query plan. The rest are joined unsalted and split by adaptive query execution (AQE).
MAX_SALTED_KEYS = 1000


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: str | Sequence[str],
    how: str = "left",
    *,
    spread_nulls_by: str | None = None,
) -> DataFrame:
    """Join to a lookup table of any size with few rows per key, allowing AQE to split skewed partitions.

    AQE splits a skewed join partition only if both inputs come directly from a shuffle and no downstream step relies
    on the join's partitioning. It silently skips the split when the lookup was itself grouped by the key, or when the
    next join uses the same key. A synthetic extra join key forces dedicated shuffles for this join in every plan.

    Null keys never match. If they are common, set ``spread_nulls_by`` to a column to distribute those rows by.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    # One bit is enough, and adds negligible overhead to a compressed shuffle.
    left_route = route = f"{_key_hash_sql(rows, keys)} & 1"
    if spread_nulls_by:
        left_route = f"if({' OR '.join(f'{key} IS NULL' for key in keys)}, hash({spread_nulls_by}), {route})"
    route_column = unique_column_name(rows, "_route")
    routed = rows.selectExpr("*", f"{left_route} AS {route_column}")
    return routed.join(
        lookup.selectExpr("*", f"{route} AS {route_column}"), [*keys, route_column], how
    ).drop(route_column)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: str | Sequence[str],
    how: str = "left",
    *,
    by: str,
) -> DataFrame:
    """Perform a :func:`lookup_join` that salts hot and null keys using the SQL expression ``by``.

    AQE detects skew by compressed size, so it misses hot keys whose rows compress well. This join uses row counts
    instead, and replicates the lookup rows for each hot key once per salt. ``by`` should vary among a key's rows, and
    must be deterministic across task retries.

    Counting requires an extra scan of the keys in ``rows``, so this suits input read directly from a stored table; for
    consecutive joins, see :class:`JoinChain`. Counting is skipped if either side is small. The counts only affect the
    query plan: the result is the same as a plain join.
    """
    return JoinChain(rows, by).join(lookup, keys, how).rows


class JoinChain:
    """A sequence of salted joins in which later joins use keys added by earlier ones.

    A title can be a hot key even if none of its copies is, and counting rows before each join would recompute all
    upstream joins. Instead, the input is sampled once and the same steps are applied to the sample to predict the hot
    keys at each join. The lookups are only scanned for the sampled keys.
    """

    def __init__(self, rows: DataFrame, by: str):
        self.rows = rows
        self._by = by
        fraction = min(SAMPLED_PER_SALT / ROWS_PER_SALT, 1.0)
        self._sample = (
            None if is_broadcastable(rows) else lambda: rows.sample(fraction, seed=0)
        )

    def join(
        self, lookup: DataFrame, keys: str | Sequence[str], how: str = "left"
    ) -> "JoinChain":
        """Return a new chain with a :func:`salted_join` to ``lookup`` applied."""
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(
                f"a {how} join would return the lookup's rows once per salt"
            )
        keys = [keys] if isinstance(keys, str) else list(keys)
        key_hash = _key_hash_sql(self.rows, keys)
        hot = (
            _hot_key_salt_counts(self._sample(), key_hash)
            if self._sample and not is_broadcastable(lookup)
            else {}
        )

        def join_sample(sample: DataFrame) -> DataFrame:
            stored = materialise(sample, "key-sample")
            return stored.join(
                lookup.join(broadcast_if_small(stored.select(keys)), keys, "left_semi"),
                keys,
                how,
            )

        return self._next(
            _salted_join(self.rows, lookup, keys, how, self._by, hot), join_sample
        )

    def transform(self, step: Callable[[DataFrame], DataFrame]) -> "JoinChain":
        """Return a new chain with a row-wise transformation applied."""
        return self._next(step(self.rows), step)

    def with_stored_sample(self) -> "JoinChain":
        """Return a new chain that materialises its sample on first use, so reusing it does not rescan the input."""
        return self._next(self.rows, lambda sample: materialise(sample, "key-sample"))

    def is_uneven(self, *keys: str) -> bool:
        """Return whether the sample is skewed: a key's duplicates exceed the average rows per shuffle partition."""
        if not self._sample:
            return False
        num_partitions = int(
            self.rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        counts = self._sample().groupBy(*keys).count()
        return bool(
            counts.select(F.max("count") - 1 > F.sum("count") / num_partitions).first()[
                0
            ]
        )

    def _next(
        self, rows: DataFrame, step: Callable[[DataFrame], DataFrame]
    ) -> "JoinChain":
        """Return a new chain over ``rows``, deferring ``step`` on the sample until a later join needs it."""
        next_chain = copy(self)
        next_chain.rows, next_chain._sample = rows, self._sample and cache(
            lambda: step(self._sample())
        )
        return next_chain


def _salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str,
    by: str,
    hot: dict[int, int],
) -> DataFrame:
    if not hot:
        return lookup_join(rows, lookup, keys, how, spread_nulls_by=by)
    key_hash = _key_hash_sql(rows, keys)
    entries = ", ".join(f"{key}, {count}" for key, count in hot.items())
    salt_count_sql = (
        f"if({key_hash} IN ({', '.join(map(str, hot))}), map({entries})[{key_hash}], 1)"
    )
    salt_column = unique_column_name(rows, "_salt")
    salted_rows = rows.selectExpr(
        "*", f"int(pmod(xxhash64({by}), {salt_count_sql})) AS {salt_column}"
    )
    replicated_lookup = lookup.selectExpr(
        "*", f"explode(sequence(0, {salt_count_sql} - 1)) AS {salt_column}"
    )
    return lookup_join(salted_rows, replicated_lookup, [*keys, salt_column], how).drop(
        salt_column
    )


def _key_hash_sql(rows: DataFrame, keys: Sequence[str]) -> str:
    """Build SQL for a key hash that is the same on both sides of a join, even if their integer types differ."""
    types = dict(rows.dtypes)
    return f"hash({', '.join(f'try_cast({key} AS {types[key]})' for key in keys)})"


def _hot_key_salt_counts(sample: DataFrame, key_hash: str) -> dict[int, int]:
    """Map each hot key's hash to its number of salts, most frequent key first."""
    counts = (
        sample.selectExpr(f"{key_hash} AS key")
        .groupBy("key")
        .count()
        .filter(F.col("count") > SAMPLED_PER_SALT)
    )
    hot_keys = counts.orderBy(F.desc("count"), "key").take(MAX_SALTED_KEYS)
    return {key: math.ceil(count / SAMPLED_PER_SALT) for key, count in hot_keys}


def top_n_per_group(
    rows: DataFrame, group: str, order: Sequence[Column], count: int, *, unique_key: str
) -> DataFrame:
    """Return the top ``count`` rows of each group, ranked from 1 in the column ``place``.

    Each group is first ranked in shards by ``unique_key``, so the final ranking reads at most ``count`` rows per shard.
    """

    def take_top_n(candidates: DataFrame, *partition_columns: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_columns).orderBy(*order)
        )
        return candidates.withColumn("place", row_number).filter(f"place <= {count:d}")

    sharded = rows.selectExpr(
        "*", f"pmod(xxhash64({unique_key}), {RANKING_SHARDS}) AS _shard"
    )
    return take_top_n(take_top_n(sharded, group, "_shard").drop("_shard"), group)
