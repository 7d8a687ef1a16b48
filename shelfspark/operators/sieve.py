"""Join wide rows to a materialised key table while shuffling as few rows as possible.

A small key table is broadcast. A larger one is used to build a fixed-size blocked Bloom filter (Putze et al., 2007),
and only rows that pass the filter are shuffled for the exact join. A table that would saturate the filter is joined
directly. All three strategies return the same rows.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.operators.skew import salted_join
from shelfspark.operators.tables import unique_column_name
from shelfspark.storage.sizes import apply_join_hint, is_broadcastable

# Number of 64-bit words in the Bloom filter. This bounds its broadcast size regardless of the number of keys.
SIEVE_WORDS = 1 << 20
BITS_PER_KEY = 3
# Above this many keys per word, the false positive rate reaches about 50%.
MAX_KEYS_PER_BLOOM_WORD = 32


def bloom_filter_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    *,
    broadcast: bool = True,
    size: int | None = None,
) -> DataFrame:
    """Perform an ``inner``, ``left_semi`` or ``left_anti`` join on the column ``key``. Null keys never match.

    The anti join may scan ``rows`` twice: once for rows that pass the Bloom filter and once for the rest. Disable
    ``broadcast`` if ``lookup`` is known to have many rows, even if it is small on disk. Pass its row count as
    ``size`` to avoid an extra scan.
    """
    if how not in ("inner", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join cannot be sieved")

    def exact_join(candidates: DataFrame) -> DataFrame:
        # Rows that share a key may be identical, so salt by input partition id.
        return salted_join(
            candidates,
            apply_join_hint(lookup, broadcast),
            key,
            how,
            by="spark_partition_id()",
        )

    if broadcast and is_broadcastable(lookup):
        return rows.join(F.broadcast(lookup), key, how)
    if (
        lookup.count() if size is None else size
    ) > SIEVE_WORDS * MAX_KEYS_PER_BLOOM_WORD:
        return exact_join(rows)
    word_index, mask = _word_index_and_mask(key)
    word_column = unique_column_name(rows, "word")
    bits_column = unique_column_name(rows, "bits")
    bloom_filter = F.broadcast(
        lookup.groupBy(word_index.alias(word_column)).agg(
            F.bit_or(mask).alias(bits_column)
        )
    )
    might_contain = (word_index == F.col(word_column)) & (
        F.col(bits_column).bitwiseAND(mask) == mask
    )
    joined = exact_join(rows.join(bloom_filter, might_contain, "left_semi"))
    return (
        joined.unionByName(rows.join(bloom_filter, might_contain, "left_anti"))
        if how == "left_anti"
        else joined
    )


def _word_index_and_mask(key: str) -> tuple[Column, Column]:
    """Return a key's Bloom filter word index and the bit mask it sets in that word."""
    bits = (
        F.expr(f"shiftleft(1L, int(xxhash64({key}, {hash_index}) & 63))")
        for hash_index in range(BITS_PER_KEY)
    )
    return F.pmod(F.xxhash64(key), F.lit(SIEVE_WORDS)), reduce(
        lambda mask, bit: mask.bitwiseOR(bit), bits
    )
