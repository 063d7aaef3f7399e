"""A Bloom filter built from Spark expressions, for prefiltering a large table before a join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Cap the filter at this many 64-bit words so it can always be broadcast. With three bits per
# member, the false positive rate is about 1% at 20 million members.
_NUM_BITSET_WORDS = 1 << 22


def bloom_split(
    df: DataFrame, members_df: DataFrame, key_hash: Column
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into possible members and definite non-members by the 64-bit `key_hash`."""
    word_index = F.shiftright(key_hash, 18).bitwiseAND(_NUM_BITSET_WORDS - 1)
    one = F.lit(1).cast("bigint")
    bit_offsets = (F.shiftright(key_hash, shift).bitwiseAND(63) for shift in (0, 6, 12))
    bit1, bit2, bit3 = (
        F.call_function("shiftleft", one, offset) for offset in bit_offsets
    )
    mask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    bitset_df = F.broadcast(
        members_df.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    might_contain = (F.col("_word") == word_index) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return df.join(bitset_df, might_contain, "left_semi"), df.join(
        bitset_df, might_contain, "left_anti"
    )
