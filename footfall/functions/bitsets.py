"""Integer bitsets stored as rows of 64-bit words. Group by `word_index` and aggregate `bit_mask` with `bit_or`."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_BITS = 64


def word_index(number: Column | str) -> Column:
    """Return the index of the word that contains the number's bit."""
    return F.shiftright(number, 6)


def bit_mask(number: Column | str) -> Column:
    """Return a 64-bit mask with only the number's bit set."""
    return F.call_function(
        "shiftleft",
        F.lit(1).cast("bigint"),
        F.pmod(number, F.lit(WORD_BITS)).cast("int"),
    )


def has_bit(word: Column | str, number: Column | str) -> Column:
    """Check whether the number's bit is set in `word`. A null word is treated as 0."""
    return F.coalesce(word, F.lit(0)).bitwiseAND(bit_mask(number)) != 0
