"""The place of a user in a visitor bitmap of fixed size."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The bitmap's size in bits, and the multiplier of the hash that maps ids into it.
BITMAP_BITS = 2**29
HASH_BASE = 12

_MAX_ID_LENGTH = len(str(-(2**63)))


def bitmap_position(user_id: Column, bits: int = BITMAP_BITS) -> Column:
    """The id's decimal characters read as the digits of a base-12 number, modulo ``bits``.

    Ids of up to seven digits never share a position in the default bitmap. The polynomial is
    written out term by term because a fold over the characters would leave generated code.
    """
    characters = F.reverse(user_id.cast("string"))
    terms = [
        F.ascii(F.substring(characters, place + 1, 1)).cast("bigint")
        * pow(HASH_BASE, place, bits)
        for place in range(_MAX_ID_LENGTH)
    ]
    return sum(terms[1:], terms[0]) % bits
