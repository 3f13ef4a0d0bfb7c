"""SQL expressions for id sets encoded as bitmaps of 64-bit words.

Source ids are mostly consecutive, so grouping by word instead of by id shuffles up to 64 times
fewer rows, and never more. The encoding is lossless for every bigint.
"""


def bitmap_word_index(id_: str) -> str:
    """Return the index of the bitmap word that contains the id."""
    return f"shiftright({id_}, 6)"


def bitmap_bit_mask(id_: str) -> str:
    """Return a mask with only the id's bit set."""
    return f"shiftleft(1L, CAST({id_} & 63 AS INT))"


def bitmap_to_ids(word_index: str, bits: str) -> str:
    """Decode the set bits into an array of ids in ascending order."""
    return f"transform(filter(sequence(0, 63), n -> getbit({bits}, n) = 1), n -> shiftleft({word_index}, 6) + n)"


def bits_above(word_index: str, bits: str, id_: str) -> str:
    """Clear the bits for ids less than or equal to ``id_``."""
    return f"""CASE
        WHEN {word_index} > {bitmap_word_index(id_)} THEN {bits}
        WHEN {word_index} = {bitmap_word_index(id_)} THEN {bits} & shiftleft(-2L, CAST({id_} & 63 AS INT))
        ELSE 0L
    END"""
