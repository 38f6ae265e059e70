"""Two string-to-number encoders, both defined as a fold over all of a string's UTF-16 code units.

The fold is a higher-order function, which Spark interprets character by character. However, nearly all times and
categories are short ASCII strings that fit in a few 64-bit words. The ``_of_words`` variants compute the same codes
from those words with arithmetic that supports codegen, in half the time.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hash parameters: the left and right shift of each step, and the final modulus.
HASH_SHIFTS = (5, 27)
HASH_MODULUS = 2147483647

WORD_BYTES = 8


def hash_code(text: str, modulus: int = HASH_MODULUS) -> Column:
    """Compute a signed 32-bit shift-XOR hash, reduced by ``modulus`` with its sign preserved.

    The hash does not preserve time order and has collisions: the 86,400 times of a day map to 41,040 codes.
    """
    hash_sql = _fold_code_units_sql(
        text, "0", lambda acc, unit: f"{_shift_xor_sql(acc)} ^ {unit}"
    )
    return F.expr(f"{hash_sql} % {modulus}")


def byte_sum(text: str) -> Column:
    """Sum the low byte of each code unit, interpreted as signed. Anagrams collide."""
    return F.expr(
        _fold_code_units_sql(
            text,
            "0L",
            lambda acc, unit: f"{acc} + shiftright(shiftleft({unit}, 24), 24)",
        )
    )


def fits_words(text: str, n_words: int) -> Column:
    """Check whether the string is ASCII and fits in ``n_words`` 64-bit words."""
    return F.expr(
        f"octet_length({text}) = least(length({text}), {n_words * WORD_BYTES})"
    )


def extract_word(text: str, index: int) -> Column:
    """Return the string's 8-byte word at ``index`` as a big-endian integer, or 0 if past the end."""
    offset = index * WORD_BYTES
    word_sql = f"bigint(conv(hex(substr(binary({text}), {offset + 1}, {WORD_BYTES})), 16, -10))"
    return F.expr(f"if(octet_length({text}) > {offset}, {word_sql}, 0L)")


def hash_code_of_words(words: Sequence[str]) -> Column:
    """Compute ``hash_code`` for a string packed into a single word.

    XOR lets each character's contribution be computed independently: it shifts left five bits per subsequent
    character. Only characters followed by six or more others reach the high bits and need the full shift-XOR step.
    """
    [word] = words
    shifted = [
        f"shiftleft(int(shiftright({word}, {8 * n}) & 127), {5 * min(n, 5)})"
        for n in range(WORD_BYTES)
    ]
    wrapped_sql = _shift_xor_sql(f"{shifted[6]} ^ {_shift_xor_sql(shifted[7])}")
    return F.expr(f"({' ^ '.join([*shifted[:6], wrapped_sql])}) % {HASH_MODULUS}")


def byte_sum_of_words(words: Sequence[str]) -> Column:
    """Compute ``byte_sum`` from a few packed words. Bytes accumulate in four 16-bit lanes, which the modulo sums."""
    mask = f"{0x00FF_00FF_00FF_00FF}L"
    lanes_sql = " + ".join(
        f"({word} & {mask}) + (shiftright({word}, 8) & {mask})" for word in words
    )
    return F.expr(f"({lanes_sql}) % {2**16 - 1}")


def _shift_xor_sql(code: str) -> str:
    return f"shiftleft({code}, {HASH_SHIFTS[0]}) ^ shiftright({code}, {HASH_SHIFTS[1]})"


def _fold_code_units_sql(
    text: str, initial_value: str, merge: Callable[[str, str], str]
) -> str:
    """Return SQL folding over UTF-16 code units. Spark yields code points, so split those above U+FFFF into surrogates."""
    high = f"({0xD7C0} + shiftright(point, 10))"
    low = f"({0xDC00} + (point & {0x3FF}))"
    return f"""aggregate(transform(split({text}, ''), letter -> ascii(letter)), {initial_value}, (acc, point) ->
                         if(point <= {0xFFFF}, {merge("acc", "point")}, {merge(merge("acc", high), low)}))"""
