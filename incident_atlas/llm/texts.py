"""SQL expressions over the ``text`` column."""

from string import ascii_lowercase, ascii_uppercase

TEXT = "coalesce(string(text), '')"
TEXT_BYTES = f"binary({TEXT})"
# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"r'[^\x20\x09-\x0D]+'"


def lower_ascii(text: str) -> str:
    """Return SQL that lowercases only A-Z. Pure ASCII text uses ``lower``, which is much faster than ``translate``."""
    translated = f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"
    return f"if(length({text}) = octet_length({text}), lower({text}), {translated})"


def truncate_words(text: str, max_words: str) -> str:
    """Return SQL that truncates ``text`` after ``max_words`` words, preserving whitespace."""
    return (
        rf"array_join(slice(split({text}, r'(?<=\S)(?=\s)'), 1, int({max_words})), '')"
    )
