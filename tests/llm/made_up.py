"""Small synthetic corpora for the tests."""

import random
from collections import Counter

import pyarrow as pa

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "row_key",
    "size",
    "kept",
    "data",
    "key",
    "salt",
    "document",
    "score",
    "row",
    "repeat",
    "shard",
    "a.b c",
)


def generate_text(seed, n_words, vocab_size=3000):
    """Generate sentences of synthetic words with a skewed frequency distribution."""
    rng, words = random.Random(seed), []
    for _ in range(n_words):
        word_id = int(vocab_size ** rng.random())
        word = "".join(
            ("ka", "lo", "mi", "te", "ru", "sé", "no")[int(digit) % 7]
            for digit in str(word_id)
        )
        word = word.capitalize() if not words or words[-1].endswith(".") else word
        words.append(word + "x" * (word_id % 3) + rng.choice([""] * 10 + [",", "."]))
    return " ".join(words).rstrip(",.") + "."


def replace_random_words(text, seed, n_edits):
    """Return the text with ``n_edits`` randomly chosen words replaced by new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


def make_edge_case_rows():
    """Return rows covering nulls in every column, empty, blank and very long texts, and duplicate rows and IDs."""
    duplicate_text = generate_text("twice", 120)
    shared_text = generate_text("shared", 90)
    return [
        (9001, None, None, None),
        (9002, "", "en", "web"),
        (9003, " \t\r\n\x0b\x0c", "en", None),
        (None, generate_text("no id", 50), None, "web"),
        (None, shared_text, "en", "web"),
        (9004, shared_text, "de", "books"),
        (9005, duplicate_text, "en", "web"),
        (9005, duplicate_text, "en", "web"),
        (9006, generate_text("one id", 40), "en", ""),
        (9006, generate_text("two texts", 40), "en", "Ünï"),
        (9007, generate_text("long", 40_000), "en", "books"),
        (9008, "one", "en", "web"),
        (9009, "ONE", "en", "web"),
        (9010, "É é 😀 \x00 İ ß", "fr", "web"),
        (-(2**63), "é é 😀 \x00 İ ß", "fr", "web"),
        (None, None, None, None),
    ]


def numbered(texts, source="web", first=0):
    return [(doc_id, text, "en", source) for doc_id, text in enumerate(texts, first)]


def table(rows):
    return pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)


def make_documents_df(spark, rows, partitions=3):
    """Build a documents DataFrame with extra columns whose names collide with the operators' internal columns."""
    arrow_table = table(rows)
    for name in CONFLICTING_COLUMNS:
        arrow_table = arrow_table.append_column(
            name, pa.array([name] * len(arrow_table), pa.string())
        )
    return spark.createDataFrame(arrow_table).repartition(partitions)


def counted(rows):
    """Return the rows of a DataFrame or list as a multiset."""
    return Counter(map(tuple, rows if isinstance(rows, list) else rows.collect()))
