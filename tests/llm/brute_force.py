"""Brute-force reference implementations of the corpus operators in plain Python."""

import re
from collections import Counter
from itertools import combinations, groupby


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def build_shingles(text, width):
    words = split_words(lower(text))
    return (
        {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))}
        if words
        else set()
    )


def near_copies(rows, width, threshold_pct=80):
    """Group near-duplicates by Jaccard similarity and return ``(doc_id, n_shingles, component_id)`` for each row."""
    shingle_sets = [build_shingles(row[1], width) for row in rows]
    components = [{member} for member in range(len(rows))]
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if (
            components[i] is not components[j]
            and left
            and 100 * (n_shared := len(left & right))
            >= threshold_pct * (len(left) + len(right) - n_shared)
        ):
            components[i] |= components[j]
            for member in components[j]:
                components[member] = components[i]
    member_ids = [
        [rows[member][0] for member in component if rows[member][0] is not None]
        for component in components
    ]
    return [
        (row[0], len(shingles), min(ids, default=None))
        for row, shingles, ids in zip(rows, shingle_sets, member_ids)
    ]


def without_repeats(rows, min_length):
    """Remove repeated substrings and return ``doc_id``, the removed spans and the remaining bytes for each row."""
    texts = [(row[1] or "").encode() for row in rows]
    ngram_counts = Counter(
        text[i : i + min_length]
        for text in texts
        for i in range(len(text) - min_length + 1)
    )
    results = []
    for row, text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for i in range(len(text) - min_length + 1):
            if ngram_counts[text[i : i + min_length]] > 1:
                removal_mask[i : i + min_length] = b"x" * min_length
        spans = tuple(match.span() for match in re.finditer(b"x+", removal_mask))
        results.append(
            (
                row[0],
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(text, removal_mask)
                    if not is_removed
                ),
            )
        )
    return results


def text_counts(text):
    """Return ``(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)`` for the text."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def find_strict_pii_spans(text):
    """Return ``(kind, start, end)`` for each PII span that matches a strict pattern and passes validation."""

    def extract_digits(value):
        return [int(char) for char in value if char.isdigit()]

    def passes_luhn(digits):
        return (
            sum(
                sum(extract_digits(str(digit * (1 + i % 2))))
                for i, digit in enumerate(reversed(digits))
            )
            % 10
            == 0
        )

    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 16 <= len(extract_digits(value)) <= 19
            and passes_luhn(extract_digits(value)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def mix_targets(rows, weights=(3, 1, 2), scale=1.5, max_epochs=2):
    """Return each source's target word count, iteratively redistributing any budget above the epoch cap."""
    sorted_rows = sorted(rows, key=lambda row: (row[3] is None, row[3] or ""))
    sizes = {
        source: sum(len(split_words(row[1])) for row in group)
        for source, group in groupby(sorted_rows, lambda row: row[3])
    }
    if not isinstance(weights, dict):
        weights = {source: weights[i % len(weights)] for i, source in enumerate(sizes)}
    targets = dict.fromkeys(sizes, 0.0)
    remaining_budget = scale * sum(sizes.values())
    uncapped_sources = {source for source in sizes if weights.get(source)}
    while remaining_budget > 1e-9 and uncapped_sources:
        budget_per_weight = remaining_budget / sum(map(weights.get, uncapped_sources))
        remaining_budget = 0
        for source in list(uncapped_sources):
            targets[source] += budget_per_weight * weights[source]
            if targets[source] >= max_epochs * sizes[source]:
                remaining_budget += targets[source] - max_epochs * sizes[source]
                targets[source] = max_epochs * sizes[source]
                uncapped_sources.remove(source)
    return targets
