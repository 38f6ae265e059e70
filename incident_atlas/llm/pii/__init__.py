"""Detect and redact PII using weak supervision, without hand-labelled examples.

``candidates`` generates spans, ``labelers`` vote on each one, and ``model`` learns from labeler agreement across the
corpus. The only shuffle aggregates counts per vote pattern, and the number of distinct patterns is bounded regardless
of corpus size.
"""

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incident_atlas.llm.batches import slice_batches
from incident_atlas.llm.pii.candidates import KINDS, Span, find_candidate_spans
from incident_atlas.llm.pii.labelers import MAX_PATTERNS, extract_feature_pattern
from incident_atlas.llm.pii.model import SpanClassifier
from incident_atlas.llm.texts import TEXT_BYTES
from incident_atlas.operators.frames import collect_bounded

_SPANS_SQL_TYPE = "ARRAY<STRUCT<kind: STRING, start: INT, end: INT, base: BOOLEAN, probability: DOUBLE>>"
_SPAN_FIELDS = {
    "kind": pa.string(),
    "start": pa.int32(),
    "end": pa.int32(),
    "base": pa.bool_(),
}
_SPANS_ARROW_TYPE = pa.list_(pa.struct(_SPAN_FIELDS | {"probability": pa.float64()}))


def fit_classifier(docs: DataFrame) -> SpanClassifier:
    """Fit a classifier on the candidate spans in each full text. With no candidates, all labelers get equal weight."""

    def count_patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            counts = Counter(
                extract_feature_pattern(text, span)
                for text in _decode_texts(batch)
                for span in find_candidate_spans(text)
            )
            patterns = pa.array(counts.keys(), pa.list_(pa.int8()))
            yield pa.record_batch(
                {"pattern": patterns, "n": pa.array(counts.values(), pa.int64())}
            )

    partial_counts = docs.selectExpr(f"{TEXT_BYTES} AS data").mapInArrow(
        count_patterns, "pattern ARRAY<TINYINT>, n BIGINT"
    )
    rows = collect_bounded(
        partial_counts.groupBy("pattern").agg(F.sum("n")), MAX_PATTERNS, "vote patterns"
    )
    return SpanClassifier.fit({tuple(pattern): n for pattern, n in sorted(rows)})


def find_personal_data(
    docs: DataFrame, classifier: SpanClassifier | None = None, threshold: float = 0.5
) -> DataFrame:
    """Return each row's ``doc_id``, PII ``spans``, and ``redacted`` text with placeholders such as ``<EMAIL>``.

    Span offsets are in code points and end-exclusive. Spans are sorted in ``KINDS`` order, then by start. The ``base``
    spans, which pass strict validation for their kind, are always kept. Other candidates are kept if their
    ``probability`` is at least ``threshold`` and they do not overlap a base span or a kept span of higher probability.
    If no classifier is provided, one is fitted on ``docs``.

    Texts are scanned in full regardless of length; null text is treated as empty and has no spans. Duplicate rows and
    rows with a null ``doc_id`` are processed normally, other columns are ignored, and empty input produces no rows.
    """
    classifier = classifier or fit_classifier(docs)

    def detect_and_redact(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            texts = _decode_texts(batch)
            spans_per_doc = [
                _select_spans(text, classifier, threshold) for text in texts
            ]
            spans = pa.array(
                [
                    [(*span, prob) for span, prob in doc_spans.items()]
                    for doc_spans in spans_per_doc
                ],
                _SPANS_ARROW_TYPE,
            )
            redacted = pa.array(map(_redact_spans, texts, spans_per_doc), pa.string())
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "spans": spans, "redacted": redacted}
            )

    schema = f"{docs.select('doc_id').schema.toDDL()}, spans {_SPANS_SQL_TYPE}, redacted STRING"
    return docs.selectExpr("doc_id", f"{TEXT_BYTES} AS data").mapInArrow(
        detect_and_redact, schema
    )


def _decode_texts(batch: pa.RecordBatch) -> list[str]:
    return [data.decode(errors="replace") for data in batch["data"].to_pylist()]


def _select_spans(
    text: str, classifier: SpanClassifier, threshold: float
) -> dict[Span, float]:
    probs = {
        span: classifier.probability(extract_feature_pattern(text, span))
        for span in find_candidate_spans(text)
    }
    covered, accepted = bytearray(len(text)), []
    for span in sorted(probs, key=lambda span: (not span.base, -probs[span])):
        if span.base or (
            probs[span] >= threshold and 1 not in covered[span.start : span.end]
        ):
            covered[span.start : span.end] = b"\1" * (span.end - span.start)
            accepted.append(span)
    return {
        span: probs[span]
        for span in sorted(
            accepted, key=lambda span: (KINDS.index(span.kind), span.start)
        )
    }


def _redact_spans(text: str, spans: dict[Span, float]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.end > cursor:
            parts += [text[cursor : span.start], f"<{span.kind.upper()}>"]
            cursor = span.end
    return "".join([*parts, text[cursor:]])
