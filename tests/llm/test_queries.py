"""Tests for the predefined queries and the corpus pipeline on the sample tables."""

import hashlib
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from incident_atlas.llm import pieces, queries, queries_sql
from incident_atlas.sources.scratch import materialize_to_parquet
from tests.llm import brute_force
from tests.llm.made_up import counted, make_documents_df, make_edge_case_rows, table


@pytest.fixture(scope="module")
def rows(sample_dir):
    return duckdb.sql(
        f"SELECT doc_id, text, lang, source FROM '{sample_dir}/documents.parquet'"
    ).fetchall()


@pytest.fixture(scope="module")
def labels(sample_dir):
    return dict(
        duckdb.sql(
            f"SELECT doc_id, quality FROM '{sample_dir}/labels.parquet'"
        ).fetchall()
    )


def sha256(data):
    return hashlib.sha256(
        data if isinstance(data, bytes) else data.encode()
    ).hexdigest()


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.exact_copies, queries_sql.EXACT_DUPLICATES),
        (queries.archived_pages, queries_sql.ARCHIVED_PAGES),
    ],
    ids=["exact_copies", "archived_pages"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, sql):
    conn = duckdb.connect()
    for name in ("documents", "pages"):
        conn.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
    actual = query(spark, sample_dir)
    expected = conn.sql(sql)
    assert actual.columns == expected.columns and counted(actual) == counted(
        expected.fetchall()
    )


def test_near_duplicates_match_brute_force(spark, sample_dir, rows):
    expected = [(*row, row[0] == row[2]) for row in brute_force.near_copies(rows, 2)]
    assert counted(
        queries.near_copies(spark, sample_dir).drop("component_size")
    ) == counted(expected)


def test_tokenizer_round_trip_matches_sentencepiece(spark, sample_dir, rows):
    tokenizer = SentencePieceProcessor(model_proto=pieces.read_model())
    expected = [
        (
            row[0],
            len(ids),
            sha256(",".join(map(str, ids))),
            sha256(tokenizer.decode(ids)),
            len(row[1].encode()),
        )
        for row, ids in zip(rows, tokenizer.encode([row[1] for row in rows]))
    ]
    assert counted(queries.piece_round_trip(spark, sample_dir)) == counted(expected)


def test_pii_spans_match_brute_force(spark, sample_dir, rows):
    actual = {
        row.doc_id: row for row in queries.personal_data(spark, sample_dir).collect()
    }
    for doc_id, text, *_ in rows:
        strict_spans = brute_force.find_strict_pii_spans(text)
        expected = [":".join(map(str, span)) for span in strict_spans]
        counts = Counter(span[0] for span in strict_spans)
        assert actual[doc_id][1:5] == (
            counts["email"],
            counts["ip"],
            counts["card"],
            counts["phone"],
        )
        assert actual[doc_id].base_sha256 == sha256(",".join(expected))
        assert [
            span
            for span in actual[doc_id].spans.split(",")
            if span and not span.startswith("secret")
        ] == expected


def test_shard_index(spark, sample_dir, rows):
    index = queries.shard_index(spark, sample_dir).collect()
    assert len(index) == len(rows)
    assert all(
        row.law == "key" and 0 <= row.shard < 40 and row.grown_shard in (row.shard, 40)
        for row in index
    )


def test_substring_dedup_matches_brute_force(spark, sample_dir, rows):
    expected = [
        (
            doc_id,
            len(row[1].encode()),
            len(row[1].encode()) - len(deduped),
            len(spans),
            sha256(deduped),
        )
        for row, (doc_id, spans, deduped) in zip(
            rows, brute_force.without_repeats(rows, 400)
        )
    ]
    assert counted(queries.repeated_passages(spark, sample_dir)) == counted(expected)


def test_quality_scores(spark, sample_dir, labels):
    scores = queries.quality_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scores
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scores
    )
    held_out = [row for row in scores if row.held_out and row.doc_id in labels]
    assert np.mean([row.predicted == labels[row.doc_id] for row in held_out]) > 0.9


def test_quality_filter_results(spark, sample_dir, rows, labels):
    results = queries.quality_verdicts(spark, sample_dir).collect()
    assert counted([row[:6] for row in results]) == counted(
        [(r[0], *brute_force.text_counts(r[1])) for r in rows]
    )
    assert (
        np.mean(
            [row.kept == labels[row.doc_id] for row in results if row.doc_id in labels]
        )
        > 0.93
    )


def test_source_mix(spark, sample_dir, rows):
    words_by_source = dict(
        queries.source_mix(spark, sample_dir).groupBy("source").sum("taken").collect()
    )
    assert words_by_source == pytest.approx(brute_force.mix_targets(rows), abs=0.5)


def test_each_pipeline_stage_produces_expected_output(spark, sample_dir, rows, labels):
    high_quality = [row for row in rows if labels.get(row[0]) and len(row[1]) > 2000][
        :3
    ]
    duplicates = [
        high_quality[0],
        (None, *high_quality[1][1:]),
        (7000, high_quality[2][1] + " One more sentence.", None, None),
    ]
    docs = make_documents_df(spark, rows + duplicates + make_edge_case_rows())
    outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == make_documents_df(spark, []).dtypes
        docs = materialize_to_parquet(stage(spark, docs, sample_dir))
        outputs.append(docs.collect())
    accepted, exact_deduped, near_deduped, mixed, encoded = outputs

    accepted_ids = {row.doc_id for row in accepted}
    assert (
        np.mean(
            [(doc_id in accepted_ids) == quality for doc_id, quality in labels.items()]
        )
        > 0.95
    )
    texts = {brute_force.lower(row.text) for row in accepted}
    assert sorted(brute_force.lower(row.text) for row in exact_deduped) == sorted(texts)
    groups = brute_force.near_copies(exact_deduped, 5)
    assert Counter(row.doc_id for row in near_deduped) == Counter(
        id_ for id_, _, group in groups if id_ == group
    )
    assert len(accepted) > len(exact_deduped) > len(near_deduped)
    words_by_source = Counter()
    for row in mixed:
        words_by_source[row.source] += len(brute_force.split_words(row.text))
    assert words_by_source == pytest.approx(
        brute_force.mix_targets(near_deduped), abs=0.5
    )
    tokenizer = SentencePieceProcessor(model_proto=pieces.read_model())
    expected = [(row.doc_id, *tokenizer.encode(row.text)) for row in mixed]
    assert counted([(row.doc_id, *row.ids) for row in encoded]) == counted(expected)


def test_tokenization_stage_round_trip(spark, sample_dir, rows):
    tokenizer = SentencePieceProcessor(model_proto=pieces.read_model())
    input_rows = rows[:20] + make_edge_case_rows()
    expected = [
        (row[0], sha256(tokenizer.decode(tokenizer.encode(row[1] or ""))))
        for row in input_rows
    ]
    actual = corpus_pipeline.encode_pieces(
        spark, make_documents_df(spark, input_rows), sample_dir
    )
    assert counted(actual.select("doc_id", "decoded_sha256")) == counted(expected)


def test_pipeline_handles_empty_tables(spark, tmp_path):
    pq.write_table(table([]), tmp_path / "documents.parquet")
    pq.write_table(
        pa.schema({"doc_id": pa.int64(), "quality": pa.int32()}).empty_table(),
        tmp_path / "labels.parquet",
    )
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).count() == 0
