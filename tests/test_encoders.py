from hypothesis import given, settings
from hypothesis import strategies as st

from incident_atlas.functions.encoders import byte_sum, hash_code
from incident_atlas.functions.sql import literal
from incident_atlas.operators.features import (
    FEATURES,
    featurize,
    count_distinct_incidents,
)
from tests import brute_force
from tests.comparing import frame, rows

INCIDENT_SCHEMA = "time_of_day STRING, category STRING, area INT"

KNOWN_CODES = {
    ("11:33:00", "NARCOTICS", 66): (925462452, 678, 66),
    ("08:05:00", "THEFT", 76): (1998221246, 379, 76),
    ("19:15:00", "OTHER OFFENSE", 63): (923430838, 936, 63),
    ("13:04:33", "BURGLARY", 25): (-1222971433, 616, 25),
    ("20:22:00", "BATTERY", 23): (-2000285620, 539, 23),
    ("0:00:00", "", -1): (1998122556, 0, -1),
    ("é", "é", 0): (233, -23, 0),
    ("😀", "😀", None): (1825184, 61, None),
    (None, None, 1): (None, None, 1),
}


def test_features_match_known_codes(spark):
    encoded = featurize(frame(spark, KNOWN_CODES, INCIDENT_SCHEMA)).collect()
    assert {row[:3]: row[3:] for row in encoded} == KNOWN_CODES


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text() | st.text(st.characters(max_codepoint=127), max_size=40),
        min_size=60,
        max_size=60,
    )
)
def test_encodes_arbitrary_text_by_utf16_code_units(spark, texts):
    texts = [*texts, "~" * 20_000, "x" * 20_000 + "🔥"]
    texts += [char * length for char in "\x00\x7f\xff" for length in range(27)]
    encoded = featurize(
        frame(spark, [(text, text, 0) for text in texts], INCIDENT_SCHEMA)
    )
    comparison_df = encoded.select(
        "category", "f_time", "f_category", hash_code("category"), byte_sum("category")
    )
    for row in comparison_df.collect():
        assert (
            row[1:3]
            == row[3:]
            == (brute_force.hash_code(row.category), brute_force.byte_sum(row.category))
        )


def test_hash_code_modulus_preserves_sign(spark):
    assert rows(
        spark.range(1).select(hash_code(literal("13:04:33"), modulus=1000))
    ) == [(-433,)]


def test_time_of_day_hash_collisions(spark):
    hour_expr = "if(id < 3600, '0', format_string('%02d', id DIV 3600))"
    times = spark.range(86400).selectExpr(
        f"{hour_expr} || format_string(':%02d:%02d', id DIV 60 % 60, id % 60) AS t"
    )
    encoded = featurize(
        times.selectExpr("t AS time_of_day", "'' AS category", "0 AS area")
    )
    assert encoded.filter(encoded.f_time != hash_code("time_of_day")).isEmpty()
    assert encoded.select("f_time").distinct().count() == 41040


def test_count_distinct_incidents_counts_duplicates_and_keeps_min_id(spark):
    incidents = frame(
        spark,
        [("a", "b", 1, 9), ("a", "b", 1, 4), ("a", "b", 2, 5)],
        f"{INCIDENT_SCHEMA}, id LONG",
    )
    assert rows(
        count_distinct_incidents(incidents, first="id"), "n", "first_id", *FEATURES
    ) == [(1, 5, 97, 98, 2), (2, 4, 97, 98, 1)]
