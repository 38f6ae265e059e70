import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from incident_atlas.functions.clock import hour_of_day, seconds_of_day
from incident_atlas.operators import parsing
from incident_atlas.operators.features import ATTRIBUTES
from tests import brute_force, made_up
from tests.comparing import frame, rows

# Synthetic test data, including intentionally malformed lines.
PARSE_CASES = {
    "01/05/2017 07:15:00 PM,OTHER OFFENSE,x,63": ("19:15:00", "OTHER OFFENSE", 63),
    "01/05/2017 08:05:00 AM,THEFT,x,76": ("08:05:00", "THEFT", 76),
    "01/05/2017 12:00:00 AM,BATTERY,x,1": ("0:00:00", "BATTERY", 1),
    "01/05/2017 12:00:00 PM,BATTERY,x,2": ("12:00:00", "BATTERY", 2),
    "01/05/2017 13:05:00 PM,NARCOTICS,,17": ("25:05:00", "NARCOTICS", 17),
    "01/05/2017 08:00:00 AM,BURGLARY,x,43,,": ("08:00:00", "BURGLARY", 43),
    "01/05/2017 08:00:00 pm,THEFT,x,3": ("08:00:00", "THEFT", 3),
    "01/05/2017 08:00:00 AM,THEFT,x,": "field_count",
    '01/05/2017 08:00:00 AM,THEFT,"a, b",3': "field_count",
    "": "field_count",
    "Date,Type,Other,Area": "clock",
    "01/05/2017 08:00:00 AM,,x,3": "category",
    "01/05/2017 08:00:00 AM,THEFT,x,25.0": "area",
    "01/05/2017 08:00:00 AM,THEFT,x, 25": "area",
    "01/05/2017 08:00 AM,THEFT,x,3": "clock",
}

NUMBER_STRINGS = st.sampled_from(
    ["", "7", "07", "12", "+12", "-1", "1 ", "x", "2147483640", "9999999999", "٣"]
)
TIME_STRINGS = st.lists(NUMBER_STRINGS, min_size=2, max_size=4).map(":".join)
TIMESTAMP_STRINGS = st.tuples(
    st.sampled_from(["d", ""]),
    TIME_STRINGS,
    st.sampled_from(["AM", "PM", "", " PM", "pm"]),
).map(" ".join)
NEAR_VALID_LINES = st.tuples(
    TIMESTAMP_STRINGS,
    st.text('a "é', max_size=2),
    st.text("p,", max_size=1),
    NUMBER_STRINGS,
).map(",".join)


def make_lines_df(spark, lines):
    numbered_rows = [(n, "in.csv", line) for n, line in enumerate(lines)]
    return frame(spark, numbered_rows, "row_id LONG, file_name STRING, line STRING")


def collect_parse_results(spark, lines):
    classified_rows = parsing.classify_lines(make_lines_df(spark, lines)).collect()
    return [
        row.reason or tuple(row[name] for name in ATTRIBUTES)
        for row in sorted(classified_rows)
    ]


def test_parses_example_lines(spark):
    assert collect_parse_results(spark, PARSE_CASES) == list(PARSE_CASES.values())


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        NEAR_VALID_LINES | st.text("1,: P", max_size=14), min_size=120, max_size=120
    )
)
def test_parser_matches_reference_on_generated_lines(spark, lines):
    lines = lines + made_up.EDGE_CASE_LINES
    expected = [
        result if isinstance(result, str) else tuple(result.values())
        for result in map(brute_force.parse, lines)
    ]
    assert collect_parse_results(spark, lines) == expected


def test_field_count_ignores_trailing_empty_fields(spark):
    classified_df = parsing.classify_lines(
        make_lines_df(spark, ["", ",,,", "a,,", ",a", None])
    )
    assert rows(classified_df, "row_id", "n_fields") == [
        (0, 1),
        (1, 0),
        (2, 1),
        (3, 2),
        (4, None),
    ]
    assert rows(classified_df.select("line_status").distinct()) == [("filtered",)]


def test_line_counts_reconcile_for_mixed_and_empty_input(spark):
    for lines, expected in ((PARSE_CASES, (15, 3, 5, 7)), ([], (0, 0, 0, 0))):
        assert rows(
            parsing.classify_lines(make_lines_df(spark, lines)).agg(
                *parsing.line_counts()
            )
        ) == [expected]


def test_strict_validation_reports_first_malformed_line(spark):
    with pytest.raises(
        parsing.MalformedLineError,
        match="clock at row_id 10, file_name in.csv: 'Date,Type",
    ):
        parsing.validate_files(make_lines_df(spark, PARSE_CASES), strict=True)


def test_strict_validation_accepts_filtered_lines(spark):
    report_df = parsing.validate_files(
        make_lines_df(spark, list(PARSE_CASES)[:10]), strict=True
    )
    assert rows(report_df) == [("in.csv", 10, 3, 0, 7, True, None, None, None)]


def test_time_functions_parse_valid_times_and_return_null_otherwise(spark):
    valid = {
        "0:00:00": (0, 0),
        "00:00:01": (0, 1),
        "7:15:00": (7, 26100),
        "23:59:59": (23, 86399),
    }
    cases = valid | dict.fromkeys(
        ["24:00:00", "7:5:00", " 7:15:00", "7:15:00\n", "007:15:00", "", None],
        (None, None),
    )
    parsed_df = frame(spark, [(t,) for t in cases], "t STRING").select(
        "t", hour_of_day("t"), seconds_of_day("t")
    )
    assert {row[0]: row[1:] for row in parsed_df.collect()} == cases
