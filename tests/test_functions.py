from datetime import datetime

import pytest
from pyspark.sql.functions import col, create_map, lit, parse_json, to_json

from ganttry.functions import coercion, durations, json, parsing, text, vectors
from tests.support import make_df


def apply_to_values(spark, function, values, types="string"):
    """Apply a column function to each value or tuple of values and return the results in order."""
    dtypes = types.split(", ")
    names = [f"c.{index}" for index in range(len(dtypes))]
    schema = ", ".join(f"`{name}` {dtype}" for name, dtype in zip(names, dtypes))
    input_df = make_df(
        spark, schema, [v if isinstance(v, tuple) else (v,) for v in values]
    )
    return [row[0] for row in input_df.select(function(*names)).collect()]


def with_json_input(function):
    return lambda name: function(parse_json(col(f"`{name}`")))


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            text.sentences,
            {" A b.\tref. A 3.5! ": ["A b.", "ref.", "A 3.5!"], " \n": []},
        ),
        (text.sentences, {"end.</p>?\u00a0Next": ["end.</p>?\u00a0Next"]}),
        (
            text.strip_patterns,
            {"<p>Cost-Overrun\n1. (x2)</P>": "costoverrun x<p>", None: None},
        ),
        (text.tokens, {"a_b,c'd 설계 é": ["a_b", "c", "d", "설계", "é"]}),
        (text.piece_count, {"": 1, "a  b ": 4, "a\u00a0b": 1}),
        (
            text.clean_file_name,
            {"2021_설계-보고서(v2).pdf": "설계 보고서 v pdf", "123": ""},
        ),
        (text.clean_file_name, {"\u3000A\\４\u00a0": "A\\４"}),
        (text.project_name, {"in/v1.2/site.rev1.xer": "site.rev1", "bare": "bare"}),
        (
            text.sql_name,
            {
                "Risk Rating (Pre.)": "Risk_Rating_Pre",
                "Cost / Time": "Cost_Time",
                "a - b": "a__b",
            },
        ),
        (
            parsing.parse_id,
            {"+7": 7, "-007": -7, "7.0": None, "7\n": None, "9" * 19: None},
        ),
        (
            parsing.parse_number,
            {".5": 0.5, "5.": 5, "-1E2": -100, "5d": None, "NaN": None},
        ),
        (
            parsing.parse_xer_time,
            {
                "2024-02-29 08:00": datetime(2024, 2, 29, 8),
                "2023-02-29 08:00": None,
                "2024": None,
            },
        ),
        (
            parsing.parse_plan_time,
            {
                "2024-01-02T08:00:00.25": datetime(2024, 1, 2, 8, 0, 0, 250000),
                "NA": None,
            },
        ),
        (
            with_json_input(json.json_type),
            {'"1"': "string", "1.5": "number", "null": "null"},
        ),
        (
            with_json_input(json.json_type),
            {"{}": "object", "[1]": "array", "true": "boolean"},
        ),
        (
            with_json_input(json.as_whole_number),
            {"5": 5, "50.0": 50, "5e0": 5, "5.5": None, '"5"': None},
        ),
        (json.canonical, {'{ "b":1000, "a":"\\u0041 10" }': '{"a":"A 10","b":1e3}'}),
        (json.canonical, {"[1e3,10.0E+2,1000.00000000000000000]": "[1e3,1e3,1e3]"}),
        (json.canonical, {"[-0.0,0e9,-0.0250,1e400]": "[0,0,-25e-3,1e400]"}),
        (
            with_json_input(coercion.coerce_flag),
            {"true": True, "1.00": True, "2": False, '"true"': False},
        ),
        (
            with_json_input(coercion.coerce_number),
            {'" 1e3"': 1000, "true": 1, '"true"': 0, "{}": 0},
        ),
        (coercion.coerce_number, {"3.5": 3.5, "1d": 0, "NaN": 0, None: 0}),
        (coercion.coerce_flag, {"true": False, "1": False, None: False}),
    ],
)
def test_string_inputs(spark, function, cases):
    assert apply_to_values(spark, function, cases) == list(cases.values())


def test_coerce_flag_on_double_and_boolean_columns(spark):
    assert apply_to_values(spark, coercion.coerce_flag, [1.0, 2.0, None], "double") == [
        True,
        False,
        False,
    ]
    assert apply_to_values(spark, coercion.coerce_flag, [True, False], "boolean") == [
        True,
        False,
    ]


def test_parse_object_requires_single_complete_json_object(spark):
    invalid = [
        '{"a":1} x',
        '{"a":1},{}',
        '{"a":[1',
        '{"a":1}]',
        "[{}]",
        "null",
        "{'a':1}",
        "",
        None,
    ]
    parsed = apply_to_values(
        spark,
        lambda name: json.parse_object(name, "map<string,string>"),
        [' {"a":1} ', *invalid],
    )
    assert parsed == [{"a": "1"}] + [None] * len(invalid)


@pytest.mark.parametrize("schema", ["map<string,string>", "struct<data:variant>"])
def test_parse_object_rejects_injected_end_marker(spark, schema):
    # These inputs are deliberately crafted to mimic the end of the parser's wrapper.
    suffixes = [
        ",null,null,null] junk",
        ",null,{},null]",
        ",{}]",
        ',{"data":"end"}] junk',
        ',{"x":',
    ]
    payloads = ['{"data":"a"}' + suffix for suffix in suffixes]
    assert (
        apply_to_values(spark, lambda name: json.parse_object(name, schema), payloads)
        == [None] * 5
    )


@pytest.mark.parametrize(
    "number", ["12345678901234567.89", "1e400", "-1.5E-400", "9" * 43]
)
def test_json_extraction_preserves_numeric_literals(spark, number):
    record = f'{{"n":{number},"s":"\\"{number}\\\\","deep":[{{"m":{number}}},0.50]}}'
    expected = {"n": number, "s": f'"{number}\\', "deep": f'[{{"m":{number}}},0.50]'}
    malformed = [f"{{{number}:1}}", f'{{"n":0{number}}}', f'{{"n":{number}}} x']
    assert apply_to_values(spark, json.members, [record, *malformed]) == [
        expected,
        None,
        None,
        None,
    ]
    assert apply_to_values(spark, json.record_cells, [record]) == [expected]
    assert apply_to_values(spark, json.elements, [f"[{record}, {number}]"]) == [
        [record, number]
    ]


def test_json_field_names_support_special_characters(spark):
    for key in ["a.b", "위험 설명", "it's", 'say "hi"', "Closed?", "x[0]"]:
        document = parse_json(to_json(create_map(lit(key), lit("found"))))
        result_df = spark.range(1).select(json.as_string(json.field(document, key)))
        assert result_df.first()[0] == "found"


def test_converts_durations_to_workdays(spark):
    assert apply_to_values(
        spark, durations.seconds_to_workdays, [28800, 43200], "double"
    ) == [1, 1.5]
    hours = [(25, 10), (8, 0), (None, 8)]
    assert apply_to_values(
        spark, durations.hours_to_workdays, hours, "double, double"
    ) == [2.5, None, None]


def test_float_days_rounds_down_regardless_of_time_zone(spark):
    ny_session = spark.newSession()
    ny_session.conf.set("spark.sql.session.timeZone", "America/New_York")
    early_date = datetime(2024, 3, 9, 17)
    late_dates = [
        datetime(2024, 3, 9, 8),
        datetime(2024, 3, 10, 8),
        datetime(2024, 3, 10, 17),
        None,
    ]
    pairs = [(late_date, early_date) for late_date in late_dates]
    types = "timestamp_ntz, timestamp_ntz"
    assert apply_to_values(ny_session, durations.float_days, pairs, types) == [
        -1,
        0,
        1,
        None,
    ]


def test_dot_product_and_cosine_distance(spark):
    pairs = [([1, 0], other) for other in ([3, 4], [2, 0], [-1, 0], [0, 0])]
    types = "array<float>, array<float>"
    assert apply_to_values(spark, vectors.dot, pairs, types) == [3, 2, -1, 0]
    assert apply_to_values(spark, vectors.cosine_distance, pairs, types) == [
        0.4,
        0,
        2,
        None,
    ]
