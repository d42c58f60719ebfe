"""Parsing tests on synthetic records and response bodies, some deliberately malformed."""

import pytest
from pyspark.sql.functions import array_size, col

from atlasmill import COUNTRIES
from atlasmill.functions import json
from atlasmill.operators.frames import create_local_dataframe
from atlasmill.operators.parsing import parse_records
from atlasmill.operators.records import STATUS_COLUMNS, classify_records, load_records
from tests.support import make_feed_df, split_json_arrays, get_physical_plan


def make_json_with_key(members):
    return f'{{"ccn3":"004",{members}}}'


RECORDS_BY_STATUS = {
    "malformed": [
        None,
        "",
        "null",
        "5",
        '["004"]',
        '"{\\"ccn3\\":\\"004\\"}"',
        '{"ccn3":"004"',
        "{'ccn3':'004'}",
        '{"ccn3":"004",}',
        '{"ccn3":"004"} junk',
        '{"ccn3":"004"}{"ccn3":"005"}',
        '{"ccn3":"004"},[1]] junk',
        '{"ccn3":"","ccn3":""}',
        make_json_with_key('"area":NaN'),
        make_json_with_key('"other":[{"a":1,"\\u0061":2}]'),
        make_json_with_key('"name":null'),
        make_json_with_key('"name":{"official":1}'),
        make_json_with_key('"flags":null'),
        make_json_with_key('"flags":{"png":false}'),
        make_json_with_key('"capital":"Paris"'),
        make_json_with_key('"capital":[7,"Paris"]'),
        make_json_with_key('"gini":30'),
        make_json_with_key('"gini":{"2020":"high","2001":30}'),
        make_json_with_key('"area":"12"'),
        make_json_with_key('"area":true'),
        make_json_with_key('"population":5.0'),
        make_json_with_key('"population":5e0'),
        make_json_with_key('"population":9223372036854775808'),
        make_json_with_key('"region":[]'),
        make_json_with_key('"currencies":{"AAA":{"name":1}},"languages":null'),
    ],
    "invalid_key": [
        "{}",
        '{"CCN3":"004"}',
        '{"ccn3":"x","name":null}',
        *(
            f'{{"ccn3":{key}}}'
            for key in (
                *("null", "0", "-4", "4.0", "4e0", "true", '["4"]', "1" * 19),
                *('""', '" 4"', '"+4"', '"4\\n"', '"\\uff14"', f'"{"0" * 19}"'),
            )
        ),
    ],
    "bad_currencies": [
        make_json_with_key('"currencies":null'),
        make_json_with_key('"currencies":[],"languages":7'),
    ],
    "bad_languages": [
        make_json_with_key('"languages":null'),
        make_json_with_key('"currencies":{},"languages":["en"]'),
    ],
    "ok": [
        '{"ccn3":"000"}',
        '{"ccn3":4}',
        f'{{"ccn3":"{"9" * 18}"}}',
        ' \n{"ccn\\u0033" : "\\u0034"}\t',
        make_json_with_key(
            '"name":{},"flags":{"png":null},"region":null,"area":null,"population":null'
        ),
        make_json_with_key('"capital":[null,7]'),
        make_json_with_key('"gini":{"2020":30,"2001":"high"}'),
        make_json_with_key(
            '"currencies":{"AAA":"x","BBB":{"symbol":null,"rate":1}},"languages":{"en":1}'
        ),
        *(
            make_json_with_key(f'"gini":{v},"capital":{v}')
            for v in ("null", "false", 0, 0.0, '""', "[]", "{}")
        ),
    ],
}
CASES = [
    (record, status)
    for status, records in RECORDS_BY_STATUS.items()
    for record in records
]


@pytest.fixture(scope="module")
def status_of(spark):
    parsed_df = parse_records(
        make_feed_df(spark, [record for record, _ in CASES]), COUNTRIES
    )
    return dict(parsed_df.select("record", "status_alone").collect())


@pytest.mark.parametrize(("record", "status"), CASES)
def test_single_record_status(status_of, record, status):
    assert status_of[record] == status


def test_gini_uses_first_value_in_source_order(spark):
    gini_objects = [
        '{"2019":31.5,"2010":40}',
        '{"2010":40,"2019":31.5}',
        '{"b\\"":null,"a":1}',
        "{}",
    ]
    nested_gini = '"note":{"gini":{"1":1,"2":2}}'
    feed_df = make_feed_df(
        spark,
        [make_json_with_key(f'{nested_gini},"gini":{gini}') for gini in gini_objects],
    )
    parsed_df = parse_records(feed_df, COUNTRIES).orderBy("ord")
    assert [row.gini for row in parsed_df.collect()] == [31.5, 40.0, None, None]


def test_long_unknown_field_is_fully_parsed(spark):
    padding = f'"note":"{"x" * 300_000}"'
    feed_df = make_feed_df(
        spark,
        [
            make_json_with_key(f'{padding},"area":2'),
            make_json_with_key(f"{padding},{padding}"),
        ],
    )
    parsed_df = (
        parse_records(feed_df, COUNTRIES).orderBy("ord").select("status_alone", "area")
    )
    assert parsed_df.collect() == [("ok", 2.0), ("malformed", None)]


def test_each_record_is_parsed_once(spark):
    records_df = load_records(make_feed_df(spark, ["{}"]), COUNTRIES).filter(
        col("area") > 0
    )
    assert get_physical_plan(records_df).count("from_json(") == 1


def test_array_elements_preserve_source_text(spark):
    objects = [
        '{ "b":1,\r\n"a":"\\" \\u00e9𝔘","b":2}',
        '{"n":12345678901234567890.123}',
        "{}",
    ]
    non_objects = [
        "7",
        '"7"',
        "null",
        '"null"',
        '" x"',
        '""',
        '"{}"',
        "4e0",
        "-1E400",
        "[ 1.50 ]",
    ]
    arrays = [
        objects,
        objects + non_objects,
        ['{"seal":1}', "null"],
        ['""'],
        [],
        ["1.10"],
    ]
    assert (
        split_json_arrays(
            spark, [f" [{' , '.join(elements)}]\n" for elements in arrays]
        )
        == arrays
    )


def test_numerically_equal_keys_are_duplicates_in_feed_and_response(spark):
    keys = [
        "4e0",
        "4",
        "4.0",
        "50E-1",
        "5",
        "1e7",
        "10000000",
        "0.5",
        "5e-1",
        "6",
        '"6"',
        "1e400",
    ]
    records = [f'{{"ccn3":{key}}}' for key in keys]
    for raw_records in (records, *split_json_arrays(spark, [f"[{','.join(records)}]"])):
        classified_df = classify_records(
            parse_records(make_feed_df(spark, raw_records), COUNTRIES).select(
                STATUS_COLUMNS
            )
        )
        assert {
            row.ord for row in classified_df.collect() if row.status == "duplicate"
        } == {1, 2, 4, 6, 8}


def test_parser_enforces_depth_and_length_limits(spark):
    def make_records(depth, digits, key_length):
        nested = "[" * depth + "]" * depth
        number = "1" * digits
        key = "k" * key_length
        return [
            make_json_with_key(f'"x":{nested}'),
            make_json_with_key(f'"x":{number}'),
            make_json_with_key(f'"{key}":1'),
        ]

    records = make_records(990, 1_000, 49_999) + make_records(1_001, 1_001, 50_001)
    parsed_df = parse_records(make_feed_df(spark, records), COUNTRIES).orderBy("ord")
    assert (
        parsed_df.select("status_alone").collect()
        == [("ok",)] * 3 + [("malformed",)] * 3
    )
    actual = split_json_arrays(spark, [f"[{record}]" for record in records])
    assert actual == [[record] for record in records[:3]] + [None] * 3


def test_response_body_must_be_single_complete_json_array(spark):
    expected_lengths = {"[]": 0, " [null, [1, 2]]\n": 2, '[{"a":1,"a":2}]': 1}
    for invalid_body in (
        None,
        "",
        "null",
        "{}",
        "[1",
        "[1,]",
        "['a']",
        "[NaN]",
        "[] x",
        "[1],[2]",
        "][",
    ):
        expected_lengths[invalid_body] = None
    bodies_df = create_local_dataframe(
        spark, [(body,) for body in expected_lengths], "body string"
    )
    lengths_df = bodies_df.select("body", array_size(json.string_marks(col("body"))))
    assert dict(lengths_df.collect()) == expected_lengths
