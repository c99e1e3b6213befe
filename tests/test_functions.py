"""Test column expressions on edge-case values. The malformed JSON is synthetic."""

import datetime
import re
from collections import Counter

from pyspark.sql import functions as F

from linkwake.functions.ids import account_uri, parse_account_id
from linkwake.functions.strict_json import (
    json_integer,
    json_integer_array,
    json_string,
    with_json_object,
)
from linkwake.functions.terms import UNICODE_TERM, term_counts, terms
from linkwake.functions.times import DAY, MINUTE, bucket_start, floor_div, utc_date


def evaluate(spark, expression, values, data_type="STRING"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return dict(df.select("value", expression).collect())


def test_account_id_round_trips_through_uri(spark):
    ids = [0, -1, 7, 2**63 - 1, -(2**63)]
    assert evaluate(spark, parse_account_id(account_uri("value")), ids, "BIGINT") == {
        id_: id_ for id_ in ids
    }


def test_parses_uri_variants_and_returns_null_for_malformed_uris(spark):
    variants = {"SN://ID7": 7, "sn://id/0/07/": 7, "sn://id-0": 0, "anyhead12": 12}
    malformed = [
        None,
        "",
        *(f"sn://id{suffix}" for suffix in ("", "+7", " 7", "7\n", "7.0", "٧", 2**63)),
    ]
    expected = variants | dict.fromkeys(malformed)
    assert evaluate(spark, parse_account_id("value"), expected) == expected


def test_time_buckets_are_half_open_before_and_after_epoch(spark):
    expected = {-MINUTE: -MINUTE, -1: -MINUTE, 0: 0, MINUTE - 1: 0, MINUTE: MINUTE}
    start = F.unix_micros(bucket_start(F.timestamp_micros("value"), MINUTE))
    assert evaluate(spark, start, expected, "BIGINT") == expected


def test_dates_use_utc_day_boundaries(spark):
    expected = {
        -1: datetime.date(1969, 12, 31),
        DAY - 1: datetime.date(1970, 1, 1),
        DAY: datetime.date(1970, 1, 2),
    }
    assert (
        evaluate(spark, utc_date(F.timestamp_micros("value")), expected, "BIGINT")
        == expected
    )


def test_floor_division_preserves_precision(spark):
    values = [2**63 - 1, 2**53 + 1, -31]
    assert evaluate(spark, floor_div(F.col("value"), 30), values, "BIGINT") == {
        value: value // 30 for value in values
    }


def test_term_counts_match_python_token_counts(spark):
    texts = [
        "",
        "?!",
        "#Kelp, kelp_2 KELP.",
        "naïve café",
        "a " * 5000 + "last",
        " ".join(map(str, range(3000))),
    ]
    actual = {
        text: dict(counts)
        for text, counts in evaluate(spark, term_counts("value"), texts).items()
    }
    assert actual == {
        text: Counter(re.findall("[a-z0-9_]+", text.lower())) for text in texts
    }


def test_unicode_terms_are_whole_words(spark):
    text = "МОРЕ, Café😀x_1 ²"
    assert evaluate(spark, terms("value", UNICODE_TERM), [text]) == {
        text: ["море", "café", "x_1"]
    }


def test_json_parser_accepts_only_a_single_well_formed_object(spark):
    valid = {' {"a":1}\r\n': 1, '{"a":1,"a":2}': 2} | dict.fromkeys(
        ["{}", '{"a":"1"}', '{"a":1.0}', '{"b":{"a":1}}']
    )
    invalid = [
        None,
        "",
        "null",
        "1",
        '"{}"',
        '[{"a":1}]',
        '{"a":1',
        '{"a":1,}',
        "{'a':1}",
        '{"a":NaN}',
        '{"a":01}',
    ]
    invalid += [
        '{"a":1} x',
        '{"a":1}{"a":2}',
        '{"a":1},{"a":2}',
        '{"a":1}]}',
        '{"a":1}],"b":[1',
    ]
    invalid += ['{"b":"\t"}', '{"b":"\\q"}']
    df = spark.createDataFrame([(text,) for text in [*valid, *invalid]], "text STRING")
    parsed = (
        with_json_object(df, "text", "a BIGINT", "value")
        .select("text", "is_json_object", "value.a")
        .collect()
    )
    expected = {text: (True, value) for text, value in valid.items()} | dict.fromkeys(
        invalid, (False, None)
    )
    assert {text: (is_object, value) for text, is_object, value in parsed} == expected


def test_json_extractors_do_not_coerce_types(spark):
    value = F.parse_json("value")
    texts = ["7", "-7", "7.0", "7e0", '"7"', "null", "true", str(2**63)]
    texts += ["[]", "[7,7]", "[7,null]", "[7.0]", '["7"]', "[[7]]"]

    def extract_non_null(extractor):
        return {
            text: result
            for text, result in evaluate(spark, extractor(value), texts).items()
            if result is not None
        }

    assert extract_non_null(json_integer) == {"7": 7, "-7": -7}
    assert extract_non_null(json_string) == {'"7"': "7"}
    assert extract_non_null(json_integer_array) == {"[]": [], "[7,7]": [7, 7]}
