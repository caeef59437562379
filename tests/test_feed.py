"""Tests for feed response parsing. All bodies are synthetic, and many are deliberately malformed."""

import json
import time
from decimal import Decimal
from random import Random

import pytest

from tests.support import (
    day,
    make_input_df,
    parse_exactly,
    make_response,
    collect_sorted_rows,
)
from themeloom.operators import feed, news, records


def answers(spark, endpoint, *payloads):
    bodies = [f'{{"status_code": 0, "data": {payload}}}' for payload in payloads]
    return make_input_df(
        spark,
        "feed_responses",
        [make_response(endpoint, "1", body=body) for body in bodies],
    )


def expected_outcome(body):
    def reject_constant(constant):
        raise ValueError(constant)

    def is_zero(value):
        return type(value) in (int, Decimal) and value == 0

    try:
        envelope = json.loads(body, parse_constant=reject_constant, parse_float=Decimal)
    except ValueError:
        return "malformed"
    if not isinstance(envelope, dict):
        return "malformed"
    if envelope.get("flag") is not None and not is_zero(envelope["flag"]):
        return "auth_error"
    return "ok" if is_zero(envelope.get("status_code")) else "api_error"


def test_outcomes_match_strict_parser_on_fuzzed_bodies(spark):
    valid_body = '{"flag": 0, "status_code": 0, "data": [{"a": "x\\"]}", "b": [1.5, null, true]}], "msg": {"flag": 1}}'
    bodies = [valid_body[:length] for length in range(len(valid_body) + 1)]
    bodies += [
        valid_body + suffix
        for suffix in (
            " \n",
            " x",
            "}",
            "]",
            ",",
            valid_body,
            f",{valid_body}",
            ",null]",
        )
    ]
    bodies += [
        f"[{valid_body}]",
        "null",
        "0",
        valid_body.replace('"', "'"),
        valid_body.replace("1.5", "NaN"),
        valid_body.upper(),
    ]
    bodies += [
        f'{{"status_code": 1, "status_code": {code}}}'
        for code in ("0", "-0.0", "0e3", '"0"', "false", "[0]")
    ]
    rng = Random(1)
    for _ in range(3000):
        pos = rng.randrange(len(valid_body))
        bodies.append(
            valid_body[:pos]
            + rng.choice(["", *'{}[]",:\\ \t0-.ex/'])
            + valid_body[pos + rng.randrange(2) :]
        )
    responses_df = make_input_df(
        spark,
        "feed_responses",
        [make_response("heat", "1", body=body) for body in bodies],
    )
    outcomes = collect_sorted_rows(
        feed.classify_responses(responses_df), "body", "outcome"
    )
    assert [
        (body, outcome)
        for body, outcome in outcomes
        if outcome != expected_outcome(body)
    ] == []


def test_classifies_edge_case_envelopes(spark):
    expected = {
        '{"status_code":0,"flag":{"a":1,"a":2}}': "auth_error",
        '{"flag":{"x":{"a":1,"a":2},"status_code":0}}': "auth_error",
        '{"status_code":0,"flag":"\\u0030"}': "auth_error",
        '{"status_code":0},{"end_of_text":"yes"}] junk': "malformed",
        '{"status_code":0},{"end_of_text":0}] junk': "malformed",
        '{"status_code":0e-5e-3}': "malformed",
        '{"status_code":1e-400}': "api_error",
        '{"status_code":0.' + "0" * 400 + "1}": "api_error",
        '{"status_code":"-0.0"}': "api_error",
        '{"status_code":-0.000E-400,"fl\\u0061g":null,"msg":"\\u001e-5"}': "ok",
    }
    responses_df = make_input_df(
        spark,
        "feed_responses",
        [make_response("heat", "1", body=body) for body in expected],
    )
    assert (
        dict(
            collect_sorted_rows(
                feed.classify_responses(responses_df), "body", "outcome"
            )
        )
        == expected
    )


def test_preserves_nested_values_verbatim(spark):
    values = [
        '{"x": 1.50}',
        "[1.50, 2]",
        "[0.0001]",
        "[ ]",
        '{"a":\n\t[{"b": "]}\\"\\\\\\u00e9甲🙂"}, [[1e400]]], "a": -0}',
    ]
    heat_json = ", ".join(f'{{"val1": {value}, "val2": 1.50}}' for value in values)
    constituents_json = ", ".join(
        f'{{"code":{value}, "isvalid": 1.50}}' for value in values
    )
    expected = [(item_no, value, "1.50") for item_no, value in enumerate(values)]
    observations_df = feed.heat_observations(
        answers(spark, "heat", f'[{heat_json}, "{{}}", [{{}}]]')
    )
    assert collect_sorted_rows(observations_df, "item_no", "val1", "val2") == expected
    constituents_df = feed.constituent_records(
        answers(spark, "constituents", f'{{"symbols": [{constituents_json}]}}')
    )
    assert (
        collect_sorted_rows(constituents_df, "item_no", "code", "isvalid") == expected
    )


def random_json(rng, depth):
    """Generate JSON text with random whitespace, edge-case strings and numbers that a double cannot represent."""

    def add_whitespace(text):
        return rng.choice(["", " ", "\n\t"]) + text + rng.choice(["", "\r "])

    strings = [
        '""',
        '"["',
        '"{\\"a\\"}"',
        '"[\\""',
        '"\\\\"',
        '"\\u007b\\ud83d\\/"',
        '"甲🙂\u2028\x7f"',
        '"$0,]"',
    ]
    if not depth or rng.random() < 0.3:
        return rng.choice(
            [*strings, "1.50", "-0", "1E+400", "12345678901234567890.10", "true"]
        )
    values = [
        add_whitespace(random_json(rng, depth - 1)) for _ in range(rng.randrange(4))
    ]
    if rng.random() < 0.5:
        return "[" + ",".join(values) + "]"
    return (
        "{"
        + ",".join(f"{add_whitespace(rng.choice(strings))}:{value}" for value in values)
        + "}"
    )


def test_preserves_random_arrays_and_objects_verbatim(spark):
    rng = Random(2)
    values = [
        value for value in (random_json(rng, 5) for _ in range(600)) if value[0] in "[{"
    ]
    items = [f'{{ "val1" : {value}}}' for value in values]
    responses_df = answers(spark, "heat", f"[{' ,'.join(items)}]")
    assert collect_sorted_rows(
        feed.heat_observations(responses_df), "item_no", "val1"
    ) == list(enumerate(values))
    assert collect_sorted_rows(
        feed.news_items(responses_df), "item_no", "item_json"
    ) == list(enumerate(items))


@pytest.mark.parametrize(
    ("flatten", "wrapping", "element"),
    [
        (feed.news_items, "[%s]", '{"id": %d, "tags": ["a", {"b": 1.50}]}'),
        (
            feed.heat_observations,
            '[%s], "meta": {}',
            '{"date": "2023-01-02", "val1": %d.50}',
        ),
        (feed.constituent_records, '{"symbols": [%s]}', '{"code": [%d], "isvalid": 1}'),
        (
            lambda df: news.profile_fields(feed.news_items(df)),
            "[{%s}]",
            '"field %d": [1]',
        ),
    ],
)
def test_flattening_scales_linearly_with_body_size(spark, flatten, wrapping, element):
    def time_flatten(n_elements):
        responses_df = answers(
            spark, "any", wrapping % ",".join(element % i for i in range(n_elements))
        )
        start_time = time.perf_counter()
        assert len(flatten(responses_df).toArrow()) == n_elements
        return time.perf_counter() - start_time

    # Eight times the elements would take sixty-four times as long if the work were quadratic.
    assert time_flatten(80_000) < 16 * time_flatten(10_000)


def test_news_items_preserve_numeric_precision(spark):
    item = '{"a": 12345678901234567890.12, "b": 1e400, "c": [1e-400, {"d": 0.10}]}'
    items_df = feed.news_items(
        answers(spark, "news", f'["{{}}", [{item}], {item}, 3]', item)
    )
    [(item_no, item_json)] = collect_sorted_rows(items_df, "item_no", "item_json")
    assert (item_no, parse_exactly(item_json)) == (2, parse_exactly(item))
    assert collect_sorted_rows(
        news.profile_fields(items_df), "field_name", "json_type"
    ) == [("a", "number"), ("b", "number"), ("c", "array")]


def test_current_responses_include_all_pages_but_not_duplicates_or_older_batches(spark):
    cases = [
        (make_response("heat", "1", ["old"], batch_id=1), False),
        (make_response("heat", "1", ["page 1"], batch_id=2, http_status=502), False),
        (make_response("heat", "1", ["page 1"], batch_id=2), True),
        (make_response("heat", "1", ["page 2"], batch_id=2), True),
        (make_response("heat", "1", ["page 1"], batch_id=2), False),
        (make_response("news", "1", ["only batch"], batch_id=1), True),
        (make_response("catalog", None, ["before a failure"], batch_id=1), False),
        (make_response("catalog", None, batch_id=2, body="<html>"), False),
    ]
    triaged_df = feed.triage_responses(
        make_input_df(spark, "feed_responses", [row for row, _ in cases])
    )
    assert [
        row[1] for row in collect_sorted_rows(triaged_df, "response_id", "is_current")
    ] == [is_current for _, is_current in cases]


def test_preserves_value_formatting_and_skips_non_object_items(spark):
    payload = r"""[7, {"date": "a\"b\": 1.50", "val1": 1.50, "val2" : 0.0001}, "{\"val1\": 1}", null, [{}],
                   {"val1": 1E+2, "val2": 12345678901234567890.10, "Date": "x"}, {"val1": -0, "val2": true}]"""
    observations_df = feed.heat_observations(
        answers(spark, "heat", payload, "null", '{"val1": 1}', '"[{}]"')
    )
    assert collect_sorted_rows(
        observations_df, "item_no", "obs_date", "val1", "val2"
    ) == [
        (1, 'a"b": 1.50', "1.50", "0.0001"),
        (5, None, "1E+2", "12345678901234567890.10"),
        (6, None, "-0", "true"),
    ]


def test_catalog_entries_require_numeric_or_string_id_and_name(spark):
    payload = """[{"id": 17, "name": "AI"}, {"id": "17", "name": 5.10}, {"id": "true", "name": " "},
                  {"id": true, "name": "x"}, {"id": 1, "name": ""}, {"id": 1, "name": ["x"]}, 3, null]"""
    items_df = feed.parse_catalog_items(answers(spark, "catalog", payload))
    entries = collect_sorted_rows(
        feed.filter_valid_catalog_entries(items_df), "item_no", "concept_id", "concept"
    )
    assert entries == [(0, "17", "AI"), (1, "17", "5.10"), (2, "true", " ")]
    reasons = [
        reason
        for _, reason in collect_sorted_rows(
            records.filter_rejected(items_df), "item_no", "reject_reason"
        )
    ]
    assert reasons == [
        "missing_id",
        "missing_name",
        "missing_name",
        "missing_id",
        "missing_id",
    ]


def test_large_news_items_are_not_truncated(spark):
    item = {
        "title": '\\"\n甲\U0001f600' * 100_000,
        "n": 10**30,
        "x": 0.1,
        "none": None,
        "deep": {"a": [1, {}]},
    }
    items_df = feed.news_items(answers(spark, "news", json.dumps([item])))
    [(n_fields, item_json)] = collect_sorted_rows(items_df, "n_fields", "item_json")
    assert (n_fields, json.loads(item_json)) == (5, item)
    assert news.profile_fields(items_df).count() == 5


def test_duplicate_key_uses_type_of_last_value(spark):
    payload = '[{"a": 1, "A": "1", "a": {"b": 1, "b": 2}, "": null}, {"a": "{}", "A": "true"}]'
    items_df = feed.news_items(answers(spark, "news", payload))
    assert collect_sorted_rows(items_df, "n_fields") == [(2,), (3,)]
    assert collect_sorted_rows(
        news.profile_fields(items_df), "field_name", "json_type", "item_share"
    ) == [
        ("", "null", 0.5),
        ("A", "string", 1.0),
        ("a", "object", 0.5),
        ("a", "string", 0.5),
    ]


def test_event_date_uses_add_date_when_present(spark):
    cases = [
        (("0.8", "1", "2023-01-02", None), (0.8, "ADD", day("01-02"), None)),
        (("n/a", "0", None, "2023-02-01"), (0.0, "REMOVE", day("02-01"), None)),
        ((None, "0", "2023-01-02", "2023-02-01"), (0.0, "REMOVE", day("01-02"), None)),
        ((" 5e-1 ", "2", "2023-1-5 10:11:12", None), (0.5, "2", day("01-05"), None)),
        (("-1e999", None, "", "2023-02-01"), (0.0, "", None, None)),
        (("0.5", "1", "junk", "2023-02-01"), (0.5, "ADD", None, "bad_date")),
    ]
    fields = ("concept_similarity", "isvalid", "add_date", "del_date")
    raw_df = make_input_df(
        spark,
        "raw_constituents",
        [{"code": "A", **dict(zip(fields, values))} for values, _ in cases],
    )
    validated_rows = collect_sorted_rows(
        records.validate_constituents(raw_df),
        "seq",
        "similarity",
        "status",
        "event_date",
        "reject_reason",
    )
    assert [row[1:] for row in validated_rows] == [expected for _, expected in cases]
