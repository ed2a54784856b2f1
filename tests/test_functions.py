"""Tests for scalar functions, using fixed examples and random synthetic input."""

import json
import random
import sys
import unicodedata
from decimal import Decimal

import pytest

from skuloom.functions import decimals, http, json_tokens, product, text
from skuloom.functions.html_cards import cards_as_envelope
from skuloom.functions.json_digest import value_digest
from skuloom.functions.sql import with_column_exprs_once, let, literal, safe_ratio
from tests.model import items
from tests.support import frame, get_executed_plan, collect_rows


def evaluate(spark, expression, values, nfkc=False):
    """Evaluate ``expression`` over a string column ``x`` and return the results keyed by input."""
    df = frame(
        spark,
        "x STRING, given STRING",
        [{"x": value, "given": value} for value in values],
    )
    df = text.normalize_nfkc(df, ["x"]) if nfkc else df
    results = collect_rows(df.selectExpr("given", f"{expression} AS y"))
    return {row["given"]: row["y"] for row in results}


def assert_evaluates_to(spark, expression, expected):
    assert evaluate(spark, expression, expected) == expected


def assert_normalizes_to(spark, function, expected):
    assert evaluate(spark, function("x"), expected, nfkc=True) == expected


def make_random_strings(fragments, count, max_fragments):
    rng = random.Random(0)
    return {
        "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))
        for _ in range(count)
    }


def test_literal_round_trips_special_characters(spark):
    value = "it's \\ ${spark.app.name} \n é"
    assert spark.range(1).selectExpr(literal(value)).first()[0] == value


def test_cleaning_examples(spark):
    assert_normalizes_to(spark, text.clean, {" ﬁne \x1fwire​ ": "fine wire​"})
    assert_normalizes_to(
        spark, text.clean_sku, {"№5-ß": "NO5SS", "арт": "", " ｈb 8": "HB8"}
    )
    assert_normalizes_to(
        spark, text.clean_currency, {" руб": "RUB", "＄": "USD", "kzt": "KZT", "": ""}
    )


def test_text_functions_match_python_across_unicode(spark):
    chars = [chr(code_point) for code_point in range(sys.maxunicode)]
    chars = [
        char for char in chars if unicodedata.category(char) not in ("Cn", "Cs", "Co")
    ]
    samples = ["".join(chars[i : i + 40]) for i in range(0, len(chars), 40)]
    samples += [
        f"{char}a{char}" for char in chars if char.isspace() or not char.isprintable()
    ]
    assert_normalizes_to(
        spark, text.clean, {sample: items.clean_text(sample) for sample in samples}
    )
    assert_evaluates_to(
        spark, text.fold_case("x"), {sample: sample.casefold() for sample in samples}
    )
    assert_evaluates_to(
        spark, text.strip("x"), {sample: sample.strip() for sample in samples}
    )


def test_decimal_functions_match_python(spark):
    samples = make_random_strings([*"00159", *".,eE+- \t", "9" * 14], 20_000, 7) - {""}
    samples = {
        sample for sample in samples if "99999" not in sample.lower().partition("e")[2]
    }
    parsed = {sample: items.parse_amount(sample) for sample in samples}
    normalized = {
        sample: None if value is items.UNPARSEABLE else str(value)
        for sample, value in parsed.items()
    }
    assert_evaluates_to(spark, decimals.normalize_decimal("x"), normalized)
    valid = set(normalized.values()) - {None}
    assert_evaluates_to(
        spark,
        decimals.as_decimal("x"),
        {amount: items.round_to_nine_places(amount) for amount in valid},
    )
    assert_evaluates_to(
        spark,
        decimals.is_positive("x"),
        {amount: Decimal(amount) > 0 for amount in valid},
    )


def test_json_tokens_round_trip_valid_json_and_reject_invalid_json(spark):
    # Randomly corrupt a synthetic document.
    valid_json = '{"a": [10.50, -0, 1e3, "x:\\"", {"b": null}, true], "c": ":", "d": {}, "e": "1:"}'
    rng = random.Random(0)
    fragments = ["", *'{}[]":,\\ 0.e-\t', "null", "NaN", "'", '"a"']
    edits = (
        (rng.randrange(len(valid_json) + 1), rng.randrange(3)) for _ in range(8000)
    )
    samples = {
        valid_json[:offset] + rng.choice(fragments) + valid_json[offset + length :]
        for offset, length in edits
    }
    samples |= make_random_strings(fragments, 8000, 6)
    df = frame(spark, "x STRING", [{"x": sample} for sample in samples])
    parsed_df = with_column_exprs_once(df, token=json_tokens.parse("x")).selectExpr(
        "x",
        f"{json_tokens.as_json('token')} AS again",
        f"{json_tokens.parse_fields('x', ['c'])} IS NOT NULL AS is_object",
    )
    for row in collect_rows(parsed_df):
        value = items.load(row["x"])
        round_tripped = items.load(row["again"])
        assert row["is_object"] == isinstance(value, dict), row
        assert (row["again"] is None) == (value is items.UNPARSEABLE), row
        assert value is items.UNPARSEABLE or items.dump(round_tripped) == items.dump(
            value
        ), row


def test_payload_matches_python_ascii_json(spark):
    names = make_random_strings(
        [*'"\\/u,: aF0\n\x01\x1f\x7f\x80éЖ\U0001f525', "\\u00E9"], 3000, 8
    )
    blank_product = dict.fromkeys(("supplier", *product.FIELDS), "") | {"price": None}
    products = [blank_product | {"name": name} for name in names]
    df = frame(spark, ", ".join(f"{field} STRING" for field in blank_product), products)
    payload_rows = collect_rows(df.selectExpr(f"{product.payload()} AS payload"))
    assert {row["payload"] for row in payload_rows} == {
        json.dumps(p, sort_keys=True) for p in products
    }


def test_host_parsing_and_allowlist(spark):
    # The URLs and their user info are fictitious.
    hosts = {
        "HTTP://me:x@y@Shop.TEST:80/a@b": "shop.test",
        "//[::1]:9?x": "::1",
        "http://localhost@far.invalid": "far.invalid",
        "http://far.invalid#@localhost": "far.invalid",
        "http://[::1/feed": "",
        "http://::1]": "",
        "shop.test/a": "",
        None: "",
    }
    assert_evaluates_to(spark, http.host("x"), hosts)
    allowed = {
        "//a.local": True,
        "//local": False,
        "//[::1].invalid": False,
        "//atest": False,
    }
    assert_evaluates_to(spark, http.LOCAL_HOSTS.allows(http.host("x")), allowed)


def test_safe_ratio_rounds_half_to_even(spark):
    ratios_df = spark.range(1).selectExpr(
        safe_ratio("1", "128"),
        safe_ratio("3", "128"),
        safe_ratio("1", "640"),
        safe_ratio("1", "0"),
    )
    assert tuple(ratios_df.first()) == (0.007812, 0.023438, 0.001562, None)


def test_html_cards_ignore_non_product_markup_and_unescape_once():
    page = """<style>p[data-product]{}</style><!-- <p data-product> --><![x]>
              <P DATA-PRODUCT data-sku=a data-sku='&amp;lt;' data-url/><a rel=next>"""
    assert json.loads(cards_as_envelope(page, 4)) == {
        "items": [{"product": "", "sku": "&lt;", "url": ""}],
        "next_page": 5,
    }
    assert cards_as_envelope("<main data-product-list>", 0) is None


@pytest.mark.parametrize(
    ("one", "other", "equal"),
    [
        ('[{"a":1,"b":"é"}]', '[ {"b":"\\u00e9", "a":1} ]', True),
        ("[1e3, -0, -0.0, 7.0]", '{"items": [1000.0, 0, 0.0, 7.00]}', True),
        ("[1e3]", "[1000]", False),
        ("[7]", '["7"]', False),
        ("[1]", "[true]", False),
        ('[{"a":null}]', "[{}]", False),
        ("[1,2]", "[2,1]", False),
        ("[0.1]", "[0.10000000000000000000000000000001]", True),
    ],
)
def test_digests_match_only_for_equivalent_json(one, other, equal):
    assert (value_digest(one) == value_digest(other)) == equal


def test_page_tokens_accept_integers_in_any_notation(spark):
    valid = {
        "2": 2,
        "-20": -20,
        '"007"': 7,
        "2.0": 2,
        "-1.50e1": -15,
        "200e-2": 2,
        "0.02E+3": 20,
    }
    invalid = [
        "2.5",
        "2.00000000000000000000001",
        "1e19",
        "1e99999999999",
        "1e-9",
        '"2.0"',
        "true",
    ]
    integer_expr = let(
        "_token", json_tokens.parse("x"), json_tokens.as_integer("_token")
    )
    assert_evaluates_to(spark, integer_expr, valid | dict.fromkeys(invalid))


def test_payload_escapes_long_strings_without_splitting(spark):
    blank_product = dict.fromkeys(("supplier", *product.FIELDS), "")
    large_product = blank_product | {
        "name": "Ж" * 50_000,
        "brand": "Я\\uAB " * 20_000,
        "url": "A" * 100_000,
    }
    df = frame(
        spark, ", ".join(f"{field} STRING" for field in blank_product), [large_product]
    ).repartition(1)
    payload_df = df.selectExpr(f"{product.payload()} AS payload")
    assert collect_rows(payload_df) == [
        {"payload": json.dumps(large_product, sort_keys=True)}
    ]
    assert "zip_with" not in get_executed_plan(
        payload_df
    ) and "split(" not in get_executed_plan(payload_df)
