"""Tests for column functions on synthetic edge-case inputs."""

from __future__ import annotations

import hashlib
import random
from datetime import date, datetime
from decimal import Decimal
from urllib.parse import quote

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, format_string, isnotnull

from stowline.functions.contacts import is_email, normalise_phone
from stowline.functions.dates import hour_start, strict_date
from stowline.functions.html import titled_links
from stowline.functions.json_fields import (
    as_date,
    as_integer,
    as_money,
    as_text,
    parse_raw_fields,
)
from stowline.functions.text import percent_encode, strip_white_space, title_case
from tests import by_hand
from tests.awkward_data import random_page


def evaluate(spark, column_fn, values, data_type="string"):
    df = spark.createDataFrame(
        list(enumerate(values)), f"n int, value {data_type}"
    ).coalesce(1)
    return [row[1] for row in sorted(df.select("n", column_fn(col("value"))).collect())]


def assert_cases(spark, column_fn, cases: dict) -> None:
    assert dict(zip(cases, evaluate(spark, column_fn, cases))) == cases


def test_title_case_capitalises_after_any_separator(spark):
    cases = {"ana-lu d'vor 2ND": "Ana-Lu D'Vor 2nd", " иВАН_петров\n": " Иван_Петров\n"}
    assert_cases(spark, title_case, {**cases, "ⓐⒷx": "ⓐⒷX", "": "", None: None})


def test_strips_all_unicode_whitespace(spark):
    long_text = "a" + " " * 200_000 + "b"
    cases = {
        "\u00a0\t a b\u2003\r\n\x85": "a b",
        " \n": "",
        "\u200bx": "\u200bx",
        long_text: long_text,
    }
    assert_cases(spark, strip_white_space, cases)


@given(st.lists(st.text(), min_size=50, max_size=50))
def test_percent_encode_matches_urllib_quote(spark, texts):
    texts = [*texts, "a b/c~d*e+я%2F", "".join(map(chr, range(128)))]
    assert evaluate(spark, percent_encode, texts) == [quote(text) for text in texts]


def test_phone_normalisation_and_email_validation(spark):
    assert_cases(
        spark,
        normalise_phone,
        {"+7 (000) 111-22-77": "80001112277", "٧x": "", None: None},
    )
    assert_cases(
        spark, is_email, {"A.b@c.example": True, "a@c.example\n": False, "a@c": False}
    )


def test_strict_date_accepts_only_valid_iso_dates(spark):
    invalid_dates = [
        "2024",
        "2023-02-29",
        "0000-01-01",
        "2024-1-05",
        "2024-01-05\n",
        "2024-01-05T",
        None,
    ]
    assert_cases(
        spark,
        strict_date,
        {"2024-02-29": date(2024, 2, 29), **dict.fromkeys(invalid_dates)},
    )


def test_hour_start_preserves_hour_in_session_timezone_dst_gap(spark):
    timestamps = [datetime(2024, 3, 10, 2, 30)]
    hours = evaluate(spark, lambda _: hour_start("value"), timestamps, "timestamp_ntz")
    assert hours == [datetime(2024, 3, 10, 2)]


@pytest.mark.parametrize(
    ("convert", "accepted", "refused"),
    [
        (
            as_integer,
            {"5": 5, '"007"': 7, "-0": 0, str(-(2**63)): -(2**63)},
            [
                "5.0",
                "1e2",
                '"+5"',
                '" 5"',
                '"٥"',
                str(2**63),
                "9" * 5000,
                "true",
                "[5]",
                "null",
            ],
        ),
        (
            as_money,
            {
                "1.005": Decimal("1.01"),
                "-0.005": Decimal("-0.01"),
                "1.00499999999999999999999999999999999999999999": Decimal("1.00"),
                '"2.5e3"': Decimal("2500.00"),
                "99999999.994": Decimal("99999999.99"),
                "1e-999999999999": Decimal("0.00"),
                "0e999": Decimal("0.00"),
            },
            [
                "99999999.995",
                "1e999999999999",
                '"1,5"',
                '".5"',
                '"01"',
                '"NaN"',
                '""',
                "false",
            ],
        ),
        (
            as_date,
            {'"2024-02-29"': date(2024, 2, 29)},
            ['"2024"', '"2023-02-29"', "20240229"],
        ),
        (
            as_text,
            {'" \\"é\\n"': ' "é\n', '""': "", '"\\ud83d"': "?"},
            ["17", "{}", "null"],
        ),
    ],
)
def test_json_field_type_conversion(spark, convert, accepted, refused):
    def parse_field(value):
        return convert(parse_raw_fields(format_string('{"x": %s}', value), ["x"])["x"])

    assert_cases(spark, parse_field, {**accepted, **dict.fromkeys(refused)})


def test_parse_raw_fields_requires_single_valid_json_object(spark):
    invalid_bodies = [
        "",
        "null",
        "[{}]",
        "{} {}",
        '{"x": 1,}',
        "{'x': 1}",
        '{"y": NaN}',
        '{"x": 01}',
    ]
    cases = dict.fromkeys([*invalid_bodies, '{"x": "\n"}', "[" * 100_000, None], False)
    assert_cases(
        spark,
        lambda body: isnotnull(parse_raw_fields(body, ["x"])),
        {**cases, " {}\n": True},
    )
    cases = {'{"x": 1, "x": 2}': 2, '{"X": 1, "y": {"x": 1}}': None}
    assert_cases(
        spark, lambda body: as_integer(parse_raw_fields(body, ["x"])["x"]), cases
    )


def collect_links(
    spark, pages, result_selector="div.element", title_selector="p.name", limit=5
):
    links_per_page = evaluate(
        spark,
        lambda html: titled_links(html, result_selector, title_selector, limit),
        pages,
    )
    return [[tuple(link) for link in links] for links in links_per_page]


def test_link_extraction_matches_dom_parser_on_random_markup(spark):
    rng = random.Random(0)
    pages = [random_page(rng) for _ in range(3000)]
    expected = [by_hand.extract_page_links(page) for page in pages]
    assert sum(map(len, expected)) > 1000
    assert collect_links(spark, pages) == expected


def test_link_extraction_handles_truncated_and_adversarial_markup(spark):
    prefix = '<div class="element"><p class="name"><a href="/1">Dune</a> <span>1984'
    suffixes = [
        "",
        "<span cla",
        "<!-- open",
        "<script>x",
        "<![odd stuff]>",
        "<a " * 100_000,
    ]
    suffixes += ["<b>" * 100_000 + "</i>" * 100_000, '<a href="' + "<" * 100_000]
    pages = [prefix + suffix for suffix in suffixes]
    assert collect_links(spark, pages) == [[("Dune1984", "/1")]] * len(suffixes)


def test_selectors_and_limit_are_configurable(spark):
    page = "".join(f'<li><a href="/{n}">{n}</a></li>' for n in range(7))
    assert collect_links(spark, [page, None], "li", "a", 2) == [
        [("0", "/0"), ("1", "/1")],
        [],
    ]
