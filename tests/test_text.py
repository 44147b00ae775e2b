"""Test field splitting, cleaning and validation. The malformed inputs are synthetic."""

from itertools import pairwise, product
from random import Random

from faregate.functions.text import (
    clean_field,
    is_missing,
    extract_fields,
    normalize_label,
    split_fields,
    parse_strict_int,
)
from tests.support import evaluate


def split_by_counting(line: str) -> list[str]:
    delimiter_positions = [
        i for i, char in enumerate(line) if char == "," and line[i:].count('"') % 2 == 0
    ]
    return [
        line[start + 1 : end]
        for start, end in pairwise([-1, *delimiter_positions, len(line)])
    ]


def random_lines() -> list[str]:
    rng, alphabet = Random(1), ',,,""a $\\é😀\x85'
    return ["".join(rng.choices(alphabet, k=rng.randrange(30))) for _ in range(5000)]


def assert_maps(spark, expression, cases: dict) -> None:
    assert dict(zip(cases, evaluate(spark, expression, cases))) == cases


def test_split_known_lines(spark, value):
    cases = {
        'a,"b,c",d': ["a", '"b,c"', "d"],
        'a,"b,c,d': ['a,"b', "c", "d"],
        'a","b,c': ['a","b', "c"],
        '"x""y",z': ['"x""y"', "z"],
        "a,b,": ["a", "b", ""],
        ",,": ["", "", ""],
        "": [""],
    }
    assert_maps(spark, split_fields(value), cases)


def test_split_matches_quote_counting_reference(spark, value):
    assert_maps(
        spark,
        split_fields(value),
        {line: split_by_counting(line) for line in random_lines()},
    )


def test_extract_fields_matches_full_split(spark, value):
    lines = random_lines()
    for line, extracted in zip(
        lines, evaluate(spark, extract_fields(value, [0, 2], 5), lines)
    ):
        fields = split_by_counting(line)
        if len(fields) < 5:
            assert len(extracted) < 5
        else:
            assert (len(extracted), extracted[0], extracted[2]) == (
                5,
                fields[0],
                fields[2],
            )


def test_many_quotes_do_not_overflow_the_stack(spark, value):
    quoted_field = '"q,"' * 50_000
    line = f"a,{quoted_field},c,d"
    assert evaluate(spark, split_fields(value), [line]) == [
        ["a", quoted_field, "c", "d"]
    ]
    assert evaluate(spark, extract_fields(value, [0, 2], 4), [line]) == [
        ["a", "", "c", ""]
    ]


def test_clean_field_trims_then_unquotes(spark, value):
    fields = [
        "".join(chars)
        for n in range(5)
        for chars in product('" \x01!#a\xa0😀', repeat=n)
    ]
    expected = {
        text: text.strip(" \x01").removeprefix('"').removesuffix('"') for text in fields
    }
    assert_maps(spark, clean_field(value), {**expected, None: None})


def test_missing_values(spark, value):
    missing = dict.fromkeys(
        [None, "", "  ", "\t\x00", "null", "NULL", "None", "nOnE"], True
    )
    present = dict.fromkeys(
        [" null ", "n/a", "nan", "-", "0", "nulls", "\xa0", "T123"], False
    )
    assert_maps(spark, is_missing(value), missing | present)


def test_strict_integer_parsing(spark, value):
    valid_cases = {"5": 5, "+5": 5, "-0": 0, "0" * 40 + "7": 7, "2147483647": 2**31 - 1}
    invalid_inputs = [
        " 5",
        "5 ",
        "5\n",
        "5.0",
        "1,234",
        "1e3",
        "2147483648",
        "0x1F",
        "5L",
        "+",
        "",
        "٣",
    ]
    assert_maps(
        spark, parse_strict_int(value), valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_normalize_label_lowercases_only_ascii(spark, value):
    assert_maps(
        spark, normalize_label(value), {" Tap \t- ÉCO\x01": "tap - Éco", "tap": "tap"}
    )
