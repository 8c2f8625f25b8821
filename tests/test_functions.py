"""Edge-case tests for column expressions, with ANSI mode on and off."""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timezone

from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from filmstrata.functions import (
    casting,
    cleaning,
    credits,
    json_text,
    measures,
    names,
    utc,
)
from filmstrata.schemas import CREDITS, DOCUMENT, INT, LONG
from tests.support import evaluate, rows


def assert_function_results(
    spark, function, cases: dict, dtype: str = "string"
) -> None:
    assert (
        dict(zip(cases, evaluate(spark, function(col("x")), list(cases), dtype)))
        == cases
    )


def test_blank_strings_become_null_and_others_are_not_trimmed(any_mode):
    assert_function_results(
        any_mode,
        cleaning.blank_to_null,
        {"": None, "  ": None, "\t": "\t", " a ": " a "},
    )
    assert_function_results(
        any_mode, cleaning.has_text, {None: False, " ": False, "\t": True}
    )


def test_placeholder_to_null_ignores_case_and_padding(any_mode):
    cases = {
        " no DATA ": None,
        "n/a": None,
        "": None,
        None: None,
        " real ": " real ",
        "nan": "nan",
    }
    assert_function_results(any_mode, cleaning.placeholder_to_null, cases)
    assert_function_results(
        any_mode,
        lambda x: cleaning.placeholder_to_null(x, ["SOON"]),
        {"soon": None, "na": "na"},
    )


def test_zero_becomes_null(any_mode):
    assert_function_results(
        any_mode, cleaning.zero_to_null, {0.0: None, None: None, -5.0: -5.0}, "double"
    )


def test_null_where_returns_null_only_when_condition_is_true(any_mode):
    assert_function_results(
        any_mode,
        lambda x: cleaning.null_where(lit(7), x == 0),
        {0: None, 1: 7, None: 7},
        "int",
    )


def test_text_to_double_accepts_only_finite_numbers(any_mode):
    valid = {"120": 120.0, " -1.5e2 ": -150.0, ".5": 0.5}
    invalid = [
        "",
        " ",
        "n/a",
        "12 million",
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "0x1p3",
        "true",
        None,
    ]
    assert_function_results(
        any_mode, casting.text_to_double, valid | dict.fromkeys(invalid)
    )


def test_text_to_integer_rejects_fractions_and_overflow(any_mode):
    valid = {"12": 12, " 12 ": 12, "12.0": 12, "1.2E1": 12, str(2**63 - 1): 2**63 - 1}
    invalid = ["12.5", str(2**63), "1e40", "", "x"]
    assert_function_results(
        any_mode,
        lambda x: casting.text_to_integer(x, LONG),
        valid | dict.fromkeys(invalid),
    )
    assert_function_results(
        any_mode, lambda x: casting.text_to_integer(x, INT), {"7": 7, str(2**31): None}
    )


def test_text_to_date_accepts_only_valid_iso_dates(any_mode):
    invalid = [
        "",
        "2019-13-01",
        "2019-02-29",
        "2019-2-3",
        "2019",
        "2019-02-03T10",
        "2019-02-03\n",
    ]
    assert_function_results(
        any_mode,
        casting.text_to_date,
        {"2020-02-29": date(2020, 2, 29)} | dict.fromkeys(invalid),
    )


def test_is_json_object_requires_single_well_formed_object(any_mode):
    valid = ["{}", ' {"a": [1, {"b": null}]}\n', '{"a": 1, "a": 2}', '{"_seal": "x"}']
    # Intentionally invalid inputs.
    invalid = [
        "",
        "null",
        "[{}]",
        '{"a": 1',
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        "{'a': 1}",
        '{"a": NaN}',
    ]
    invalid += [
        '{"a": 1,}',
        '{"a": 01}',
        '{"a": "x\ny"}',
        '{"a": "\\q"}',
        '{},{"_seal":1}]',
        None,
    ]
    assert_function_results(
        any_mode,
        json_text.is_json_object,
        dict.fromkeys(valid, True) | dict.fromkeys(invalid, False),
    )
    assert_function_results(
        any_mode, json_text.is_filled_json_object, {" { } ": False, '{"": null}': True}
    )


def test_is_json_object_matches_strict_parser_on_fuzzed_input(spark):
    # Apply random mutations to a synthetic document.
    valid_json = json.dumps(
        {"movie": {"id": 1, "t": 'a"\\b', "g": [{"n": 1.5e3}, None, True]}, "c": {}}
    )
    rng = random.Random(1)

    def mutate_json() -> str:
        pos = rng.randrange(len(valid_json) + 1)
        inserted = rng.choice(["", *'{}[]",:\\ 0e-'])
        return valid_json[:pos] + inserted + valid_json[pos + rng.randint(0, 2) :]

    def is_object(text: str) -> bool:
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    assert_function_results(
        spark,
        json_text.is_json_object,
        {t: is_object(t) for t in (mutate_json() for _ in range(3000))},
    )


def test_type_mismatch_nulls_only_the_affected_field(any_mode):
    movie = {
        "id": "7",
        "budget": "n/a",
        "genres": ["Drama", {"id": 1}],
        "belongs_to_collection": [1],
        "production_countries": {"name": "Nowhere"},
        "production_companies": [None, {"id": "x", "name": "Studio"}],
        "runtime": {"minutes": 90},
        "title": "Kept",
    }
    text = json.dumps(
        {"credits": "none", "movie": movie, "extra": 1, "fetched_at": 5.0}
    )
    typed = json_text.apply_types(json_text.parse_untyped(col("x"), DOCUMENT), DOCUMENT)
    (document,) = evaluate(any_mode, typed, [text], "string")
    non_null = {
        k: v for k, v in document.movie.asDict(recursive=True).items() if v is not None
    }
    companies = [None, {"id": None, "name": "Studio"}]
    genres = [None, {"id": 1, "name": None}]
    assert non_null == {
        "id": 7,
        "title": "Kept",
        "genres": genres,
        "production_companies": companies,
    }
    assert (document.credits, document.fetched_at) == (None, 5)


def test_join_names_skips_nulls_and_blank_result_becomes_null(any_mode):
    name_lists = [["a", None, "b"], [], [None], [" "], None, ["", ""]]
    cleaned = cleaning.blank_to_null(names.join_names(col("x")))
    joined = evaluate(any_mode, cleaned, name_lists, "array<string>")
    assert joined == ["a|b", None, None, None, None, "|"]


def test_splits_pipe_delimited_names(any_mode):
    assert_function_results(
        any_mode, names.split_names, {None: [], " ": [], "|a||a ": ["", "a", "", "a "]}
    )
    assert_function_results(
        any_mode, names.distinct_names, {None: [], "b| |a|b||\t": ["b", "a", "\t"]}
    )
    assert_function_results(
        any_mode, names.first_name, {None: None, "|a": "", " a|b": " a", "a": "a"}
    )


def test_whole_name_and_substring_matching(any_mode):
    cases = {"Drama|ÉTÉ": True, " été": False, "Étéo": False, "": False, None: False}
    assert_function_results(any_mode, lambda x: names.contains_name(x, "Été"), cases)
    assert_function_results(
        any_mode, lambda x: names.contains_name(x, "a|b"), {"a|b": False}
    )
    assert_function_results(
        any_mode,
        lambda x: names.contains_ignore_case(x, "A%"),
        {"la%b": True, "lab": False, None: False},
    )


def test_credit_columns(any_mode):
    def make_person(name, job=None, order=None):
        return {"name": name, "job": job, "order": order}

    cast = [
        make_person("c", order=2),
        None,
        make_person("x"),
        make_person("a", order=0),
        make_person("b", order=0),
    ]
    crew = [
        None,
        make_person("no", "director"),
        make_person("first", "Director"),
        make_person("2nd", "Director"),
    ]
    blank_director = {
        "cast": [],
        "crew": [make_person(" ", "Director"), make_person("2nd", "Director")],
    }
    inputs = [{"cast": cast, "crew": crew}, blank_director, {"crew": []}, None]

    def evaluate_columns(**options):
        director, cast_names, *sizes = credits.credit_columns(
            col("x"), 4, **options
        ).values()
        struct_col = struct(
            *map(cleaning.blank_to_null, (director, cast_names)), *sizes
        )
        return [
            tuple(row)
            for row in evaluate(any_mode, struct_col, inputs, CREDITS.simpleString())
        ]

    assert evaluate_columns() == [
        ("first", "c|x|a", 5, 4),
        (None, None, 0, 2),
        (None, None, None, 0),
        (None, None, None, None),
    ]
    assert evaluate_columns(by_billing=True)[0] == ("first", "a|b|c", 5, 4)


def test_roi_is_revenue_divided_by_budget(any_mode):
    amounts = [(237.0, 2923.71), (0.0, 5.0), (None, 5.0), (10.0, None)]
    films = any_mode.createDataFrame(amounts, "budget_musd double, revenue_musd double")
    result = films.select(F.round(measures.profit(), 2), F.round(measures.roi(), 2))
    assert rows(result) == [(2686.71, 12.34), (5.0, None), (None, None), (None, None)]


def test_whole_dollars_rounds_half_away_from_zero(any_mode):
    assert_function_results(
        any_mode,
        measures.whole_dollars,
        {2.5e-6: 3, -2.5e-6: -3, -1e-7: 0, 1.5: 1500000},
        "double",
    )


def test_dates_use_utc_regardless_of_session_time_zone(any_mode):
    any_mode.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    assert_function_results(
        any_mode,
        utc.month_of_epoch,
        {-1: date(1969, 12, 1), 1706745599: date(2024, 1, 1)},
        "long",
    )
    end_of_day = datetime(2024, 1, 31, 23, 59, 59, 999999, tzinfo=timezone.utc)
    assert_function_results(
        any_mode, utc.date_of_instant, {end_of_day: date(2024, 1, 31)}, "timestamp"
    )
