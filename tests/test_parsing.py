"""Test schema-based JSON parsing on synthetic documents with type mismatches and syntax errors."""

from __future__ import annotations

import json
import random

from filmstrata.operators.parsing import with_parsed_json
from filmstrata.schemas import DOCUMENT
from tests.support import rows

# Maps each JSON literal to its expected value in an integer field and in a floating-point field.
PARSING_CASES = {
    "12": (12, 12.0),
    "12.0": (12, 12.0),
    "1.2e1": (12, 12.0),
    "12.5": (None, 12.5),
    '"12"': (12, 12.0),
    '"-0.5"': (None, -0.5),
    "9223372036854775808": (None, 2.0**63),
    "1e999": (None, None),
    '"NaN"': (None, None),
    '""': (None, None),
    '"n/a"': (None, None),
    "true": (None, None),
    "null": (None, None),
    "[1]": (None, None),
    '{"id": 1}': (None, None),
}


def parse(session, texts, *fields: str) -> dict[str, tuple]:
    documents_df = session.createDataFrame([(text,) for text in texts], "text string")
    parsed_df = with_parsed_json(documents_df, "text", DOCUMENT).selectExpr(
        "text", *fields
    )
    return {text: tuple(values) for text, *values in rows(parsed_df)}


def test_fields_are_parsed_independently(any_mode):
    template = """{"movie": {"vote_count": %s, "budget": %s, "title": "Kept"},
                   "credits": {"cast": [{"id": %s, "name": "Ann"}, null]}, "fetched_at": 5}"""
    expected = {
        template
        % (votes, budget, person_id): (
            PARSING_CASES[votes][0],
            PARSING_CASES[budget][1],
            [PARSING_CASES[person_id][0], None],
            ["Ann", None],
            "Kept",
            5,
        )
        for votes in PARSING_CASES
        for budget in PARSING_CASES
        for person_id in PARSING_CASES
    }
    fields = [
        "movie.vote_count",
        "movie.budget",
        "credits.cast.id",
        "credits.cast.name",
    ]
    assert parse(any_mode, expected, *fields, "movie.title", "fetched_at") == expected


def test_only_well_formed_json_objects_are_parsed(spark):
    valid_json = json.dumps(
        {"movie": {"id": 1, "title": 'a"\\b', "genres": [{"id": 2}, None]}, "x": {}}
    )
    rng = random.Random(2)

    def mutate_json() -> str:
        offset = rng.randrange(len(valid_json) + 1)
        inserted = rng.choice(["", *'{}[]",:\\ 0e-'])
        return valid_json[:offset] + inserted + valid_json[offset + rng.randint(0, 2) :]

    def has_movie(text: str) -> bool:
        try:
            return isinstance(json.loads(text).get("movie"), dict)
        except (ValueError, AttributeError):
            return False

    texts = [mutate_json() for _ in range(3000)]
    texts += [
        "",
        "null",
        f"[{valid_json}]",
        f"{valid_json},{valid_json}",
        valid_json + "]}",
        valid_json * 2,
    ]
    texts += [
        '{"_seal": "x", "objection": 1, "movie": {}}',
        valid_json + '],"parts":[{},' + valid_json,
    ]
    assert parse(spark, texts, "movie IS NOT NULL") == {
        text: (has_movie(text),) for text in texts
    }


def test_mistyped_array_element_does_not_affect_other_elements(spark):
    text = (
        '{"movie": {"genres": [{"name": "A"}, "x", 7, [{}], {"id": "2", "name": "B"}]}}'
    )
    (actual,) = parse(spark, [text], "movie.genres.name", "movie.genres[4].id").values()
    assert actual == (["A", None, None, None, "B"], 2)
