"""Generate random input tables with nulls in nullable fields and a hot key in a third of the rows.

All data is synthetic, and the malformed JSON is intentional.
"""

from __future__ import annotations

import json
import random
from datetime import date
from pathlib import Path

from tests.builders import START, add_file, landed, request, make_response

GENRES = [
    "Drama",
    "drama",
    "Action",
    "Science Fiction",
    "SCIENCE FICTION",
    " Action",
    "Été",
    "",
    " ",
]
ACTORS = ["Ysmera Quolden", "ysmera quolden", "", " ", "\t", "Ñandú", "😀", "Ａ", "A|B"]
ACTORS += [f"Player {n}" for n in range(40)]
DIRECTORS = [
    "Tovrik Ashmundel",
    " tovrik ashmundel Jr.",
    "Player 1",
    "100%",
    "Al",
    "",
    " ",
]
TEXTS = [
    "",
    " ",
    "\t",
    " no DATA ",
    "N/A",
    'a "b", c\\',
    "two\nlines",
    " padded ",
    "Žluť 😀",
    "plain",
]
STATUSES = ["Released"] * 6 + ["released", "Released ", "Planned", "Canceled"]
DATES = [
    "2019-02-28",
    "2020-02-29",
    "1969-12-31",
    "",
    "2019-02-30",
    "2019-2-3",
    "2019",
    "01/02/2019",
]
IDS = [0, -5, 2**40, 2**63 - 1, *range(1, 90)]
SKEWED_ID = 7


class DirtyDataGenerator(random.Random):
    def maybe(self, value, null_rate: float = 0.15):
        return None if self.random() < null_rate else value

    def pick(self, values):
        return self.maybe(self.choice(values))

    def hot_or(self, hot_value, other_value):
        return hot_value if self.random() < 1 / 3 else other_value

    def entries(self, max_items: int, **fields):
        count = self.randint(0, max_items)
        records = [
            {key: self.pick(values) for key, values in fields.items()}
            for _ in range(count)
        ]
        return self.maybe([self.maybe(record, 0.05) for record in records])

    def joined(self, values, max_items: int):
        return self.maybe("|".join(self.choices(values, k=self.randint(1, max_items))))

    def amount(self, unit: float):
        return self.pick(
            [
                0.0,
                2e-6 * unit,
                -3.5 * unit,
                10.0 * unit,
                self.randint(1, 4000) / 8 * unit,
            ]
        )

    def details(self, movie_id: int) -> dict:
        return {
            "id": self.maybe(
                movie_id if self.random() < 0.9 else self.choice(IDS), 0.05
            ),
            "title": self.pick(TEXTS + ["Title"] * 10),
            "tagline": self.pick(TEXTS),
            "overview": self.pick(TEXTS),
            "poster_path": self.pick(TEXTS),
            "original_language": self.pick(["xx", ""]),
            "status": self.pick(STATUSES),
            "release_date": self.pick(DATES),
            "belongs_to_collection": self.maybe(
                {"id": 1, "name": self.pick(DIRECTORS)}
            ),
            "genres": self.entries(3, name=GENRES),
            "production_companies": self.entries(2, name=ACTORS),
            "production_countries": self.entries(2, name=GENRES),
            "spoken_languages": self.entries(2, name=ACTORS, english_name=GENRES),
            "budget": self.amount(1e6),
            "revenue": self.amount(1e6),
            "runtime": self.pick([0.0, 90.0]),
            "vote_count": self.pick([0, 9, 10, self.randint(0, 5000)]),
            "vote_average": self.pick([0.0, 6.5, 8.25]),
            "popularity": self.pick([1.0, self.random() * 50]),
        }

    def credits(self) -> dict:
        jobs = ["Director", "director", "Writer"]
        return {
            "id": self.pick(IDS),
            "cast": self.entries(
                35, id=IDS, name=ACTORS, character=TEXTS, order=range(5)
            ),
            "crew": self.entries(4, id=IDS[:9], name=DIRECTORS, job=jobs),
        }

    def body(self, payload: dict) -> str:
        text = json.dumps(
            payload, indent=self.choice([None, 1]), ensure_ascii=self.random() < 0.5
        )
        invalid_bodies = [
            "",
            "{}",
            " { } ",
            "null",
            "<html>",
            f"[{text}]",
            text[:-2],
            text + "}",
            text * 2,
        ]
        return text if self.random() < 0.7 else self.choice(invalid_bodies)

    def answer(
        self, fetch_id: int, movie_id: int, payload: dict, offset_seconds: float
    ) -> dict:
        status = self.choice([200] * 8 + [304, 400, 404, 429, 503, None])
        failure = self.pick(["timeout", "connection"])
        return make_response(
            fetch_id,
            movie_id,
            self.maybe(self.body(payload)),
            offset_seconds,
            status,
            failure,
        )

    def film(self, film_id: int) -> dict:
        cast = self.joined(ACTORS[: self.choice([10, 16, None])], 14)
        return {
            "id": film_id,
            "title": self.hot_or("Twin", self.choice([*TEXTS, " twin "])),
            "tagline": self.pick(TEXTS),
            "overview": self.pick(TEXTS),
            "poster_path": self.pick(TEXTS),
            "release_date": self.hot_or(
                date(2001, 1, 1), self.maybe(date(self.randint(1997, 2021), 12, 31))
            ),
            "genres": self.joined(GENRES, 4),
            "production_companies": self.joined(ACTORS, 2),
            "production_countries": self.joined(GENRES, 2),
            "spoken_languages": self.joined(ACTORS, 3),
            "belongs_to_collection": self.hot_or(
                "Saga", self.maybe(self.choice(ACTORS), 0.6)
            ),
            "budget_musd": self.amount(1),
            "revenue_musd": self.hot_or(50.0, self.amount(1)),
            "runtime": self.pick([80.0, 90.0]),
            "vote_count": self.pick([0, 9, 10, 500]),
            "vote_average": self.pick([6.5, self.randint(0, 80) / 8]),
            "popularity": self.maybe(self.random() * 50),
            "cast_names": self.hot_or(f"Brannoc Veltharis|{cast or ''}", cast),
            "director": self.pick(DIRECTORS + ACTORS[-5:]),
        }

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        with_duplicates = (
            rows + self.choices(rows, k=len(rows) // 10) + rows[:1] * (len(rows) // 4)
        )
        return self.sample(with_duplicates, len(with_duplicates))


def write_dirty_tables(folder: Path, seed: int = 0) -> str:
    gen = DirtyDataGenerator(seed)
    time_offsets = range(-2_000 * 3_600, 2_000 * 3_600, 3_600)
    fetches = [
        (n, gen.hot_or(SKEWED_ID, gen.choice(IDS)), gen.choice(time_offsets[::40]))
        for n in range(300)
    ]
    bundle_keys = {
        (gen.hot_or(SKEWED_ID, gen.choice(IDS)), gen.choice(time_offsets[::9]))
        for _ in range(400)
    }
    file_name_templates = [
        "movie_id={}.json",
        "movie_id={} (1).json",
        ".tmp_movie_id={}.json",
        "_{}.JSON",
    ]

    def make_document(movie_id: int) -> dict:
        fields = {
            "movie": gen.details(movie_id),
            "credits": gen.credits(),
            "fetched_at": 1,
        }
        return {name: gen.maybe(value) for name, value in fields.items()}

    tables_to_duplicate = {
        "movie_requests": [
            request(gen.hot_or(0, gen.choice(IDS)), offset) for _, _, offset in fetches
        ],
        "detail_responses": [
            gen.answer(fetch_id, movie_id, gen.details(movie_id), offset)
            for fetch_id, movie_id, offset in fetches[20:]
        ],
        "credit_responses": [
            gen.answer(
                fetch_id,
                movie_id,
                gen.credits(),
                offset + gen.choice([-1, 0, 5, 30, 30.000001]),
            )
            for fetch_id, movie_id, offset in fetches[:-20]
        ],
        "bundles": [
            make_document(movie_id)
            | {"movie_id": movie_id, "fetched_at": int(START.timestamp()) + offset}
            for movie_id, offset in sorted(bundle_keys)
        ],
    }
    unique_tables = {
        "landed_files": [
            landed(
                template.format(movie_id),
                gen.body(make_document(movie_id)),
                gen.choice(time_offsets),
            )
            for template in file_name_templates
            for movie_id in gen.sample(IDS, 35)
        ],
        "movies": [gen.film(movie_id) for movie_id in [*IDS[::2], *range(100, 350)]],
        "saved_searches": [
            {
                "search_id": n,
                "genres": gen.maybe(
                    [gen.pick(GENRES) for _ in range(gen.randint(0, 2))]
                ),
                "actor": gen.maybe(gen.choice(ACTORS[:12]), 0.6),
                "director_text": gen.maybe(
                    gen.choice(["", "%", "AL", "ASHM", "er 1", "_"]), 0.5
                ),
                "min_votes": gen.maybe(gen.choice([0, 10]), 0.5),
            }
            for n in range(80)
        ],
    }
    for name, rows in (
        {
            table: gen.with_repeats(records)
            for table, records in tables_to_duplicate.items()
        }
        | unique_tables
    ).items():
        for part in range(3):
            add_file(folder, name, rows[part::3])
    return str(folder)
