"""Schema definitions for the inputs and the Bronze, Silver and Gold tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIMESTAMP = TimestampType()


def struct_of(**fields: DataType) -> StructType:
    """Build a struct of nullable fields in the given order."""
    return StructType([StructField(name, dtype) for name, dtype in fields.items()])


def extend(schema: StructType, **fields: DataType) -> StructType:
    """Return a new struct with ``fields`` appended to ``schema``."""
    return StructType(schema.fields + struct_of(**fields).fields)


MOVIE = struct_of(
    id=LONG,
    title=TEXT,
    original_title=TEXT,
    adult=BOOLEAN,
    video=BOOLEAN,
    homepage=TEXT,
    release_date=TEXT,
    original_language=TEXT,
    belongs_to_collection=struct_of(id=LONG, name=TEXT),
    genres=ArrayType(struct_of(id=LONG, name=TEXT)),
    spoken_languages=ArrayType(struct_of(code=TEXT, english_name=TEXT, name=TEXT)),
    production_countries=ArrayType(struct_of(code=TEXT, name=TEXT)),
    production_companies=ArrayType(struct_of(id=LONG, name=TEXT)),
    budget=DOUBLE,
    revenue=DOUBLE,
    runtime=DOUBLE,
    vote_count=LONG,
    vote_average=DOUBLE,
    popularity=DOUBLE,
    overview=TEXT,
    tagline=TEXT,
    poster_path=TEXT,
    status=TEXT,
)

CREDITS = struct_of(
    id=LONG,
    cast=ArrayType(struct_of(id=LONG, name=TEXT, character=TEXT, order=INT)),
    crew=ArrayType(struct_of(id=LONG, name=TEXT, department=TEXT, job=TEXT)),
)

# A landed JSON document: both responses from one fetch, and the fetch time in epoch seconds.
DOCUMENT = struct_of(movie=MOVIE, credits=CREDITS, fetched_at=LONG)

# A loaded fetch. ``movie_id`` is the requested id; ``movie.id`` is the id in the response.
BUNDLE = struct_of(movie_id=LONG, fetched_at=LONG, movie=MOVIE, credits=CREDITS)

REQUEST = struct_of(movie_id=LONG, requested_at=TIMESTAMP)

# A logged API call. With no response, ``http_status`` is null and ``failure`` holds the reason.
RESPONSE = struct_of(
    fetch_id=LONG,
    movie_id=LONG,
    received_at=TIMESTAMP,
    http_status=INT,
    failure=TEXT,
    body=TEXT,
)

LANDED_FILE = struct_of(file_name=TEXT, modified_at=TIMESTAMP, body=TEXT)

SILVER = struct_of(
    id=LONG,
    title=TEXT,
    tagline=TEXT,
    release_date=DATE,
    genres=TEXT,
    belongs_to_collection=TEXT,
    original_language=TEXT,
    budget_musd=DOUBLE,
    revenue_musd=DOUBLE,
    production_companies=TEXT,
    production_countries=TEXT,
    vote_count=LONG,
    vote_average=DOUBLE,
    popularity=DOUBLE,
    runtime=DOUBLE,
    overview=TEXT,
    spoken_languages=TEXT,
    poster_path=TEXT,
    cast_names=TEXT,
    cast_size=INT,
    director=TEXT,
    crew_size=INT,
)

GOLD = extend(SILVER, profit_musd=DOUBLE, roi=DOUBLE, is_franchise=BOOLEAN)
