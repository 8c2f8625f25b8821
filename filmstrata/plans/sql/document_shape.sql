-- The fields of a landed document that the catalogue uses.
'{
    "fetched_at": "BIGINT",
    "movie": {
        "id": "BIGINT", "title": "VARCHAR", "tagline": "VARCHAR", "overview": "VARCHAR",
        "poster_path": "VARCHAR", "original_language": "VARCHAR", "status": "VARCHAR",
        "release_date": "VARCHAR", "budget": "DOUBLE", "revenue": "DOUBLE", "runtime": "DOUBLE",
        "vote_count": "BIGINT", "vote_average": "DOUBLE", "popularity": "DOUBLE",
        "belongs_to_collection": {"name": "VARCHAR"},
        "genres": [{"name": "VARCHAR"}],
        "spoken_languages": [{"english_name": "VARCHAR"}],
        "production_countries": [{"name": "VARCHAR"}],
        "production_companies": [{"name": "VARCHAR"}]
    },
    "credits": {
        "cast": [{"name": "VARCHAR"}],
        "crew": [{"name": "VARCHAR", "job": "VARCHAR"}]
    }
}'
