SELECT row_number() OVER (ORDER BY vote_average DESC NULLS LAST, vote_count DESC NULLS LAST, id)
           AS place,
       id, title, release_date, genres, cast_names, vote_average, vote_count, popularity
FROM movies
WHERE list_has_all(string_split(lower(genres), '|'), ['science fiction', 'action'])
  AND list_contains(string_split(lower(cast_names), '|'), 'brannoc veltharis')
