SELECT row_number() OVER (ORDER BY runtime NULLS FIRST, id) AS place,
       id, title, release_date, runtime, director, cast_names, vote_average, vote_count
FROM movies
WHERE list_contains(string_split(lower(cast_names), '|'), 'ysmera quolden')
  AND contains(lower(director), 'tovrik ashmundel')
