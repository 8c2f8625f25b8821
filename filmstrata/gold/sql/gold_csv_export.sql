SELECT id, title, tagline, release_date, production_companies, overview, poster_path, vote_count,
       profit_musd, roi
FROM ({{measured_films}})
