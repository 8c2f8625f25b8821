WITH facts AS (
    SELECT id,
           unnest(['title', 'release_date', 'belongs_to_collection', 'director',
                   'budget_musd', 'revenue_musd']) AS field_name,
           unnest([o.title, o.release_date::VARCHAR, o.belongs_to_collection, o.director,
                   round(o.budget_musd * 1e6)::BIGINT::VARCHAR,
                   round(o.revenue_musd * 1e6)::BIGINT::VARCHAR]) AS old_value,
           unnest([n.title, n.release_date::VARCHAR, n.belongs_to_collection, n.director,
                   round(n.budget_musd * 1e6)::BIGINT::VARCHAR,
                   round(n.revenue_musd * 1e6)::BIGINT::VARCHAR]) AS new_value
    FROM movies o JOIN ({{silver_build}}) n USING (id)
)
SELECT * FROM facts WHERE old_value IS DISTINCT FROM new_value
