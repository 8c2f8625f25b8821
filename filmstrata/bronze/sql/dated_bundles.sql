-- Every row of bundles with the first day of the UTC month of its fetch.
SELECT *, date_trunc('month', make_timestamp(fetched_at * 1000000))::DATE AS fetch_month
FROM bundles
