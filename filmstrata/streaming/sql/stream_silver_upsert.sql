-- Once the stream has caught up, its catalogue is the one that a batch build gives.
SELECT * FROM ({{silver_build}})
