"""Gold layer: measures, rankings, searches, comparisons and chart data built from the catalogue."""
