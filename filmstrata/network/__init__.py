"""Actor analytics: careers, partnerships and the co-star network."""
