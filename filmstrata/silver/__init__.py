"""Silver layer: build and maintain the cleaned, flattened catalogue and analyse fetch history."""
