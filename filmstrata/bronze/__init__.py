"""Bronze layer: download API responses, land them as JSON documents and load them into a table."""
