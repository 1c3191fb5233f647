"""Jobs: the zone pipeline, data-quality checks, analytics and models."""
