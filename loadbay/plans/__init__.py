"""End-to-end load pipelines, from a spec's source to its processed table."""
