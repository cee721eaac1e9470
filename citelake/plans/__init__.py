"""Pipeline steps: plan requests, fetch, archive, transform, stage, validate and merge."""
