"""The core batch jobs: stage raw files, build the star schema, sample it and report on it."""
