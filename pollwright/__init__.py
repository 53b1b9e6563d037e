"""Poll REST APIs as Spark jobs: schedule, fetch, extract, store and analyse their responses."""

__version__ = "0.1.0"
