"""Business reporting on Spark: calendars, time intelligence, table loading, cleaning and ingestion."""

__version__ = "0.1.0"
