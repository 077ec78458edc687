"""Analytic jobs.  Each public job is a function of (spark, base_dir, ...) that
returns a DataFrame; the DataFrame -> DataFrame transforms they are built
from are public too, so the same logic runs on batch and streaming input."""
