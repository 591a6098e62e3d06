"""contrail: point-in-time flight and weather tables built as Spark jobs.

The package turns repeated provider snapshots of flight departures and airport
weather into typed bronze tables, deduplicated silver models and leak-free gold
training rows, with data-quality checks, streaming variants and reports.

Layout:
    sources    reading and writing landed data (raw tables, payload archive, CSV)
    functions  column expressions (cleaning, lenient parsing, hashing)
    operators  generic DataFrame operators (latest-by, as-of join, checks, graphs)
    plans      the flight and weather models and reports composed from them
    streaming  Structured Streaming forms of the incremental jobs
"""

__version__ = "0.1.0"
