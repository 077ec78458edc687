"""shoplake: storefront analytics on Apache Spark.

Raw click events, database change logs, shop-state snapshots and document
sets of a power-tool web shop are turned into a star schema (current-state
dimensions and facts, decoded event tables, extracted product specs,
manual chunks) and answered with funnel, revenue, abandonment, lead,
pricing, spec-ranking and search jobs.

Every job is declared with the DataFrame API so Catalyst can push filters
and projections into the parquet scans and pick join strategies at run
time (adaptive query execution).  Python code inside tasks is limited to
the few places where Spark has no built-in expression (document parsing).

Packages:
    sources    - readers with declared schemas for the raw tables and files
    functions  - column expressions (canonical keys, time parsing, text)
    operators  - reusable DataFrame -> DataFrame operators (CDC collapse,
                 snapshot diff, top-k, BM25, vector search, chunking)
    plans      - the analytic jobs, one function of (spark, base_dir) each
    streaming  - Structured Streaming forms of the incremental jobs
"""

from shoplake.session import build_session

__all__ = ["build_session"]
