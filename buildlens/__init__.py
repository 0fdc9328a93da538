"""buildlens: CI history analytics on Spark.

Turns the stored state of a continuous-integration service (projects, builds, jobs,
deploy steps, schedules, caches, a work queue) and the raw inputs it receives
(webhook deliveries, evaluator output, log chunks, commit graphs) into dashboards,
verdicts, failure reports and change feeds, for all projects in one job.

Layout:
    sources    readers and decoders that turn stored bytes and JSON into typed rows
    functions  reusable column expressions (text cleaning, globs, HMAC, ranking)
    operators  DataFrame-to-DataFrame transformations, one per analytic
    plans      ready-to-run jobs of (spark, location) that read the tables and
               call the operators
    streaming  Structured Streaming forms of the incremental operators
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
