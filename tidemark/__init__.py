"""tidemark: point-in-time churn analytics as Spark DataFrame jobs.

The package turns six operational tables of a subscription business into a
point-in-time feature store and runs the jobs around it: temporal splits with
an embargo, leakage and stability screens, drift, ranking and calibration
metrics, decision economics, a model registry with a promotion gate, batch
scoring with group explanations and delayed-outcome monitoring.

Layout:
  sources/    raw table schemas, cleaning, data-quality counts, the workspace
  functions/  column expressions (dates, decimals, comparisons)
  operators/  reusable DataFrame operators (calendar fan-out, as-of, bucketed
              prefix sums, exact quantiles, PSI, top-k)
  plans/      the analytical jobs expressed on DataFrames
  streaming/  Structured Streaming versions of the incremental loads
  jobs/       entry points taking (spark, source_dir)
"""

__version__ = "0.1.0"
