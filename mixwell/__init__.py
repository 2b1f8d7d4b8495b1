"""mixwell: Gaussian-mixture clustering of numeric vectors on Spark.

The package fits full-covariance Gaussian mixture models by
expectation-maximisation (EM) and offers every step as a DataFrame
operator: reading and cleaning vectors, validating and factoring models,
density and likelihood scoring, soft and hard assignment, weighted
moments, entropy, sampling, EM fitting and text export.

Layout:
  sources/    reading tables and text lines, writing text output
  functions/  column expressions and the numpy kernels run inside tasks
  operators/  DataFrame -> DataFrame building blocks
  plans/      multi-step jobs: fits, request runs, reports
  streaming/  Structured Streaming versions of ingest and scoring
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
