"""skylag: late-arrival analytics for flight on-time records on Spark.

Modules:
  sources     - table readers, declared schemas, delivered CSV feed parsing
  functions   - column expressions shared by the operators (label, late flag, hash buckets)
  operators   - DataFrame-in / DataFrame-out operators: exploration, preparation,
                features, evaluation, models, tuning, record maintenance
  plans       - whole jobs composed from the operators (exploration, LR, SVM, request scoring)
  streaming   - Structured Streaming loaders and maintainers
"""

__all__ = ["session"]
