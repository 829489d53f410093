"""Recommended Spark session settings for these jobs. None of them affect results."""

RECOMMENDED_SETTINGS = {
    # Clean up unreferenced checkpoints from completed passes. Long-running streaming jobs need this.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs generate more classes than the default codegen cache holds, which would cause repeated recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the call site of every column expression costs more than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
