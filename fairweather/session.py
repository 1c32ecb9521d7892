"""SparkSession builders tuned for these jobs. The library also works with any other session."""

from pyspark.sql import SparkSession

from fairweather.execution import SMALL_FILE_SETTINGS, set_defaults

# Static settings that cannot be changed after Spark starts.
STARTUP_SETTINGS = {
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming jobs and iterative operators rerun the same plans, so cache more generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Defaults that apply unless overridden by ``spark-submit``, the cluster or the caller.
DEFAULT_SQL_SETTINGS = {
    # Start with enough partitions for terabyte-scale shuffles; AQE coalesces them for smaller ones.
    "spark.sql.shuffle.partitions": "8000",
    # Split skewed join partitions even when that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Raw documents are only a few kilobytes each, so read many more files per task than the default allows.
    **SMALL_FILE_SETTINGS,
}


def build_session(
    app_name: str = "fairweather", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create the SparkSession for a job. The master and resources come from ``spark-submit`` or ``settings``."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=STARTUP_SETTINGS | (settings or {}))
        .getOrCreate()
    )
    defaults = dict(DEFAULT_SQL_SETTINGS)
    if spark.sparkContext.master.startswith("local"):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    set_defaults(spark, defaults)
    return spark


def build_local_session(
    cores: int, driver_memory: str = "8g", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession in local mode."""
    local_settings = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": driver_memory,
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
    }
    return build_session(settings=local_settings | (settings or {}))
