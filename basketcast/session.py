"""SparkSession factory with the recommended configuration for these jobs."""

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Delete checkpoints once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Boosting runs many short Python tasks; these two settings reduce per-task overhead.
    "spark.python.unix.domain.socket.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. This helper is optional; the library works with any session."""
    builder = SparkSession.builder.appName("basketcast")
    if master:
        builder = builder.master(master)
    return builder.config(map=RECOMMENDED_SETTINGS | (settings or {})).getOrCreate()
