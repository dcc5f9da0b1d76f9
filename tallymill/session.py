"""SparkSession setup for command-line jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULT_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Unattended jobs don't need the Spark UI; their stages can be inspected in the event log.
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str, master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Resource sizing is left to the cluster; results do not depend on session settings."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_DEFAULT_CONFIG, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
