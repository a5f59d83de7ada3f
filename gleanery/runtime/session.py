"""Local SparkSession setup. On a cluster, use the session that ``spark-submit`` sets up."""

from pyspark.sql import SparkSession

# Fitting trees allocates short-lived arrays at a high rate, which suits the throughput collector.
JVM_OPTIONS = (
    "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:+UseTransparentHugePages"
)


def create_local_session(cores: int = 8, memory: str = "8g") -> SparkSession:
    """Start a local session with one shuffle partition per core and the Spark UI disabled."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("gleanery")
        .config("spark.driver.memory", memory)
        .config("spark.driver.extraJavaOptions", JVM_OPTIONS)
        .config("spark.serializer", "org.apache.spark.serializer.KryoSerializer")
        .config("spark.sql.shuffle.partitions", cores)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.python.sql.dataFrameDebugging.enabled", False)
        .config("spark.ui.enabled", False)
        .config("spark.ui.showConsoleProgress", False)
        .getOrCreate()
    )
