"""Hadoop FileSystem helpers that work on any storage accessible to Spark."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_empty(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is missing or is an empty directory."""
    fs, hadoop_path = _resolve(spark, path)
    return not fs.exists(hadoop_path) or len(fs.listStatus(hadoop_path)) == 0


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under `path`."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def get_modification_time(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _resolve(spark, path)
    return fs.getFileStatus(hadoop_path).getModificationTime()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so equivalent paths compare equal."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    fs, hadoop_path = _resolve(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, such as a marker or a model's parameters."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(text, "utf-8"))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read the entire contents of a small text file."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def fingerprint(spark: SparkSession, *paths: str) -> str:
    """Hash the path, size and modification time of all files under `paths` without reading them."""
    files_df = spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True)
    digest = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    return format((files_df.agg(digest).first()[0] or 0) % 2**64, "016x")
