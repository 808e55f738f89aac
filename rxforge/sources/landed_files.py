"""Read feeds that arrive as whole files: registry pages and distributor sales files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxforge.operators.ordering import add_row_numbers
from rxforge.sources.datasets import Dataset
from rxforge.sources.folders import Folder


def read_feed(source_folder: Folder, feed: Dataset) -> DataFrame:
    """Return one row per landed file: sequence number in the first column, content in the last.

    The feed is either a table of such rows or a directory of raw files named after the feed.
    Raw files are numbered by modification time, then path.
    """
    if source_folder.locate(feed) or not source_folder.has(feed.name):
        return source_folder.read(feed)
    sequence_column, *_, content_column = feed.columns
    files_df = source_folder.spark.read.load(
        source_folder.path(feed.name), "binaryFile", recursiveFileLookup=True
    )
    order_columns = ["modificationTime", "path"]
    file_order_df = add_row_numbers(
        files_df.select(*order_columns), order_columns, sequence_column
    ).rows
    decoded_content = F.make_valid_utf8(F.col("content").cast("string"))
    derived_columns = {
        "file_name": F.substring_index("path", "/", -1),
        content_column: F.ltrim(decoded_content, F.lit("\N{BYTE ORDER MARK}")),
    }
    return feed.conform(
        files_df.join(file_order_df, "path").withColumns(derived_columns)
    )
