"""Resolves a catalog table to its data files, so that jobs reading from the catalog can resume and load incrementally."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import regexp_extract

from runrate.sources.files import TableFiles, is_under_folder
from runrate.sources.schemas import Schema


def resolve_table_files(
    spark: SparkSession, table_name: str, schema: Schema
) -> TableFiles | None:
    """Return the Parquet files at a table's location if they contain exactly the table's rows.

    Returns None for a view or a non-Parquet table, if a subfolder is not a partition registered in the catalog, or if
    a partition is stored outside the table's location. Such tables can only be read in full.
    """
    sql_args = {"name": table_name}
    describe_rows = spark.sql(
        "DESCRIBE TABLE EXTENDED IDENTIFIER(:name)", sql_args
    ).collect()
    metadata = {row.col_name: row.data_type for row in describe_rows}
    if metadata.get("Provider", "").lower() != "parquet" or "Location" not in metadata:
        return None
    spark.catalog.refreshTable(table_name)
    df = spark.table(table_name)
    files = TableFiles(spark, metadata["Location"], schema, stored_as=df.schema)
    folders = files.listing().select(
        regexp_extract("file", r"\A(.*)/", 1).alias("partition")
    )
    if "# Partition Information" not in metadata:
        return files if folders.where("partition != ''").isEmpty() else None
    unregistered_folders = folders.join(
        spark.sql("SHOW PARTITIONS IDENTIFIER(:name)", sql_args), "partition", "anti"
    )
    return (
        files
        if unregistered_folders.isEmpty()
        and df.where(~is_under_folder(files.path)).isEmpty()
        else None
    )
