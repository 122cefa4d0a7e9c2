"""Read and write tables identified by catalog name or by path (any name containing a slash).

Overwriting a table never modifies its existing files. New rows go to a ``v<n>`` subfolder, which
becomes visible only once committed. A catalog name is then switched to it atomically, so readers
see either all old rows or all new ones. For paths, ``read_table`` reads the latest committed
version; Spark's standard readers do not recurse into version folders, so they cannot mix versions.
"""

import json
import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count

from haulsheet.schema import TABLE_SCHEMAS, TRUTH_FIELDS, string_schema

DEFAULT_FORMAT = "parquet"

# Non-transactional formats. Others, such as Delta, handle catalog table overwrites themselves.
FILE_FORMATS = ("parquet", "orc")

# Writer options that force a _SUCCESS marker even on clusters that disable it.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def _is_folder(table: str) -> bool:
    return "/" in table


def hadoop_path(spark: SparkSession, folder: str) -> tuple:
    """Return the Hadoop FileSystem and Path exactly as Spark's readers and writers resolve them."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def qualified_path(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified folder path, which Spark's file sources use as the path prefix."""
    fs, path = hadoop_path(spark, folder)
    return fs.makeQualified(path).toString()


def _glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    fs, path = hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(path) or []]


def committed_folders(spark: SparkSession, pattern: str) -> list[str]:
    """List the folders that match a glob and contain a ``_SUCCESS`` marker."""
    return [
        marker.rpartition("/")[0]
        for marker in _glob_paths(spark, f"{pattern}/_SUCCESS")
    ]


def _parse_version(folder: str) -> int:
    return int(folder.rpartition("/v")[2])


def next_version(spark: SparkSession, folder: str) -> str:
    """Return the next version path of a table or model. Raises if the folder has other files."""
    entries = _glob_paths(spark, f"{folder}/[^._]*")
    if not all(re.search(r"/v[0-9]+\Z", entry) for entry in entries):
        raise FileExistsError(f"{folder} holds files that are not versions of a table")
    return f"{folder}/v{1 + max(map(_parse_version, entries), default=0)}"


def current_version(spark: SparkSession, folder: str) -> str:
    """Return the latest committed version path of a table or MLlib model, or ``folder`` if none."""
    committed = committed_folders(spark, f"{folder}/{{v[0-9]*,v[0-9]*/metadata}}")
    return max(
        (path.removesuffix("/metadata") for path in committed),
        key=_parse_version,
        default=folder,
    )


def dataset_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_table(
    spark: SparkSession, table: str, table_format: str = DEFAULT_FORMAT
) -> DataFrame:
    """Read a catalog table, the latest version of a path-based table, or unversioned files."""
    if not _is_folder(table):
        return spark.table(table)
    return spark.read.load(current_version(spark, table), table_format)


def select_source(rows: DataFrame, source: str | None) -> DataFrame:
    """Filter rows by ``source`` unless it is ``None``. Tables partitioned by source are pruned."""
    return rows if source is None else rows.filter(col("source") == source)


def as_strings(
    rows: DataFrame, fields: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Select the ``keep`` columns plus ``fields`` cast to string. Missing fields become null."""
    columns_by_name = {name.lower(): f"`{name}`" for name in rows.columns}
    return rows.selectExpr(
        *keep,
        *(
            f"CAST({columns_by_name.get(name.lower(), 'NULL')} AS string) AS `{name}`"
            for name in fields
        ),
    )


def truth_table(
    spark: SparkSession,
    records: Iterable[Mapping],
    fields: Sequence[str] = TRUTH_FIELDS,
) -> DataFrame:
    """Build a ground truth DataFrame from in-memory records, with string fields and IDs from 1."""
    rows = []
    for truth_id, record in enumerate(records, start=1):
        values = {
            name.lower(): str(value)
            for name, value in record.items()
            if value is not None
        }
        if unknown_fields := values.keys() - set(fields):
            raise ValueError(
                f"Truth record {truth_id} has unknown fields: {sorted(unknown_fields)}"
            )
        rows.append((truth_id, *map(values.get, fields)))
    return spark.createDataFrame(rows, f"truth_id bigint, {string_schema(fields)}")


def table_exists(spark: SparkSession, table: str) -> bool:
    """Return whether the table is in the catalog or, for a path, has a committed version."""
    if _is_folder(table):
        return current_version(spark, table) != table
    return spark.catalog.tableExists(table)


def _versions_folder(spark: SparkSession, table: str) -> str:
    if _is_folder(table):
        return table
    database, _, name = table.rpartition(".")
    root = spark.catalog.getDatabase(
        database or spark.catalog.currentDatabase()
    ).locationUri
    return f"{root}/{name.strip('`').lower()}.versions"


def _publish_version(
    table: str, version_path: str, table_format: str, rows: DataFrame
) -> None:
    """Point a catalog name at a committed version.

    A new name is created as a view, so its location and schema change atomically. A table created
    elsewhere first gets the new columns (null for existing rows), then has its location updated.
    """
    spark = rows.sparkSession
    version_path = qualified_path(spark, version_path)
    table_type = (
        spark.catalog.getTable(table).tableType
        if spark.catalog.tableExists(table)
        else None
    )
    if table_type not in ("MANAGED", "EXTERNAL"):
        relation = f"{table_format}.`{version_path.replace('`', '``')}`"
        spark.sql(
            f"{'ALTER' if table_type else 'CREATE'} VIEW {table} AS SELECT * FROM {relation}"
        )
        return
    columns = spark.catalog.listColumns(table)
    metadata = json.loads(spark.sql(f"DESCRIBE EXTENDED {table} AS JSON").first()[0])
    is_partitioned_or_bucketed = any(
        column.isPartition or column.isBucket for column in columns
    )
    if is_partitioned_or_bucketed or metadata["provider"].lower() != table_format:
        raise ValueError(
            f"{table} is not a {table_format} table without partitions or buckets"
        )
    existing_names = {column.name.lower() for column in columns}
    if new_columns := [
        f"`{name}` {dtype}"
        for name, dtype in rows.dtypes
        if name.lower() not in existing_names
    ]:
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({', '.join(new_columns)})")
    spark.sql(f"ALTER TABLE {table} SET LOCATION {version_path!r}")


def write_table(
    rows: DataFrame,
    table: str,
    table_format: str = DEFAULT_FORMAT,
    location: str | None = None,
) -> int:
    """Atomically overwrite a table and return the row count observed during the write.

    Existing columns missing from ``rows`` are kept as nulls so downstream readers keep working. A
    catalog table stores its versions in ``location``, by default under its database's folder.
    """
    spark = rows.sparkSession
    is_catalog_table = not _is_folder(table)
    if table_exists(spark, table):
        existing_schema = read_table(spark, table, table_format).schema
        rows = (
            spark.createDataFrame([], existing_schema)
            .limit(0)
            .unionByName(rows, allowMissingColumns=True)
        )
    observation = Observation()
    writer = rows.observe(observation, count("*").alias("rows")).write
    if is_catalog_table and table_format not in FILE_FORMATS:
        writer.saveAsTable(table, table_format, mode="overwrite", mergeSchema=True)
    else:
        folder = (
            location
            if is_catalog_table and location
            else _versions_folder(spark, table)
        )
        version_path = next_version(spark, folder)
        writer.save(version_path, table_format, **SUCCESS_MARKER_OPTIONS)
        if is_catalog_table:
            _publish_version(table, version_path, table_format, rows)
    return observation.get["rows"]


def write_new(rows: DataFrame, folder: str) -> DataFrame:
    """Write the rows as Parquet to a folder that must not exist yet, and read them back."""
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
