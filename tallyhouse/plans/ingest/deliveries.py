"""Ingest file deliveries into a single table with schema evolution.

No schema is declared up front. Columns are added and types widened without dropping columns or
rewriting existing files. The schema is stored next to the data, where Spark's built-in reader finds it.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tallyhouse.filesystem import FileSystem
from tallyhouse.operators.quality import require_same_rows
from tallyhouse.sources.mixed_files import read_schema_groups, unify_schemas
from tallyhouse.sources.publishing import is_data_file
from tallyhouse.sources.schemas import SchemaConflict, get_column_types
from tallyhouse.sources.tables import StagedLoad, TableSpec, Warehouse

DELIVERY = "delivery_no"
# Parquet's summary file, which holds a dataset's schema and no rows.
SCHEMA_FILE = "/_common_metadata"


def get_delivered_table_spec(warehouse: Warehouse, table_name: str) -> TableSpec:
    """Return the table spec with the schema accumulated from all deliveries so far."""
    base_spec = TableSpec(table_name, {DELIVERY: "int"}, partition_by=(DELIVERY,))
    progress = warehouse.stored(base_spec, required=False).progress
    return replace(base_spec, columns=progress.get("columns", base_spec.columns))


def _with_schema_file(load: StagedLoad, df: DataFrame) -> StagedLoad:
    temp_dir = f"{load.folder}/schema"
    fs = FileSystem(df.sparkSession, load.folder)
    df.limit(0).write.parquet(temp_dir)
    (part_file,) = filter(is_data_file, fs.names_in(temp_dir))
    fs.move(f"{temp_dir}/{part_file}", f"{load.folder}/rows{SCHEMA_FILE}")
    return replace(load, files=[SCHEMA_FILE, *load.files])


def ingest_delivery(
    spark: SparkSession,
    folder: str,
    warehouse: str,
    table: str,
    delivery_no: int,
    file_format: str = "parquet",
    text_columns: tuple[str, ...] = (),
) -> DataFrame:
    """Append a folder of Parquet, ORC or CSV files to a table, evolve its schema, and return it.

    Columns are matched by name, and missing columns are null. Schemas may also differ between files
    in one delivery; a type conflict rejects the whole delivery. An untyped column is read as null
    integers until a delivery supplies its type. Reloading an existing ``delivery_no`` is a no-op if
    the rows match, and fails otherwise.

    All CSV files in a delivery share one header. A column keeps its stored type if all values cast
    losslessly, and otherwise gets a type that fits them. List columns of numeric-looking codes in
    ``text_columns``, since a stored numeric column cannot later become a string.
    """
    tables = Warehouse(spark, warehouse)
    current_table = tables.table(get_delivered_table_spec(tables, table))
    loaded_deliveries, untyped_columns = (
        current_table.progress.get(name, []) for name in ("deliveries", "untyped")
    )
    schema = current_table.read().drop(DELIVERY).schema
    known_types = {
        field.name: field.dataType
        for field in schema
        if field.name not in untyped_columns
    }
    known_types |= dict.fromkeys(text_columns, StringType())
    schema_groups = read_schema_groups(spark, folder, file_format, known_types)
    if any(DELIVERY in map(str.lower, group.columns) for group in schema_groups):
        raise SchemaConflict(f"{DELIVERY} is the table's own column")
    incoming = unify_schemas(schema_groups, schema, untyped_columns)
    columns = {DELIVERY: "int", **get_column_types(incoming.schema)}
    evolved_table = tables.table(replace(current_table.spec, columns=columns))

    if delivery_no in loaded_deliveries:
        existing = evolved_table.read([[delivery_no]]).drop(DELIVERY)
        require_same_rows(
            existing,
            incoming.rows,
            f"{table} holds other rows as delivery {delivery_no}",
        )
        return current_table.read()
    # Omit untyped columns from data files so they can be read as any type assigned later.
    typed_columns = {
        name: data_type
        for name, data_type in columns.items()
        if name not in incoming.untyped
    }
    writer = tables.table(replace(current_table.spec, columns=typed_columns))
    load = writer.stage(incoming.rows.withColumn(DELIVERY, F.lit(delivery_no)))
    load = _with_schema_file(replace(load, layout={"columns": columns}), incoming.rows)
    evolved_table.add(
        load,
        {"deliveries": [*loaded_deliveries, delivery_no], "untyped": incoming.untyped},
    )
    return evolved_table.read()
