"""Look up a table's names in the Spark catalog so that a load can refresh them."""

import json
from collections.abc import Iterator
from contextlib import suppress
from weakref import WeakKeyDictionary

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from tallyhouse.filesystem import FileSystem

# Registered table name -> folder, tracked per session because each caches its own file listings.
_registered: WeakKeyDictionary[SparkSession, dict[str, str]] = WeakKeyDictionary()


def register_table_name(spark: SparkSession, name: str, folder: str) -> None:
    """Record that ``name`` refers to ``folder`` in this session."""
    _registered.setdefault(spark, {})[name] = folder


def _resolves_to_folder(spark: SparkSession, name: str, folder: str) -> bool:
    with suppress(AnalysisException):
        if spark.catalog.tableExists(name):
            ((description,),) = spark.sql(f"DESCRIBE EXTENDED {name} AS JSON").collect()
            location = json.loads(description).get("location")
            return bool(location) and FileSystem(spark, folder).is_same(
                location, folder
            )
    return False


def find_table_names(
    spark: SparkSession, folder: str
) -> Iterator[tuple[SparkSession, str]]:
    """Return the (session, name) pairs that resolve to the table in ``folder``.

    Checks the names registered by this application, and the table's own name in every database,
    which covers tables that other applications have registered in a shared catalog.
    """
    table_name = folder.rpartition("/")[2]
    candidates = {
        (spark, f"{database}.{table_name}")
        for (database,) in spark.sql("SHOW DATABASES").collect()
    }
    for session, locations in list(_registered.items()):
        if session.sparkContext is spark.sparkContext:
            candidates |= {
                (session, name)
                for name, path in list(locations.items())
                if path == folder
            }
    return (
        candidate for candidate in candidates if _resolves_to_folder(*candidate, folder)
    )
