"""A property graph as two tables: typed vertices and typed edges, each with JSON properties."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.json import json_object
from tallyhouse.operators.skew import Lookup, colocate_by_keys
from tallyhouse.scratch import materialize

Properties = Sequence[Column | str]


def as_vertices(
    df: DataFrame, id_col: str, vertex_type: str, properties: Properties
) -> DataFrame:
    """Convert each row to a vertex of type ``vertex_type``."""
    return df.select(
        F.col(id_col).cast("string").alias("identifier"),
        F.lit(vertex_type).alias("type"),
        json_object(*properties).alias("properties"),
    )


def as_edges(
    df: DataFrame,
    source: tuple[str, str],
    target: tuple[str, str],
    edge_type: Column | str,
    properties: Properties = (),
    keep: Properties = (),
) -> DataFrame:
    """Convert each row to an edge. Each endpoint is an (id column, vertex type) tuple."""
    (subject_id_col, subject_type), (object_id_col, object_type) = source, target
    return df.select(
        F.col(subject_id_col).cast("string").alias("subject_identifier"),
        F.lit(subject_type).alias("subject_type"),
        F.col(object_id_col).cast("string").alias("object_identifier"),
        F.lit(object_type).alias("object_type"),
        F.lit(edge_type).alias("edge_type"),
        json_object(*properties).alias("properties"),
        *keep,
    )


def outgoing_edges(
    vertices: DataFrame,
    edges: DataFrame,
    object_type: str,
    subject_attributes: Mapping[str, Column],
    are_stored: bool = False,
) -> DataFrame:
    """Return the edges pointing to ``object_type``, enriched with subject vertex attributes.

    ``subject_attributes`` is evaluated before the join, so JSON is parsed once per vertex rather
    than once per edge. If the vertex table is too large to broadcast, hot keys are salted.
    Detecting them rescans the edges, so in that case the edges are materialized unless
    ``are_stored`` is set.
    """
    subjects = vertices.select(
        F.col("identifier").alias("subject_identifier"),
        F.col("type").alias("subject_type"),
        *[expr.alias(name) for name, expr in subject_attributes.items()],
    )
    matching_edges = edges.filter(F.col("object_type") == object_type)
    join_keys = ["subject_identifier", "subject_type"]
    lookup = Lookup.stored(subjects)
    if lookup.is_small:
        return lookup.join_to(matching_edges, join_keys)
    materialized = matching_edges if are_stored else materialize(matching_edges)
    colocated = colocate_by_keys(materialized, join_keys)
    return lookup.join_to(
        colocated, join_keys, varying=["object_identifier"], keys_from=materialized
    )


def find_dangling_endpoints(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the ``identifier``, ``type`` and ``edge_count`` of endpoints that match no vertex."""
    endpoints = [
        F.struct(
            F.col(f"{role}_identifier").alias("identifier"),
            F.col(f"{role}_type").alias("type"),
        )
        for role in ("subject", "object")
    ]
    endpoint_counts = (
        edges.select(F.inline(F.array(*endpoints)))
        .groupBy("identifier", "type")
        .agg(F.count("*").alias("edge_count"))
    )
    return endpoint_counts.join(vertices, ["identifier", "type"], "left_anti")
