"""Helpers for reading text corpus tables and normalising their document rows."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    max_by,
    struct,
    to_json,
    when,
)

from barsmith.plans.joins import broadcast_if_small, lookup_join
from barsmith.sources.scratch import materialize

log = logging.getLogger(__name__)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def text_or_empty(col_name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce(col(col_name).cast("string"), lit("")))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and a non-null ``text``."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def deduplicate_by_id(
    df: DataFrame, id_col: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Return ``df`` with exactly one row per id.

    Rows with a null id cannot be referenced and are dropped. Among rows that share an id, the one
    with the greatest ``content_col`` value is kept. Both cases are logged. The check reads only the
    id column, and a table with unique, non-null ids is returned unchanged.
    """
    id_counts = df.groupBy(id_col).agg(count("*").alias("rows"))
    null_id_count, duplicate_count = id_counts.agg(
        F.sum(when(col(id_col).isNull(), col("rows"))),
        F.sum(when(col(id_col).isNotNull(), col("rows") - 1)),
    ).first()
    if null_id_count:
        log.warning("%d rows without a %s are left out", null_id_count, id_col)
        df = df.where(col(id_col).isNotNull())
    if not duplicate_count:
        return df

    log.warning("%d rows repeat a %s and count once", duplicate_count, id_col)
    duplicate_ids = broadcast_if_small(
        materialize(id_counts.where("rows > 1").select(id_col), "repeated-ids")
    )
    packed = df.select(id_col, struct("*").alias("row"))
    precedence = struct(col("row")[content_col], to_json("row"))
    duplicate_groups = packed.join(duplicate_ids, id_col, "left_semi").groupBy(id_col)
    deduplicated = duplicate_groups.agg(max_by("row", precedence).alias("row"))
    return (
        packed.join(duplicate_ids, id_col, "left_anti")
        .unionByName(deduplicated)
        .select("row.*")
    )


def pack_row_without_text() -> Column:
    """Pack all columns into a struct for ``with_new_text``, with ``text`` as a not-null flag."""
    return struct("*").withField("text", col("text").isNotNull())


def with_new_text(df: DataFrame, changed: Column) -> DataFrame:
    """Rebuild documents from a ``row`` struct (see ``pack_row_without_text``) and a new ``text``.

    Null texts stay null. If there is an ``n_chars`` column, it is updated where ``changed`` is true.
    """
    row_schema = df.schema["row"].dataType
    row = col("row").withField("text", when(col("row.text"), col("text")))
    if "n_chars" in row_schema.names:
        length = F.length("text").cast(row_schema["n_chars"].dataType)
        row = row.withField("n_chars", when(changed, length).otherwise(row.n_chars))
    return df.select(row.alias("row")).select("row.*")


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``excluded`` on ``doc_id``, preserving all columns of ``docs``."""
    packed = docs.select("doc_id", struct("*").alias("row"))
    return lookup_join(
        packed, excluded.select("doc_id"), ["doc_id"], "left_anti"
    ).select("row.*")
