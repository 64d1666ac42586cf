"""Name directories: resolve user and product names to ids, creating ids for new names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.ids import derived_uuid
from tidemark.sources.store import TableStore


def resolve_names(names: DataFrame, directory: DataFrame, kind: str, id_column: str) -> DataFrame:
    """Map each distinct name to its directory id, or a new id derived from kind and name.

    Names match only character for character (case and padding count).  A
    new id depends only on ``(kind, name)``, so a rerun maps a name to the
    same id.  Output: kind, name, id, is_new.
    """
    distinct = names.select("name").distinct()
    known = directory.select(F.col("name"), F.col(id_column).alias("_known"))
    return distinct.join(known, "name", "left").select(
        F.lit(kind).alias("kind"),
        "name",
        F.coalesce(F.col("_known"), derived_uuid(F.lit(kind), F.col("name"))).alias("id"),
        F.col("_known").isNull().alias("is_new"),
    )


def named_lookup(requests: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
    """Every distinct user and product name of the requests with its id."""
    u = resolve_names(requests.select(F.col("user_name").alias("name")), users, "user", "user_id")
    p = resolve_names(requests.select(F.col("product_name").alias("name")), products, "product", "product_id")
    return u.unionByName(p)


def add_new_names(store: TableStore, users: DataFrame, products: DataFrame, requests: DataFrame) -> DataFrame:
    """Resolve the requests' names against the stored directories and append the names they lack.

    The directories start as ``users`` and ``products``.  Returns the lookup as it
    was before the append, so ``is_new`` marks the names that this call added.
    """
    for name, table in (("user_directory", users), ("product_directory", products)):
        if not store.exists(name):
            store.write(name, table)
    found = named_lookup(requests, store.read("user_directory"), store.read("product_directory"))
    store.append("user_directory", new_directory_entries(found, "user", "user_id"))
    store.append("product_directory", new_directory_entries(found, "product", "product_id"))
    return found


def new_directory_entries(lookup: DataFrame, kind: str, id_column: str) -> DataFrame:
    """Rows to append to a directory: the names the lookup had to create."""
    return lookup.where((F.col("kind") == kind) & F.col("is_new")).select(F.col("id").alias(id_column), "name")
