"""Likely duplicate persons.

Two person rows are taken for the same individual when their first and last
names are equal once surrounding blanks are removed, inner runs of blanks
collapse to one, and case and accents are ignored. Name comparison uses
Spark's ``UNICODE_CI_AI`` collation, so the folding runs in the JVM. Matching
is by grouping on that key, never by comparing pairs: each group of two or
more persons becomes one cluster, named by its smallest BusinessEntityID.
Persons of one name whose middle initials or suffixes differ are different
people, and so are in separate clusters. Where a name has several, a person
without any could be each of them: those are reported as possible matches.
Whether a member shares a postal code with another member of its cluster is
reported as supporting evidence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhouse.session import checkpointed

NAME_COLLATION = "UNICODE_CI_AI"


def name_key(c: Column | str) -> Column:
    """A name compared without regard to case, accents or extra blanks."""
    col = F.col(c) if isinstance(c, str) else c
    return F.collate(F.regexp_replace(F.trim(col), r"\s+", " "), NAME_COLLATION)


def _nothing() -> Column:
    return F.collate(F.lit(""), NAME_COLLATION)


def _told_apart_by(detail: str, variants: str) -> Column:
    """A detail of the person where people of that name differ in it, else nothing."""
    return F.when(F.col(variants) > 1, F.coalesce(detail, _nothing())).otherwise(_nothing()).alias(detail)


def _possible_matches(groups: DataFrame) -> DataFrame:
    """``possible_cluster_ids`` of each group: the groups of the same name that
    have a detail this one lacks, and none that contradicts it. A name has
    few groups, however many persons: one for each initial and suffix."""
    name, details = ["first_key", "last_key"], ["middle", "suffix"]
    others = groups.select(*name, *[F.col(c).alias(f"other_{c}") for c in [*details, "cluster_id"]])
    agrees, lacks = F.lit(True), F.lit(False)
    for c in details:
        own, other = F.col(c), F.col(f"other_{c}")
        agrees &= (own == other) | (own == _nothing()) | (other == _nothing())
        lacks |= (own == _nothing()) & (other != _nothing())
    return (
        groups.join(others, name)
        .where(agrees & lacks)
        .groupBy(*name, *details)
        .agg(F.array_sort(F.collect_set("other_cluster_id")).alias("possible_cluster_ids"))
    )


def person_duplicates(person: DataFrame, entity_address: DataFrame, address: DataFrame) -> DataFrame:
    """Persons in a cluster of two or more likely duplicates, or with possible matches.

    One row per such person: BusinessEntityID, the stored FirstName and
    LastName, cluster_id, cluster_size, shares_postal_code (true when
    another member of the cluster has an address with one of this person's
    postal codes) and possible_cluster_ids. Persons without a first or last
    name are not matched. Where people of one name have several middle initials
    (or suffixes), those without any only cluster with each other, and
    possible_cluster_ids names the clusters they may belong to; it is empty for
    all others. A person alone counts as a cluster of size 1 there.
    """
    people = person.where(F.col("FirstName").isNotNull() & F.col("LastName").isNotNull()).select(
        "BusinessEntityID",
        "FirstName",
        "LastName",
        name_key("FirstName").alias("first_key"),
        name_key("LastName").alias("last_key"),
        F.nullif(F.left(name_key("MiddleName"), F.lit(1)), _nothing()).alias("middle"),
        F.nullif(name_key(F.regexp_replace("Suffix", r"\.", "")), _nothing()).alias("suffix"),
    )
    names = (
        people.groupBy("first_key", "last_key")
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("middle").alias("middles"), F.count_distinct("suffix").alias("suffixes"))
        .where("n > 1")
    )
    people = people.join(checkpointed(names), ["first_key", "last_key"]).select(
        "BusinessEntityID", "FirstName", "LastName", "first_key", "last_key",
        _told_apart_by("middle", "middles"), _told_apart_by("suffix", "suffixes"),
    )
    keys = ["first_key", "last_key", "middle", "suffix"]
    groups = checkpointed(
        people.groupBy(*keys).agg(
            F.min("BusinessEntityID").alias("cluster_id"),
            F.count_distinct("BusinessEntityID").alias("cluster_size"),
        )
    )
    clusters = (
        groups.join(_possible_matches(groups), keys, "left")
        .withColumn("possible_cluster_ids", F.coalesce("possible_cluster_ids", F.array().cast("array<long>")))
        .where((F.col("cluster_size") >= 2) | (F.size("possible_cluster_ids") > 0))
    )
    # Stored first, so that the join can split a very common name over tasks.
    members = people.join(checkpointed(clusters), keys)
    postal = (
        entity_address.select("BusinessEntityID", "AddressID")
        .join(address.select("AddressID", "PostalCode"), "AddressID")
        .select("BusinessEntityID", "PostalCode")
        .distinct()
    )
    placed = members.select("BusinessEntityID", "cluster_id").join(postal, "BusinessEntityID")
    crowded = (
        placed.groupBy("cluster_id", "PostalCode")
        .agg(F.count_distinct("BusinessEntityID").alias("_people"))
        .where(F.col("_people") >= 2)
    )
    shared = (
        placed.join(crowded, ["cluster_id", "PostalCode"])
        .select("cluster_id", "BusinessEntityID")
        .distinct()
        .withColumn("shares_postal_code", F.lit(True))
    )
    return members.join(shared, ["cluster_id", "BusinessEntityID"], "left").select(
        "BusinessEntityID",
        "FirstName",
        "LastName",
        "cluster_id",
        "cluster_size",
        F.coalesce("shares_postal_code", F.lit(False)).alias("shares_postal_code"),
        "possible_cluster_ids",
    )
