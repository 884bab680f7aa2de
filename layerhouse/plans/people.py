"""People who are registered under several customer ids.

Two registrations belong together if their birth dates are equal and their
names differ by at most one character. Names are not compared in pairs:
every name is posted under each spelling that leaves one character out, and
names that meet under such a key are linked. The work grows with the length
of all names, also where thousands share a birth date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerhouse.operators.graph import min_label_components
from layerhouse.operators.staging import computed_once
from layerhouse.plans.silver import build_silver
from layerhouse.sources.tables import read_bronze


def registrations(spark: SparkSession, folder: str) -> DataFrame:
    """Customers with an id above 0, both names and a birth date (the earliest that the ERP has for the customer's key)."""
    silver = build_silver(read_bronze(spark, folder))
    born = silver.demographics.groupBy(F.col("cid").alias("cst_key")).agg(F.min("bdate").alias("birthdate")).where("birthdate is not null")
    known = silver.customers.where("cst_id > 0 and cst_firstname != '' and cst_lastname != ''")
    return known.join(born, "cst_key").select(
        F.col("cst_id").alias("customer_id"), F.col("cst_firstname").alias("first_name"), F.col("cst_lastname").alias("last_name"), "birthdate")


def name_links(names: DataFrame) -> DataFrame:
    """Link keys (id, link) of ``names`` (id, birthdate, name): ids that share a link are within one edit of each other or of a third.

    Names that differ by a replaced character are equal without it, so they
    share the rest and its place. A name with an extra character is equal to
    the other one without it; such a key counts only if a name is spelled so.
    """
    left_out = names.select("id", "birthdate", "name", F.explode(F.sequence(F.lit(1), F.length("name"))).alias("at")).select(
        "id", "birthdate", "at", F.overlay("name", F.lit(""), "at", F.lit(1)).alias("rest"))

    def posted(df: DataFrame, at: str, spelling: str, spelled: bool) -> DataFrame:
        return df.select("id", F.concat_ws("|", "birthdate", F.expr(at), spelling).alias("link"), F.lit(spelled).alias("spelled"))

    links = posted(names, "0", "name", True).union(posted(left_out, "0", "rest", False)).union(posted(left_out, "at", "rest", True))
    shared = links.groupBy("link").agg(F.count(F.lit(1)).alias("holders"), F.bool_or("spelled").alias("spelled")).where("holders > 1 and spelled")
    return links.select("id", "link").join(shared.select("link"), "link", "left_semi")


def same_people(customers: DataFrame) -> DataFrame:
    """Customers that are registered more than once: customer_id, person_id, registrations.

    ``customers`` has customer_id, first_name, last_name and birthdate.
    Upper and lower case are alike, accents are not. Registrations linked
    directly or through others are one person, named by its smallest
    customer_id. Rows with a NULL in any of the four columns are left out.
    """
    columns = ["customer_id", "first_name", "last_name", "birthdate"]
    named = computed_once(customers.select(*columns).dropna().select(
        "customer_id", "birthdate", F.lower(F.concat("first_name", F.lit(" "), "last_name")).alias("name")), purpose="registrations")
    names = computed_once(named.groupBy("birthdate", "name").agg(F.min("customer_id").alias("id")), purpose="names")
    people = min_label_components(name_links(names), "id", "link")
    labelled = computed_once(
        named.join(names.join(people, "id", "left"), ["birthdate", "name"]).select("customer_id", F.coalesce("component", "id").alias("person_id")),
        purpose="people")
    several = labelled.groupBy("person_id").agg(F.count(F.lit(1)).alias("registrations")).where("registrations > 1")
    return labelled.join(several, "person_id").select("customer_id", "person_id", "registrations")
