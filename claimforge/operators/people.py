"""Finding contact records that mean the same person although they are spelled differently."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, functions as F

from claimforge.operators.components import components
from claimforge.session import run_dir
from claimforge.shipping import ship_package


def name_form(name: str | None) -> str | None:
    """A name's words, in lower case without accents, sorted; null if it has none."""
    if not name:
        return None
    plain = "".join(c for c in unicodedata.normalize("NFKD", name) if unicodedata.category(c)[0] != "M").lower()
    words = "".join(c if unicodedata.category(c)[0] in "LN" else " " for c in plain).split()
    return " ".join(sorted(words)) or None


def _name_forms(batches):
    for names in batches:
        yield pd.DataFrame({"name": names["name"], "form": names["name"].map(name_form)})


def match_people(contacts: DataFrame) -> DataFrame:
    """(name, email, phone, address, person, records) for each distinct contact record.

    Two records match if their name forms are equal or differ by one character, and they share
    the email (ignoring case) or the phone (its digits). Matches connect records to
    persons. A missing value matches nothing.

    No two records are compared. Within one email or phone, equal names are linked to their
    smallest record. Names that differ in one place agree in what is left without it, so they
    meet in a join on that; a name with one character more meets the shorter one itself.
    """
    spark = contacts.sparkSession
    ship_package(spark)
    fields = ["name", "email", "phone", "address"]
    folder = run_dir(spark, "people")
    # Ids must stay the same when a lost task runs again.
    (contacts.select(fields).distinct().withColumn("record", F.monotonically_increasing_id())
     .write.parquet(f"{folder}/records"))
    records = spark.read.parquet(f"{folder}/records")
    forms = (records.select("name").dropna().distinct()
             .mapInPandas(lambda batches: _name_forms(batches), "name string, form string").dropna())
    ways = F.explode(F.array(F.concat(F.lit("@"), F.lower("email")),
                             F.concat(F.lit("+"), F.regexp_replace("phone", "[^0-9]", "")))).alias("way")
    named = (records.join(forms, "name").select("record", "form", ways).filter(F.length("way") > 1))
    names = named.groupBy("way", "form").agg(F.min("record").alias("first"))

    places = F.sequence(F.lit(1), F.length("form"))
    rest = F.transform(places, lambda i: F.struct(i.alias("at"), F.concat(
        F.substring(F.col("form"), F.lit(1), i - 1), F.substring(F.col("form"), i + 1, F.length("form"))).alias("rest")))
    shorter = names.select("way", "first", F.explode(rest).alias("r")).select("way", "first", "r.*")
    # Names in one of these groups are all different, so there is one at most for each character.
    replaced = (shorter.groupBy("way", "at", "rest").agg(F.collect_set("first").alias("same")).filter(F.size("same") > 1)
                .select(F.explode("same").alias("a"), F.array_min("same").alias("b")))
    removed = (shorter.select("way", F.col("rest").alias("form"), F.col("first").alias("a"))
               .join(names, ["way", "form"]).select("a", F.col("first").alias("b")))
    equal = named.join(names, ["way", "form"]).select(F.col("record").alias("a"), F.col("first").alias("b"))
    people = components(equal.unionByName(replaced).unionByName(removed)).select(
        F.col("node").alias("record"), F.col("root").alias("person"))
    found = records.join(people, "record", "left").withColumn("person", F.coalesce("person", "record"))
    sizes = found.groupBy("person").agg(F.count("*").alias("records"))
    return found.join(sizes, "person").select(*fields, "person", "records")
