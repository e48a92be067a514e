"""Persons behind customer ids: one person registered several times, possibly with misspelt names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..settings import ensure_checkpoint_dir

# Largest number of other customers that may be expected to agree by chance with what a match rests on.
MAX_CHANCE = 0.01


def customer_matches(customers: DataFrame, max_chance: float = MAX_CHANCE) -> DataFrame:
    """``(customer_id, person_id)``: the smallest customer id held by the same person.

    Takes ``customer_id`` (one row each), ``firstname``, ``lastname`` and
    ``birthdate``; other columns are ignored, and so are case and outer spaces. Two ids
    match if birthdate and one name agree and the other name agrees but for a letter
    in each, provided this is rare enough: from the frequencies of the three values,
    fewer than ``max_chance`` other customers may be expected to share them by chance.
    Common names on a placeholder birthdate are therefore no match. Without a
    birthdate or a name a customer matches nobody.

    Customers meet under keys of birthdate, one name and the other name with up to one
    letter left out, and each is linked to the smallest id of its key, so a person with
    many ids costs one link per id and no pairs are formed.
    """
    clean = lambda name: F.lower(F.trim(name))
    people = customers.select("customer_id", clean("firstname").alias("first"), clean("lastname").alias("last"), "birthdate").where(
        "birthdate is not null and first != '' and last != ''"
    )
    people = _saved(people)
    total = people.count()
    keys = _keys(people, "first", "last", total).unionByName(_keys(people, "last", "first", total))
    key = ["kind", "birthdate", "name", "letters"]
    smallest = keys.where(F.col("chance") <= max_chance).groupBy(*key).agg(
        F.min("customer_id").alias("a"), F.collect_set("customer_id").alias("ids")
    ).where(F.size("ids") > 1)
    links = smallest.select("a", F.explode("ids").alias("b")).where("a != b").distinct()
    persons = _smallest_reachable(links)
    return customers.select("customer_id").join(persons, "customer_id", "left").select(
        "customer_id", F.coalesce("person_id", "customer_id").alias("person_id")
    )


def _saved(df: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def _spellings(name: str) -> Column:
    """A name, and the name without each of its letters."""
    without = lambda i: F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name)))
    return F.array_distinct(F.concat(F.array(name), F.transform(F.sequence(F.lit(1), F.length(name)), without)))


def _keys(people: DataFrame, exact: str, near: str, total: int) -> DataFrame:
    """Keys of every customer, with the number of customers expected to share each by chance."""
    keys = people.select("customer_id", "birthdate", F.col(exact).alias("name"), F.explode(_spellings(near)).alias("letters"))
    for column, source in (("birthdate", people), ("name", people.withColumnRenamed(exact, "name")), ("letters", keys)):
        keys = keys.join(source.groupBy(column).agg(F.count(F.lit(1)).alias(f"n_{column}")), column)
    chance = F.col("n_birthdate") * F.col("n_name") / total * F.col("n_letters") / total
    return keys.select("customer_id", "birthdate", "name", "letters", F.lit(exact).alias("kind"), chance.alias("chance"))


def _smallest_reachable(links: DataFrame) -> DataFrame:
    """``(customer_id, person_id)`` of all linked ids; each pass hands smaller ids on and then follows them a step further."""
    edges = _saved(links.select(F.col("a").alias("x"), F.col("b").alias("y")).unionByName(links.select(F.col("b").alias("x"), F.col("a").alias("y"))))
    labels = _saved(edges.groupBy("x").agg(F.min("y").alias("y")).select(F.col("x").alias("id"), F.least("x", "y").alias("label")))
    while True:
        near = edges.join(labels, F.col("y") == F.col("id")).groupBy("x").agg(F.min("label").alias("near"))
        moved = labels.join(near, F.col("id") == F.col("x")).select("id", "label", F.least("label", "near").alias("next"))
        further = moved.select(F.col("id").alias("next"), F.col("next").alias("further"))
        moved = _saved(moved.join(further, "next").select("id", "label", F.least("next", "further").alias("next")))
        labels = moved.select("id", F.col("next").alias("label"))
        if moved.where("label != next").isEmpty():
            return labels.toDF("customer_id", "person_id")
