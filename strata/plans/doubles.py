"""People who are registered as customers twice.

Two customers pass for one person if they were born on the same day and their names agree, in either
order, but for one slip: a letter missing, added or wrong, or two neighbours exchanged. Such a slip
leaves both spellings with a common form once a letter is left out of each. So every customer is
filed under one name as it is and all such forms of the other, and only customers filed under the
same date and names are compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.joins import lookup

#: Shorter names than this must agree in full, since one slip makes another name of them.
SHORTEST_WITH_SLIP = 3


def people(customers: DataFrame, demographics: DataFrame) -> DataFrame:
    """Cleaned customers with the earliest birth date that the demographics hold for them."""
    births = demographics.where("bdate IS NOT NULL").groupBy(F.col("cid").alias("_cid")).agg(F.min("bdate").alias("birth_date"))
    found = lookup(customers, births, "cst_key", "_cid")
    return found.select(F.col("cst_id").alias("customer_id"), F.col("cst_firstname").alias("first_name"), F.col("cst_lastname").alias("last_name"), "birth_date")


def duplicate_customers(people: DataFrame) -> DataFrame:
    """Pairs of customers judged to be one person, each once, with a score from 0 to 1.

    Case and outer spaces of names don't matter. Customers without a birth date or one of the names
    are in no pair, for lack of evidence.
    """
    first, last = (F.lower(F.trim(c)) for c in ("first_name", "last_name"))
    known = people.select("customer_id", "birth_date", first.alias("first"), last.alias("last"))
    known = known.where("birth_date IS NOT NULL AND first != '' AND last != ''")
    as_is = F.struct(F.col("first").alias("kept"), F.col("last").alias("other"), F.lit(False).alias("turned"))
    turned = F.struct(F.col("last").alias("kept"), F.col("first").alias("other"), F.lit(True).alias("turned"))
    names = known.select("customer_id", "birth_date", F.explode(F.array(as_is, turned)).alias("n")).select("customer_id", "birth_date", "n.*")
    # the name itself comes last: there is no letter to leave out after its end
    forms = F.expr("array_distinct(transform(sequence(0, length(other)), i -> concat(substring(other, 1, i), substring(other, i + 2))))")
    filed = names.withColumn("form", F.explode(forms))
    a, b = (filed.select("birth_date", "kept", "form", *(F.col(c).alias(f"{c}_{side}") for c in ("customer_id", "other", "turned"))) for side in "ab")
    met = a.join(b, ["birth_date", "kept", "form"]).where("customer_id_a < customer_id_b")
    edits = F.levenshtein("other_a", "other_b")
    letters = lambda c: F.array_sort(F.split(c, ""))
    exchanged = (edits == 2) & (F.length("other_a") == F.length("other_b")) & (letters("other_a") == letters("other_b"))
    longer = F.greatest(F.length("other_a"), F.length("other_b"))
    alike = met.where((edits == 0) | (((edits == 1) | exchanged) & (longer >= SHORTEST_WITH_SLIP)))
    score = 1 - F.when(edits > 0, 0.5 / longer).otherwise(0.0) - F.when(F.col("turned_a") != F.col("turned_b"), 0.05).otherwise(0.0)
    return alike.groupBy(F.col("customer_id_a").alias("customer_a"), F.col("customer_id_b").alias("customer_b")).agg(F.max(score).alias("score"))
