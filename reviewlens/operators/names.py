"""Reviewer accounts whose names are probably spellings of one name.

Names are compared as sorted lower-cased words, so "Doe, Jane" equals "Jane Doe".
Two names are close if they become equal once each loses one letter at most. That
covers a letter that is missing, added, changed, or swapped with its neighbour.
Each name is filed under all its shortened forms, so close names meet in a join
and no name is compared with all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Shorter names are close to each other by chance.
MIN_LETTERS = 8
# A name that more accounts have is a common one and tells nothing.
MAX_ACCOUNTS = 5


def name_key(name: Column | str) -> Column:
    """Letters and digits of a name as lower-cased words in alphabetical order."""
    words = F.split(F.lower(name), r"[^\p{L}\p{M}\p{N}]+")
    return F.array_join(F.array_sort(F.filter(words, lambda w: w != "")), " ")


def shortened(key: Column | str) -> Column:
    """The name itself and all forms that lack one character."""
    key = F.col(key) if isinstance(key, str) else key
    cut = F.transform(F.sequence(F.lit(1), F.length(key)),
                      lambda i: F.concat(F.substring(key, F.lit(1), i - 1), F.substring(key, i + 1, F.length(key))))
    return F.array_distinct(F.concat(F.array(key), cut))


def same_person_accounts(reviews: DataFrame, user: str = "user_id", name: str = "profile_name", product: str = "product_id",
                         min_letters: int = MIN_LETTERS, max_accounts: int = MAX_ACCOUNTS) -> DataFrame:
    """Pairs of accounts with close names.

    Columns: user_a, name_a, user_b (greater than user_a), name_b, edits (between
    the compared forms; 0 where only case, punctuation or order differ) and
    common_products, which both reviewed. An account may have several names; its
    pair with another one is reported once, by the closest names. Names of fewer
    than ``min_letters`` characters or of more than ``max_accounts`` accounts are
    left out.
    """
    present = F.col(user).isNotNull() & (F.col(user) != "")
    accounts = (reviews.where(present).groupBy(F.col(user).alias("user"), name_key(name).alias("key"))
                .agg(F.min(name).alias("name")).where(F.length("key") >= min_letters))
    rare = accounts.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") <= max_accounts).select("key")
    filed = rare.select("key", F.explode(shortened("key")).alias("form"))
    close = (filed.withColumnRenamed("key", "key_a").join(filed.withColumnRenamed("key", "key_b"), "form")
             .select("key_a", "key_b").distinct())
    side = lambda s: accounts.select(*[F.col(c).alias(f"{c}_{s}") for c in accounts.columns])
    edits = F.levenshtein("key_a", "key_b")
    best = F.min(F.struct(edits.alias("edits"), "name_a", "name_b")).alias("best")
    pairs = (close.join(side("a"), "key_a").join(side("b"), "key_b").where("user_a < user_b")
             .groupBy("user_a", "user_b").agg(best).select("user_a", "user_b", "best.*"))
    bought = reviews.where(F.col(product) != "").select(F.col(user).alias("user"), F.col(product).alias("product")).distinct()
    common = (pairs.select("user_a", "user_b").join(bought.toDF("user_a", "product"), "user_a")
              .join(bought.toDF("user_b", "product"), ["user_b", "product"])
              .groupBy("user_a", "user_b").agg(F.count(F.lit(1)).alias("common_products")))
    return (pairs.join(common, ["user_a", "user_b"], "left")
            .select("user_a", "name_a", "user_b", "name_b", "edits", F.coalesce("common_products", F.lit(0)).cast("long").alias("common_products")))
