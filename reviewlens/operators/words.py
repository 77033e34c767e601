"""Summary words: tokens, counts per year and per-year rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.text import leading_word, summary_words
from reviewlens.operators.skew import join_per_key
from reviewlens.session import stored

# A word is common if it makes up more than one in so many of all occurrences, so there are never more such words.
MAX_COMMON_WORDS = 20_000


def summary_tokens(df: DataFrame, keep: tuple[str, ...] = (), col: str = "summary") -> DataFrame:
    """One row per word occurrence with its 1-based ``position`` in the summary."""
    return (df.where(F.col(col).isNotNull())
              .select(*keep, F.posexplode(summary_words(col)).alias("position", "word"))
              .withColumn("position", (F.col("position") + 1).cast("int")))


def words_by_year(df: DataFrame, year_col: str = "year", col: str = "summary") -> DataFrame:
    """(year, word) for every word occurrence of every summary."""
    return df.select(F.col(year_col).alias("year"), F.explode(summary_words(col)).alias("word"))


def word_counts_by_year(words: DataFrame) -> DataFrame:
    """Occurrences of each word per year.

    A plain grouped count: Spark aggregates partially before the shuffle, so
    a hot word or year is combined map-side and never lands whole in one task.
    """
    return words.groupBy("year", "word").agg(F.count(F.lit(1)).alias("word_count"))


def top_k_by_count(counts: DataFrame, k: int = 10, group: str = "year", item: str = "word",
                   count: str = "word_count") -> DataFrame:
    """The ``k`` largest counts per group, ties by item ascending, ranked 1..k.

    ``row_number() <= k`` lets Catalyst insert a partial WindowGroupLimit
    before the exchange, so only k rows per group and map task are shuffled.
    """
    w = Window.partitionBy(group).orderBy(F.desc(count), F.asc(item))
    return (counts.withColumn("rank", F.row_number().over(w))
                  .where(F.col("rank") <= k)
                  .withColumn("rank", F.col("rank").cast("int")))


def leading_words(df: DataFrame, keep: tuple[str, ...] = (), col: str = "summary") -> DataFrame:
    """Adds the case-kept leading ``word`` of the summary."""
    return df.select(*keep, leading_word(col).alias("word"))


def top_k_by_label(counts: DataFrame, k: int = 10, group: str = "year", item: str = "word",
                   count: str = "word_count") -> DataFrame:
    """Per group, the ``k`` greatest ``count-item`` labels in descending string order.

    Labels compare as strings, so ``9-b`` ranks above ``100-c``. Returns one
    row per group with the labels in ``entries``.
    """
    labelled = counts.select(group, F.concat_ws("-", F.col(count).cast("string"), F.col(item)).alias("label"))
    w = Window.partitionBy(group).orderBy(F.desc("label"))
    top = labelled.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k)
    return top.groupBy(group).agg(F.sort_array(F.collect_list("label"), asc=False).alias("entries"))


def distinctive_words(words: DataFrame, k: int = 10, group: str = "product_id", item: str = "word") -> DataFrame:
    """Each group's ``k`` words that set it apart most from all other groups, ranked 1..k.

    ``words`` has one row per occurrence. The weight is the log-likelihood ratio
    of the word's rate inside the group and outside of it. Only words that are
    more frequent inside qualify.

    The counts are stored, as totals and hot keys need different columns of them:
    the texts are split and their words shuffled only once. Totals of common words
    are broadcast, so only the counts of rare words are shuffled to their totals.
    """
    here = stored(words.groupBy(group, item).agg(F.count(F.lit(1)).alias("occurrences")), "distinctive-words")
    overall = here.groupBy(item).agg(F.sum("occurrences").alias("_everywhere"), F.count(F.lit(1)).alias("_groups"))
    size = here.groupBy(group).agg(F.sum("occurrences").alias("_n"), F.count(F.lit(1)).alias("_words"))
    total = here.agg(F.sum("occurrences")).scalar()
    common = F.broadcast(overall.where(F.col("_everywhere") * MAX_COMMON_WORDS > total).drop("_groups"))
    rare = join_per_key(here.join(common, item, "left_anti"), overall.drop("_groups"), item, [group],
                        overall.select(item, "_groups"), "_groups")
    joined = here.join(common, item).unionByName(rare)
    joined = join_per_key(joined, size.drop("_words"), group, [item], size.select(group, "_words"), "_words")
    joined = joined.withColumn("_total", total)
    a, n = F.col("occurrences"), F.col("_n")
    b, m = F.col("_everywhere") - a, F.col("_total") - n
    p = F.col("_everywhere") / F.col("_total")
    outside = F.when(b > 0, b * F.log(b / (m * p))).otherwise(0.0)
    best = Window.partitionBy(group).orderBy(F.desc("weight"), F.asc(item))
    return (joined.where(a.cast("double") * m > b.cast("double") * n)
            .withColumn("weight", 2 * (a * F.log(a / (n * p)) + outside))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select(group, F.col("rank").cast("int"), item, "occurrences", "weight"))
