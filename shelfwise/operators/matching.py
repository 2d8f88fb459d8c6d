"""Diet and allergy compatibility between shoppers and stock lots.

A lot suits a shopper when its diet rank is at most the shopper's (vegan 0,
vegetarian 1, eggitarian and dairy 2, anything else 3) and its allergens
share no item with the shopper's allergies.

Matching is done between *profiles*, never between every shopper and every
lot: shoppers with the same diet rank and allergy list form one
compatibility group, and each lot is exploded into the (at most four) ranks
it suits, so the rank test becomes an equi-join and only the allergy test
is a filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.joins import join_small
from shelfwise.functions.normalize import diet_rank
from shelfwise.operators.ingest import normalize_shoppers

MAX_RANK = 3


def shopper_profiles(shoppers: DataFrame) -> DataFrame:
    """Normalised shoppers with their diet rank (column ``diet_rank``)."""
    s = normalize_shoppers(shoppers)
    return s.withColumn("diet_rank", diet_rank(F.col("diet_type")))


def lots_by_rank(lots: DataFrame) -> DataFrame:
    """Each lot once per shopper rank it can suit (its own rank up to 3)."""
    r = diet_rank(F.col("diet_type"))
    return lots.withColumn("diet_rank", F.explode(F.sequence(r, F.lit(MAX_RANK))))


def compatible(groups: DataFrame, lots: DataFrame) -> DataFrame:
    """All (group, lot) pairs where the lot suits the group.

    ``groups`` has ``diet_rank`` and ``allergies``; ``lots`` has ``diet_type`` and
    ``allergens``.  Both lists are already trimmed, lower-cased and free of
    nulls, so ``arrays_overlap`` is never null.
    """
    pairs = join_small(lots_by_rank(lots), groups, ["diet_rank"], salt_key="product_id")
    return pairs.where(~F.arrays_overlap(F.col("allergies"), F.col("allergens")))


def compatible_pairs(shoppers: DataFrame, frame: DataFrame) -> DataFrame:
    """Which live lots each shopper profile (diet, allergies) may be offered, and how many shoppers share it."""
    profiles = shopper_profiles(shoppers).groupBy("diet_type", "allergies", "diet_rank").agg(
        F.count(F.lit(1)).alias("shoppers"))
    lots = frame.where(F.col("d") > 0).select(
        "product_id", F.col("diet_type").alias("lot_diet"), "allergens")
    lots = lots.withColumnRenamed("lot_diet", "diet_type")
    pairs = join_small(lots_by_rank(lots), profiles.withColumnRenamed("diet_type", "profile_diet"), ["diet_rank"],
                       salt_key="product_id").where(~F.arrays_overlap(F.col("allergies"), F.col("allergens")))
    return pairs.select(F.col("profile_diet").alias("diet_type"), "allergies", "product_id", "shoppers")


def top_per_group(pairs: DataFrame, group_cols: list[str], order: list, n: int, rank_name: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group in the given order.

    ``row_number() <= n`` over a partitioned window is planned with a
    per-partition group limit before the shuffle, so each task keeps at most
    ``n`` rows per group.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return pairs.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= n)


def profile_top_n(shoppers: DataFrame, candidates: DataFrame, base_score: dict, category_bonus: float,
                  n: int, tie_order: list, keep_positive: bool = False) -> DataFrame:
    """Top ``n`` lots per shopper for scores of the form base + bonus.

    ``base_score`` maps a ``prefers_discount`` value (True/False) to the
    lot's score for shoppers with that preference; ``category_bonus`` is
    added when the lot's category, lower-cased, is among the shopper's
    preferred categories.

    Exact pruning: within one category the bonus is the same for every lot,
    so a shopper's top ``n`` can only hold lots that are in the top ``n`` of
    their category for the shopper's compatibility group.  The work is
    (groups x lots) for the per-category ranking and (profiles x categories
    x n) for the final ranking, never shoppers x lots.
    """
    profiles = shopper_profiles(shoppers)
    groups = profiles.select("diet_rank", "allergies").distinct()
    pairs = compatible(groups, candidates)
    ranked = None
    for pref, base in base_score.items():
        p = pairs.withColumn("prefers_discount", F.lit(pref)).withColumn("base", base)
        order = [F.round("base", 9).desc()] + tie_order
        p = top_per_group(p, ["diet_rank", "allergies", "prefers_discount", "category"], order, n, "_cat_rank")
        ranked = p if ranked is None else ranked.unionByName(p)
    prof_keys = profiles.select("diet_rank", "allergies", "prefers_discount", "preferred_categories").distinct()
    cand = prof_keys.join(ranked, ["diet_rank", "allergies", "prefers_discount"], "inner")
    bonus = F.when(F.array_contains(F.col("preferred_categories"), F.lower(F.col("category"))),
                   F.lit(category_bonus)).otherwise(F.lit(0.0))
    cand = cand.withColumn("score", F.col("base") + bonus)
    if keep_positive:
        cand = cand.where(F.col("score") > 0)
    order = [F.round("score", 9).desc()] + tie_order
    top = top_per_group(cand, ["diet_rank", "allergies", "prefers_discount", "preferred_categories"], order, n)
    users = profiles.select("user_id", "diet_rank", "allergies", "prefers_discount", "preferred_categories")
    return users.join(top, ["diet_rank", "allergies", "prefers_discount", "preferred_categories"])


def group_top_n(shoppers: DataFrame, candidates: DataFrame, score: F.Column, n: int, tie_order: list) -> DataFrame:
    """Top ``n`` compatible lots per shopper for a score that depends on the lot only."""
    profiles = shopper_profiles(shoppers)
    groups = profiles.select("diet_rank", "allergies").distinct()
    pairs = compatible(groups, candidates).withColumn("score", score)
    order = [F.round("score", 9).desc()] + tie_order
    top = top_per_group(pairs, ["diet_rank", "allergies"], order, n)
    users = profiles.select("user_id", "diet_rank", "allergies")
    return join_small(users, top, ["diet_rank", "allergies"], salt_key="user_id", small_rows=groups.count() * n)
