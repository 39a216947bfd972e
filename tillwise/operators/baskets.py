"""Market-basket mining: frequent itemsets, association rules and their measures.

Frequent itemsets come from MLlib's parallel FP-growth. Three things are added
around it: the support threshold is turned into an exact integer basket count
(so an itemset exactly at the threshold is never lost to rounding), pairs are
counted by an aggregation, so that FP-growth, which keeps its trees in memory,
gets only the items that can be part of a larger itemset, and rules are generated
from every split of every frequent itemset, multi-item consequents included, by
joining each side back to the itemset counts.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.columns import safe_ratio
from tillwise.session import checkpointed, spread

# Items of the synthetic basket generator, in the order they are listed.
GENERATOR_ITEMS = ["Milk", "Bread", "Butter", "Eggs", "Cheese", "Yogurt", "Apple", "Banana", "Coffee", "Tea"]

RULE_MEASURES = [
    "antecedent_support", "consequent_support", "support", "confidence", "lift", "representativity",
    "leverage", "conviction", "zhangs_metric", "jaccard", "certainty", "kulczynski",
]


def clean_baskets(baskets: DataFrame, items_col: str = "items") -> DataFrame:
    """A null list becomes empty, null elements are dropped and repeats count once.

    Items compare as exact text; every basket row is kept so that empty
    baskets still count in the number of baskets.
    """
    items = F.coalesce(F.col(items_col), F.array().cast("array<string>"))
    return baskets.withColumn(items_col, F.array_distinct(F.filter(items, lambda x: x.isNotNull())))


def min_count_for(min_support: float, n: int) -> int:
    """Smallest basket count c with c >= min_support * n, computed exactly."""
    return max(1, math.ceil(Fraction(str(min_support)) * n))


class ItemsetResult:
    """Frequent itemsets with their counts, plus the basket total they refer to."""

    def __init__(self, itemsets: DataFrame, n_baskets: int, min_count: int):
        self.itemsets = itemsets
        self.n_baskets = n_baskets
        self.min_count = min_count


def _pairs(baskets: DataFrame, *keys: str) -> DataFrame:
    """Every pair of the sorted ``items``, one row each: ``keys``, ``first``, ``second``."""
    firsts = baskets.select(*keys, "items", F.posexplode("items").alias("_place", "first"))
    return firsts.select(*keys, "first", F.explode(F.expr("slice(items, _place + 2, size(items))")).alias("second"))


def frequent_pairs(baskets: DataFrame, min_count: int) -> DataFrame:
    """Pairs of items that stand together in at least ``min_count`` of the baskets, whose ``items`` are sorted."""
    counts = _pairs(baskets).groupBy("first", "second").agg(F.count(F.lit(1)).alias("freq"))
    return counts.where(F.col("freq") >= min_count).select(F.struct("first", "second").alias("pair"), "freq")


def linked_items(baskets: DataFrame, single: DataFrame, min_count: int) -> DataFrame:
    """Baskets cut to the items that stand in them beside a partner they are often bought with.

    ``single`` lists the frequent items. All pairs of a frequent itemset are
    frequent, so a basket that holds the itemset keeps all of it. Baskets
    without such a pair are left out. Pairs are made of numbers that stand for
    the items, which are cheaper to count than text.
    """
    numbers = F.broadcast(checkpointed(single.select("item", F.monotonically_increasing_id().alias("number"))))
    # The number is given before the items become rows, so that a basket's items share it.
    numbered = spread(baskets).select(F.monotonically_increasing_id().alias("basket"), "items")
    held = (numbered.select("basket", F.explode("items").alias("item"))
            .join(numbers, "item")
            .groupBy("basket").agg(F.array_sort(F.collect_list("number")).alias("items")).where(F.size("items") > 1))
    held = checkpointed(held)
    # The support threshold bounds the number of frequent pairs, so every task can hold them; otherwise all
    # pairs of all baskets would be shuffled, the most common pair to one task.
    frequent = F.broadcast(checkpointed(frequent_pairs(held, min_count).select("pair.*")))
    linked = _pairs(held, "basket").join(frequent, ["first", "second"])
    return (linked.select("basket", F.explode(F.array("first", "second")).alias("number")).join(numbers, "number")
            .groupBy("basket").agg(F.collect_set("item").alias("items")).select("items"))


def clustered_items(linked: DataFrame, pairs: DataFrame) -> DataFrame:
    """Baskets cut to the items that can be part of a frequent itemset of three or more.

    In a basket that holds such an itemset, each of its items stands beside two
    or more partners from ``pairs``, the frequent ones. An item bought with
    everything, such as a delivery charge, has many partners in a basket, but
    they have only that one; such baskets are left out.
    """
    numbered = linked.select(F.monotonically_increasing_id().alias("basket"), "items")
    held = (_pairs(numbered, "basket").join(F.broadcast(pairs.select("pair.*")), ["first", "second"])
            .select("basket", F.explode(F.array("first", "second")).alias("item")))
    return (held.groupBy("basket", "item").agg(F.count(F.lit(1)).alias("partners")).where("partners > 1")
            .groupBy("basket").agg(F.collect_list("item").alias("items")).where(F.size("items") > 2).select("items"))


def frequent_itemsets(baskets: DataFrame, min_support: float = 0.2, items_col: str = "items",
                      num_partitions: int | None = None) -> ItemsetResult:
    """Every itemset contained in at least ``min_support`` of the baskets.

    Returns items sorted by code point, ``freq`` (basket count) and ``support``.
    """
    clean = clean_baskets(baskets, items_col).select(F.col(items_col).alias("items"))
    n = clean.count()
    schema = "items array<string>, freq bigint, support double"
    if n == 0:
        return ItemsetResult(baskets.sparkSession.createDataFrame([], schema), 0, 1)
    min_count = min_count_for(min_support, n)
    single = checkpointed(clean.select(F.explode("items").alias("item")).groupBy("item").agg(
        F.count(F.lit(1)).alias("freq")).where(F.col("freq") >= min_count))
    found = single.select(F.array("item").alias("items"), "freq")
    linked = checkpointed(linked_items(clean, single, min_count).select(F.array_sort("items").alias("items")))
    pairs = checkpointed(frequent_pairs(linked, min_count))
    found = found.unionByName(pairs.select(F.array("pair.first", "pair.second").alias("items"), "freq"))
    clustered = checkpointed(spread(clustered_items(linked, pairs)))
    n_clustered = clustered.count()
    if n_clustered >= min_count:
        growth = FPGrowth(itemsCol="items", minSupport=(min_count - 0.5) / n_clustered, minConfidence=1.0)
        if num_partitions:
            growth = growth.setNumPartitions(num_partitions)
        larger = growth.fit(clustered).freqItemsets.where((F.size("items") > 2) & (F.col("freq") >= min_count))
        found = found.unionByName(larger)
    itemsets = found.select(F.array_sort("items").alias("items"), F.col("freq").cast("bigint").alias("freq"),
                            (F.col("freq") / F.lit(float(n))).alias("support"))
    return ItemsetResult(itemsets, n, min_count)


def _split(items: str, mask: str, keep: int) -> Column:
    """Items whose bit in ``mask`` equals ``keep`` (order preserved)."""
    return F.expr(f"filter({items}, (x, i) -> (shiftright({mask}, i) & 1) = {keep})")


def association_rules(result: ItemsetResult, min_confidence: float = 0.5) -> DataFrame:
    """Every split of a frequent itemset into antecedents and consequents with enough confidence.

    An itemset of m items has 2^m - 2 splits, about as many as the subsets that
    the itemset table already lists for it. Confidence is compared exactly as
    integers: freq * q >= p * antecedent_freq for the threshold p / q.
    """
    itemsets = result.itemsets
    multi = itemsets.where(F.size("items") >= 2)
    threshold = Fraction(str(min_confidence))
    splits = (multi.select("items", "freq",
                           F.explode(F.expr("sequence(1L, shiftleft(1L, size(items)) - 2L)")).alias("mask"))
              .select(_split("items", "mask", 1).alias("antecedents"),
                      _split("items", "mask", 0).alias("consequents"), "freq"))
    counts = itemsets.select("items", "freq")
    n = float(result.n_baskets)
    return (splits
            .join(counts.withColumnsRenamed({"items": "antecedents", "freq": "antecedent_freq"}),
                  "antecedents")
            .where(F.col("freq") * threshold.denominator >= F.col("antecedent_freq") * threshold.numerator)
            .join(counts.withColumnsRenamed({"items": "consequents", "freq": "consequent_freq"}),
                  "consequents")
            .select("antecedents", "consequents", "freq", "antecedent_freq", "consequent_freq",
                    (F.col("freq") / n).alias("support"),
                    (F.col("freq") / F.col("antecedent_freq")).alias("confidence"),
                    (F.col("antecedent_freq") / n).alias("antecedent_support"),
                    (F.col("consequent_freq") / n).alias("consequent_support")))


def lift() -> Column:
    """A rule's confidence over the share of baskets that hold its consequents."""
    return (F.col("confidence") / F.col("consequent_support")).alias("lift")


def rule_metrics(rules: DataFrame) -> DataFrame:
    """The twelve numeric measures of each rule, from the three supports.

    Guards replace divisions by zero: conviction is +infinity at confidence 1,
    Zhang's metric is 0 when its denominator is 0, certainty is 0 when the
    consequent is in every basket.
    """
    a, c, s = F.col("antecedent_support"), F.col("consequent_support"), F.col("support")
    confidence = s / a
    leverage = s - a * c
    zhang_den = F.greatest(s * (1 - a), a * (c - s))
    return rules.select(
        "antecedents", "consequents", a.alias("antecedent_support"), c.alias("consequent_support"),
        s.alias("support"), confidence.alias("confidence"), (confidence / c).alias("lift"),
        F.lit(1.0).alias("representativity"), leverage.alias("leverage"),
        F.when(confidence >= 1, F.lit(float("inf"))).otherwise((1 - c) / (1 - confidence))
        .alias("conviction"),
        F.when(zhang_den == 0, F.lit(0.0)).otherwise(safe_ratio(leverage, zhang_den)).alias("zhangs_metric"),
        (s / (a + c - s)).alias("jaccard"),
        F.when(c >= 1, F.lit(0.0)).otherwise((confidence - c) / (1 - c)).alias("certainty"),
        ((s / a + s / c) / 2).alias("kulczynski"))


def rule_coverage(baskets: DataFrame, rules: DataFrame, n_baskets: int, id_col: str = "basket_id",
                  items_col: str = "items") -> DataFrame:
    """One row: rules with a lift above 1, and the baskets that hold all items of at least one of them.

    Lift is compared on counts, so that a rule at exactly 1 is never misjudged.
    A basket meets only the rules whose first item it holds, and leaves the
    semi-join at most once for each of its items.
    """
    exact = "decimal(19,0)"
    lifted = rules.where(F.col("freq").cast(exact) * F.lit(n_baskets).cast(exact)
                         > F.col("antecedent_freq").cast(exact) * F.col("consequent_freq").cast(exact))
    needed = lifted.select(F.array_sort(F.concat("antecedents", "consequents")).alias("needed")).distinct()
    held = baskets.select(id_col, items_col, F.explode(items_col).alias("item"))
    covered = held.join(needed, (F.col("item") == F.col("needed")[0])
                        & (F.size(F.array_except("needed", items_col)) == 0), "left_semi").select(id_col).distinct()
    return (lifted.agg(F.count(F.lit(1)).alias("n_rules"))
            .crossJoin(covered.agg(F.count(F.lit(1)).alias("n_covered")))
            .select("n_rules", F.lit(n_baskets).cast("bigint").alias("n_baskets"), "n_covered",
                    F.lit(0.0).alias("coverage") if n_baskets == 0
                    else (F.col("n_covered") / F.lit(float(n_baskets))).alias("coverage")))


def recommendations(purchases: DataFrame, rules: DataFrame, customer_col: str = "customer_id",
                    item_col: str = "stock_code") -> DataFrame:
    """Items that rules with one consequent suggest to customers who never bought them.

    A rule applies to a customer who has bought all its antecedents, at any
    time, and not its consequent. Each suggested item carries the highest
    confidence and lift among the customer's applying rules. Only items that
    rules mention are gathered per customer; they are frequent ones, whose
    number is bounded by the support threshold, however much a customer buys.
    """
    single = rules.where(F.size("consequents") == 1).select(
        "antecedents", F.col("consequents")[0].alias("suggested"), "confidence", lift())
    mentioned = single.select(F.explode(F.concat("antecedents", F.array("suggested"))).alias(item_col)).distinct()
    owned = (purchases.select(customer_col, item_col).join(mentioned, item_col, "left_semi")
             .groupBy(customer_col).agg(F.collect_set(item_col).alias("owned")))
    applying = owned.select(customer_col, "owned", F.explode("owned").alias("item")).join(
        single, (F.col("item") == F.col("antecedents")[0])
        & (F.size(F.array_except("antecedents", "owned")) == 0) & ~F.array_contains("owned", F.col("suggested")))
    return applying.groupBy(customer_col, F.col("suggested").alias(item_col)).agg(
        F.max("confidence").alias("confidence"), F.max("lift").alias("lift"))


def top_itemsets(itemsets: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` itemsets with the highest support; ties by items, element by element."""
    return itemsets.orderBy(F.desc("support"), "items").limit(n).select("items", "support")


def top_rules(metrics: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` rules with the highest lift; ties by antecedents, then consequents."""
    return (metrics.orderBy(F.desc("lift"), "antecedents", "consequents").limit(n)
            .select("antecedents", "consequents", "support", "confidence", "lift"))


def one_hot(baskets: DataFrame, items_col: str = "items") -> DataFrame:
    """One boolean column per distinct item (sorted by code point), true when the basket holds it.

    The vocabulary becomes the column list, so it is collected. Column names are
    the items; where names differ only in letter case, from each other or from an
    id column, all but the first in code-point order get a numbered suffix. The
    exact item is in the column's metadata under ``item``.
    """
    clean = clean_baskets(baskets, items_col)
    vocabulary = clean.select(F.explode(items_col).alias("item")).distinct()
    items = sorted(r.item for r in vocabulary.collect())
    id_cols = [c for c in clean.columns if c != items_col]
    taken, columns = {c.lower() for c in id_cols}, []
    reserved = {x.lower() for x in items}
    for item in items:
        name, number = item, 1
        while name.lower() in taken or (number > 1 and name.lower() in reserved):
            number += 1
            name = f"{item}_{number}"
        taken.add(name.lower())
        columns.append(F.array_contains(items_col, F.lit(item)).alias(name, metadata={"item": item}))
    return clean.select(*[F.col(c) for c in id_cols], *columns)


def _uniform(seed: int, basket_id: Column, tag: str) -> Column:
    """A reproducible draw in [0, 1) from a hash of seed, basket and purpose."""
    bits = F.xxhash64(F.lit(seed), basket_id, F.lit(tag)).bitwiseAND(F.lit((1 << 53) - 1))
    return bits.cast("double") / float(1 << 53)


def generate_baskets(ids: DataFrame, seed: int = 42, id_col: str = "basket_id",
                     items: list[str] = GENERATOR_ITEMS, min_size: int = 3, max_size: int = 6,
                     planted_if: str = "Bread", planted_item: str = "Butter",
                     planted_probability: float = 0.7) -> DataFrame:
    """Replace each row by a synthetic basket with a planted association.

    Each basket draws a size uniformly from ``min_size..max_size`` and that many
    distinct items as a uniformly random ordered sample (items sorted by a
    seeded hash); then, when it holds ``planted_if`` but not ``planted_item``,
    its last item becomes ``planted_item`` with the given probability. Every
    draw hashes the seed with the basket id, so the result does not depend on
    partitioning.
    """
    bid = F.col(id_col)
    catalogue = F.array(*[F.lit(x) for x in items])
    keyed = F.transform(catalogue, lambda x: F.struct(F.xxhash64(F.lit(seed), bid, x).alias("k"),
                                                      x.alias("v")))
    order = F.transform(F.array_sort(keyed), lambda e: e["v"])
    size = (F.lit(min_size) + F.floor(_uniform(seed, bid, "size") * (max_size - min_size + 1))).cast("int")
    drawn = F.slice(order, 1, size)
    plant = (F.array_contains(drawn, planted_if) & ~F.array_contains(drawn, planted_item)
             & (_uniform(seed, bid, "plant") < planted_probability))
    planted = F.concat(F.slice(drawn, 1, size - 1), F.array(F.lit(planted_item)))
    return ids.select(bid, F.when(plant, planted).otherwise(drawn).alias("items"))
