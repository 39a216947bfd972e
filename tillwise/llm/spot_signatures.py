"""Document fingerprints from spot signatures.

A spot is a common word (an anchor) together with the chain of content words
that follows it. Running text is full of anchors while lists, menus and
boilerplate hold few, so the set of a document's spots identifies its prose.
Likeness of two documents is the Jaccard similarity of their sets.

Near copies are found by dealing the sets to partitions by their length: sets
of Jaccard similarity t differ in length by a factor of t at most, so a set
only meets its own and the next length class, there only sets that share one of
its rarest spots, and of those only the ones whose lengths and places still
allow t.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.components import connected_components
from tillwise.llm.storage import stored

#: Common words of English, German, French and Spanish running text.
ANCHORS = (
    "the", "of", "and", "a", "to", "in", "is", "was", "it", "for", "with", "that", "on", "are", "be", "this",
    "der", "die", "das", "und", "ist", "von", "den", "mit", "ein", "eine", "auf", "für", "nicht", "zu",
    "le", "la", "les", "de", "des", "et", "est", "un", "une", "pour", "dans", "que", "du", "en",
    "el", "los", "las", "y", "es", "por", "con", "para", "una", "se", "del", "no",
)
CHAIN_WORDS = 3
#: Parts into which the documents of one spot set are dealt when they look up its class.
SALTS = 8


def spot_set(text: Column, anchors: tuple[str, ...] = ANCHORS, chain_words: int = CHAIN_WORDS) -> Column:
    """The sorted distinct 32-bit hashes of a text's spots.

    A spot is an anchor and the next ``chain_words`` content words, whatever
    anchors stand between them. Only letters and digits count, in lower case. A
    text without any spot (too short, or without anchors) gets one hash of all
    its words, so that equal texts still match and different ones do not. A null
    text is an empty one.
    """
    words = F.concat(F.lit(" "), F.regexp_replace(
        F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}\p{N}]++", " "), F.lit(" "))
    marked = F.regexp_replace(words, f" (?=(?:{_one_of(anchors)}) )", " ^")
    # Anchors now start with a caret. Looking ahead lets chains overlap.
    chains = F.regexp_extract_all(marked, F.lit(
        r" (?=(\^[^ ]++(?: (?:\^[^ ]++ )*+[^ ]++){%d}) )" % chain_words), F.lit(1))
    content_only = F.transform(chains, lambda c: F.hash(F.regexp_replace(c, r" \^[^ ]++", "")))
    # Stepping through a one-element array computes the hashes once for both uses.
    return F.element_at(F.transform(F.array(content_only), lambda found: F.when(
        F.size(found) > 0, F.sort_array(F.array_distinct(found))).otherwise(F.array(F.hash(words)))), 1)


def _one_of(words: tuple[str, ...]) -> str:
    """A pattern for any of the words, branching on the first letter to save attempts."""
    rests: dict[str, list[str]] = {}
    for word in sorted(words):
        rests.setdefault(word[0], []).append(word[1:])
    return "|".join(f"{first}(?:{'|'.join(rest)})" for first, rest in rests.items())


def fingerprint(spots: Column) -> Column:
    """A spot set as text: eight hexadecimal digits for each hash, in ascending order."""
    return F.array_join(F.transform(spots, lambda h: F.lpad(F.hex(h.cast("long").bitwiseAND(0xFFFFFFFF)), 8, "0")), "")


def likeness(left: Column, right: Column, at_least: float = 0.0) -> Column:
    """Jaccard similarity of two spot sets; 0 where their lengths alone rule out ``at_least``."""
    shared = F.size(F.array_intersect(left, right))
    shorter, longer = F.least(F.size(left), F.size(right)), F.greatest(F.size(left), F.size(right))
    return F.when((left.isNull() | right.isNull()) | (shorter < longer * at_least), F.lit(0.0)).otherwise(
        shared / (F.size(left) + F.size(right) - shared))


def near_copies(docs: DataFrame, at_least: float = 0.8, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Pairs of different spot sets of at least the given likeness, with all documents of each set.

    Returns ``left_id, right_id, likeness, left_copies, right_copies``: the ids
    stand for the smallest document of each set and the counts for how many
    documents share it, so copies are never expanded into pairs. Documents of
    equal sets are copies of one another and are not listed as pairs.

    Defined cases: null texts are empty ones, and all texts without words are
    copies of one another. Other columns are ignored. No rows give no pairs.
    """
    return _similar_sets(stored(_distinct_sets(_spots_of(docs, id_col, text_col)), "spot-sets"), at_least)


def near_copy_classes(docs: DataFrame, at_least: float = 0.8, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """``doc_id, class_id, links`` for every document.

    ``links`` is the number of other documents of at least the given likeness, equal
    sets included. Documents joined by any chain of links form a class, named after
    its smallest ``doc_id``. The cases are those of :func:`near_copies`; repeated rows
    count as copies, and an id with several texts gets a row for each.
    """
    found = stored(_spots_of(docs, id_col, text_col).select("doc_id", "spots", F.struct(
        F.xxhash64("spots").alias("a"), F.xxhash64(F.lit(1), "spots").alias("b")).alias("set_key")), "spots")
    sets = stored(_distinct_sets(found, "set_key"), "spot-sets")
    pairs = stored(_similar_sets(sets, at_least), "spot-pairs")
    classes = connected_components(pairs.select(F.col("left_id").alias("a"), F.col("right_id").alias("b")))
    side = lambda one, other: pairs.select(F.col(f"{one}_id").alias("node"), F.col(f"{other}_copies").alias("near"))
    links = side("left", "right").unionByName(side("right", "left")).groupBy("node").agg(F.sum("near").alias("near"))
    known = sets.select("set_key", "doc_id", "copies").join(classes, F.col("doc_id") == F.col("node"), "left").drop(
        "node").join(links, F.col("doc_id") == F.col("node"), "left").select(
        "set_key", F.coalesce("component", "doc_id").alias("class_id"),
        (F.col("copies") - 1 + F.coalesce("near", F.lit(0))).alias("links"))
    # The documents of one set are dealt to several tasks.
    dealt = known.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    rows = found.select("doc_id", "set_key", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int").alias("salt"))
    return rows.join(dealt, ["set_key", "salt"]).select("doc_id", "class_id", "links")


def _spots_of(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), spot_set(F.col(text_col)).alias("spots"))


def _distinct_sets(found: DataFrame, *more: str) -> DataFrame:
    """Every distinct spot set with its smallest document, number of documents and size."""
    return found.groupBy("spots", *more).agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies")).withColumn(
        "n", F.size("spots"))


def _similar_sets(sets: DataFrame, at_least: float) -> DataFrame:
    """The pairs that :func:`near_copies` returns, from stored distinct sets."""
    # Each set offers the rarest of its spots: enough that similar sets must share one of them.
    frequency = sets.select(F.explode("spots").alias("spot")).groupBy("spot").agg(F.count(F.lit(1)).alias("sets"))
    spot = sets.select("doc_id", "n", F.explode("spots").alias("spot")).join(frequency, "spot")
    ranked = spot.groupBy("doc_id", "n").agg(F.array_sort(F.collect_list(F.struct("sets", "spot"))).alias("by_rarity"))
    offered = F.slice("by_rarity", F.lit(1), (F.col("n") - F.ceil(F.col("n") * at_least) + 1).cast("int"))
    length_class = F.floor(F.log("n") / -math.log(at_least) + 1e-9)
    offers = stored(ranked.select("doc_id", "n", F.posexplode(offered).alias("place", "offer"),
                                  length_class.alias("class"))
                    .select("doc_id", "n", "place", F.col("offer.spot").alias("spot"), "class")
                    .join(frequency.where("sets > 1").select("spot"), "spot"), "spot-offers")
    left = offers.select("spot", F.col("doc_id").alias("left_id"), F.col("n").alias("left_n"),
                         F.col("place").alias("left_place"), F.explode(F.array("class", F.col("class") + 1)).alias("class"))
    right = offers.select("spot", F.col("doc_id").alias("right_id"), F.col("n").alias("right_n"),
                          F.col("place").alias("right_place"), "class")
    # What is left of both sets after the shared spot bounds how much they can share.
    most_shared = 1 + F.least(F.col("left_n") - F.col("left_place"), F.col("right_n") - F.col("right_place")) - 1
    needed = at_least / (1 + at_least) * (F.col("left_n") + F.col("right_n"))
    ordered = (F.col("left_n") < F.col("right_n")) | (
        (F.col("left_n") == F.col("right_n")) & (F.col("left_id") < F.col("right_id")))
    pairs = left.join(right, ["spot", "class"]).where(
        ordered & (F.col("left_n") >= at_least * F.col("right_n")) & (most_shared >= needed - 1e-9)
    ).select("left_id", "right_id").distinct()
    side = lambda name: sets.select(F.col("doc_id").alias(f"{name}_id"), F.col("spots").alias(f"{name}_spots"),
                                    F.col("copies").alias(f"{name}_copies"))
    return (pairs.join(side("left"), "left_id").join(side("right"), "right_id")
            .withColumn("likeness", likeness(F.col("left_spots"), F.col("right_spots"), at_least))
            .where(F.col("likeness") >= at_least)
            .select("left_id", "right_id", "likeness", "left_copies", "right_copies"))
