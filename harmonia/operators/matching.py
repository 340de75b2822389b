"""Best match of names by the pieces they share.

Names are compared as sets of three-character pieces. Candidate pairs come from an index of a few
rare pieces of each name, chosen so that any two names similar enough must share one of them;
length bounds drop most of the rest, and only then are two names compared in full. All names are
reduced to one row each first, so a name carried by many rows costs one comparison.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PIECE = 3


def normalised_name(col: str | Column) -> Column:
    """The name in lower case with everything but letters and digits removed."""
    return F.regexp_replace(F.lower(F.col(col) if isinstance(col, str) else col), r"[^\p{L}\p{Nd}]", "")


def name_pieces(name: str) -> Column:
    """The distinct strings of three neighbouring characters; none for shorter names."""
    starts = F.sequence(F.lit(1), F.length(name) - (PIECE - 1))
    pieces = F.array_distinct(F.transform(starts, lambda i: F.substring(F.col(name), i, F.lit(PIECE))))
    return F.when(F.length(name) >= PIECE, pieces)


def _indexed(names: DataFrame, frequency: DataFrame, min_similarity: float) -> DataFrame:
    """Names with their pieces, one row per indexed piece.

    With its pieces ordered rarest first, a name of n pieces shares one of its first
    n - ceil(min_similarity * n) + 1 with every name at least that similar.
    """
    ranked = (names.select("name", F.explode("pieces").alias("piece")).join(frequency, "piece", "left")
              .groupBy("name").agg(F.array_sort(F.collect_list(
                  F.struct(F.coalesce("names", F.lit(0)).alias("names"), "piece"))).alias("ranked")))
    pieces = F.col("ranked.piece")
    # The small term keeps a product such as 0.7 * 10 from being rounded up past its whole number.
    needed = F.ceil(F.size("ranked") * F.lit(min_similarity) - 1e-9)
    prefix = F.slice(pieces, F.lit(1), (F.size("ranked") - needed + 1).cast("int"))
    return ranked.select("name", pieces.alias("pieces"), F.explode(prefix).alias("piece"))


def best_name_matches(sought: DataFrame, offered: DataFrame, min_similarity: float) -> DataFrame:
    """For each sought name, the most similar offered one.

    ``sought``: (name); ``offered``: (name, choice), where the smallest ``choice`` wins among equally
    similar names. Both names are normalised. Similarity is the number of pieces in both names over
    the number in either; names below ``min_similarity`` match nothing. Returns (name, choice,
    similarity) for the names with a match.
    """
    wanted = sought.select("name").distinct().withColumn("pieces", name_pieces("name")).where("pieces IS NOT NULL")
    choices = (offered.groupBy("name").agg(F.min("choice").alias("choice"))
               .withColumn("pieces", name_pieces("name")).where("pieces IS NOT NULL"))
    frequency = (choices.select(F.explode("pieces").alias("piece"))
                 .groupBy("piece").agg(F.count(F.lit(1)).alias("names")))
    left = _indexed(wanted, frequency, min_similarity)
    right = _indexed(choices, frequency, min_similarity).select(
        F.col("name").alias("other"), F.col("pieces").alias("other_pieces"), "piece")
    a, b = F.size("pieces"), F.size("other_pieces")
    pairs = (left.join(right, "piece")
             .where((F.least(a, b) >= F.greatest(a, b) * F.lit(min_similarity) - 1e-9))
             .select("name", "other", F.size(F.array_intersect("pieces", "other_pieces")).alias("both"),
                     (a + b).alias("total")))
    similar = (pairs.select("name", "other", (F.col("both") / (F.col("total") - F.col("both"))).alias("similarity"))
               .where(F.col("similarity") >= min_similarity))
    named = similar.join(choices.select(F.col("name").alias("other"), "choice"), "other")
    best = named.groupBy("name").agg(F.min(F.struct(
        (-F.col("similarity")).alias("distance"), "choice")).alias("best"))
    return best.select("name", "best.choice", (-F.col("best.distance")).alias("similarity"))


def match_suppliers_to_vendors(materials: DataFrame, vendors: DataFrame, min_similarity: float = 0.7) -> DataFrame:
    """For supplier codes that are no vendor account, the vendor with the most similar name.

    One row per distinct pair of supplier code and non-NULL supplier name whose code is NULL or no
    account number: the pair, the best vendor's account number and name, and the similarity; NULLs
    where no vendor name is similar enough. Vendors without a number or name take no part.
    """
    code, account, vendor = "O8_SUPPLIER_CODE", "VENDOR_OR_CREDITOR_ACCOUNT_NO", "VENDOR_NAME_1"
    pairs = materials.select(code, "O8_SUPPLIER_NAME").where("O8_SUPPLIER_NAME IS NOT NULL").distinct()
    accounts = vendors.select(F.col(account).alias(code)).distinct()
    sought = pairs.join(accounts, code, "left_anti").withColumn("name", normalised_name("O8_SUPPLIER_NAME"))
    offered = vendors.where(F.col(account).isNotNull() & F.col(vendor).isNotNull()).select(
        normalised_name(vendor).alias("name"), F.struct(account, vendor).alias("choice"))
    return (sought.join(best_name_matches(sought, offered, min_similarity), "name", "left")
            .select(code, "O8_SUPPLIER_NAME", f"choice.{account}", f"choice.{vendor}", "similarity"))
