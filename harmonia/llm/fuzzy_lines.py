"""Fuzzy line deduplication with DataFrame operations alone: MinHash over character shingles.

Distinct lines get signatures of their shingles' smallest hashes, bands of which bring similar
lines together. Candidates are compared by the exact Jaccard similarity of their shingles,
linked lines are joined into components, and one line of each component is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harmonia.llm.components import component_labels
from harmonia.llm.staging import ROW, discard, numbered, stored

# UTF-8 bytes of a shingle; bands and hashes of a band. Shingles are short, so that a changed letter leaves
# a line of 50 bytes similar. Lines of similarity 0.8 share a band with a probability of 0.96, lines
# of similarity 0.9 with 0.998.
SHINGLE, BANDS, ROWS = 5, 6, 4
PERCENT = 80
# Bands with more lines than this are taken apart before their lines are compared with one another.
CROWD = 100
# Bits of the table that tells which lines' texts are needed.
_TABLE_BITS = 22


def _starts(line: str) -> Column:
    return F.sequence(F.lit(1), F.greatest(F.octet_length(line) - (SHINGLE - 1), F.lit(1)))


def _shingle_set(line: str) -> Column:
    """The distinct shingles of a line, as hashes."""
    of_bytes = lambda whole: F.array_distinct(F.transform(_starts(line), lambda at: F.xxhash64(F.substring(whole, at, F.lit(SHINGLE)))))
    return F.transform(F.array(F.col(line).cast("binary")), of_bytes)[0]


def _lines(documents: DataFrame) -> DataFrame:
    """Every line with a letter, digit or sign in it: doc_id, ``ROW``, pos, line and its key."""
    lines = documents.select("doc_id", ROW, F.posexplode(F.split("text", "\n", -1)).alias("pos", "line"))
    trimmed = lines.select("doc_id", ROW, "pos", F.trim("line").alias("line")).where("line != ''")
    return trimmed.withColumn("key", F.xxhash64("line"))


def _bands(lines: DataFrame) -> DataFrame:
    """(key, band): every distinct line in each of its bands."""
    # Converted before the lines are exploded: otherwise every shingle copies its whole line.
    whole = lines.select("key", F.col("line").cast("binary").alias("line"), _starts("line").alias("starts"))
    shingles = whole.select("key", "line", F.explode("starts").alias("at"))
    hashed = shingles.select("key", F.hash(F.substring("line", F.col("at"), F.lit(SHINGLE))).alias("h"))
    # One hash serves as many: which shingle is smallest depends on the bits that are flipped.
    flips = [F.hash(F.lit(k)) for k in range(BANDS * ROWS)]
    smallest = hashed.groupBy("key").agg(*[F.min(F.col("h").bitwiseXOR(flip)).alias(f"m{k}") for k, flip in enumerate(flips)])
    bands = F.array(*[F.xxhash64(F.lit(b), *[f"m{b * ROWS + r}" for r in range(ROWS)]) for b in range(BANDS)])
    return stored(smallest.select("key", bands.alias("bands")), "bands").select("key", F.explode("bands").alias("band"))


def _texts(lines: DataFrame, keys: DataFrame) -> DataFrame:
    """(key, line) of the given keys, of which each is there once.

    A table of bits, of at most the same size for any number of keys, keeps most other lines from being shuffled.
    """
    slot = F.shiftrightunsigned("key", 64 - _TABLE_BITS)
    word, bit = F.shiftright(slot, 6).cast("int"), F.expr(f"shiftleft(1L, int(shiftrightunsigned(key, {64 - _TABLE_BITS}) % 64))")
    table = keys.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits"))
    likely = lines.select("key", "line", word.alias("word")).join(F.broadcast(table), "word").where(F.col("bits").bitwiseAND(bit) != 0)
    # A semi join would be moved in front of the table, and shuffle every line.
    return likely.select("key", "line").dropDuplicates(["key"]).join(keys, "key")


def _verified(lines: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs (a, b) of keys whose lines have a Jaccard similarity of ``PERCENT``."""
    pairs = stored(pairs, "pairs")
    texts = stored(_texts(lines, pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()), "lines")
    both = (pairs.join(texts.select(F.col("key").alias("a"), F.col("line").alias("x")), "a")
            .join(texts.select(F.col("key").alias("b"), F.col("line").alias("y")), "b"))
    # As the argument of a function, a line's bytes and a pair's sets are made once and not at each of their uses.
    sets = F.array(F.struct(_shingle_set("x").alias("x"), _shingle_set("y").alias("y")))
    sizes = F.transform(sets, lambda s: F.struct(F.size(F.array_intersect(s["x"], s["y"])).alias("common"), (F.size(s["x"]) + F.size(s["y"])).alias("both")))
    similar = stored(both.where(F.exists(sizes, lambda s: (100 + PERCENT) * s["common"] >= PERCENT * s["both"])).select("a", "b"), "similar")
    discard(pairs, texts)
    return similar


def _near() -> Column:
    """Whether lines ``x`` and ``y`` can be similar: bits that differ show shingles that only one has."""
    apart = sum((F.bit_count(F.col(f"x.b{k}").bitwiseXOR(F.col(f"y.b{k}"))) for k in range(4)), F.lit(0))
    return (apart * (100 + PERCENT) <= (F.col("x.n") + F.col("y.n")) * (100 - PERCENT)) & (
        100 * F.least("x.n", "y.n") >= PERCENT * F.greatest("x.n", "y.n"))


def _rarest_shingles(lines: DataFrame, keys: DataFrame) -> DataFrame:
    """(key, band): lines by their rarest shingles, so many that similar lines have one in common."""
    shingles = stored(_texts(lines, keys).select("key", F.explode(_shingle_set("line")).alias("band")), "shingles")
    counted = shingles.join(shingles.groupBy("band").agg(F.count("*").alias("n")), "band")
    ordered = counted.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("n", "band"))).alias("all"))
    first = F.size("all") - F.ceil(F.size("all") * PERCENT / 100).cast("int") + 1
    return ordered.select("key", F.explode(F.slice("all", F.lit(1), first)).alias("one")).select("key", "one.band")


def _across(lines: DataFrame, banded: DataFrame, labels: DataFrame) -> DataFrame:
    """Pairs (a, b) of keys that share a band, may be similar and are in different components."""
    placed = banded.join(labels.withColumnRenamed("node", "key"), "key", "left").withColumn("component", F.coalesce("component", "key"))
    # The two lines of a smaller band have been compared.
    mixed = placed.groupBy("band").agg(F.min("component").alias("a"), F.max("component").alias("b"), F.count("*").alias("size")).where("a != b and size > 2")
    rows = stored(placed.join(mixed.select("band", "size"), "band"), "mixed")
    shingles = _texts(lines, rows.select("key").distinct()).select("key", F.explode(_shingle_set("line")).alias("h"))
    bit = F.expr("shiftleft(1L, int(h & 63))")
    odd = [F.coalesce(F.bit_xor(F.when(F.shiftright("h", 6).bitwiseAND(3) == k, bit)), F.lit(0)).alias(f"b{k}") for k in range(4)]
    facts = stored(shingles.groupBy("key").agg(F.count("*").alias("n"), *odd), "facts")
    # Among many lines only those with a rare shingle in common are compared, which leaves out no similar ones.
    crowded = rows.where(F.col("size") > CROWD).select("key", "component").distinct()
    rare = _rarest_shingles(lines, crowded.select("key")).join(crowded, "key")
    open_ = stored(rows.where(F.col("size") <= CROWD).select("key", "band", "component").unionByName(rare).join(facts, "key"), "open")
    discard(rows, facts)
    apart = (F.col("x.band") == F.col("y.band")) & (F.col("x.key") < F.col("y.key")) & (F.col("x.component") != F.col("y.component"))
    pairs = stored(open_.alias("x").join(open_.alias("y"), apart & _near()).select(F.col("x.key").alias("a"), F.col("y.key").alias("b")).distinct(), "across")
    discard(open_)
    return pairs


def _components(lines: DataFrame) -> DataFrame:
    """(node, component) for the keys of all lines that are similar to another.

    The lines of a band are first compared with one of them. Only those that this leaves in different
    components are then compared with one another, so large groups of copies cost links, not pairs.
    """
    banded = _bands(lines)
    shared = banded.groupBy("band").agg(F.min("key").alias("a"), F.max("key").alias("b"), F.count("*").alias("n")).where("n > 1")
    shared = stored(shared, "shared")
    more = banded.join(shared.where("n > 2").select("band", "a"), "band").select("a", F.col("key").alias("b"))
    links = _verified(lines, shared.select("a", "b").unionByName(more).where("a != b").distinct())
    discard(shared)
    labels = component_labels(links)
    across = _across(lines, banded, labels)
    discard(banded)
    further = _verified(lines, across)
    discard(across)
    return labels if further.isEmpty() else component_labels(links.unionByName(further))


def repeated_lines(documents: DataFrame) -> DataFrame:
    """(``ROW``, removed) for numbered documents that lose lines: the positions, from 0, of lines to leave out.

    Of every group of equal or similar lines the first stays: smallest doc_id, then row, then position. Blank
    lines always stay and NULL texts have no lines. Rows without a doc_id come first.
    """
    lines = _lines(documents)
    labels = _components(lines)
    placed = lines.select("doc_id", ROW, "pos", "key").join(labels.withColumnRenamed("node", "key"), "key", "left")
    placed = stored(placed.select("doc_id", ROW, "pos", F.coalesce("component", "key").alias("component")), "placed")
    firsts = placed.groupBy("component").agg(F.min(F.struct("doc_id", ROW, "pos")).alias("first"), F.count("*").alias("n")).where("n > 1")
    again = placed.join(firsts, "component").where(~F.struct("doc_id", ROW, "pos").eqNullSafe(F.col("first")))
    return again.groupBy(ROW).agg(F.array_sort(F.collect_set("pos")).alias("removed"))


def without_repeated_lines(documents: DataFrame) -> DataFrame:
    """The documents without their repeated lines; those that lose all of their lines go.

    Documents without any line to lose, NULL and empty texts among them, stay as they are. ``n_chars`` is
    brought up to date if it is there; other columns are untouched.
    """
    rows = numbered(documents)
    joined = rows.join(repeated_lines(rows).withColumnRenamed("removed", "__removed"), ROW, "left")
    left = F.filter(F.split("text", "\n", -1), lambda line, at: ~F.array_contains("__removed", at))
    text = F.when(F.col("__removed").isNull(), F.col("text")).otherwise(F.array_join(left, "\n"))
    changed = joined.withColumn("text", text).where("__removed is null or trim(text) != ''")
    if "n_chars" in documents.columns:
        kind = documents.schema["n_chars"].dataType
        changed = changed.withColumn("n_chars", F.when(F.col("__removed").isNull(), F.col("n_chars")).otherwise(F.length("text")).cast(kind))
    return changed.select(*documents.columns)


def line_report(documents: DataFrame) -> DataFrame:
    """One row per document: how many lines it has, and which of them repeat earlier ones."""
    rows = numbered(documents.select("doc_id", "text"))
    sizes = rows.select("doc_id", ROW, F.when(F.col("text").isNull(), 0).otherwise(F.size(F.split("text", "\n", -1))).cast("long").alias("n_lines"))
    return sizes.join(repeated_lines(rows), ROW, "left").select(
        "doc_id", "n_lines", F.coalesce(F.size("removed"), F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("removed", F.array().cast("array<int>")).alias("removed"))
