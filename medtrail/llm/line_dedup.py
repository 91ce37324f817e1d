"""Remove lines that repeat an earlier line, exactly or but for one word.

Two lines are alike when one word added, removed or exchanged makes them equal. Every
line is written with each of its words left out in turn; alike lines then have an equal
variant, so a join on hashes of variants finds them. Writing all variants of all lines
would cost a row per word, so a first pass keeps only lines that share half of their
words, in place, with some other line; one edit always leaves a half untouched. The hash of
a line is the exclusive or of its words' hashes at their places, so running values give
those of all its variants at once, and a very long line costs no more than its length.

Everything is a built-in DataFrame operation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medtrail.llm.storage import stored

LINE = ["hash_a", "hash_b"]
REST = 1 << 30
RUN = 256  # words whose running values are built at a time


def _half_keys(words: Column) -> Column:
    """Hashes of both halves, for the line as it is and as if it had one word too many."""
    n = F.size(words)
    keys = []
    for length in (n, n - 1):
        middle = F.floor(length / 2).cast("int")
        keys += [F.xxhash64(F.lit("left"), length, F.slice(words, F.lit(1), middle)),
                 F.xxhash64(F.lit("right"), length, F.slice(words, n - (length - middle) + 1, length - middle))]
    return F.array(*keys)


def _lines(docs: DataFrame, min_words: int) -> DataFrame:
    """All lines that are not blank: place, hashes and the keys of their halves."""
    rows = docs.select("doc_id", F.xxhash64("text").alias("doc_key"), F.posexplode(F.split("text", "\n")).alias("pos", "line"))
    rows = rows.where(F.col("line").rlike(r"\S")).withColumn("words", F.split("line", " "))
    return rows.select("doc_id", "doc_key", "pos", F.xxhash64("line").alias("hash_a"), F.hash("line").alias("hash_b"),
                       F.when(F.size("words") >= min_words, _half_keys(F.col("words"))).alias("keys"))


def _one_edit_apart(a: Column, b: Column, out: Column) -> Column:
    """Whether exchanging word ``out`` (from 0) of ``a``, or leaving it out, gives ``b``."""
    same_start = F.slice(a, F.lit(1), out) == F.slice(b, F.lit(1), out)
    rest = F.slice(a, out + 2, F.lit(REST))
    next_word = F.when(F.size(a) == F.size(b), out + 2).otherwise(out + 1)
    return same_start & (rest == F.slice(b, next_word, F.lit(REST)))


def _xor(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda total, x: total.bitwiseXOR(x))


def _running_xor(values: Column) -> Column:
    """For each of ``values``, the exclusive or of those before it.

    Spark copies an array for each element added, so long ones are built from short runs.
    """
    start = F.array(F.lit(0).cast("long"))
    grow = lambda run: F.aggregate(run, start, lambda done, x: F.array_append(done, F.element_at(done, -1).bitwiseXOR(x)))
    runs = F.transform(F.sequence(F.lit(0), F.floor((F.size(values) - 1) / RUN).cast("int")),
                       lambda i: F.slice(values, i * RUN + 1, F.lit(RUN)))
    before = lambda run, base: F.transform(F.slice(grow(run), F.lit(1), F.size(run)), lambda x: x.bitwiseXOR(base))
    return F.flatten(F.zip_with(runs, F.slice(grow(F.transform(runs, _xor)), F.lit(1), F.size(runs)), before))


def _variants(near: DataFrame) -> DataFrame:
    """``first``, ``out`` and ``variant``: hashes of each line whole (``out`` = -1) and without each word in turn."""
    # Words after the one left out move up by one place.
    here = F.transform("words", lambda word, i: F.xxhash64(word, i))
    moved = F.transform("words", lambda word, i: F.xxhash64(word, i - 1))
    lines = near.select("first", here.alias("here"), moved.alias("moved"))
    lines = lines.select("first", _xor(F.col("here")).alias("whole"), _xor(F.col("moved")).alias("rest"), "moved",
                         _running_xor(F.zip_with("here", "moved", lambda a, b: a.bitwiseXOR(b))).alias("change"))
    without = F.zip_with("moved", "change", lambda word, change: F.col("rest").bitwiseXOR(word).bitwiseXOR(change))
    lines = lines.select("first", F.posexplode(F.concat(F.array("whole"), without)).alias("out", "variant"))
    return lines.withColumn("out", F.col("out") - 1)


def _alike_earlier(near: DataFrame) -> DataFrame:
    """Hashes of those lines of ``near(first, words, hashes)`` that are alike to an earlier one."""
    # A whole line (out = -1) equals a longer line without one word; two lines of one
    # length equal each other without the word at the same place.
    whole = F.col("out") == -1
    cut = stored(_variants(near), "variants")
    exchanged = cut.where(~whole).groupBy("variant", "out").agg(F.min("first").alias("earlier"), F.count("*").alias("n"))
    pairs = cut.join(exchanged.where("n > 1"), ["variant", "out"]).select("first", "earlier", "out", F.lit(False).alias("turned"))
    wholes = cut.where(whole).groupBy("variant").agg(F.min("first").alias("earlier"))
    longer = cut.where(~whole).join(wholes, "variant")
    pairs = pairs.union(longer.select("first", "earlier", "out", F.lit(False)))
    shorter = (cut.where(~whole).groupBy("variant").agg(F.min(F.struct("first", "out")).alias("long"))
               .join(cut.where(whole).select("variant", "first"), "variant"))
    pairs = pairs.union(shorter.select("first", "long.first", "long.out", F.lit(True)))
    pairs = pairs.where("earlier < first").distinct()
    text = near.select("first", "words", *LINE)
    both = (pairs.join(text, "first")
            .join(text.select(F.col("first").alias("earlier"), F.col("words").alias("others")), "earlier"))
    alike = F.when(F.col("turned"), _one_edit_apart(F.col("others"), F.col("words"), F.col("out"))).otherwise(
        _one_edit_apart(F.col("words"), F.col("others"), F.col("out")))
    return both.where(alike).select(*LINE).distinct()


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 8) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text_col``, and the count ``n_removed``.

    The earliest place of a line, by document id and position, stays. A line goes when an
    earlier line is equal or, from ``min_words`` words on, alike but for one word. Blank
    lines stay and null texts stay null. Rows with one id and equal text are one document
    and keep the same lines. A text that loses all its lines is empty. A column ``n_removed`` of
    ``docs`` is replaced.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    lines = stored(_lines(texts, min_words), "lines")
    place = F.struct("doc_id", "pos", "doc_key")

    halves = lines.select("hash_a", F.explode("keys").alias("key"))
    shared = stored(halves.groupBy("key").agg(F.min("hash_a").alias("low"), F.max("hash_a").alias("high"))
                    .where("low < high").select("key"), "keys")
    maybe = halves.join(shared, "key").select("hash_a").distinct()
    firsts = stored(lines.groupBy(*LINE).agg(F.min(place).alias("first")), "firsts")
    wanted = (firsts.join(maybe, "hash_a").groupBy("first.doc_id", "first.doc_key")
              .agg(F.collect_list(F.struct("first", *LINE)).alias("wanted")))
    wanted = stored(wanted, "wanted")
    keyed = texts.withColumn("doc_key", F.xxhash64("text"))
    near = keyed.join(
        wanted, keyed["doc_id"].eqNullSafe(wanted["doc_id"]) & (keyed["doc_key"] == wanted["doc_key"]))
    near = near.select(F.split("text", "\n").alias("all"), F.explode("wanted").alias("one")).select(
        "one.*", F.split(F.element_at("all", F.col("one.first.pos") + 1), " ").alias("words"))
    alike = _alike_earlier(stored(near.distinct(), "near"))

    fate = stored(firsts.join(alike.withColumn("alike", F.lit(True)), LINE, "left"), "fate")
    gone = F.coalesce("alike", F.lit(False)) | (place != F.col("first"))
    marked = lines.join(fate, LINE).where(gone).select("doc_id", "doc_key", "pos")
    marked = stored(marked.groupBy("doc_id", "doc_key").agg(F.sort_array(F.collect_set("pos")).alias("gone")), "gone")
    marked = marked.select(F.col("doc_id").alias("_dedup_id"), F.col("doc_key").alias("_dedup_key"), F.col("gone").alias("_dedup_gone"))
    text = F.col(text_col)
    joined = docs.join(marked, F.col(id_col).eqNullSafe(F.col("_dedup_id")) & (F.xxhash64(text) == F.col("_dedup_key")), "left")
    # The split is a column of its own, so that it runs once a text and not once a kept run of lines.
    joined = joined.withColumn("_dedup_lines", F.when(F.col("_dedup_gone").isNotNull(), F.split(text, "\n")))
    left = _without(F.col("_dedup_lines"), F.col("_dedup_gone"))
    return joined.withColumn(text_col, F.when(F.col("_dedup_gone").isNull(), text).otherwise(left)).withColumn(
        "n_removed", F.coalesce(F.size("_dedup_gone"), F.lit(0))).drop("_dedup_id", "_dedup_key", "_dedup_gone", "_dedup_lines")


def _without(lines: Column, gone: Column) -> Column:
    """The text of ``lines`` without those at the ascending positions ``gone``.

    The lines between two removed ones are taken as whole slices, so the cost grows with
    the text and not with its square.
    """
    edges = F.concat(F.array(F.lit(-1)), gone, F.array(F.size(lines)))
    runs = F.transform(F.sequence(F.lit(1), F.size(gone) + 1), lambda i: F.slice(
        lines, F.element_at(edges, i) + 2, F.element_at(edges, i + 1) - F.element_at(edges, i) - 1))
    return F.array_join(F.flatten(runs), "\n")
