"""Remove lines that repeat an earlier line of the corpus, up to one word.

A line is a copy if an earlier one, by doc_id and line number, has the same words, or if
one word put in, left out or replaced makes them the same. All is judged on the given
texts, so the order of work doesn't matter. Near copies meet by their deletion
neighbourhood: each line gives a key for what is left of it without each of its words,
and lines with equal keys are verified. Only lines that share their first or last half
with another one can be near copies, so only they give keys.

Words are what stands between spaces. Blank lines always stay, and lines of fewer than five
words have no near copies, as one word is too much of them. A null text has no lines. Rows that repeat a doc_id and its text are judged as one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starkeep.llm.common import free_name, save

MIN_NEAR_WORDS = 5
#: How a line came to a key: one word replaced, one word left out, or as it is.
REPLACED, SHORTENED, WHOLE = 0, 1, 2

PLACE = ("doc_id", "version", "line")


def _is_blank(line: Column) -> Column:
    return ~line.rlike(r"\S")


def _lines(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.xxhash64("text").alias("version"), F.split("text", "\n").alias("lines"))


def _halves(words: Column, n: Column) -> Column:
    """Keys of the line's halves, of which lines that differ in one word share one.

    A pair is cut by the length of its longer line, so each line is cut as the longer one
    and as the shorter one.
    """
    keys = []
    for longer in (n, n + 1):
        head = ((longer - 1) / 2).cast("int")
        tail = longer - 1 - head
        keys += [
            F.xxhash64(F.lit("head"), longer, F.slice(words, F.lit(1), head)),
            F.xxhash64(F.lit("tail"), longer, F.slice(words, n - tail + 1, tail)),
        ]
    return F.when(n >= MIN_NEAR_WORDS, F.array(*keys)).otherwise(F.array().cast("array<long>"))


def first_lines(docs: DataFrame) -> DataFrame:
    """The first place of each distinct line that isn't blank, and the keys of its halves."""
    words = F.split("text", " ")
    lines = (
        _lines(docs)
        .select("doc_id", "version", F.posexplode("lines").alias("line", "text"))
        .where(~_is_blank(F.col("text")))
        .select(F.struct(*PLACE).alias("place"), "text", words.alias("words"))
    )
    # The texts stay behind here, as the grouping sorts its rows.
    hashed = lines.select(
        "place", F.xxhash64("text").alias("key"), F.hash("text").alias("check"), _halves(F.col("words"), F.size("words")).alias("halves")
    )
    return hashed.groupBy("key", "check").agg(F.min("place").alias("place"), F.first("halves").alias("halves")).drop("check")


def _near_candidates(docs: DataFrame, firsts: DataFrame) -> DataFrame:
    """(place, words) of the first lines that share a half with another one; words has an empty one at each end."""
    halves = firsts.select("place", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").count().where("count > 1").select("half")
    places = (
        halves.join(shared, "half", "left_semi")
        .select("place.*")
        .groupBy("doc_id", "version")
        .agg(F.collect_set("line").alias("wanted"))
    )
    same = lambda name: F.col(f"d.{name}").eqNullSafe(F.col(f"p.{name}"))
    texts = _lines(docs).alias("d").join(places.alias("p"), same("doc_id") & same("version"))
    end = F.array(F.lit(""))
    return texts.select("d.doc_id", "d.version", "lines", F.explode("wanted").alias("line")).select(
        F.struct(*PLACE).alias("place"), F.concat(end, F.split(F.get("lines", F.col("line")), " "), end).alias("words")
    )


def _deletion_keys(candidates: DataFrame) -> DataFrame:
    """(place, how, key) for what is left of each line without each of its words.

    The key combines the hashes of words with their places, so equal keys mean equal words in
    the same order. Words after the one left out move up by one place.
    """
    n = F.size("words") - 2
    placed = lambda at, place: F.xxhash64(F.get("words", at), place)
    combined = lambda first, moved: F.aggregate(
        F.sequence(F.lit(first), n), F.lit(0).cast("long"), lambda x, i: x.bitwiseXOR(placed(i, i - moved))
    )
    lines = candidates.select("place", "words", n.alias("n"), combined(0, 0).alias("all"), combined(1, 1).alias("moved"))
    # Going on by one word puts the last one back and takes the next one out. These changes add up in
    # steps that double in length.
    changes = F.transform(F.sequence(F.lit(1), "n"), lambda i: placed(i - 1, i - 1).bitwiseXOR(placed(i, i - 1)))
    steps = F.transform(F.sequence(F.lit(0), F.ceil(F.log2("n")).cast("int")), lambda k: F.pow(F.lit(2), k).cast("int"))
    earlier = lambda so_far, at: F.coalesce(F.get(so_far, at), F.lit(0).cast("long"))
    summed = F.aggregate(
        steps, changes, lambda so_far, step: F.transform(so_far, lambda x, i: x.bitwiseXOR(earlier(so_far, i - step)))
    )
    without = lines.select("place", "n", "moved", F.posexplode(summed).alias("at", "change")).withColumn(
        "left", F.col("moved").bitwiseXOR(F.col("change"))
    )
    key = lambda how, *parts: F.struct(F.lit(how).alias("how"), F.xxhash64(*parts).alias("key"))
    both = F.array(key(REPLACED, "left", "n", "at"), key(SHORTENED, "left", F.col("n") - 1))
    return without.select("place", F.inline(both)).union(lines.select("place", F.lit(WHOLE), F.xxhash64("all", "n")))


def _one_word_apart(a: Column, b: Column) -> Column:
    """Whether one word put in, left out or replaced makes the word lists equal."""
    differs = F.zip_with(a, b, lambda x, y: ~x.eqNullSafe(y))
    at = F.array_position(differs, True).cast("int")
    rest = lambda words, start: F.slice(words, start, F.size(words))
    return (
        (at == 0)
        | (rest(a, at + 1) == rest(b, at + 1))
        | (rest(a, at + 1) == rest(b, at))
        | (rest(a, at) == rest(b, at + 1))
    )


def near_copies(docs: DataFrame, firsts: DataFrame) -> DataFrame:
    """The places among ``firsts`` of lines that an earlier line differs from by one word."""
    candidates = save(_near_candidates(docs, firsts), "lines")
    keys = _deletion_keys(candidates)
    first = lambda how: F.min(F.when(F.col("how") == how, F.col("place")))
    met = (
        keys.groupBy("key")
        .agg(F.count("*").alias("n"), *(first(how).alias(f"first{how}") for how in (REPLACED, SHORTENED, WHOLE)))
        .where("n > 1")
    )
    partner = (
        F.when(F.col("how") == REPLACED, F.col(f"first{REPLACED}"))
        .when(F.col("how") == SHORTENED, F.col(f"first{WHOLE}"))
        .otherwise(F.col(f"first{SHORTENED}"))
    )
    pairs = keys.join(met, "key").select("place", partner.alias("partner")).where("partner < place").distinct()
    words = candidates.dropDuplicates(["place"])
    return (
        pairs.join(words, "place")
        .join(words.select(F.col("place").alias("partner"), F.col("words").alias("others")), "partner")
        .where(_one_word_apart(F.col("words"), F.col("others")))
        .select("place")
        .distinct()
    )


def kept_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, version, n_lines, kept) for each row of ``docs``: the numbers of its lines that stay, from 0.

    ``version`` is a hash of the text.
    """
    firsts = save(first_lines(docs), "first-lines")
    kept = (
        firsts.join(near_copies(docs, firsts), "place", "left_anti")
        .select("place.*")
        .groupBy("doc_id", "version")
        .agg(F.collect_list("line").alias("firsts"))
    )
    blank = F.transform("lines", lambda line, i: F.when(_is_blank(line), i))
    judged = _lines(docs).select("doc_id", "version", F.size("lines").alias("n_lines"), F.array_compact(blank).alias("blank"))
    same = lambda name: F.col(f"d.{name}").eqNullSafe(F.col(f"k.{name}"))
    both = F.concat("blank", F.coalesce("firsts", F.array().cast("array<int>")))
    return (
        judged.alias("d")
        .join(kept.alias("k"), same("doc_id") & same("version"), "left")
        .select("d.doc_id", "d.version", "n_lines", F.sort_array(both).alias("kept"))
    )


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without lines that repeat earlier ones, with all other columns as they are.

    A document that had lines and keeps none is dropped.
    """
    lines, kept, doc_id, version = (free_name(docs, name) for name in ("lines", "kept", "of", "version"))
    judged = kept_lines(docs).dropDuplicates(["doc_id", "version"])
    judged = judged.select(F.col("doc_id").alias(doc_id), F.col("version").alias(version), F.col("kept").alias(kept))
    split = docs.withColumn(lines, F.split("text", "\n")).withColumn(f"{version}_", F.xxhash64("text")).drop("text")
    text = F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")
    return (
        split.join(judged, F.col("doc_id").eqNullSafe(F.col(doc_id)) & (F.col(f"{version}_") == F.col(version)))
        .where(F.col(lines).isNull() | (F.size(kept) > 0))
        .withColumn("text", F.when(F.col(lines).isNotNull(), text))
        .select(*docs.columns)
    )
