"""Remove lines that repeat, exactly or within a few edits, across documents.

Exact repeats are found by hash.  Near repeats come from a segment join: a line
is cut into ``edits`` + 1 segments, so of two lines within that many edits the
longer holds a segment of the shorter one unchanged, near its place.  Lines meet
by the hash of length, place and segment, probed with the substrings that the
lengths allow.  Where many lines share a segment, what is left of each is cut in
the same way, so that they share two or three.  The join itself verifies each
candidate with Spark's edit distance, which computes only the band that the
limit allows.

A line stays in the document with the least key that has it, where it stands
first.  It also goes where a line within ``edits`` of it stays in another
document; of two such lines the one from the lesser key stays, and no line goes
for the sake of one that goes itself.  Lines of fewer than ``least_characters``
always stay.  A document that would keep none of its longer lines is a copy of
others and stays whole, short lines included, for document-level deduplication
to judge.

Documents can be versions of each other, of which only one will be kept.
``version_of`` names a column with that one's key: versions keep the lines that
it has, and only lines of documents to be kept push out others.

NULL texts stay NULL and empty ones empty; rows with equal key and text are
treated alike; a NULL key counts as the greatest.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bourse.plans.stages import Workspace
from bourse.sources.files import read_table

EDITS = 2
LEAST_CHARACTERS = 20
CROWD = 32  # entries of one segment above which lines must share another one
BROADCAST_LINES = 2_000_000  # ids and owners of at most so many lines are sent to every executor
_LAST = 2**63 - 1


def _segment(length: Column, number: int, edits: int) -> tuple[Column, Column]:
    """Start (from 0) and size of a segment in a line of ``length`` characters; later ones take the rest."""
    parts = edits + 1
    base, rest = F.floor(length / parts).cast("int"), (length % parts).cast("int")
    longer = F.greatest(rest - (parts - number), F.lit(0))
    return base * number + longer, base + (rest >= parts - number).cast("int")


def _places(length: Column, edits: int) -> list[tuple[Column, int, Column, Column]]:
    """Length, number, start and size of a line's segments, then of the substrings that can equal a shorter line's."""
    found = []
    for shorter in range(edits + 1):
        for i in range(edits + 1):
            start, size = _segment(length - shorter, i, edits)
            # At most i edits stand before the segment and at most edits - i after it.
            for shift in range(max(-i, shorter - (edits - i)), min(i, shorter + edits - i) + 1):
                found.append((shorter != 0 or shift != 0, (length - shorter, i, start + shift, size)))
    return [place for _, place in sorted(found, key=lambda f: f[0])]


def _marks(line: str, edits: int) -> Column:
    return F.array(*[F.xxhash64(length, F.lit(i), F.substring(line, start + 1, size)) for length, i, start, size in _places(F.length(line), edits)])


def _company(entries: DataFrame, own: Column) -> DataFrame:
    """Entries whose mark a line has as its own and another line has too, with the number of entries."""
    same = Window.partitionBy("mark")
    return entries.select("*", F.count("*").over(same).alias("n"), F.max(own).over(same).alias("any")).where("n > 1 and any").drop("any")


def _lines(docs: DataFrame, key: str, text: str, version_of: str, least: int) -> DataFrame:
    """``key``, ``version``, ``digest`` of the text, ``place`` and ``line`` of every line that may go."""
    return docs.select(
        F.coalesce(F.col(key).cast("long"), F.lit(_LAST)).alias("key"), F.coalesce(F.col(version_of).cast("long"), F.lit(_LAST)).alias("version"),
        F.xxhash64(text).alias("digest"), F.posexplode(F.split(text, "\n")).alias("place", "line"),
    ).where(F.length("line") >= least)


def _near_pairs(lines: DataFrame, distinct: DataFrame, edits: int, workspace: Workspace) -> DataFrame:
    """``stays`` and ``goes``: lines within ``edits`` of each other, as structs of owner and id."""
    entries = distinct.select("id", F.posexplode("marks").alias("at", "mark"))
    own = F.col("at") <= edits
    entries = workspace.save(_company(entries, own).withColumn("own", own), "entries")
    wanted = workspace.save(entries.select("id").distinct().join(distinct.select("id", "owner"), "id"), "wanted")
    if wanted.count() <= BROADCAST_LINES:
        wanted = F.broadcast(wanted)
    texts = workspace.save(lines.select(F.xxhash64("line").alias("id"), "line").join(wanted, "id").groupBy("id", "owner").agg(F.max("line").alias("line")), "texts")
    entries = entries.join(texts, "id").withColumn("rest", F.col("line"))
    apart = entries.where(F.col("n") <= CROWD)
    for level in range(2):
        place = F.get(F.array(*[F.struct(start.alias("start"), size.alias("size")) for _, _, start, size in _places(F.length("rest"), edits)]), F.col("at"))
        rest = F.concat(F.substring("rest", F.lit(1), place["start"]), F.substring("rest", place["start"] + place["size"] + 1, F.length("rest")))
        crowded = entries.where(F.col("n") > CROWD).select("id", "owner", "line", F.col("mark").alias("shared"), F.col("own").alias("was_own"), rest.alias("rest"))
        again = crowded.select("id", "owner", "line", "rest", "shared", "was_own", F.posexplode(_marks("rest", edits)).alias("at", "part"))
        own = F.col("was_own") & (F.col("at") <= edits)
        again = again.select("id", "owner", "at", F.xxhash64("shared", "part").alias("mark"), own.alias("own"), "line", "rest")
        entries = workspace.save(_company(again, F.col("own")), f"entries-{level}")
        apart = apart.unionByName(entries if level else entries.where(F.col("n") <= CROWD))
    a = apart.where("own").select("mark", F.struct("owner", "id").alias("a"), F.col("line").alias("a_line"))
    b = apart.select("mark", F.struct("owner", "id").alias("b"), F.col("line").alias("b_line"))
    pairs = a.join(b, (a["mark"] == b["mark"]) & (F.col("a") != F.col("b")) & (F.levenshtein("a_line", "b_line", edits) >= 0))
    return pairs.select(F.least("a", "b").alias("stays"), F.greatest("a", "b").alias("goes")).distinct()


def _near_lines(pairs: DataFrame, workspace: Workspace) -> DataFrame:
    """``id`` of each line that goes, with the least and greatest owner of the near lines that stay."""
    left, gone = workspace.save(pairs, "pairs"), None
    while not left.isEmpty():
        # Lines with no undecided line before them stay, and those near them go.
        first = left.select("stays").join(left.select(F.col("goes").alias("stays")), "stays", "left_anti").distinct()
        now = workspace.save(left.join(first, "stays"), "gone")
        gone = now if gone is None else gone.unionAll(now)
        out = now.select("goes").distinct()
        left = workspace.save(left.join(out, "goes", "left_anti").join(out.withColumnRenamed("goes", "stays"), "stays", "left_anti"), "pairs")
    return (pairs.limit(0) if gone is None else gone).groupBy(F.col("goes.id").alias("id")).agg(
        F.min("stays.owner").alias("near"), F.max("stays.owner").alias("near_last"))


def line_versions(docs: DataFrame, key: str = "doc_id", text: str = "text", least_characters: int = LEAST_CHARACTERS,
                  share: float = 0.5) -> DataFrame:
    """``key`` and ``version`` of documents that have ``share`` of their longer lines' text from one document with a lesser key."""
    lines = _lines(docs, key, text, key, least_characters).select("key", F.xxhash64("line").alias("id"), F.length("line").alias("length"))
    owners = lines.groupBy("id").agg(F.min("key").alias("version"), F.max("key").alias("last")).where("version < last").drop("last")
    taken = lines.join(owners, "id").where("version < key").groupBy("key", "version").agg(F.sum("length").alias("taken"))
    most = taken.groupBy("key").agg(F.max("taken").alias("taken"), F.min_by("version", F.struct(-F.col("taken"), "version")).alias("version"))
    total = lines.groupBy("key").agg(F.sum("length").alias("total"))
    return most.join(total, "key").where((F.col("taken") >= share * F.col("total")) & (F.col("key") != _LAST)).select(F.col("key").alias(key), "version")


def remove_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", edits: int = EDITS, least_characters: int = LEAST_CHARACTERS,
                          removed: str | None = None, version_of: str | None = None) -> DataFrame:
    """``docs`` without repeated lines; ``removed`` names a column for the number of lines taken out."""
    if least_characters <= 2 * edits:
        raise ValueError("least_characters must exceed twice the edits")
    if removed in docs.columns:
        raise ValueError(f"the table already has a column {removed}")
    lines = _lines(docs, key, text, version_of or key, least_characters)
    kept = Workspace(docs.sparkSession, "lines")
    with Workspace(docs.sparkSession, "line-segments") as scratch:
        distinct = scratch.save(
            lines.select(F.xxhash64("line").alias("id"), F.when(F.col("key") == F.col("version"), F.col("key")).alias("key"), _marks("line", edits).alias("marks"))
            .groupBy("id").agg(F.min("key").alias("owner"), F.count("*").alias("times"), F.first("marks").alias("marks")), "distinct")
        near = scratch.save(_near_lines(_near_pairs(lines, distinct.where("owner is not null"), edits, scratch), scratch), "near")
        repeated = distinct.where("times > 1").select("id", "owner")
        repeated = kept.save(repeated.join(near, "id", "full"), "repeated")
    found = lines.select("key", "version", "digest", "place", F.xxhash64("line").alias("id")).join(repeated, "id")
    elsewhere = (F.col("owner") != F.col("version")) | (F.col("near") != F.col("version")) | (F.col("near_last") != F.col("version"))
    places = found.groupBy("key", "digest", "id", F.coalesce(elsewhere, F.lit(False)).alias("elsewhere")).agg(F.array_sort(F.collect_set("place")).alias("places"))
    gone = F.when(F.col("elsewhere"), F.col("places")).otherwise(F.slice("places", 2, F.size("places")))
    gone = places.select(F.col("key").alias("_key"), F.col("digest").alias("_digest"), gone.alias("gone")).groupBy(
        "_key", "_digest").agg(F.flatten(F.collect_list("gone")).alias("_gone")).where(F.size("_gone") > 0)
    # The lists grow with the documents, so they are merged with them at every size and never broadcast.
    joined = docs.join(gone.hint("merge"), (F.coalesce(docs[key].cast("long"), F.lit(_LAST)) == gone["_key"])
                       & (F.xxhash64(docs[text]) == gone["_digest"]), "left")
    split = F.split(text, "\n")
    rest = F.transform(F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), "_gone"), lambda i: F.get("_lines", i))
    cut = joined.select("*", F.explode(F.array(F.when(F.col("_gone").isNotNull(), split))).alias("_lines"))
    cut = cut.select("*", F.explode(F.array(F.when(F.col("_gone").isNotNull(), rest))).alias("_rest"))
    changed = F.exists("_rest", lambda line: (F.length(line) >= least_characters) & (F.trim(line) != ""))
    columns = [F.when(changed, F.array_join("_rest", "\n")).otherwise(F.col(text)).alias(text) if c == text else F.col(c) for c in docs.columns]
    if removed:
        columns.append(F.when(changed, F.size("_gone")).otherwise(0).alias(removed))
    return cut.select(*columns)


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without its repeated lines, and how many were taken out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs, removed="n_removed")
