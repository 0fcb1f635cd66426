"""Credentials in texts, judged by who else in the corpus holds them.

Patterns find assignments of passwords and tokens, access key ids and long
hexadecimal keys.  Long mixed-character words are candidates too.  Every
candidate value is counted over the whole corpus by repository and owner: a
value that several owners hold is a widely copied example; one that a single
owner holds looks live.  Pattern finds are always reported, with that verdict;
a candidate word is reported, as kind ``word``, only if a single owner holds it.

NULL and empty texts hold nothing; texts without an owner count as one owner's;
repeated rows are reported row by row and count once per repository.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.plans.stages import Workspace
from bourse.sources.files import read_table

# Kind, pattern, the group that holds the value, and the least length of that value.
# Short assigned values still use up their text, so their length is tested afterwards.
PATTERNS = [
    ("assign", r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
]
WORD = ("word", r"[A-Za-z0-9+/_-]{24,}", 0, 24)
_BLOCK = 256


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _running_totals(steps: Column) -> Column:
    """Sum of each element and all before it, by way of the sums of blocks."""
    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0), lambda a, b: a + b)

    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(steps) - 1) / _BLOCK).cast("int")),
                         lambda b: total(F.slice(steps, b * _BLOCK + 1, F.lit(_BLOCK))))
    return _let(blocks, lambda sums: F.transform(steps, lambda _, i: (
        total(F.slice(sums, F.lit(1), F.floor(i / _BLOCK).cast("int")))
        + total(F.slice(steps, F.floor(i / _BLOCK).cast("int") * _BLOCK + 1, i % _BLOCK + 1)))))


def _finds(text: Column, number: int, kind: str, pattern: str, group: int, least: int) -> Column:
    """Leftmost matches that do not overlap, with their place in characters and a hash of their value."""
    def placed(found: Column) -> Column:
        # Splitting at the same pattern gives the text before each match.
        steps = F.transform(F.arrays_zip(F.slice(F.split(text, pattern), F.lit(1), F.size(found)).alias("before"), found.alias("found")),
                            lambda z: F.length(z["before"]) + F.length(z["found"]))
        return _let(steps, lambda s: F.transform(
            F.arrays_zip(found.alias("found"), _running_totals(s).alias("end")), lambda z: F.struct(
                (z["end"] - F.length(z["found"])).alias("start"), F.lit(number).alias("number"), z["end"].alias("end"),
                F.lit(kind).alias("kind"), (F.regexp_extract(z["found"], pattern, group) if group else z["found"]).alias("value"))))

    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    long_enough = _let(found, lambda f: F.when(F.size(f) > 0, F.filter(placed(f), lambda m: F.length(m["value"]) >= least)))
    return F.transform(F.coalesce(long_enough, F.array()), lambda m: F.struct(
        m["start"], m["number"], m["end"], m["kind"], F.sha2(m["value"], 256).alias("value"), m["value"].alias("plain")))


def find_credentials(docs: DataFrame, key: str = "doc_id", text: str = "text",
                     repository: str = "doc_id", owner: str = "source") -> DataFrame:
    """``key`` and ``spans`` of every row: ``kind``, ``start``, ``end``, ``repositories``, ``owners`` and ``live``.

    Places count characters from 0; ``end`` is exclusive.  Spans come in text
    order.  Values are compared as SHA-256 hashes and never returned.
    """
    workspace = Workspace(docs.sparkSession, "credentials")
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    base = F.concat(*[_finds(whole, i, *p) for i, p in enumerate(PATTERNS)])
    words = F.filter(_finds(whole, len(PATTERNS), *WORD), lambda m: (
        m["plain"].rlike("[a-z]") & m["plain"].rlike("[A-Z]") & m["plain"].rlike("[0-9]")))
    spans = _let(base, lambda b: F.concat(b, F.filter(words, lambda w: ~F.exists(
        b, lambda m: (m["start"] < w["end"]) & (w["start"] < m["end"])))))
    found = workspace.save(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), F.col(repository).cast("string").alias("repository"),
        F.col(owner).cast("string").alias("owner"), F.transform(F.array_sort(spans), lambda m: m.dropFields("plain")).alias("spans")), "found")
    each = found.select("row", "repository", "owner", F.explode("spans").alias("span")).select("*", F.col("span.value").alias("value"))
    holders = (
        each.groupBy("value", "owner", "repository").agg(F.lit(1).alias("one"))
        .groupBy("value", "owner").agg(F.count("*").alias("repositories"))
        .groupBy("value").agg(F.sum("repositories").alias("repositories"), F.count("*").alias("owners"))
    )
    live = F.col("owners") == 1
    judged = each.join(holders, "value").where(live | (F.col("span.kind") != WORD[0])).groupBy("row").agg(F.array_sort(F.collect_list(
        F.struct("span.start", "span.number", "span.kind", "span.end", "repositories", "owners", live.alias("live")))).alias("judged"))
    return found.select("row", "key").join(judged, "row", "left").select(F.col("key").alias(key), F.transform(
        F.coalesce("judged", F.array()), lambda m: F.struct(*[m[c].alias(c) for c in (
            "kind", "start", "end", "repositories", "owners", "live")])).alias("spans"))


def document_credentials(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the credentials of every document; one source is one owner."""
    found = find_credentials(read_table(spark, folder, "documents"))

    def of_kind(kind: str) -> Column:
        return F.size(F.filter("spans", lambda m: m["kind"] == kind)).cast("long")

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda m: F.concat_ws(":", m["kind"], m["start"], m["end"])), ",")

    kinds = [p[0] for p in PATTERNS]
    return found.select(
        "doc_id", *[of_kind(kind).alias(f"n_{kind}") for kind in kinds],
        F.sha2(places(F.filter("spans", lambda m: m["kind"].isin(kinds))), 256).alias("base_sha256"),
        places(F.col("spans")).alias("spans"), F.size(F.filter("spans", lambda m: m["live"])).cast("long").alias("n_live"))
