"""Finding secrets in texts, and the weak parts of credentials that belong to them.

Assigned passwords and tokens, access keys and long hexadecimal keys are
reported wherever they stand.  An opaque string or a link alone proves nothing,
so these are reported only next to what completes them: a string near an
identifier, a link near an identifier and a secret.  The interval join that
links parts is a sweep over each document's parts in order of position: the
nearest identifier and the nearest secret on both sides decide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Patterns by kind, in the order that breaks ties, and the least length of what the group holds.
PATTERNS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]{12,}", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
    "name": (r"""(?i)\b(?:client_?id|user_?name|user|login)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,}""", 0, 3),
    "linked_secret": (r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_-]*+[0-9])(?=[A-Z0-9+/_-]*+[a-z])(?=[a-z0-9+/_-]*+[A-Z])"
                      r"[A-Za-z0-9+/_-]{20,}+={0,2}", 0, 20),
    "linked_endpoint": (r"""\b(?:https?|postgres|mysql|mongodb|redis|amqps?)://[^\s"'<>]+""", 0, 8),
}
BASE = ("assign", "access", "hex")


def _found(text: Column, kind: str) -> Column:
    """All matches of a kind: place in order, signs since the last match, signs in the match, and whether it counts."""
    pattern, group, least = PATTERNS[kind]
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = matches if group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), matches.alias("match"), values.alias("value"))
    rows = F.transform(F.filter(pieces, lambda p: p["match"].isNotNull()), lambda p, i: F.struct(
        F.lit(list(PATTERNS).index(kind)).alias("kind"), i.alias("i"), F.length(p["gap"]).alias("gap"), F.length(p["match"]).alias("size"),
        (F.length(p["value"]) >= least).alias("counts")))
    return F.when(text.rlike(pattern), rows).otherwise(F.array().cast(ROWS))


ROWS = "array<struct<kind:int,i:int,gap:int,size:int,counts:boolean>>"


def find_secrets(docs: DataFrame, reach: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The secrets in every whole text: the id column and ``spans``.

    ``spans`` is an array of structs (start, order, kind, end) in ascending
    order.  Positions count code points from 0, and ``end`` is exclusive.  The
    kinds are those of ``PATTERNS`` but for ``name``.  ``reach`` is how many signs
    may lie between linked parts.  NULL and empty texts have no spans; repeated
    rows each get the same result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    key = F.struct(F.col(id_col).alias("id"), F.xxhash64(text).alias("hash")).alias("key")
    weak = text.rlike(PATTERNS["access"][0]) | text.rlike(PATTERNS["name"][0])  # else nothing can be linked
    kinds = [F.when(weak, _found(text, k)).otherwise(F.array().cast(ROWS)) if k.startswith("linked") else _found(text, k) for k in PATTERNS]
    parts = docs.select(key, F.explode(F.concat(*kinds)).alias("m")).select("key", "m.*").distinct()

    order = Window.partitionBy("key", "kind").orderBy("i")
    end = F.sum(F.col("gap") + F.col("size")).over(order)
    parts = parts.withColumn("end", end.cast("int")).withColumn("start", F.col("end") - F.col("size")).where("counts")

    before = Window.partitionBy("key").orderBy("start", "kind").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy("key").orderBy("start", "kind").rowsBetween(1, Window.unboundedFollowing)
    assign, access, hexes, name, string, link = range(len(PATTERNS))

    def near(kinds: list[int]) -> Column:
        held = F.col("kind").isin(kinds)
        return (F.coalesce(F.col("start") - F.max(F.when(held, F.col("end"))).over(before) <= reach, F.lit(False))
                | F.coalesce(F.min(F.when(held, F.col("start"))).over(after) - F.col("end") <= reach, F.lit(False)))

    base = F.col("kind").isin([assign, access, hexes])
    covered = (F.coalesce(F.max(F.when(base, F.col("end"))).over(before) > F.col("start"), F.lit(False))
               | F.coalesce(F.min(F.when(base, F.col("start"))).over(after) < F.col("end"), F.lit(False)))
    parts = parts.select("key", "kind", "start", "end", near([access, name]).alias("by_name"), near([assign, hexes, string]).alias("by_secret"), covered.alias("covered"))
    reported = parts.where(base | (F.col("by_name") & ~F.col("covered") & ((F.col("kind") == string) | ((F.col("kind") == link) & F.col("by_secret")))))
    names = F.array(*map(F.lit, PATTERNS))
    span = F.struct("start", F.col("kind").alias("order"), names[F.col("kind")].alias("kind"), "end")
    spans = reported.groupBy("key").agg(F.sort_array(F.collect_list(span)).alias("spans"))
    nothing = F.array().cast("array<struct<start:int,order:int,kind:string,end:int>>")
    return docs.select(key).join(spans, "key", "left").select(F.col("key.id").alias(id_col), F.coalesce("spans", nothing).alias("spans"))
