"""Q&A site dumps: load, check and summarise attribute-XML tables.

Input is the ``qa_xml_lines`` table ``(site, file, line_no, line)``: each file
of each site is one XML document, one row element per line.  Every job here
parses lines independently (no shuffle) and shuffles only on the keys its
result is grouped or joined by.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln.functions.text import xml_unescape
from kiln.operators import keys as key_ops
from kiln.operators import references as ref_ops
from kiln.session import read_input
from kiln.sinks.dataset import database_name, row_counts, save_grouped_tables
from kiln.sources import xml_rows
from kiln.spec import QA_REFERENCES, QA_TABLES

LINES = "qa_xml_lines"


def qa_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_input(spark, base_dir, LINES)


def present_tables(lines: DataFrame) -> DataFrame:
    """(site, table_name) of every declared table file a site delivers."""
    return (lines.select("site", "file").distinct().select("site", xml_rows.table_of_file(F.col("file")).alias("table_name"))
            .filter(F.col("table_name").isin(list(QA_TABLES)))
            .distinct())


def qa_tables(lines: DataFrame, keep: tuple[str, ...] = ("site",)) -> dict[str, DataFrame]:
    """Every declared table, typed, for all sites at once."""
    return {name: xml_rows.read_table(lines, name, typed=True, keep=keep) for name in QA_TABLES}


def _present_map(spark: SparkSession, lines: DataFrame) -> dict[str, list[str]]:
    """Site -> its table names.  Small: one entry per delivered file."""
    rows = (lines.select("site", "file").distinct().select("site", xml_rows.table_of_file(F.col("file")).alias("t"))
            .distinct().collect())
    by_site: dict[str, list[str]] = {}
    for r in rows:
        by_site.setdefault(r.site, [])
        if r.t in QA_TABLES:
            by_site[r.site].append(r.t)
    empty = sorted(s for s, ts in by_site.items() if not ts)
    if empty:
        raise ValueError(f"no Q&A table file for site(s): {', '.join(empty)}")
    return {s: sorted(ts) for s, ts in by_site.items()}


def save_qa_sites(spark: SparkSession, lines: DataFrame, kind: str = "qa") -> dict[tuple[str, str], str]:
    """Save each site as one database; tables are sorted by their first index column."""
    present = _present_map(spark, lines)
    sort_by = {name: [spec.indexes[0]] if spec.indexes else [] for name, spec in QA_TABLES.items()}
    return save_grouped_tables(spark, "site", qa_tables(lines), present, kind, sort_by)


def saved_counts(spark: SparkSession, locations: dict[tuple[str, str], str]) -> DataFrame:
    """Row counts of saved tables as read back, in one job."""
    return row_counts(spark, locations, ("site", "table_name"))


def build_qa_site_dataset(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load every site's XML files into typed tables saved as one database per site.

    Returns one row per site and present table with the rows saved for it;
    tables whose files hold no rows are saved empty and report 0.
    """
    locations = save_qa_sites(spark, qa_lines(spark, base_dir))
    return saved_counts(spark, locations)


def write_dataset(spark: SparkSession, base_dir: str) -> DataFrame:
    """Save every site's tables as a database and report them as read back."""
    locations = save_qa_sites(spark, qa_lines(spark, base_dir), kind="qa_db")
    shown = [(database_name(site), table) for site, table in locations]
    widths = spark.createDataFrame([(db, table, len(spark.table(f"`{db}`.`{table}`").columns)) for db, table in shown],
                                   "database string, table_name string, column_count int")  # one row per table
    counts = row_counts(spark, dict(zip(shown, locations.values())), ("database", "table_name"))
    return widths.join(counts, ["database", "table_name"])


def project_declared(spark: SparkSession, base_dir: str) -> DataFrame:
    """PostHistory rows as declared text columns; absent attributes NULL, extra ones dropped."""
    return xml_rows.read_table(qa_lines(spark, base_dir), "posthistory", typed=False)


def cast_declared(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users rows cast to their declared types; a value that does not cast is an error."""
    return xml_rows.read_table(qa_lines(spark, base_dir), "users", typed=True, strict=True)


def read_xml_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts rows in their declared columns and types, repeated rows kept."""
    return xml_rows.read_table(qa_lines(spark, base_dir), "posts", typed=True)


def split_post_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts' packed Tags text as a list column, one element per tag, in written order."""
    posts = xml_rows.read_table(qa_lines(spark, base_dir), "posts", typed=True)
    return posts.select("site", "Id", tag_list(F.col("Tags")).alias("tags")).withColumn(
        "tag_count", F.size("tags").cast("int"))


def tag_list(tags):
    """'<a><b>' -> ['a', 'b']; the '|a|b|' form splits on bars; NULL or empty -> []."""
    text = F.coalesce(tags, F.lit(""))
    angle = F.regexp_extract_all(text, F.lit(r"<([^<>]*)>"), 1)
    bars = F.filter(F.split(text, r"\|"), lambda t: t != F.lit(""))
    return F.when(text.startswith("|"), bars).otherwise(angle)


def posts_with_lines(lines: DataFrame) -> DataFrame:
    return xml_rows.read_table(lines, "posts", typed=True, keep=("site", "line_no"))


def dedupe_by_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """One Posts row per (site, Id): the first in file order; NULL Ids all kept."""
    posts = posts_with_lines(qa_lines(spark, base_dir)).select("site", "Id", "line_no", "OwnerUserId", "Title")
    return key_ops.first_per_key(posts, ["site", "Id"], "line_no")


def check_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Duplicate and NULL Id values in every loaded table, before keys are declared."""
    rows = _all_ids(qa_lines(spark, base_dir))
    return key_ops.key_violations(rows, ["site", "table_name"], "Id").withColumnRenamed(
        "Id", "key_value")


def _all_ids(lines: DataFrame) -> DataFrame:
    rows = xml_rows.qa_rows(lines)
    return rows.select("site", "table_name",
                       xml_rows.cast_text(xml_rows.attribute("Id"), T.IntegerType(), strict=False).alias("Id"))


def estimate_distinct_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and distinct Ids per table, both exact; tables without rows have 0 of both."""
    lines = qa_lines(spark, base_dir)
    return _for_every_table(lines, key_ops.distinct_per_group(_all_ids(lines), ["site", "table_name"], "Id"))


def _for_every_table(lines: DataFrame, counts: DataFrame) -> DataFrame:
    """One row of counts per table that a site delivers; 0 where ``counts`` has none."""
    return present_tables(lines).join(counts, ["site", "table_name"], "left").fillna(0)


def find_orphans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows whose non-NULL reference has no parent row in the same site.

    One pass over all row elements yields every reference; a second over users
    and posts yields the parent keys.
    """
    rows = xml_rows.qa_rows(qa_lines(spark, base_dir)).withColumn("Id", _int_attr("Id"))
    refs = ref_ops.reference_rows(rows, QA_REFERENCES, ["site"], "Id", _int_attr)
    parent_tables = sorted({p for _, _, p in QA_REFERENCES})
    parents = (rows.filter(F.col("table_name").isin(parent_tables) & F.col("Id").isNotNull())
               .select("site", F.col("table_name").alias("_parent"),
                       F.col("Id").alias("missing_value")))
    return ref_ops.find_orphans(refs, parents, ["site"])


def _int_attr(name: str):
    return xml_rows.cast_text(xml_rows.attribute(name), T.IntegerType(), strict=False)


def drop_orphans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Remove orphan rows until no reference dangles; count kept and dropped per table."""
    lines = qa_lines(spark, base_dir)
    tables = qa_tables(lines, keep=("site", "line_no"))
    present = _present_map(spark, lines)
    kept, report = ref_ops.drop_orphans(spark, tables, QA_REFERENCES, group=["site"],
                                        row_key="line_no", parent_key="Id", never_drop=("users",))
    kept = {name: df.drop("line_no") for name, df in kept.items()}
    save_grouped_tables(spark, "site", kept, present, "qa_clean")
    return _for_every_table(lines, report)


def qa_site_activity_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per site: questions, answers, answered questions and questions with an accepted answer.

    Posts are parsed and deduplicated once.  Each post is then keyed by the
    question it belongs to (``qid``) and by an answer id (``aid``): a question
    by its own Id and its AcceptedAnswerId, an answer by its ParentId and its
    own Id.  A question is answered when its ``qid`` group holds an answer, and
    its answer is accepted when its ``(qid, aid)`` group holds both.  Both
    steps are partial aggregations, so a question with very many answers only
    adds map-side-combined rows.
    """
    lines = qa_lines(spark, base_dir)
    needed = posts_with_lines(lines).select("site", "Id", "line_no", "PostTypeId", "ParentId", "AcceptedAnswerId")
    posts = key_ops.first_per_key(needed, ["site", "Id"], "line_no")
    is_q = F.col("PostTypeId") == 1
    is_a = F.col("PostTypeId") == 2
    keyed = posts.filter(is_q | is_a).select(
        "site",
        F.when(is_q, F.col("Id")).otherwise(F.col("ParentId")).alias("qid"),
        F.when(is_q, F.col("AcceptedAnswerId")).otherwise(F.col("Id")).alias("aid"),
        is_q.cast("int").alias("q"), is_a.cast("int").alias("a"))
    pairs = keyed.groupBy("site", "qid", "aid").agg(
        F.sum("q").alias("q"), F.sum("a").alias("a"))
    matched = F.col("qid").isNotNull() & F.col("aid").isNotNull() & (F.col("q") > 0) & (F.col("a") > 0)
    per_question = pairs.groupBy("site", "qid").agg(
        F.sum("q").alias("q"), F.sum("a").alias("a"), F.max(matched).alias("accepted"))
    found = F.col("qid").isNotNull() & (F.col("q") > 0)
    counts = per_question.groupBy("site").agg(
        F.sum("q").alias("questions"), F.sum("a").alias("answers"),
        F.count_if(found & (F.col("a") > 0)).alias("answered"),
        F.count_if(found & F.col("accepted")).alias("accepted"))
    sites = lines.select("site").distinct()
    return (sites.join(counts, "site", "left")
            .select("site", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                              for c in ("questions", "answers", "answered", "accepted")]))


def qa_thread_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """One nested document per question: its text, tags and author, its comments, and its answers with theirs."""
    lines = qa_lines(spark, base_dir)

    def table(name: str, *columns: str) -> DataFrame:
        rows = xml_rows.read_table(lines, name, typed=True, keep=("site", "line_no")).select("site", "Id", "line_no", *columns)
        return key_ops.first_per_key(rows.dropna(subset=["Id"]), ["site", "Id"], "line_no").drop("line_no")
    authors = table("users", "DisplayName").select("site", F.col("Id").alias("OwnerUserId"), F.col("DisplayName").alias("author"))
    comments = table("comments", "PostId", "Text").groupBy("site", F.col("PostId").alias("Id")).agg(
        F.array_sort(F.collect_list(F.struct("Id", "Text"))).alias("_comments"))
    texts = F.coalesce(F.transform("_comments", lambda c: c["Text"]), F.array().cast("array<string>"))
    posts = (table("posts", "PostTypeId", "ParentId", "AcceptedAnswerId", "OwnerUserId", "Score", "Title", "Body", "Tags").filter(F.col("PostTypeId").isin(1, 2))
             .join(authors, ["site", "OwnerUserId"], "left").join(comments, ["site", "Id"], "left").withColumn("comments", texts).drop("_comments"))
    answers = (posts.filter("PostTypeId = 2 and ParentId is not null").groupBy("site", F.col("ParentId").alias("Id"))
               .agg(F.array_sort(F.collect_list(F.struct("Id", "author", "Score", "Body", "comments"))).alias("_answers")))
    nested = F.transform("_answers", lambda a: F.struct(
        a["Id"].alias("id"), a["author"].alias("author"), a["Score"].alias("score"), F.coalesce(a["Id"] == F.col("AcceptedAnswerId"), F.lit(False)).alias("accepted"),
        a["Body"].alias("body"), a["comments"].alias("comments")))
    return posts.filter("PostTypeId = 1").join(answers, ["site", "Id"], "left").select(
        "site", F.col("Id").alias("question_id"), F.col("Title").alias("title"), F.col("Body").alias("body"), "author", tag_list(F.col("Tags")).alias("tags"), "comments",
        F.coalesce(nested, F.array().cast("array<struct<id:int,author:string,score:int,accepted:boolean,body:string,comments:array<string>>>")).alias("answers"))


def xml_attribute_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Attributes in row elements that the declared schema does not know, with an example."""
    rows = xml_rows.with_all_attributes(xml_rows.qa_rows(qa_lines(spark, base_dir)))
    declared = F.create_map(*[x for name, spec in QA_TABLES.items()
                              for x in (F.lit(name),
                                        F.array(*[F.lit(c.source_name) for c in spec.columns]))])
    attrs = rows.select("site", "file", "line_no", "table_name",
                        F.posexplode(F.arrays_zip(F.col(xml_rows.NAMES).alias("n"),
                                                  F.col(xml_rows.VALUES).alias("v"))).alias("pos", "a"),
                        xml_rows.NAMES)
    undeclared = attrs.filter(
        (F.array_position(F.col(xml_rows.NAMES), F.col("a.n")) == F.col("pos") + 1)
        & ~F.array_contains(F.element_at(declared, F.col("table_name")), F.col("a.n")))
    return (undeclared.groupBy("site", "file", F.col("a.n").alias("attribute"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.min_by(F.col("a.v"), F.col("line_no")).alias("example"))
            .withColumn("example", xml_unescape(F.col("example"))))
