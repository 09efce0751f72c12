"""Jobs over the member export (``member_lines``), ``members`` and ``scores``.

``member_lines`` is a CSV export read line by line: fields are split at every
comma with no quoting, and a line parses when its first and third fields are
decimal integers in INT range.  Header lines, empty lines and junk are
skipped and counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.operators.ingest import parse_member_lines_counted
from eventflow.operators.lookup import lookup_required
from eventflow.session import fresh_path, use_utc
from eventflow.sinks.files import insert_positional, write_outputs, write_tsv
from eventflow.sources.tables import read_table

MEMBER_VIEW = "member_csv"
SINK_FIELDS = ["f1", "f2", "f3"]
SINK_TYPES = ["int", "string", "int"]


def member_csv_ingest(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Parsed ``line_no, id, name, age`` rows of the member export.

    Written as ``rows`` under ``folder`` (default: a new one), beside the
    table ``report`` with the number of ``lines`` and of ``skipped`` ones.
    """
    folder = folder or fresh_path(spark, "member-csv")
    parsed, counts = parse_member_lines_counted(read_table(spark, root, "member_lines"))
    rows = write_outputs(folder, rows=parsed)["rows"]
    found = counts.get
    write_outputs(folder, report=spark.range(1).select(
        F.lit(found["lines"]).alias("lines"), F.lit(found["skipped"]).alias("skipped")))
    return rows


def member_jdbc_scan(spark: SparkSession, root: str) -> DataFrame:
    """Login name and age of every member row, each read once.

    ``eventflow.sources.jdbc.read_jdbc_table`` performs the same scan against
    a live database in parallel ranges of ``id``; here the table is read from
    its Parquet copy, whose scan is split across tasks by file ranges.
    """
    return read_table(spark, root, "members", ["username", "age"])


def member_csv_table(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Register the parsed export as table ``member_csv (id, name, age)``."""
    parsed = member_csv_ingest(spark, root, folder).select("id", "name", "age")
    parsed.createOrReplaceTempView(MEMBER_VIEW)
    return spark.table(MEMBER_VIEW)


def member_csv_to_tsv(spark: SparkSession, root: str, folder: str | None = None,
                      single_file: bool = False) -> DataFrame:
    """Members older than 25, written as tab-separated ``(f1, f2, f3)``.

    The text goes to ``tsv`` under ``folder`` (default: a new one), beside the
    outputs of :func:`member_csv_ingest`.
    """
    folder = folder or fresh_path(spark, "member-tsv")
    rows = insert_positional(member_csv_table(spark, root, folder).where("age > 25"), SINK_FIELDS, SINK_TYPES)
    write_tsv(rows, f"{folder}/tsv", single_file=single_file)
    return rows


def member_sql_filter(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Members older than 20, selected by SQL from the registered parsed lines.

    ``folder`` takes the outputs of :func:`member_csv_ingest`.
    """
    member_csv_table(spark, root, folder)
    return spark.sql(f"SELECT id, name, age FROM {MEMBER_VIEW} WHERE age > 20")


def member_table_filter(spark: SparkSession, root: str) -> DataFrame:
    """Members older than 20, by a filter expression over the member table."""
    return read_table(spark, root, "members").where("age > 20").selectExpr("id", "username", "age")


def score_name_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Every score with the member's name; an unknown member id fails the job."""
    scores = read_table(spark, root, "scores", ["member_id", "subject", "score"])
    names = read_table(spark, root, "members", ["id", "name"])
    return lookup_required(scores, names, probe_key="member_id", dim_key="id",
                           values=["name"], what="member id").select("name", "subject", "score")


def member_activity_profile(spark: SparkSession, root: str) -> DataFrame:
    """One row per person: the latest registration, logins and mean score.

    Usernames that differ in letter case or outer spaces are one person.  Each
    table is summed up per person before it is joined, so nothing multiplies.
    """
    use_utc(spark)
    person = F.lower(F.trim("username")).alias("person")
    members = read_table(spark, root, "members", ["id", "username", "name", "age", "updated_at"]).withColumn("person", person)
    latest = members.groupBy("person").agg(
        F.max_by(F.struct("id", "name", "age"), F.struct("updated_at", "id")).alias("latest"))
    logins = read_table(spark, root, "logins", ["seq", "ip", "username", "recv_time"]).groupBy(person).agg(
        F.count_distinct("seq").alias("n_logins"), F.count_distinct(F.trim("ip")).alias("n_addresses"),
        F.max("recv_time").alias("last_seen"))
    scores = (read_table(spark, root, "scores", ["member_id", "score"]).where("score BETWEEN 0 AND 100")
              .groupBy("member_id").agg(F.sum("score").alias("total"), F.count(F.lit(1)).alias("n")))
    means = (scores.join(members.select(F.col("id").alias("member_id"), "person"), "member_id").groupBy("person")
             .agg((F.sum("total") / F.sum("n")).alias("mean_score")))
    none = F.lit(0).cast("bigint")
    return latest.join(logins, "person", "left").join(means, "person", "left").select(
        "person", F.col("latest.id").alias("member_id"), "latest.name", "latest.age",
        F.coalesce("n_logins", none).alias("n_logins"), F.coalesce("n_addresses", none).alias("n_addresses"),
        "last_seen", "mean_score")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

_PARSED_SQL = """
WITH f AS (SELECT line_no, string_split(value, ',') AS a FROM member_lines),
p AS (
  SELECT line_no,
         CASE WHEN regexp_full_match(a[1], '-?[0-9]+') THEN TRY_CAST(a[1] AS INTEGER) END AS id,
         a[2] AS name,
         CASE WHEN regexp_full_match(a[3], '-?[0-9]+') THEN TRY_CAST(a[3] AS INTEGER) END AS age,
         len(a) AS n
  FROM f),
m AS (SELECT line_no, id, name, age FROM p WHERE n >= 3 AND id IS NOT NULL AND age IS NOT NULL)
"""

MEMBER_CSV_INGEST_SQL = _PARSED_SQL + "SELECT line_no, id, name, age FROM m"

MEMBER_CSV_TO_TSV_SQL = _PARSED_SQL + "SELECT id AS f1, name AS f2, age AS f3 FROM m WHERE age > 25"

MEMBER_SQL_FILTER_SQL = _PARSED_SQL + "SELECT id, name, age FROM m WHERE age > 20"

MEMBER_TABLE_FILTER_SQL = "SELECT id, username, age FROM members WHERE age > 20"

MEMBER_JDBC_SCAN_SQL = "SELECT username, age FROM members"

SCORE_NAME_LOOKUP_SQL = """
SELECT m.name, s.subject, s.score FROM scores s JOIN members m ON s.member_id = m.id
"""

MEMBER_ACTIVITY_PROFILE_SQL = """
WITH m AS (SELECT *, lower(trim(username, ' ')) AS person FROM members),
latest AS (SELECT * FROM m QUALIFY row_number() OVER (PARTITION BY person ORDER BY updated_at DESC, id DESC) = 1)
SELECT person, id AS member_id, name, age,
       (SELECT count(DISTINCT seq) FROM logins l WHERE lower(trim(l.username, ' ')) = person) AS n_logins,
       (SELECT count(DISTINCT trim(ip, ' ')) FROM logins l WHERE lower(trim(l.username, ' ')) = person) AS n_addresses,
       (SELECT max(recv_time) FROM logins l WHERE lower(trim(l.username, ' ')) = person) AS last_seen,
       (SELECT avg(score) FROM scores s JOIN m ON m.id = s.member_id
        WHERE m.person = latest.person AND score BETWEEN 0 AND 100) AS mean_score
FROM latest
"""
