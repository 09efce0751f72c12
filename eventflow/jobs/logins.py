"""Jobs over the login feed ``logins`` and the member tables.

Logins arrive in ``(recv_time, seq)`` order; ``time`` is the login time as
text (only exact ``yyyy-MM-dd HH:mm:ss`` texts are usable).  ``svc.sync`` is
a shared account with a large share of rows, so every per-user job uses the
bucketed prefix plan instead of one window per user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.parse import strict_utc_timestamp
from eventflow.operators.components import components
from eventflow.operators.ingest import ingest_logins
from eventflow.operators.lookup import latest_per_key, lookup_with_default
from eventflow.operators.running import previous_row, retained_before, running_count
from eventflow.plans.prefix import time_bucket
from eventflow.session import fresh_path, use_utc
from eventflow.sinks.files import write_outputs
from eventflow.sources.tables import read_table

# Per-key arrival buckets; the global watermark uses its own 1 s default.
ARRIVAL_BUCKET_SECONDS = 60.0
LOGIN_TIME_BUCKET_SECONDS = 60.0
IP_CHANGE_WITHIN_SECONDS = 120
UNKNOWN_MEMBER_AGE = 20


def _valid_logins(spark: SparkSession, root: str) -> DataFrame:
    """Logins with a usable time and ``login_time`` parsed (``ip`` may be null)."""
    use_utc(spark)
    raw = read_table(spark, root, "logins", ["seq", "ip", "username", "time", "recv_time"])
    return (raw.withColumn("login_time", strict_utc_timestamp("time"))
            .where(F.col("login_time").isNotNull()).drop("time"))


def _arrival_bucket():
    return time_bucket("recv_time", ARRIVAL_BUCKET_SECONDS)


def login_ingest(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Typed logins; rows with a bad time or no address go to quarantine, with the reason.

    Written as ``rows`` and ``quarantine`` under ``folder`` (default: a new one).
    """
    use_utc(spark)
    split = ingest_logins(read_table(spark, root, "logins"))
    return write_outputs(folder or fresh_path(spark, "login-ingest"),
                         shared=split.parsed, rows=split.valid, quarantine=split.quarantine)["rows"]


def login_min_gap(spark: SparkSession, root: str) -> DataFrame:
    """Smaller gap among a user's first three logins, at the third login on."""
    rows = running_count(_valid_logins(spark, root).select("seq", "username", "login_time", "recv_time"), ["username"],
                         [F.col("recv_time"), F.col("seq")], _arrival_bucket(), name="_rn")
    ms = F.unix_millis("login_time")
    firsts = (rows.where(F.col("_rn") <= 3)
              .groupBy("username")
              .agg(F.max(F.when(F.col("_rn") == 1, ms)).alias("t1"),
                   F.max(F.when(F.col("_rn") == 2, ms)).alias("t2"),
                   F.max(F.when(F.col("_rn") == 3, ms)).alias("t3"))
              .where(F.col("t3").isNotNull())
              .select("username", F.least(F.col("t2") - F.col("t1"),
                                          F.col("t3") - F.col("t2")).alias("min_gap_ms")))
    return (rows.where(F.col("_rn") >= 3).join(firsts, "username")
            .select("seq", "username", "min_gap_ms"))


def _ip_change_alerts(spark: SparkSession, root: str) -> DataFrame:
    logins = _valid_logins(spark, root).where(F.col("ip").isNotNull())
    return flag_ip_changes(retained_before(logins, ["username"], arrival=["recv_time", "seq"],
                                           rank_fields=["login_time"], carried=["ip"],
                                           bucket=_arrival_bucket(), name="_kept"))


def flag_ip_changes(logins: DataFrame) -> DataFrame:
    """Logins flagged when their address differs from that of the retained login ``_kept``."""
    prev_ip = F.col("_kept.ip")
    return logins.select("seq", "username", "ip", prev_ip.alias("prev_ip"),
                         F.coalesce(prev_ip.isNotNull() & (prev_ip != F.col("ip")), F.lit(False)).alias("changed"),
                         "login_time")


def login_ip_change_alert(spark: SparkSession, root: str) -> DataFrame:
    """Every login, flagged when its address differs from the retained login's."""
    return _ip_change_alerts(spark, root).drop("login_time")


def login_ip_changes_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day of login time: logins, flagged changes, users with a change."""
    alerts = _ip_change_alerts(spark, root)
    return (alerts.groupBy(F.date_trunc("day", "login_time").alias("day_start"))
            .agg(F.count(F.lit(1)).alias("n_logins"),
                 F.count_if("changed").alias("n_changes"),
                 F.count_distinct(F.when(F.col("changed"), F.col("username"))).alias("n_users")))


def login_order_within_user(spark: SparkSession, root: str) -> DataFrame:
    """Position of every login within its user's logins in time order."""
    rows = running_count(_valid_logins(spark, root).select("seq", "username", "login_time", "recv_time"), ["username"],
                         [F.col("login_time"), F.col("recv_time"), F.col("seq")],
                         time_bucket("login_time", LOGIN_TIME_BUCKET_SECONDS), name="rn")
    return rows.select("seq", "username", "login_time", F.col("rn").cast("int").alias("rn"))


def login_ip_change_match(spark: SparkSession, root: str) -> DataFrame:
    """Adjacent logins of a user from different addresses within 120 s of arrival."""
    use_utc(spark)
    logins = (read_table(spark, root, "logins", ["seq", "ip", "username", "recv_time"])
              .where(F.col("ip").isNotNull()))
    return quick_ip_changes(previous_row(logins, ["username"], ["recv_time", "seq"], ["ip"],
                                         _arrival_bucket(), name="_prev"))


def quick_ip_changes(logins: DataFrame) -> DataFrame:
    """Logins within 120 s of the user's previous login ``_prev``, from another address."""
    gap_us = F.unix_micros("recv_time") - F.unix_micros("_prev.recv_time")
    return (logins.where((F.col("_prev.ip") != F.col("ip"))
                         & (gap_us < F.lit(IP_CHANGE_WITHIN_SECONDS * 1_000_000)))
            .select("seq", "username", F.col("_prev.ip").alias("prev_ip"), "ip", "recv_time"))


def age_lookup_broadcast(spark: SparkSession, root: str) -> DataFrame:
    """Every login with the member's age by exact login name, 20 if unknown."""
    logins = read_table(spark, root, "logins", ["seq", "username"])
    members = read_table(spark, root, "members", ["id", "username", "age", "updated_at"])
    latest = latest_per_key(members, "username", ["age"], ["updated_at", "id"])
    return lookup_with_default(logins, latest, probe_key="username", dim_key="username",
                               values=["age"], defaults={"age": UNKNOWN_MEMBER_AGE}).select("seq", "username", "age")


def login_member_join(spark: SparkSession, root: str) -> DataFrame:
    """Inner join of logins and members on the exact login name."""
    logins = read_table(spark, root, "logins", ["seq", "username"])
    members = read_table(spark, root, "members", ["id", "username", "age"])
    return logins.join(members, "username").select(
        "seq", "username", F.col("id").alias("member_id"), "age")


def address_groups(uses: DataFrame) -> DataFrame:
    """Accounts that shared addresses connect: ``account, group_id, n_accounts, n_addresses``.

    ``uses`` has columns ``account`` and ``address``, never null, in any number of
    copies.  Accounts are linked to addresses, not to each other, so an address
    with many accounts costs one link for each.  A group is named after its
    first account.
    """
    # The names sort accounts before addresses, so that the least node of a group is an account.
    links = uses.select(F.concat(F.lit("account "), "account").alias("a"), F.concat(F.lit("address "), "address").alias("b"))
    name = F.substring("node", 9, 1 << 30)
    nodes = components(links).select(name.alias("account"), F.substring("component", 9, 1 << 30).alias("group_id"),
                                     F.col("node").startswith("account ").alias("is_account"))
    sizes = nodes.groupBy("group_id").agg(F.count_if("is_account").alias("n_accounts"),
                                          F.count_if(~F.col("is_account")).alias("n_addresses"))
    return nodes.where("is_account").drop("is_account").join(sizes, "group_id").select(
        "account", "group_id", "n_accounts", "n_addresses")


def account_address_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of accounts that logged in from the same addresses, directly or through other accounts."""
    uses = read_table(spark, root, "logins", ["username", "ip"]).select(
        F.lower(F.trim("username")).alias("account"), F.trim("ip").alias("address"))
    return address_groups(uses.where("account IS NOT NULL AND address <> ''"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

TIME_SQL = ("CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} "
            "[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END")

_VALID_SQL = f"""
WITH v AS (
  SELECT * FROM (SELECT *, {TIME_SQL.format(c='time')} AS t FROM logins) WHERE t IS NOT NULL)
"""

LOGIN_INGEST_SQL = _VALID_SQL + """
SELECT seq, ip, username, operate_url, t AS login_time, recv_time FROM v WHERE ip IS NOT NULL
"""

LOGIN_MIN_GAP_SQL = _VALID_SQL + """,
r AS (SELECT *, epoch_ms(t) AS ms,
             row_number() OVER (PARTITION BY username ORDER BY recv_time, seq) AS rn FROM v),
g AS (
  SELECT username,
         least(max(ms) FILTER (WHERE rn = 2) - max(ms) FILTER (WHERE rn = 1),
               max(ms) FILTER (WHERE rn = 3) - max(ms) FILTER (WHERE rn = 2)) AS min_gap_ms
  FROM r WHERE rn <= 3 GROUP BY username HAVING count(*) = 3)
SELECT r.seq, r.username, g.min_gap_ms FROM r JOIN g USING (username) WHERE r.rn >= 3
"""

_ALERT_SQL = _VALID_SQL + """,
a AS (
  SELECT seq, username, ip, t,
         (max({'t': t, 'r': recv_time, 's': seq, 'ip': ip}) OVER (
            PARTITION BY username ORDER BY recv_time, seq
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)).ip AS prev_ip
  FROM v WHERE ip IS NOT NULL)
"""

LOGIN_IP_CHANGE_ALERT_SQL = _ALERT_SQL + """
SELECT seq, username, ip, prev_ip, coalesce(prev_ip IS NOT NULL AND prev_ip <> ip, false) AS changed
FROM a
"""

LOGIN_IP_CHANGES_PER_DAY_SQL = _ALERT_SQL + """
SELECT date_trunc('day', t) AS day_start, count(*)::BIGINT AS n_logins,
       count(*) FILTER (WHERE prev_ip <> ip)::BIGINT AS n_changes,
       count(DISTINCT username) FILTER (WHERE prev_ip <> ip)::BIGINT AS n_users
FROM a GROUP BY 1
"""

LOGIN_ORDER_WITHIN_USER_SQL = _VALID_SQL + """
SELECT seq, username, t AS login_time,
       row_number() OVER (PARTITION BY username ORDER BY t, recv_time, seq)::INTEGER AS rn
FROM v
"""

LOGIN_IP_CHANGE_MATCH_SQL = """
WITH l AS (
  SELECT seq, username, ip, recv_time,
         lag(ip) OVER w AS prev_ip, lag(recv_time) OVER w AS prev_recv
  FROM logins WHERE ip IS NOT NULL
  WINDOW w AS (PARTITION BY username ORDER BY recv_time, seq))
SELECT seq, username, prev_ip, ip, recv_time FROM l
WHERE prev_ip <> ip AND recv_time - prev_recv < INTERVAL 120 SECOND
"""

AGE_LOOKUP_BROADCAST_SQL = """
WITH m AS (
  SELECT username, max({'u': updated_at, 'i': id, 'a': age}).a AS age FROM members GROUP BY username)
SELECT l.seq, l.username, CASE WHEN m.username IS NULL THEN 20 ELSE m.age END AS age
FROM logins l LEFT JOIN m ON l.username = m.username
"""

LOGIN_MEMBER_JOIN_SQL = """
SELECT l.seq, l.username, m.id AS member_id, m.age
FROM logins l JOIN members m ON l.username = m.username
"""

ACCOUNT_ADDRESS_GROUPS_SQL = """
WITH RECURSIVE u AS (
  SELECT DISTINCT lower(trim(username)) AS account, trim(ip) AS address FROM logins WHERE trim(ip) <> ''),
l AS (SELECT DISTINCT x.account AS a, y.account AS b FROM u x JOIN u y USING (address)),
r AS (SELECT a AS account, a AS other FROM l UNION SELECT r.account, l.b FROM r JOIN l ON l.a = r.other)
SELECT r.account, min(r.other) AS group_id, count(DISTINCT r.other) AS n_accounts, count(DISTINCT u.address) AS n_addresses
FROM r JOIN u ON u.account = r.other GROUP BY r.account
"""
