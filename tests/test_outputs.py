"""What jobs write beside the rows they return."""

import os

import pytest

from eventflow.jobs import actions, events, lines, logins, members, orders, sensors, words
from eventflow.session import fresh_path
from oracle import diff, spark_rows, sql_rows

FEEDS = [(logins.login_ingest, "logins"), (sensors.sensor_ingest, "sensor_readings"),
         (orders.order_ingest, "order_events"), (actions.action_json_ingest, "action_log")]


@pytest.mark.parametrize("job,table", FEEDS, ids=[table for _, table in FEEDS])
def test_each_input_row_is_typed_or_quarantined(spark, data_root, job, table):
    root, folder = os.path.join(data_root, "odd"), fresh_path(spark, "ingest")
    rows = job(spark, root, folder)
    raw = spark.read.parquet(f"{root}/{table}.parquet")
    quarantine = spark.read.parquet(f"{folder}/quarantine")
    assert quarantine.count() > 0 and rows.count() + quarantine.count() == raw.count()
    assert quarantine.select(*raw.columns).exceptAll(raw).count() == 0


def test_member_lines_report_and_tsv(spark, data_root):
    root, folder = os.path.join(data_root, "sf0.001"), fresh_path(spark, "members")
    rows = members.member_csv_to_tsv(spark, root, folder).collect()
    report = spark.read.parquet(f"{folder}/report").first()
    assert report.lines == spark.read.parquet(f"{root}/member_lines.parquet").count()
    assert report.lines - report.skipped == spark.read.parquet(f"{folder}/rows").count()
    assert spark.read.csv(f"{folder}/tsv", sep="\t").count() == len(rows)


def test_text_outputs(spark, data_root):
    root, folder = os.path.join(data_root, "sf0.001"), fresh_path(spark, "text")
    counts = lines.file_word_count(spark, root, folder).collect()
    assert sorted(r.value for r in spark.read.text(f"{folder}/text").collect()) == sorted(
        f"({r.word},{r.n})" for r in counts)
    found = lines.exception_line_count(spark, root, folder).first()
    assert spark.read.text(f"{folder}/lines").count() == found.n_lines


def test_late_words_beside_the_main_output(spark, data_root):
    root, folder = os.path.join(data_root, "sf0.001"), fresh_path(spark, "late")
    late = words.word_late_side_output(spark, root, folder).count()
    counted = spark.read.parquet(f"{folder}/counts").agg({"cnt": "sum"}).first()[0]
    usable = spark.read.parquet(f"{root}/word_events.parquet").where("word IS NOT NULL AND create_time IS NOT NULL")
    assert late + counted == usable.count()

    tagged = fresh_path(spark, "tagged")
    words.word_allowed_lateness(spark, root, tagged)
    audit = words.word_lateness_audit(spark, root).where("class = 'late'").count()
    assert spark.read.parquet(f"{tagged}/tag=late").count() == audit


def test_one_pairing_gives_payments_and_timeouts(spark, data_root):
    root, folder = os.path.join(data_root, "sf0.001"), fresh_path(spark, "payments")
    matches = orders.order_payment_match(spark, root, folder)
    assert diff(matches, root, orders.ORDER_PAYMENT_MATCH_SQL) == ""
    assert diff(spark.read.parquet(f"{folder}/timeouts"), root, orders.ORDER_PAYMENT_TIMEOUT_SQL) == ""


def test_latest_values_reach_the_store(spark, data_root, tmp_path):
    folder = str(tmp_path)

    class FileStore:
        """A store of one file per key."""

        def put_many(self, pairs):
            for key, value in pairs:
                with open(os.path.join(folder, key), "w", encoding="utf-8") as out:
                    out.write(value)

        def close(self):
            pass

    pairs = sensors.sensor_latest_key_value(spark, os.path.join(data_root, "sf0.001"), FileStore)
    stored = {(name, (tmp_path / name).read_text(encoding="utf-8")) for name in os.listdir(folder)
              if not name.startswith(".")}
    assert stored == set(spark_rows(pairs))


AGAIN = [(words.word_allowed_lateness, words.WORD_ALLOWED_LATENESS_SQL), (members.member_csv_to_tsv, members.MEMBER_CSV_TO_TSV_SQL),
         (orders.order_current_state, orders.ORDER_CURRENT_STATE_SQL), (orders.order_ingest, orders.ORDER_INGEST_SQL)]


@pytest.mark.parametrize("job,sql", AGAIN, ids=[job.__name__ for job, _ in AGAIN])
def test_a_second_run_in_the_same_folder_changes_nothing(spark, data_root, job, sql):
    root, folder = os.path.join(data_root, "odd"), fresh_path(spark, "again")
    job(spark, root, folder).count()
    assert diff(job(spark, root, folder), root, sql) == ""


def test_order_updates_in_any_cut_and_order(spark, data_root):
    root, folder = os.path.join(data_root, "odd"), fresh_path(spark, "orders")
    events = spark.read.parquet(f"{root}/order_events.parquet")
    for part in (2, 0, 2, 1):
        orders.update_orders(events.where(f"pmod(hash(seq), 3) = {part}"), folder)
    assert diff(spark.read.parquet(f"{folder}/orders").drop("part"), root, orders.ORDER_CURRENT_STATE_SQL) == ""

    def files():
        return {os.path.join(path, name) for path, _, names in os.walk(f"{folder}/orders") for name in names if "part-" in name}

    before = files()
    orders.update_orders(events.where("status = '1'").limit(1), folder)
    assert 0 < len({os.path.dirname(path) for path in before - files()}) <= 1


def test_estimated_users_are_near_the_exact_number(spark, data_root):
    for scale in ("sf0.01", "odd"):
        root, folder = os.path.join(data_root, scale), fresh_path(spark, "users")
        found = {(r.first_day, r.last_day): r.n_users for r in events.active_users_any_period(spark, root, folder).collect()}
        exact = {(first, last): n for first, last, n in sql_rows(root, events.EXACT_ACTIVE_USERS_SQL)}
        assert found.keys() == exact.keys() and all(abs(found[k] - n) <= 0.05 * n for k, n in exact.items())


def test_log_report_of_text_files(spark, tmp_path):
    # Log lines made up for the test, with all three kinds of line break.
    (tmp_path / "a.log").write_bytes(b"2026-03-02 10:59:59 ERROR [t-1] db - lost\r\n2026-03-02 11:00:00 INFO [t 2] db - \r"
                                     b"2026-03-02 10:00:00 WARN [x] db - IOexCEPTION\nnot a line\n2026-02-30 10:00:00 INFO [x] db - a\n"
                                     b"2026-03-02 10:00:00 INFO [] db - a\n2026-03-02 10:00:00 INFO [x] db -a\n")
    found = lines.log_file_report(spark, str(tmp_path)).orderBy("hour_start").collect()
    assert [(r.component, r.hour_start.hour, r.n_lines, r.n_errors, r.n_exceptions) for r in found] == [
        ("db", 10, 2, 1, 1), ("db", 11, 1, 0, 0)]
