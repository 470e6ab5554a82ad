"""Loading, building, running and change application: what is published,
what survives a failure, and what reruns give."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from emporium.operators import changes as C
from emporium.plans.models import MARTS, ModelSet
from emporium.plans.pipeline import build_marts, run_elt
from emporium.schemas import SOURCES
from emporium.sources import read_order_changes, read_source, read_sources
from emporium.sources.csv_files import load_csv
from emporium.sources.load import SourceLoadError, load_sources
from emporium.sources.publish import current_run
from tests.compare import normalized, spark_rows
from tests.golden import write_golden

# Review rows made up for the test: a byte-order mark, an empty field beside a
# quoted empty string, a quoted comma, a line break and doubled quotes inside
# quotes, a trailing backslash, accents and padding.
REVIEWS_CSV = (
    "﻿review_id,order_id,review_score,review_comment_title,review_comment_message,"
    "review_creation_date,review_answer_timestamp\n"
    'r1,o1,5,,"",2018-01-01 00:00:00,2018-01-02 10:00:00\n'
    'r2,o2,4,"a, b","line1\nline2",2018-01-01 00:00:00,\n'
    'r3,o3,3,"say ""hi""",ends with \\,2018-01-01 00:00:00,2018-01-02 10:00:00\n'
    "r4,o4,2,ação,\"  padded  \",2018-01-01 00:00:00,2018-01-02 10:00:00\n"
)


def _write(path, text):
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_csv_quoting_nulls_and_identity(spark, scratch_dir):
    rows = load_csv(spark, _write(f"{scratch_dir}/r.csv", REVIEWS_CSV), "order_reviews").orderBy("review_id").collect()
    assert [r["review_id"] for r in rows] == ["r1", "r2", "r3", "r4"]
    assert rows[0]["review_comment_title"] is None and rows[0]["review_comment_message"] == ""
    assert rows[1]["review_comment_title"] == "a, b" and rows[1]["review_comment_message"] == "line1\nline2"
    assert rows[1]["review_answer_timestamp"] is None
    assert rows[2]["review_comment_title"] == 'say "hi"' and rows[2]["review_comment_message"] == "ends with \\"
    assert rows[3]["review_comment_title"] == "ação" and rows[3]["review_comment_message"] == "  padded  "
    ids = [r["review_row_id"] for r in rows]
    assert len(set(ids)) == 4 and all(i >= 1 for i in ids)


def test_csv_types(spark, scratch_dir):
    header = "customer_id,customer_unique_id,customer_zip_code_prefix,customer_city,customer_state\n"
    good = _write(f"{scratch_dir}/c.csv", header + "c1,u1,01310,são paulo,SP\n")
    assert load_csv(spark, good, "customers").first()["customer_zip_code_prefix"] == 1310
    bad = _write(f"{scratch_dir}/bad.csv", header + "c1,u1,abc,são paulo,SP\n")
    with pytest.raises(Exception):
        load_csv(spark, bad, "customers").collect()


def test_load_sources_publishes_all_or_nothing(spark, sf001, scratch_dir):
    root = f"{scratch_dir}/sources"
    first = load_sources(spark, sf001, root)
    counts = {r["table_name"]: r["row_count"] for r in first.counts.collect()}
    assert counts == {t.name: read_source(spark, sf001, t.name).count() for t in SOURCES}
    assert current_run(spark, root) == first.location

    broken = f"{scratch_dir}/broken"
    for t in SOURCES:
        df = read_source(spark, sf001, t.name)
        if t.name == "order_items":
            df = df.unionByName(df.limit(1))
        df.write.parquet(f"{broken}/{t.name}.parquet")
    with pytest.raises(SourceLoadError):
        load_sources(spark, broken, root)
    assert current_run(spark, root) == first.location

    again = load_sources(spark, sf001, root)
    for t in SOURCES:
        assert normalized(spark_rows(read_source(spark, again.location, t.name))) == normalized(
            spark_rows(read_source(spark, first.location, t.name))
        )


def test_build_marts_counts_and_rebuild(spark, sf001, scratch_dir):
    root = f"{scratch_dir}/marts"
    built = build_marts(spark, sf001, root)
    counts = {r["model_name"]: r["row_count"] for r in built.counts.collect()}
    lazy = ModelSet.from_location(spark, sf001)
    assert counts == {m: lazy.model(m).count() for m in MARTS}
    assert current_run(spark, root) == built.location
    rebuilt = build_marts(spark, sf001, root)
    for m in MARTS:
        a = spark.read.parquet(f"{built.location}/{m}.parquet")
        b = spark.read.parquet(f"{rebuilt.location}/{m}.parquet")
        assert normalized(spark_rows(a)) == normalized(spark_rows(b))


def test_run_elt_publishes_only_when_tests_pass(spark, odd, scratch_dir):
    root = f"{scratch_dir}/elt"
    clean = write_golden(spark, f"{scratch_dir}/golden")
    ok = run_elt(spark, clean, root)
    assert ok.succeeded and ok.report.count() == 110
    assert current_run(spark, f"{root}/marts") == ok.marts_location
    assert ok.source_report.count() == 9

    failed = run_elt(spark, odd, root)
    assert not failed.succeeded
    assert failed.report.where(F.col("failures") > 0).count() > 0
    assert current_run(spark, f"{root}/marts") == ok.marts_location


@pytest.mark.parametrize("location_name", ["odd", "sf01"])
def test_apply_changes_is_idempotent_and_diff_round_trips(spark, request, location_name):
    location = request.getfixturevalue(location_name)
    orders = read_source(spark, location, "market_orders")
    feed = read_order_changes(spark, location)
    once = C.apply_order_changes(orders, feed)
    twice = C.apply_order_changes(once, feed)
    assert normalized(spark_rows(once)) == normalized(spark_rows(twice))
    assert once.select("order_id").distinct().count() == once.count()

    diff = C.snapshot_diff(orders, once)
    changed = diff.where(F.col("change_type") != "insert").select("order_id")
    rebuilt = orders.join(changed, "order_id", "left_anti").unionByName(
        once.join(diff.where(F.col("change_type") != "delete").select("order_id"), "order_id", "left_semi")
    )
    assert normalized(spark_rows(rebuilt)) == normalized(spark_rows(once))


def test_sources_read_with_declared_types(spark, sf001):
    raw = read_sources(spark, sf001)
    for t in SOURCES:
        assert raw[t.name].schema == t.schema


def test_load_sources_from_csv_files(spark, scratch_dir):
    from emporium.schemas import SOURCES_BY_NAME
    from tests.golden import TABLES, golden_raw

    raw = golden_raw(spark)
    csv_dir = f"{scratch_dir}/csv"
    for name, df in raw.items():
        spec = SOURCES_BY_NAME[name]
        body = df.drop(spec.identity) if spec.identity else df
        body.coalesce(1).write.csv(
            f"{csv_dir}/{name}.csv", header=True, quote='"', escape='"',
            ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
        )
    loaded = load_sources(spark, csv_dir, f"{scratch_dir}/sources", fmt="csv")
    counts = {r["table_name"]: r["row_count"] for r in loaded.counts.collect()}
    assert counts == {name: len(rows) for name, rows in TABLES.items()}
    for name, df in raw.items():
        spec = SOURCES_BY_NAME[name]
        got = read_source(spark, loaded.location, name)
        assert got.schema == spec.schema
        if spec.identity:
            assert got.select(spec.identity).distinct().count() == got.count()
            got, df = got.drop(spec.identity), df.drop(spec.identity)
        assert normalized(spark_rows(got)) == normalized(spark_rows(df)), name
