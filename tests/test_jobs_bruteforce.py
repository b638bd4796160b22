"""Queries without reference SQL, checked against brute-force results."""

from __future__ import annotations

import math

from tests.compare import assert_same_rows, duck
from tests.test_csv import _kind, _lines, _value
from tripmart import schema as S
from tripmart.plans import catalog

PENDING = """
SELECT file_path FROM landing_files
WHERE size_bytes > 0 AND regexp_matches(regexp_extract(file_path, '([^/]*)$', 1), '^[^._][^/]*\\.(parquet|csv)$')
  AND file_path NOT IN (SELECT source_file FROM bronze_loads)
"""


def _without_time(rows):
    return [tuple(v for k, v in r.asDict().items() if k != S.INGESTED_AT) for r in rows]


def test_profile_within_rank_bound(spark, sf001):
    got = catalog.profile_columns(spark, sf001).first()
    values = {}
    for col in (S.DURATION, S.FARE_PER_MILE):
        df = catalog.silver(spark, sf001).select(col).collect()
        values[col] = sorted((r[0] for r in df if r[0] is not None), key=lambda v: (math.isnan(v), v))
    dur = values[S.DURATION]
    assert got.min_duration == dur[0] and got.max_duration == dur[-1]
    for name, col, p in [("p50_duration", S.DURATION, 0.5), ("p99_duration", S.DURATION, 0.99),
                         ("p50_fare_per_mile", S.FARE_PER_MILE, 0.5), ("p99_fare_per_mile", S.FARE_PER_MILE, 0.99)]:
        vs = values[col]
        n = len(vs)
        exact = math.ceil(p * n)
        ranks = [i + 1 for i, v in enumerate(vs) if v == got[name]]
        assert ranks and min(abs(r - exact) for r in ranks) <= n / 10_000, name


def test_bronze_ingest_appends_pending_parquet_rows(spark, sf001):
    got = catalog.bronze_ingest(spark, sf001).collect()
    assert len({r[S.INGESTED_AT] for r in got}) == 1
    con = duck(sf001)
    cols = ", ".join(S.RAW_COLUMNS)
    want = con.execute(f"""
        SELECT {cols}, ingest_month, source_file AS _source_file, 'nyc_tlc_yellow' AS _source_system
        FROM trip_records WHERE source_file IN ({PENDING})""").fetchall()
    assert_same_rows(_without_time(got), want, "bronze_ingest")


def test_bronze_ingest_conformed_covers_both_schemas(spark, sf001):
    got = catalog.bronze_ingest_conformed(spark, sf001).collect()
    con = duck(sf001)
    legacy = catalog.conform_schema(spark, sf001)
    assert [f.dataType.simpleString() for f in legacy.schema.fields][:19] == \
        [f.dataType.simpleString() for f in S.RAW_SCHEMA.fields]
    pending = {r[0] for r in con.execute(PENDING).fetchall()}
    trips = con.execute("SELECT source_file, count(*) FROM trip_records GROUP BY 1").fetchall()
    legacy_counts = con.execute("SELECT source_file, count(*) FROM legacy_trip_records GROUP BY 1").fetchall()
    expected = {f: n for f, n in trips + legacy_counts if f in pending}
    per_file = {}
    for r in got:
        per_file[r[S.LINEAGE_FILE]] = per_file.get(r[S.LINEAGE_FILE], 0) + 1
    assert per_file == expected


def test_bronze_ingest_csv_binds_by_position(spark, sf001):
    got = catalog.bronze_ingest_csv(spark, sf001).collect()
    pending = {r[0] for r in duck(sf001).execute(PENDING).fetchall()}
    kinds = [_kind(f) for f in S.RAW_SCHEMA.fields]
    want = []
    for path, _, fields in _lines(spark, sf001):
        if path not in pending:
            continue
        padded = (fields + [""] * len(kinds))[: len(kinds)]
        month = path.split("ingest_month=")[1][:7]
        want.append(tuple(_value(t, k) for t, k in zip(padded, kinds)) + (month, path, "nyc_tlc_yellow"))
    assert want
    assert_same_rows(_without_time(got), want, "bronze_ingest_csv")


def test_stamp_lineage(spark, sf001):
    got = catalog.stamp_lineage(spark, sf001, "2024-02").collect()
    want = duck(sf001).execute(f"""
        SELECT {", ".join(S.RAW_COLUMNS)}, ingest_month, source_file, 'nyc_tlc_yellow'
        FROM trip_records WHERE ingest_month = '2024-02'""").fetchall()
    assert len({r[S.INGESTED_AT] for r in got}) == 1
    assert_same_rows(_without_time(got), want, "stamp_lineage")
