"""Keyed upserts, CSV round trips and landing streams (stops, restarts, replays, late lines)."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq

from landfit.operators import cleaning, linear
from landfit.operators.model_terms import MPG_MODEL, published_coefficients
from landfit.plans import cars, pipeline
from landfit.sources import csv_files
from landfit.sources.keyed_table import KeyedTable
from landfit.sources.landing import LANDING_SCHEMA, read_model_terms
from landfit.sources.layouts import CARS
from landfit.sources.versions import latest_version, read_latest, version_path, write_version
from landfit.streaming.landing_stream import LandingStream

from table_checks import data_dir

T0 = dt.datetime(2026, 5, 1, 8, 0, 0)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_keyed_table_upserts(spark, scratch):
    table = KeyedTable(os.path.join(scratch, "t"), pipeline.CURRENT_LINES_SCHEMA, buckets=4)
    first = spark.createDataFrame([("a", 1, "one", T0), ("a", 2, "two", T0), ("b", 1, "x", T0)], LANDING_SCHEMA)
    table.upsert(spark, first)
    assert len(_rows(table.read(spark))) == 3
    later = spark.createDataFrame([("a", 1, "ONE", T0 + dt.timedelta(days=1)),
                                   ("b", 1, "older", T0 - dt.timedelta(days=9)),
                                   ("c", 5, "new", T0)], LANDING_SCHEMA)
    table.upsert(spark, later)
    expected = [("a", 1, "ONE", T0 + dt.timedelta(days=1)), ("a", 2, "two", T0), ("b", 1, "x", T0),
                ("c", 5, "new", T0)]
    assert _rows(table.read(spark)) == expected
    table.upsert(spark, first.unionByName(later))          # merging everything again changes nothing
    assert _rows(table.read(spark)) == expected


def test_stopped_upsert_changes_nothing_and_old_reads_go_on(spark, scratch):
    path = os.path.join(scratch, "t")
    table = KeyedTable(path, pipeline.CURRENT_LINES_SCHEMA, buckets=2)
    assert table.read(spark) is None
    table.upsert(spark, spark.createDataFrame([], LANDING_SCHEMA))
    assert _rows(table.read(spark)) == []
    first = spark.createDataFrame([(name, 1, "old", T0) for name in "abcdef"], LANDING_SCHEMA)
    table.upsert(spark, first)
    handed_out, before = table.read(spark), _rows(first)
    later = spark.createDataFrame([("a", 1, "new", T0 + dt.timedelta(days=1))], LANDING_SCHEMA)
    table.upsert(spark, later)
    after = _rows(table.read(spark))
    assert _rows(handed_out) == before and after == _rows(later) + before[1:]
    # Without its success marker, the last version is one whose write was stopped.
    os.remove(os.path.join(version_path(path, latest_version(spark, path)), "_SUCCESS"))
    assert _rows(table.read(spark)) == before
    table.upsert(spark, later)
    assert _rows(table.read(spark)) == after


def test_replaced_tables_stay_readable(spark, scratch):
    old = write_version(spark.range(3), scratch)
    new = write_version(spark.range(5), scratch)
    assert (old.count(), new.count(), read_latest(spark, scratch).count()) == (3, 5, 5)


def test_current_lines_job_is_idempotent(spark):
    tables = data_dir("sf0.001")
    once = _rows(cars.mpg_current_lines(spark, tables))
    again = _rows(cars.mpg_current_lines(spark, tables))
    assert once == again
    assert len(once) == cars.mpg_current_lines(spark, tables).select("file_name", "line_no").distinct().count()


def test_csv_round_trip_keeps_awkward_names(spark, scratch):
    # Made-up car rows whose names need quoting, escaping or care with spaces.
    names = ['plain', 'with, comma', 'say "hi"', '  padded  ', '', 'žarin ölü', '"', 'back\\slash', '#hash']
    rows = [("f.csv", i, 20.5 + i, 4.0, 100.25, 80.0, 2000.0, 1e-7 * i, 70.0, n) for i, n in enumerate(names)]
    df = spark.createDataFrame(rows, csv_files.CLEAN_CARS_SCHEMA)
    folder = csv_files.new_folder(scratch)
    csv_files.write_csv(df, folder)
    back = csv_files.read_csv(spark, folder, csv_files.CLEAN_CARS_SCHEMA)
    assert _rows(back) == _rows(df)


def _write_chunks(spark, source, out_dir, bounds):
    """Write the landing rows, sorted by landing time, as one parquet file per chunk."""
    table = pq.read_table(source).sort_by("landed_at")
    os.makedirs(out_dir, exist_ok=True)
    files = []
    for i, (lo, hi) in enumerate(bounds):
        path = os.path.join(out_dir, f"part-{len(os.listdir(out_dir)):04d}-{i}.parquet")
        pq.write_table(table.slice(lo, hi - lo), path)
        files.append(path)
    return table.num_rows


def test_landing_stream_survives_restarts_replays_and_late_lines(spark, scratch):
    tables = data_dir("sf0.001")
    source = os.path.join(tables, "mpg_lines.parquet")
    landing = os.path.join(scratch, "landing")
    n = pq.read_metadata(source).num_rows
    root = os.path.join(scratch, "job")

    stream = LandingStream(spark, CARS, root, buckets=3)
    # First run: two uneven batches.
    _write_chunks(spark, source, landing, [(0, 7), (7, n // 3)])
    stream.run(landing, "*.parquet", max_files_per_trigger=1)
    # Stop; later lines land (one file at a time), then the run restarts.
    _write_chunks(spark, source, landing, [(n // 3, n // 2), (n // 2, n - 50)])
    LandingStream(spark, CARS, root, buckets=3).run(landing, "*.parquet", max_files_per_trigger=1)
    # A replayed batch (same rows again, in a new file) and the last lines arriving late.
    _write_chunks(spark, source, landing, [(0, n // 3), (n - 50, n)])
    final = LandingStream(spark, CARS, root, buckets=3)
    final.run(landing, "*.parquet")

    assert _rows(final.clean()) == _rows(cars.clean_cars(spark, tables))
    assert _rows(final.quarantine()) == _rows(cleaning.bad_rows(pipeline.parsed(spark, tables, CARS)))


def test_scoring_stream_equals_batch_scoring(spark, scratch):
    tables = data_dir("odd")
    landing = os.path.join(scratch, "landing")
    source = os.path.join(tables, "mpg_lines.parquet")
    n = pq.read_metadata(source).num_rows
    _write_chunks(spark, source, landing, [(n // 2, n), (0, n // 2)])     # newer rows land first
    coefficients = published_coefficients(read_model_terms(spark, tables), MPG_MODEL)
    stream = LandingStream(spark, CARS, os.path.join(scratch, "job"),
                           scores=[("prediction", linear.linear_predictor(coefficients))])
    stream.run(landing, "*.parquet", max_files_per_trigger=1)
    got = stream.scored(("file_name", "line_no", "mpg", "prediction"))
    assert _rows(got) == _rows(cars.linreg_predict_mpg(spark, tables))


def test_streams_read_tables_stored_as_folders(spark, scratch):
    from landfit.plans import landing
    from landfit.streaming import landing_stream, volume_stream

    tables = data_dir("odd")
    for table in ("bank_lines", "mpg_lines", "price_lines", "model_terms"):
        rows = spark.read.parquet(os.path.join(tables, f"{table}.parquet"))
        rows.repartition(3).write.parquet(os.path.join(scratch, f"{table}.parquet"))
    assert _rows(landing_stream.mpg_landing_stream(spark, scratch)) == _rows(cars.clean_cars(spark, tables))
    assert _rows(landing_stream.mpg_stream_scoring(spark, scratch)) == _rows(cars.linreg_predict_mpg(spark, tables))
    assert _rows(volume_stream.landing_volume_stream(spark, scratch)) == _rows(landing.landing_volume_by_day(spark, tables))
    # Published anew (made-up coefficients), the model also scores the lines that landed before.
    terms = spark.read.parquet(os.path.join(tables, "model_terms.parquet")).toPandas()
    terms["coefficient"] += 1.0
    schema = spark.read.parquet(os.path.join(tables, "model_terms.parquet")).schema
    spark.createDataFrame(terms, schema).write.mode("overwrite").parquet(os.path.join(scratch, "model_terms.parquet"))
    assert _rows(landing_stream.mpg_stream_scoring(spark, scratch)) == _rows(cars.linreg_predict_mpg(spark, scratch))


def _land(folder, name, rows):
    """Write made-up landing rows as one parquet file."""
    import pyarrow as pa
    cols = list(zip(*rows))
    table = pa.table({"file_name": pa.array(cols[0], pa.string()), "line_no": pa.array(cols[1], pa.int64()),
                      "line": pa.array(cols[2], pa.string()),
                      "landed_at": pa.array(cols[3], pa.timestamp("us", tz="UTC"))})
    pq.write_table(table, os.path.join(folder, name))


def test_redelivery_that_no_longer_parses_moves_to_quarantine(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    _land(landing, "a.parquet", [("s.csv", 2, "18,8,307,130,3504,12,70,car", T0)])
    stream = LandingStream(spark, CARS, os.path.join(scratch, "job"), buckets=2)
    stream.run(landing, "*.parquet", available_now=True)
    assert stream.clean().count() == 1
    # The correction lands later and is broken: the car disappears and is quarantined.
    _land(landing, "b.parquet", [("s.csv", 2, "18,8,307", T0 + dt.timedelta(days=2))])
    stream = LandingStream(spark, CARS, os.path.join(scratch, "job"), buckets=2)
    stream.run(landing, "*.parquet", available_now=True)
    assert stream.clean().count() == 0
    assert [r.reason for r in stream.quarantine().collect()] == ["too_few_fields"]


def test_text_files_read_back_as_landing_lines(spark, scratch):
    """CSV text files (written here from the landing lines) read back with line numbers,
    with blocks small enough that every file is split across tasks."""
    from landfit.operators.cleaning import clean_rows
    from landfit.plans.pipeline import parsed_lines
    from landfit.sources.text_files import read_text_lines

    tables = data_dir("sf0.001")
    current = cars.mpg_current_lines(spark, tables).collect()
    by_file = {}
    for r in current:
        by_file.setdefault(r.file_name, {})[r.line_no] = r.line
    folder = os.path.join(scratch, "csv")
    os.makedirs(folder)
    expected = []
    for i, (name, lines) in enumerate(sorted(by_file.items())):
        # Files hold consecutive lines from 1; gaps in the landed numbering are closed up.
        texts = [lines[k] for k in sorted(lines)]
        with open(os.path.join(folder, f"file-{i}.csv"), "w", encoding="utf-8", newline="") as out:
            out.write("\n".join(texts) + "\n")
        # The text reader drops a byte-order mark at the very start of a file.
        expected += [(f"file-{i}.csv", n + 1, t[1:] if n == 0 and t.startswith("\ufeff") else t)
                     for n, t in enumerate(texts)]
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        lines = read_text_lines(spark, folder, landed_at="2026-06-01 00:00:00")
        assert lines.rdd.getNumPartitions() > len(by_file)
        got = sorted((os.path.basename(r.file_name), r.line_no, r.line) for r in lines.collect())
        clean = clean_rows(parsed_lines(lines, CARS), CARS).count()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert got == sorted(expected)
    assert clean == cars.clean_cars(spark, tables).count()


def test_volume_stream_matches_batch_report_however_batched(spark, scratch):
    from landfit.plans import landing
    from landfit.streaming.volume_stream import VolumeStream

    tables = data_dir("sf0.001")
    landing_dir = os.path.join(scratch, "landing")
    root = os.path.join(scratch, "volume")
    for table in ("bank_lines", "mpg_lines", "price_lines"):
        source = os.path.join(tables, f"{table}.parquet")
        n = pq.read_metadata(source).num_rows
        sub = os.path.join(landing_dir, table)
        # Late lines first, then the rest in uneven pieces, over two runs of the stream.
        _write_chunks(spark, source, sub, [(n - 40, n), (0, 5)])
        VolumeStream(spark, root, buckets=3).run(sub, table, "part-*.parquet", max_files_per_trigger=1)
        _write_chunks(spark, source, sub, [(5, n // 2), (n // 2, n - 40)])
        VolumeStream(spark, root, buckets=3).run(sub, table, "part-*.parquet")
    got = _rows(VolumeStream(spark, root, buckets=3).report())
    assert got == _rows(landing.landing_volume_by_day(spark, tables))


def test_keyed_table_keeps_its_bucket_count(spark, scratch):
    path = os.path.join(scratch, "t")
    rows = spark.createDataFrame([("a", i, f"v{i}", T0) for i in range(50)], LANDING_SCHEMA)
    KeyedTable(path, pipeline.CURRENT_LINES_SCHEMA, buckets=3).upsert(spark, rows)
    # Opened later with another bucket count (say, another session's setting).
    later = spark.createDataFrame([("a", i, f"w{i}", T0 + dt.timedelta(days=1)) for i in range(0, 50, 2)],
                                  LANDING_SCHEMA)
    table = KeyedTable(path, pipeline.CURRENT_LINES_SCHEMA, buckets=7)
    table.upsert(spark, later)
    got = _rows(table.read(spark))
    assert len(got) == 50
    assert [r[2] for r in got if r[1] % 2 == 0] == [f"w{i}" for i in sorted(range(0, 50, 2))]
