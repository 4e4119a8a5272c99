"""The streaming ingest: same rows as the batch ingest, across a restart, no duplicates."""

import pytest

from tessera.sources import feed as FD
from tessera.streaming import feed_stream

HEADER = ",".join(f'"{c}"' for c in FD.PANEL_COLUMNS)


def _line(date, cust, province="SOLENA", flags="0" * 24):
    # made-up customer record for the test
    fields = [date, f"  {cust}", "N", "ES", "H", " 35", "2010-01-01", "0", "   12", "1", "", "1.0", "A", "S", "N", "",
              "KAT", "N", "1", "28", province, "1", "    1000.50", "02-PARTICULARES"] + list(flags)
    return ",".join(fields)


def _file(spark, path, name, lines):
    rows = [(name, i + 1, line) for i, line in enumerate(lines)]
    spark.createDataFrame(rows, FD.FEED_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def test_stream_matches_batch_across_restart(spark, tmp_path):
    landing, out, ckpt = (str(tmp_path / p) for p in ("landing", "out", "ckpt"))
    first = [HEADER, _line("2016-01-28", 101), _line("2016-01-28", 102, '"TORRE, LA"'), "", "2016-01-28,short,line",
             _line("2016-01-28", 101)]
    second = [HEADER, _line("2016-02-28", 101, flags="1" + "0" * 23), HEADER, _line("2016-19-39", 103),
              _line("2016-02-28", 104, "NA")]
    _file(spark, landing, "extract/2016-01/a.csv", first)
    feed_stream.run_until_caught_up(spark, landing, out, ckpt, max_files_per_trigger=1)
    assert feed_stream.read_panel(spark, out).count() == 3
    _file(spark, landing, "extract/2016-02/a.csv", second)
    feed_stream.run_until_caught_up(spark, landing, out, ckpt, max_files_per_trigger=1)
    feed_stream.run_until_caught_up(spark, landing, out, ckpt, max_files_per_trigger=1)

    got = feed_stream.read_panel(spark, out)
    lines = spark.read.parquet(landing)
    want = FD.typed_rows(FD.classify_lines(lines))
    assert sorted(got.collect()) == sorted(want.select(*got.columns).collect())
    assert got.select("feed_file", "line_no").distinct().count() == got.count() == 5
    merged = got.where("ncodpers = 102").first()
    assert merged.nomprov == "TORRELA" and merged.renta == 1000.5 and merged.indrel_1mes == "1.0"

    rejects = feed_stream.read_quarantine(spark, out).collect()
    assert sorted(r.n_fields for r in rejects) == [3, 48]


def _loaded(spark, out):
    """What readers see: accepted and rejected lines, and the files listed."""
    return (sorted((r.feed_file, r.line_no) for r in FD.read_ingested(spark, out).collect()),
            sorted((r.feed_file, r.line_no) for r in FD.read_quarantine(spark, out).collect()),
            sorted(r.feed_file for r in FD.read_manifest(spark, out).collect()))


def test_a_stop_at_any_step_loses_and_repeats_no_line(spark, tmp_path, monkeypatch):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    _file(spark, landing, "a.csv", [HEADER, _line("2016-01-28", 201), "x,y"])
    _file(spark, landing, "bad.csv", [HEADER, "x,y"])  # no line accepted
    first = ([("a.csv", 2)], [("a.csv", 3), ("bad.csv", 2)], ["a.csv", "bad.csv"])
    for _ in range(2):
        FD.ingest_batch(spark, spark.read.parquet(landing), out)
        assert _loaded(spark, out) == first

    _file(spark, landing, "b.csv", [_line("2016-02-28", 202), "", "x,y", _line("2016-02-28", 202)])
    lines = spark.read.parquet(landing)
    for step in ("typed_rows", "rejected_rows", "file_accounts"):  # stops before each of the three writes
        with monkeypatch.context() as patch:
            patch.setattr(FD, step, lambda rows: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                FD.ingest_batch(spark, lines, out)
        assert _loaded(spark, out) == first
    unfinished = FD.file_accounts(lines.where("feed_file = 'b.csv'")).write  # a stop while the manifest is written
    unfinished.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{out}/manifest/load=stopped")
    assert _loaded(spark, out) == first
    for _ in range(2):
        FD.ingest_batch(spark, lines, out)
        assert _loaded(spark, out) == ([("a.csv", 2), ("b.csv", 1), ("b.csv", 4)], [*first[1][:1], ("b.csv", 3), *first[1][1:]],
                                       ["a.csv", "b.csv", "bad.csv"])


def test_quoted_csv_keeps_commas_of_province_names(spark):
    good = _line("2016-01-28", 203, '"TORRE, ""LA"""')
    lines = [HEADER, "", " ", good, good, good + ",1", "x,y", good.replace("2016-01-28", "2016-02-31"), good.replace("203", "n", 1)]
    rows = FD.csv_rows(spark.createDataFrame([("f", k, line) for k, line in enumerate(lines)], FD.FEED_SCHEMA)).collect()
    assert [(r.line_no, r.ncodpers, r.attributes[18]) for r in rows] == [(3, 203, 'TORRE, "LA"'), (4, 203, 'TORRE, "LA"')]
    assert len(rows[0].attributes) == 22 and len(rows[0].flags) == 24
