"""CSV files keep every value, and other readers see the same fields."""

import csv
import datetime as dt
import glob

from priorsight.sources import storage
from priorsight.sources.storage import read_csv_extract, write_csv_extract


def test_text_survives_the_round_trip(spark, tmp_path):
    texts = ['say "hi", ok', '"', "a,b", "line\nbreak", "ends in \\", "", None, " padded ", "\\", "00731", "é"]
    when = dt.datetime(2025, 11, 2, 5, 30, 0, 123456)
    frame = spark.createDataFrame([(i, t, when) for i, t in enumerate(texts)], "id int, text string, at timestamp")
    write_csv_extract(frame, str(tmp_path / "out"), single_file=True)
    back = read_csv_extract(spark, str(tmp_path / "out"), frame.schema)
    assert sorted(back.collect()) == sorted(frame.collect())
    (path,) = glob.glob(str(tmp_path / "out" / "part-*"))
    with open(path, newline="", encoding="utf-8") as file:
        assert [row[1] for row in csv.reader(file)][1:] == [t or "" for t in texts]


def test_large_extracts_get_many_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(storage, "CSV_FILE_RECORDS", 10)
    frame = spark.range(95).coalesce(1)
    write_csv_extract(frame, str(tmp_path / "many"))
    write_csv_extract(frame, str(tmp_path / "one"), single_file=True)
    assert [len(glob.glob(str(tmp_path / name / "part-*"))) for name in ("many", "one")] == [10, 1]
    assert sorted(read_csv_extract(spark, str(tmp_path / "many"), frame.schema).collect()) == sorted(frame.collect())
