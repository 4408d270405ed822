"""Loading a folder of CSV files: whole rows, each file once, over several runs."""

from __future__ import annotations

from tidyspark.plans.layoffs import RAW_COLUMNS, RAW_SCHEMA
from tidyspark.streaming.csv_folder import load_csv_folder

HEADER = ",".join(RAW_COLUMNS)


def _write(folder, name, text):
    path = folder / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())


def test_later_runs_add_only_new_files(spark, tmp_path):
    inbox, root = tmp_path / "in box", str(tmp_path / "load")
    # made-up deliveries: a byte-order mark, a quoted comma, an empty first field, a bad number, a lone carriage return
    _write(inbox, "a/one+1.csv", f"\ufeff{HEADER}\r\n\"Acme, Inc\",X,Retail,10,0.5,1/2/2023,Seed,Peru,7\r\n,X,,,,,,,\r\n")
    _write(inbox, "two %20.csv", f"{HEADER}\nB\rC,X,Retail,1e3,0.5,1/2/2023,Seed,Peru,7\nB\rC,NULL,Retail,3,0.5,1/2/2023,Seed,Peru,\n")
    first = [("a/one+1.csv", "", "X", "", None, "", "", "", "", None),
             ("a/one+1.csv", "Acme, Inc", "X", "Retail", 10, "0.5", "1/2/2023", "Seed", "Peru", 7),
             ("two %20.csv", "B\rC", None, "Retail", 3, "0.5", "1/2/2023", "Seed", "Peru", None)]
    for _ in range(2):  # the second run finds nothing new
        good, bad = load_csv_folder(spark, str(inbox), RAW_SCHEMA, root)
        assert sorted(map(tuple, good.collect()), key=lambda r: r[:2]) == first
        assert [(r.file_name, r.reason) for r in bad.collect()] == [("two %20.csv", "bad_integer")]
    _write(inbox, "three.csv", "Z,X,Retail,1,0.5,1/2/2023,Seed,Peru,7")
    good, _ = load_csv_folder(spark, str(inbox), RAW_SCHEMA, root, files_per_batch=1)
    assert good.count() == 4 and good.where("file_name = 'three.csv'").count() == 1
