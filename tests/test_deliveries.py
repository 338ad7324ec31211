"""Text deliveries with broken records, written by hand for the test."""

import pytest
from pyspark.sql.types import StructType

from martlens.plans.maintenance import load_sales_csv
from martlens.sources.deliveries import read_delivery

SCHEMA = StructType().add("k", "long").add("amount", "double").add("name", "string").add("at", "timestamp")
FILE = '''name,k,more,amount,at
"a, ""b""
c",1,x,2.50,2008-01-02 03:04:05.123456
 padded ,2,,,
short,3
long,4,x,1,,y
word,ten,x,1,
,,,,
'''


def test_broken_records_are_set_aside(spark, tmp_path):
    (tmp_path / "d.csv").write_text(FILE)
    rows = load_sales_csv(spark, str(tmp_path / "d.csv"), SCHEMA, str(tmp_path / "out"))
    got = sorted(map(tuple, rows.selectExpr("k", "amount", "name", "CAST(at AS string)", "reason", "line").collect()), key=str)
    assert got == sorted([
        (1, 2.5, 'a, "b"\nc', "2008-01-02 03:04:05.123456", None, None), (2, None, " padded ", None, None, None),
        (None, None, None, None, "wrong_length", "short,3"), (None, None, None, None, "wrong_length", "long,4,x,1,,y"),
        (None, None, None, None, "wrong_value", "word,ten,x,1,"), (None, None, None, None, None, None)], key=str)
    assert spark.read.parquet(str(tmp_path / "out" / "rejected")).count() == 3 == spark.read.parquet(str(tmp_path / "out" / "accepted")).count()
    with pytest.raises(ValueError, match="lacks the columns missing"):
        read_delivery(spark, str(tmp_path / "d.csv"), StructType().add("k", "long").add("missing", "long"))
