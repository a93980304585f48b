import csv
import io
import random

import pytest
from pyspark.errors import PySparkException

from storeline.sources.files import csv_ingest

SPLITS = "spark.sql.files.maxPartitionBytes"


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_quoted_line_breaks_across_file_parts(spark, tmp_path, end):
    """Made-up rows, read in parts of 300 bytes: fields with line breaks lie across them, one of them across many."""
    rng = random.Random(15)
    field = lambda: "".join(rng.choices(["a", "é", " ", ",", '"', "\n", "\n\n"], k=rng.randrange(12)))
    rows = [[str(i), field(), field()] for i in range(400)]
    rows[200][1] = "long\n" * 400
    for name, part in (("a.csv", rows[:250]), ("b.csv", rows[250:]), ("empty.csv", [])):
        out = io.StringIO()
        csv.writer(out, lineterminator=end).writerows([["id", "x", "y"], *part])
        (tmp_path / name).write_bytes(out.getvalue().encode())
    before = spark.conf.get(SPLITS)
    spark.conf.set(SPLITS, "300")
    found = csv_ingest(spark, str(tmp_path), "id int, x string, y string")
    assert found.rdd.getNumPartitions() > 10
    got = sorted(found.collect())
    spark.conf.set(SPLITS, before)
    assert [tuple(r) for r in got] == [(int(i), x or None, y or None) for i, x, y in rows]
    with pytest.raises(PySparkException, match="columns"):
        csv_ingest(spark, str(tmp_path), "id int, y string, x string").collect()
