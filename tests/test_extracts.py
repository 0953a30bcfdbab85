"""CSV extracts that are written compressed read back like plain ones."""

from __future__ import annotations

import gzip
import tempfile
from pathlib import Path

from strata import schemas
from strata.sources import extracts


def test_compressed_extract_reads_back_from_files_of_bounded_length(spark, scratch, monkeypatch):
    monkeypatch.setattr(extracts, "ROWS_PER_COMPRESSED_FILE", 2)
    # Made up for the test: padding and an accented letter must survive.
    rows = [(f" C{i} ", "1990-01-01", "Fémale") for i in range(5)]
    path = tempfile.mkdtemp(dir=scratch) + "/erp_cust_az12.csv"
    written = spark.createDataFrame(rows, schemas.struct(schemas.RAW["erp_cust_az12"])).coalesce(1)
    extracts.write_csv_extract(written, path, compressed=True)

    assert sorted(tuple(r) for r in extracts.read_csv_extract(spark, path, "erp_cust_az12").collect()) == rows
    files = [gzip.decompress(p.read_bytes()).decode().split("\r\n") for p in Path(path).glob("part-*.gz")]
    assert sorted(len(lines) - 2 for lines in files) == [1, 2, 2]  # without the header and the end of the last line
