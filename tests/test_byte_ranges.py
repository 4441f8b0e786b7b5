import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F
from sluice.sources.files import read_text, text_lines


@pytest.fixture
def small_ranges(spark):
    """Files read in ranges of 1,000 bytes."""
    names = ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"]
    before = [spark.conf.get(n) for n in names]
    for name in names:
        spark.conf.set(name, "1000")
    yield
    for name, value in zip(names, before):
        spark.conf.set(name, value)


def expected(data: bytes) -> list[tuple[int, str]]:
    out, at = [], 0
    for line in data.removesuffix(b"\n").split(b"\n") if data else []:
        out.append((at, line.removesuffix(b"\r").decode("utf-8-sig" if at == 0 else "utf-8")))
        at += len(line) + 1
    return out


def write_files(root: str) -> dict[str, bytes]:
    """Made-up lines: long and empty ones, several alphabets, both line ends, a byte order mark."""
    draw = random.Random(5)
    lines = ["".join(draw.choices("abc é漢\t|", k=draw.choice([0, 1, 9, 60, 3000 if i % 90 == 0 else 20]))) for i in range(900)]
    unix, windows = "\n".join(lines).encode(), "\r\n".join(lines).encode()
    files = {"unix.log": unix + b"\n", "open.log": unix + b"x", "windows.log": windows + b"\r\n", "mark.log": b"\xef\xbb\xbf" + unix + b"\n",
             "open_mark.log": b"\xef\xbb\xbfone\ntwo", "even.log": b"123456789\n" * 500, "empty.log": b"", "feeds.log": b"\n\n\n", "one.log": b"x"}
    os.makedirs(f"{root}/in")
    for name, data in files.items():
        with open(f"{root}/in/{name}", "wb") as out:
            out.write(data)
    return files


def test_one_file_is_read_by_many_tasks_with_exact_offsets(spark, small_ranges):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    files = write_files(root)
    ranges = text_lines(spark.read, root).where(F.col("path").endswith("/unix.log")).select(F.spark_partition_id()).distinct().count()
    assert ranges > 10
    found = {name: [] for name in files}
    for row in read_text(spark, root).collect():
        found[row.path.rsplit("/", 1)[1]].append((row.offset, row.body))
    for name, data in files.items():
        assert sorted(found[name]) == expected(data), name
