import gzip
from collections import Counter

import pytest

from helpers import root_of
from idweave.plans import crosswalk_jobs
from idweave.sources import tables

COOKIE, DEVICE = "1000", "5a4f6806a767d8e9334e847af8407e9f"
GOOD = f"-\t{COOKIE}\t0\t-\t-\t-\t-\t1".replace("-\t-\t-\t-", f"-\t{DEVICE}\t14\t-")
BAD = "too\tshort"


@pytest.fixture
def load(spark, tmp_path):
    def run(files: dict[str, bytes]):
        for name, content in files.items():
            path = tmp_path / "files" / name
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_bytes(content)
        out = str(tmp_path / "out")
        rows = crosswalk_jobs.load_files(spark, str(tmp_path / "files"), tables.registry(spark, root_of("sf0.001")), out, load_ts=7)
        return Counter((r.file_name, r.src, r.dst, r.p8, r.vendor, r.ts) for r in rows.collect()), out

    return run


def expected(name, times=1):
    a, b = f"{COOKIE}:a", f"{DEVICE}:waid"
    return Counter({(name, a, b, 255, 129, 7): times, (name, b, a, 255, 129, 7): times})


def test_files_of_all_kinds(spark, load):
    # Made-up files: every line end, names that differ in case or hold unusual characters, and one cut short.
    text = f"{GOOD}\r\n{GOOD}\r{GOOD}\n\n{BAD}\n{GOOD}".encode()
    names = ["day/a.tsv", "day/A.tsv", "x y+1%2F=é.tsv"]
    files = {n: text for n in names} | {n + ".gz": gzip.compress(text) for n in names} | {"cut.gz": gzip.compress(text * 500)[:-30], "empty.tsv": b""}
    rows, out = load(files)
    assert rows == sum((expected(n, 4) for n in files if n not in ("cut.gz", "empty.tsv")), Counter())
    assert [r.file_name for r in spark.read.parquet(f"{out}/damaged").collect()] == ["cut.gz"]
    rejects = Counter((r.file_name, r.line, r.reason) for r in spark.read.parquet(f"{out}/rows/kind=reject").collect())
    assert rejects == Counter({(n, line, "short_line"): 1 for n in files if n not in ("cut.gz", "empty.tsv") for line in ("", BAD)})
    assert {r.outcome: (r.lines, r.messages) for r in spark.read.parquet(f"{out}/report").collect()} == {"accepted": (24, 48), "invalid": (12, 0)}


def test_a_folder_without_a_good_line(load):
    assert not load({"a.tsv": BAD.encode()})[0]
