"""The command-line jobs write the same reports as the library calls."""

import glob
import os

from tagatlas.cli import main
from tagatlas.plans.text_queries import read_word_counts
from tests.helpers import tables_dir


def _lines(path):
    out = []
    for f in sorted(glob.glob(os.path.join(path, "part-*"))):
        with open(f, encoding="utf-8") as fh:
            out += fh.read().split("\n")[:-1]
    return out


def test_word_count_command(spark, scratch):
    src = os.path.join(scratch, "text")
    os.makedirs(src)
    with open(os.path.join(src, "a.txt"), "w") as fh:
        fh.write("java java test\njava tt r 6")
    assert main(["word-count", src, os.path.join(scratch, "wc")], spark) == 0
    got = sorted(tuple(r) for r in read_word_counts(spark, os.path.join(scratch, "wc")).collect())
    assert got == [("6", 1), ("java", 3), ("r", 1), ("test", 1), ("tt", 1)]
    assert main(["word-count", src, os.path.join(scratch, "wc3"), "--shards", "3"], spark) == 0
    assert len(glob.glob(os.path.join(scratch, "wc3", "part-*"))) <= 3


def test_top_tags_commands_agree(spark, scratch):
    d = tables_dir("sf0.01")
    records = os.path.join(scratch, "records")
    spark.read.parquet(f"{d}/photo_lines.parquet").select("line").write.text(records)
    boxes = f"{d}/country_boxes.parquet"
    assert main(["top-tags", records, os.path.join(scratch, "one"), "5", "--regions", boxes], spark) == 0
    assert main(["top-tags-staged", records, os.path.join(scratch, "counts"), os.path.join(scratch, "two"), "5",
                 "--regions", boxes], spark) == 0
    one, two = _lines(os.path.join(scratch, "one")), _lines(os.path.join(scratch, "two"))
    assert sorted(one) == sorted(two) and one


def test_top_tags_command_reads_a_csv_box_table(spark, scratch):
    from tagatlas.sources.regions import write_regions_csv
    d = tables_dir("sf0.01")
    boxes = spark.read.parquet(f"{d}/country_boxes.parquet")
    csv_path = os.path.join(scratch, "boxes.csv")
    write_regions_csv(boxes.coalesce(1), csv_path)
    records = os.path.join(scratch, "records")
    spark.read.parquet(f"{d}/photo_lines.parquet").select("line").write.text(records)
    main(["top-tags", records, os.path.join(scratch, "csv"), "5", "--regions", csv_path], spark)
    main(["top-tags", records, os.path.join(scratch, "pq"), "5", "--regions", f"{d}/country_boxes.parquet"], spark)
    assert sorted(_lines(os.path.join(scratch, "csv"))) == sorted(_lines(os.path.join(scratch, "pq")))
