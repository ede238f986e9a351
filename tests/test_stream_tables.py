"""Tables of changed rows: newest rows and compaction."""

from __future__ import annotations

from scanlens.streaming.sinks import compact, read_latest, write_batch_folder


def test_compaction_keeps_the_newest_rows(spark, tmp_path):
    """One row a key after each compaction; a copy left unfinished by a stop is ignored."""
    path = str(tmp_path / "table")

    def write(batch_id, rows):
        write_batch_folder(spark.createDataFrame(rows, "k string, v long"), path, batch_id)

    def latest():
        return sorted(map(tuple, read_latest(spark, path, ["k"]).collect()))

    def copy(through):
        done = spark.read.parquet(f"{path}_compact_done").where(f"through = {through}").collect()
        assert len(done) == 1
        return sorted(map(tuple, spark.read.parquet(done[0]["copy"]).collect()))

    write(0, [("a", 1), ("b", 1)])
    write(1, [("a", 2)])
    spark.createDataFrame([("a", -1)], "k string, v long").write.parquet(f"{path}_compact/unfinished")
    assert latest() == [("a", 2), ("b", 1)]
    for _ in range(2):
        compact(spark, path, ["k"])
        assert latest() == copy(1) == [("a", 2), ("b", 1)]
    write(2, [("b", None), ("c", 5)])
    assert latest() == [("a", 2), ("b", None), ("c", 5)]
    compact(spark, path, ["k"])
    assert latest() == [("a", 2), ("b", None), ("c", 5)] and len(copy(2)) == 3
