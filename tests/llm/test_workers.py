"""What Python workers hold: batches of bounded size, one kept thing at a time."""

from collections.abc import Iterator

import pyarrow as pa

from starhouse.llm.workers import BATCH_BYTES, kept_in_worker, limit_batches


def test_batches_of_long_texts_are_bounded(spark):
    limit_batches(spark)
    long_texts = spark.range(40).selectExpr("repeat('word ', 200000) as text").coalesce(1)

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows])], ["n"])

    rows = [row.n for row in long_texts.mapInArrow(sizes, "n long").collect()]
    assert sum(rows) == 40
    assert max(rows) <= BATCH_BYTES // 1_000_000 + 1


def test_a_worker_keeps_one_thing_until_another_is_asked_for():
    made = []

    def make():
        made.append(len(made))
        return made[-1]

    assert [kept_in_worker(key, make) for key in ("a", "a", "b", "b", "a")] == [0, 0, 1, 1, 2]
