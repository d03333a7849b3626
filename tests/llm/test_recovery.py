"""Tests that results are unchanged when Spark recomputes lost partitions."""

from threading import Timer

from pyspark.sql import DataFrameWriter

import corpus_pipeline
from tests.support import assert_same_rows, collect_rows


def test_pipeline_recovers_from_losing_all_shuffle_output(
    spark, sample_dir, monkeypatch
):
    expected = collect_rows(corpus_pipeline.run(spark, sample_dir))
    jvm_context = spark.sparkContext._jsc.sc()
    original_write = DataFrameWriter.parquet
    host = jvm_context.env().blockManager().blockManagerId().host()

    def write_with_worker_loss(writer: DataFrameWriter, path: str) -> None:
        # Tell the scheduler that the only worker was removed. Two failures stay within the limit of four stage attempts.
        timers = [
            Timer(
                delay,
                jvm_context.dagScheduler().workerRemoved,
                ("worker", host, "test"),
            )
            for delay in (0.1, 0.4)
        ]
        for timer in timers:
            timer.start()
        try:
            original_write(writer, path)
        finally:
            for timer in timers:
                timer.cancel()

    monkeypatch.setattr(DataFrameWriter, "parquet", write_with_worker_loss)
    assert_same_rows(corpus_pipeline.run(spark, sample_dir), expected)
