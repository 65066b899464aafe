"""Answering read requests that arrive as a stream.

Each micro-batch of requests is validated; invalid ones are set aside with
their reason, valid ones are answered against the daily table exactly as the
batch endpoint does (one pass over all requests of the batch).  Every batch's
answers and rejects are published once under the batch id, so a batch replayed
after a restart adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tripline.operators.requests import validate_analytics_requests
from tripline.operators.serving import page_index, serve_requests
from tripline.sinks.files import FileStore
from tripline.sinks.publish import publish_batch


def start_request_stream(requests: DataFrame, daily: DataFrame, answers_dir: str, rejected_dir: str,
                         checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start a query answering every valid request of ``requests`` against ``daily``.

    The table does not change while the stream runs, so it is numbered once
    (checkpointed) and every batch reuses that index.
    """
    index = page_index(daily, materialize=True)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        checked = validate_analytics_requests(batch).persist()
        try:
            valid = checked.where("is_valid")
            publish_batch(serve_requests(valid, daily, index=index), answers_dir, f"batch={batch_id}")
            rejected = checked.where("NOT is_valid").select("request_id", "reason", "received_at")
            publish_batch(rejected, rejected_dir, f"batch={batch_id}")
        finally:
            checked.unpersist()

    writer = (
        requests.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(each_batch)
        .trigger(**(trigger or {"availableNow": True}))
    )
    return writer.start()


ANSWER_SCHEMA = ("request_id bigint, item int, uuid string, date date, distance double, "
                 "max_trip_distance double, passengers int")


def read_answers(spark: SparkSession, answers_dir: str) -> DataFrame:
    """All answers published so far (empty before the first batch)."""
    store = FileStore(spark, answers_dir)
    if not any(n.startswith("batch=") for n in store.list_names(answers_dir)):
        return spark.createDataFrame([], ANSWER_SCHEMA)
    return spark.read.parquet(answers_dir).drop("batch")
