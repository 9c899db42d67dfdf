"""Score prediction requests as they arrive, once per request id.

A retried request is delivered again unchanged, so it carries the same
received_at. Answers are kept by the day of that time, and each micro-batch
leaves out requests already answered under their day; however late a request
is, it is answered once, and no state has to be kept. Each micro-batch is
scored with the saved model in `foreachBatch` and written to its own folder,
which a replay after a restart rewrites with the same rows. `DailyTotals`
keeps what a monitor of the classifier shows, added up in the same way.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from opinio.operators import classifier as M
from opinio.session import path_exists

ANSWER_SCHEMA = ("request_id bigint, received_at timestamp_ntz, sentiment string, confidence double, "
                 "known boolean, sent_at timestamp_ntz, channel string")
TOTALS_SCHEMA = "day date, channel string, requests bigint, negative bigint, unknown bigint, confidence double"

_STORED = ANSWER_SCHEMA + ", batch int, day date"


def answer_batch(model: M.SentimentModel, requests: DataFrame) -> DataFrame:
    """The requests of a static batch with their answers, as `ANSWER_SCHEMA` has them.

    `known` tells whether the text holds a term of the model; `sent_at` and `channel` are optional.
    """
    docs = requests.select(F.col("request_id").alias("id"), F.coalesce(F.col("text"), F.lit("")).alias("text"))
    details = [c for c in ("sent_at", "channel") if c in requests.columns]
    pred = M.predict(model, docs).withColumnRenamed("id", "request_id")
    return pred.join(requests.select("request_id", "received_at", *details), "request_id").select(
        "request_id", "received_at", "sentiment", "confidence", "known", *details)


def start_prediction_stream(requests: DataFrame, model: M.SentimentModel, out_path: str, checkpoint: str,
                            available_now: bool = True, processing_time: str = "1 minute",
                            after_batch: Callable[[DataFrame, int], None] | None = None) -> StreamingQuery:
    """Answer the stream `requests` into `out_path`; `after_batch` gets each batch's written answers and number."""
    out_path = out_path.rstrip("/")
    day = F.coalesce(F.to_date("received_at"), F.lit("1970-01-01").cast("date"))

    def handle(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        new = batch.dropDuplicates(["request_id"]).withColumn("day", day)
        if path_exists(spark, out_path):
            days = [r["day"] for r in new.select("day").distinct().collect()]
            answered = spark.read.schema(_STORED).parquet(out_path).where((F.col("batch") != epoch) & F.col("day").isin(days))
            new = new.join(answered.select("request_id"), "request_id", "left_anti")
        answer_batch(model, new).withColumn("day", day).write.mode("overwrite").partitionBy("day").parquet(
            f"{out_path}/batch={epoch}"
        )
        if after_batch:
            after_batch(spark.read.schema(ANSWER_SCHEMA).parquet(f"{out_path}/batch={epoch}"), epoch)

    writer = requests.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def read_answers(spark: SparkSession, out_path: str) -> DataFrame:
    return spark.read.schema(_STORED).parquet(out_path).drop("batch", "day")


class DailyTotals:
    """Answers counted by the day a request was sent and its channel.

    `add` is the `after_batch` hook of a prediction stream. It writes one small
    file of totals per micro-batch, which a replay rewrites, so a request counts
    once, on its own day, however late it arrives and wherever the stream stops.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def add(self, answers: DataFrame, epoch: int) -> None:
        answers.groupBy(F.to_date("sent_at").alias("day"), "channel").agg(
            F.count("*").alias("requests"),
            F.count_if(F.col("sentiment") == "NEGATIVE").alias("negative"),
            F.count_if(~F.col("known")).alias("unknown"),
            F.sum("confidence").alias("confidence"),
        ).coalesce(1).write.mode("overwrite").parquet(f"{self.root}/batch={epoch}")

    def current(self) -> DataFrame:
        """(day, channel, requests, negative, unknown, avg_confidence) over all batches so far."""
        if not path_exists(self.spark, self.root):
            totals = self.spark.createDataFrame([], TOTALS_SCHEMA)
        else:
            totals = self.spark.read.schema(TOTALS_SCHEMA + ", batch int").parquet(self.root)
        return totals.groupBy("day", "channel").agg(
            *[F.sum(c).alias(c) for c in ("requests", "negative", "unknown")],
            (F.sum("confidence") / F.sum("requests")).alias("avg_confidence"))
