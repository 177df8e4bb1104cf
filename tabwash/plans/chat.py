"""Live chat: each question is answered from the dataset that was uploaded last.

Retrieval uses a question's own vector, so a whole batch of questions finds its
passages at once. Only the model's replies depend on each other: they are
generated in rounds, the next question of every session in one round, because a
reply has to see the session's earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabwash.operators import text as X
from tabwash.plans.indexing import answer_prompt, extractive_generator
from tabwash.plans.streams import run_stream, table_stream
from tabwash.session import materialize, read_table, run_dir
from tabwash.streaming.questions import chat_stream


def with_latest_upload(questions: DataFrame, uploads: DataFrame) -> DataFrame:
    """Add ``file_id``: the last of ``uploads`` (``file_id, uploaded_at``) not after ``asked_at``, NULL if none.

    Of uploads at the same time the greater id counts. Questions meet the
    uploads of their own day; the last one before that day comes from a table
    with a row a day, so no task sorts all uploads.
    """
    sent = uploads.select(F.col("uploaded_at").alias("asked_at"), F.struct("uploaded_at", "file_id").alias("upload"))
    events = questions.unionByName(sent, allowMissingColumns=True).withColumn("day", F.to_date("asked_at"))
    same_day = Window.partitionBy("day").orderBy("asked_at")  # by default up to the current time, equal times included
    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy("day").agg(F.max("upload").alias("upload")).select("day", F.max("upload").over(before).alias("earlier"))
    found = events.withColumn("upload", F.max("upload").over(same_day)).where("question_id is not null").join(days, "day")
    return found.withColumn("file_id", F.coalesce("upload", "earlier")["file_id"]).drop("day", "upload", "earlier")


def nearest_in_upload(questions: DataFrame, passages: DataFrame, k: int = 4) -> DataFrame:
    """``(question_id, passages)``: the k passages of the question's upload nearest to its vector, nearest first.

    Equal distances go to the smaller ``passage_id``. Questions without a
    vector or an upload have no row.
    """
    pairs = questions.where("embedding is not null").select("question_id", "file_id", F.col("embedding").alias("asked")).join(
        passages.select("file_id", "passage_id", "embedding"), "file_id")
    squares = F.zip_with("asked", "embedding", lambda a, b: F.pow(a.cast("double") - b.cast("double"), F.lit(2.0)))
    measured = pairs.select("question_id", "passage_id", F.sqrt(F.aggregate(squares, F.lit(0.0), lambda s, x: s + x)).alias("distance"))
    nearest = Window.partitionBy("question_id").orderBy("distance", "passage_id")
    hits = measured.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
    return hits.join(passages.select("passage_id", "text"), "passage_id").groupBy("question_id").agg(F.transform(
        F.array_sort(F.collect_list(F.struct("rank", "passage_id", "text"))),
        lambda h: F.struct(h["passage_id"].alias("passage_id"), h["text"].alias("text"))).alias("passages"))


def reply_in_turn(questions: DataFrame, earlier: DataFrame, load_generator=extractive_generator) -> DataFrame:
    """Answer ``questions`` in the order of each session, with ``history`` holding what was said before.

    ``questions`` has ``question_id, session_id, asked_at, question, passages``
    and any other columns; ``earlier`` has the first four and ``answer`` for
    what the same sessions were told before. A round's replies are written
    before the next one reads them.
    """
    spark = questions.sparkSession
    in_order = Window.partitionBy("session_id").orderBy("asked_at", "question_id")
    waiting = materialize(questions.withColumn("place", F.row_number().over(in_order)))
    said = ["session_id", "asked_at", "question_id", "question", "answer"]
    told, replies = run_dir(spark, "chat-told"), run_dir(spark, "chat-replies")
    earlier.select(said).write.parquet(told)
    turns = F.transform(F.array_sort(F.collect_list(F.struct("asked_at", "question_id", "question", "answer"))),
                        lambda t: F.struct(t["question"].alias("question"), t["answer"].alias("answer")))
    for place in range(1, (waiting.agg(F.max("place")).first()[0] or 1) + 1):
        now = waiting.where(F.col("place") == place)
        history = spark.read.schema(earlier.select(said).schema).parquet(told).groupBy("session_id").agg(turns.alias("history"))
        now = now.join(history, "session_id", "left").withColumn(
            "history", F.coalesce("history", F.array().cast(history.schema["history"].dataType)))
        talk = F.array_join(F.transform("history", lambda t: F.concat(F.lit("User: "), t["question"], F.lit("\nAssistant: "), t["answer"])), "\n")
        asked = now.withColumn("prompt", answer_prompt(F.array_join("passages.text", "\n\n"), talk, F.col("question")))
        answered = X.generate(asked, "prompt", load_generator).withColumn("answer", F.coalesce("answer", F.lit(""))).drop("prompt", "place")
        path = f"{replies}/place={place}"
        answered.write.parquet(path)
        spark.read.schema(answered.schema).parquet(path).select(said).write.mode("append").parquet(told)
    return spark.read.schema(answered.schema).parquet(replies)


def stream_chat_latest_upload(spark: SparkSession, root: str, out: str | None = None, load_generator=extractive_generator) -> DataFrame:
    """Answer the question stream, each question from the latest upload and in view of its session so far.

    ``load_generator`` loads the caller's text model once per task. The answers
    are written to ``out/answers``; run again with the same ``out``, the job
    goes on where it stopped.
    """
    out = out or run_dir(spark, "stream_chat_latest_upload")

    def reply(questions: DataFrame, earlier: DataFrame) -> DataFrame:
        # Read for each batch, since uploads go on while people chat.
        passages = read_table(spark, root, "passage_vectors")
        uploads = read_table(spark, root, "upload_files").select("file_id", "uploaded_at").join(passages, "file_id", "left_semi")
        asked = materialize(with_latest_upload(questions, uploads))
        found = nearest_in_upload(asked, passages)
        asked = asked.drop("embedding").withColumnRenamed("text", "question").join(found, "question_id", "left").withColumn(
            "passages", F.coalesce("passages", F.array().cast(found.schema["passages"].dataType)))
        return reply_in_turn(asked, earlier, load_generator).select(
            "question_id", "session_id", "turn", "asked_at", "question", "file_id", "history",
            F.col("passages.passage_id").alias("context"), "answer")

    run_stream(chat_stream(table_stream(spark, root, "questions"), reply, f"{out}/answers", f"{out}/_checkpoint", available_now=True))
    return spark.read.parquet(f"{out}/answers").drop("asked_at", "batch")
