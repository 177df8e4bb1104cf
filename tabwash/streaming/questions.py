"""Streaming chat: each session's earlier questions as keyed state, and live answers."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from tabwash.session import materialize

OUTPUT_SCHEMA = "question_id bigint, session_id bigint, turn int, history array<string>"
STATE_SCHEMA = "seen string"


def _histories(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Emit each new question of the session with the texts of its earlier turns.

    State holds ``[turn, question_id, text]`` for every question seen; a copy
    of a question already seen adds nothing.
    """
    seen = json.loads(state.get[0]) if state.exists else []
    known = {q for _, q, _ in seen}
    new = pd.concat(list(batches), ignore_index=True).drop_duplicates("question_id")
    new = new[~new["question_id"].isin(known)].sort_values("turn")
    out = []
    for rec in new.itertuples(index=False):
        earlier = [t for turn, _, t in sorted(seen) if turn < rec.turn]
        out.append((int(rec.question_id), int(key[0]), int(rec.turn), earlier))
        seen.append([int(rec.turn), int(rec.question_id), rec.text])
    state.update((json.dumps(seen),))
    if out:
        yield pd.DataFrame(out, columns=["question_id", "session_id", "turn", "history"])


def history_stream(stream: DataFrame, target: str, checkpoint: str,
                   available_now: bool = False) -> StreamingQuery:
    """Append ``(question_id, session_id, turn, history)`` for each distinct question.

    Questions arrive in asking order; per-session state survives restarts in
    the checkpoint, and the Parquet sink commits each micro-batch once.
    """
    keyed = stream.select("question_id", "session_id", "turn", "text")
    out = keyed.groupBy("session_id").applyInPandasWithState(
        _histories, OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)
    writer = (out.writeStream.format("parquet").outputMode("append")
              .option("path", target).option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def chat_stream(stream: DataFrame, reply: Callable[[DataFrame, DataFrame], DataFrame], target: str, checkpoint: str,
                available_now: bool = False) -> StreamingQuery:
    """Append the answers to every new question of ``stream`` to ``target``.

    ``reply`` gets a micro-batch's new questions and the ``session_id, asked_at,
    question_id, question, answer`` rows that their sessions were told before,
    and returns rows with at least these columns. Copies of a question change
    nothing, however late they come. Each micro-batch has a folder of its own,
    which a replay after a failure rewrites from the same history.
    """
    said = ["session_id", "asked_at", "question_id", "question", "answer"]

    def answer(batch: DataFrame, batch_id: int) -> None:
        new = batch.dropDuplicates(["question_id"])
        if batch_id:
            before = batch.sparkSession.read.parquet(target).where(F.col("batch") < batch_id).select(said)
            new = materialize(new.join(before, "question_id", "left_anti"))
            earlier = before.join(new, "session_id", "left_semi")
        else:
            earlier = new.select("session_id", "asked_at", "question_id", F.col("text").alias("question"), F.lit("").alias("answer")).where("false")
        reply(new, earlier).write.mode("overwrite").parquet(f"{target}/batch={batch_id}")

    writer = stream.writeStream.foreachBatch(answer).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()
