"""Send prompts to a chat model and store its answers."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr

from stowline.operators.changes import filter_new_rows
from stowline.plans.notes.prompts import PromptTemplates, build_model_requests
from stowline.runtime import materialize, repartition_if_few_files
from stowline.sources.store import Store

# Takes a conversation as a list of {"role": ..., "content": ...} and returns the reply.
ChatModel = Callable[[list[dict[str, str]]], str]

ANSWERS = "answers"


def answer_questions(
    store: Store,
    prompts: DataFrame,
    model_factory: Callable[[], ChatModel],
    templates: PromptTemplates = PromptTemplates(),
    concurrency: int = 4,
) -> None:
    """Store each question's ``answer`` and ``status``: 'answered', 'no_notes' or 'failed'.

    Each task calls ``model_factory`` once and keeps up to ``concurrency`` requests in flight. A
    failed request records a fallback reply and its ``error`` instead of failing the job. Reruns
    call the model only for new or previously failed questions.
    """
    reply = _generate_reply(
        col("messages"), model_factory, templates.model_failed, concurrency
    )
    with store.transaction():
        completed = (
            store.read(ANSWERS).filter("status <> 'failed'")
            if ANSWERS in store
            else None
        )
        all_prompts = prompts.select(
            "message_id", "system_prompt", "user_prompt", "fallback"
        )
        pending = materialize(filter_new_rows(all_prompts, completed, ["message_id"]))
        replies = (
            repartition_if_few_files(build_model_requests(pending), "message_id")
            .withColumn("reply", reply)
            .withColumn("status", expr("if(reply.error IS NULL, 'answered', 'failed')"))
            .select("message_id", "status", "reply.*")
        )
        fallback_replies = pending.filter("fallback IS NOT NULL").selectExpr(
            "message_id", "'no_notes' AS status", "fallback AS answer", "NULL AS error"
        )
        store.upsert(ANSWERS, replies.unionByName(fallback_replies), ["message_id"])


def _generate_reply(
    messages: Column,
    model_factory: Callable[[], ChatModel],
    error_reply: str,
    concurrency: int,
) -> Column:
    reply_type = pa.struct({"answer": pa.string(), "error": pa.string()})

    @arrow_udf("answer string, error string")
    def call_model(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = model_factory()

        def send_request(conversation: list[dict[str, str]]) -> tuple[str, str | None]:
            try:
                return model(conversation), None
            except Exception as error:
                return error_reply, repr(error)

        with ThreadPoolExecutor(concurrency) as pool:
            for conversations in batches:
                yield pa.array(
                    pool.map(send_request, conversations.to_pylist()), reply_type
                )

    # Model calls are nondeterministic and cost money, so the optimiser must never repeat one.
    return call_model.asNondeterministic()(messages)
