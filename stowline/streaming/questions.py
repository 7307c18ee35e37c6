"""Build prompts for a stream of questions, using context retrieved from a stored note index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stowline.functions.encoders import Encoder, hashed_encoder
from stowline.operators.changes import filter_new_rows
from stowline.operators.neighbors import nearest
from stowline.plans.chat import plain_texts
from stowline.plans.notes import search
from stowline.plans.notes.corpus import BOT, encode_text_vectors
from stowline.plans.notes.index import NOTES, indexed_vectors
from stowline.plans.notes.prompts import PROMPTS, build_prompts
from stowline.runtime import materialize
from stowline.sources.store import Store
from stowline.sources.tables import read_stream
from stowline.streaming.runner import StreamOptions, run_stream


def prompt_questions(
    spark: SparkSession,
    message_source: str,
    output_location: str,
    index_location: str,
    encoder: Encoder = hashed_encoder,
    pace: StreamOptions = StreamOptions(),
) -> Store:
    """Store one prompt, or the fallback reply, per question. Questions may arrive out of order.

    ``encoder`` must match the one used to build the index. A refreshed index is picked up by the
    next micro-batch.
    """
    output_store = Store(spark, output_location)
    top_k = search.best_above(search.DEFAULT, search.CHAT_DEPTH)

    def process_batch(batch_df: DataFrame) -> None:
        processed_df = output_store.matching(PROMPTS, batch_df, ["message_id"])
        questions_df = materialize(
            filter_new_rows(batch_df.distinct(), processed_df, ["message_id"])
        )
        index_store = Store(spark, index_location)
        query_vectors = encode_text_vectors(questions_df, "message_id", encoder)
        hits_df = search.as_note_hits(
            nearest(query_vectors, indexed_vectors(index_store), top_k)
        )
        output_store.append(
            PROMPTS,
            build_prompts(questions_df, hits_df, index_store.read(NOTES)).drop(
                "context"
            ),
        )

    messages_df = read_stream(
        spark, message_source, "chat_messages", pace.files_per_batch
    )
    stream_df = plain_texts(messages_df, BOT).select("message_id", "chat_id", "text")
    return run_stream(stream_df, output_store, "questions", process_batch, pace)
