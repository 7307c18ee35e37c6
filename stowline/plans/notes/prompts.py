"""Build chat model prompts from search hits."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, format_string, isnotnull, when

from stowline.functions.text import concat_ordered, collect_list_ordered
from stowline.operators.joins import lookup_join
from stowline.sources.store import Store

PROMPTS = "prompts"
MODEL_REQUESTS = "model_requests"


@dataclass(frozen=True)
class PromptTemplates:
    """Prompt templates for the model and fallback replies for users."""

    system: str = (
        "Отвечай на вопрос, опираясь только на приведённый контекст. "
        "Если ответа в нём нет, так и скажи."
    )
    user: str = "Контекст:\n%s\n\nВопрос: %s"
    note_separator: str = "\n\n"
    no_notes: str = "Не найдено подходящих заметок для ответа."
    model_failed: str = (
        "Модель сейчас не отвечает. Задайте вопрос ещё раз через несколько минут."
    )


def build_prompts(
    questions: DataFrame,
    hits: DataFrame,
    notes: DataFrame,
    templates: PromptTemplates = PromptTemplates(),
) -> DataFrame:
    """Add each question's ``note_ids``, their full text as ``context``, and system and user prompts.

    A question without hits gets a ``fallback`` reply instead. Note text is looked up only for the
    hits, so the number of notes per question is bounded by the search's top-k limit.
    """
    contexts = (
        lookup_join(hits, notes.select("note_id", "text"), "note_id")
        .groupBy("message_id")
        .agg(
            collect_list_ordered("note_id", "rank").alias("note_ids"),
            concat_ordered("text", "rank", templates.note_separator).alias("context"),
        )
    )
    has_context = isnotnull("context")
    return questions.join(contexts, "message_id", "left").withColumns(
        {
            "note_ids": coalesce("note_ids", array()),
            "system_prompt": when(has_context, templates.system),
            "user_prompt": when(
                has_context, format_string(templates.user, "context", "text")
            ),
            "fallback": when(~has_context, templates.no_notes),
        }
    )


def build_model_requests(prompts: DataFrame) -> DataFrame:
    """Build one request per question with hits, with ``messages`` ordered system, then user."""
    messages = ", ".join(
        f"named_struct('role', '{role}', 'content', {role}_prompt)"
        for role in ("system", "user")
    )
    answerable = prompts.filter("fallback IS NULL")
    return answerable.selectExpr("message_id", f"array({messages}) AS messages")


def store_prompts(store: Store, prompts: DataFrame) -> None:
    """Insert prompts for questions that have none yet, and append their model requests."""
    with store.transaction():
        new_prompts = store.insert_missing(PROMPTS, prompts, ["message_id"])
        store.append(MODEL_REQUESTS, build_model_requests(new_prompts))
