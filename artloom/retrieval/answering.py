"""Question answering over passages: rewrite the query, retrieve passages and generate the answer."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from artloom.functions.text import fill_template
from artloom.operators.tasks import Loader, apply_model, per_worker, task_count
from artloom.retrieval.collection import Retriever
from artloom.retrieval.embedding import Encoder, embed_texts
from artloom.retrieval.search import context
from artloom.sources.scratch import checkpoint

REWRITE_TEMPLATE = "Rewrite for search.\nHistory: {history}\nQuestion: {question}"
ANSWER_TEMPLATE = "Reply to the question from these passages alone.\nPassages: {context}\nQuestion: {question}"

# Completes a prompt.
LanguageModel = Callable[[str], str]
# Takes background text (chat history for a rewriter, retrieved context for an answerer) and a question.
Responder = Callable[[str, str], str]


@dataclass(frozen=True)
class Assistant:
    """Model loaders and the number of passages per answer. The encoder must be the one that embedded the collection."""

    load_encoder: Loader[Encoder]
    load_rewriter: Loader[Responder]
    load_answerer: Loader[Responder]
    passages: int = 3

    @classmethod
    def from_language_model(
        cls,
        load_encoder: Loader[Encoder],
        load_model: Loader[LanguageModel],
        rewrite_template: str = REWRITE_TEMPLATE,
        answer_template: str = ANSWER_TEMPLATE,
    ) -> "Assistant":
        """Create an assistant that uses one language model for both query rewriting and answer generation."""
        get_model = per_worker(load_model)

        def make_responder_loader(template: str, placeholder: str) -> Loader[Responder]:
            def load() -> Responder:
                complete = get_model()
                return lambda background, question: complete(
                    template.format(question=question, **{placeholder: background})
                )

            return load

        return cls(
            load_encoder,
            make_responder_loader(rewrite_template, "history"),
            make_responder_loader(answer_template, "context"),
        )


def rewrite_queries(
    questions: DataFrame,
    load_model: Loader[LanguageModel],
    template: str = REWRITE_TEMPLATE,
    concurrency: int | None = None,
) -> DataFrame:
    """Add each question's rendered ``prompt``, the model's ``rewritten_query``, ``error`` and ``status``.

    At most ``concurrency`` calls are in flight at a time, to respect a hosted model's rate limit.
    """
    repartitioned = questions.repartition(concurrency or task_count(questions))
    prompts = repartitioned.withColumn("prompt", fill_template(template)).drop(
        "history"
    )
    return apply_model(
        prompts, load_model, ["prompt"], "rewritten_query string", keep=prompts.columns
    )


def answer_questions(
    questions: DataFrame,
    retriever: Retriever,
    assistant: Assistant,
    concurrency: int | None = None,
) -> DataFrame:
    """Add ``rewritten_query``, ``best_docs``, ``answer`` and ``error`` to rows that have ``question`` and ``history``.

    The history is only used for query rewriting; the answerer receives the passages and the original question. If the
    rewriter fails, the search falls back to the original question. Rewritten queries are checkpointed so that the
    search and the answers use the same model output. Answers are evaluated lazily, so write them only once.
    """
    num_partitions = concurrency or task_count(questions)
    rewritten = apply_model(
        questions.repartition(num_partitions),
        assistant.load_rewriter,
        ["history", "question"],
        "rewritten_query string",
        keep=questions.drop("history").columns,
    ).drop("error", "status")
    queries = checkpoint(
        rewritten.withColumn("query_id", F.monotonically_increasing_id())
    )

    query_texts = queries.selectExpr(
        "query_id", "coalesce(rewritten_query, question) AS text"
    )
    vectors = embed_texts(query_texts, assistant.load_encoder, keep=["query_id"])
    with_hits = retriever.with_passages(queries, vectors).repartition(
        num_partitions, "query_id"
    )
    with_hits = with_hits.withColumns(
        {"best_docs": F.col("hits.text"), "context": context()}
    )
    keep = [*rewritten.columns, "best_docs"]
    return apply_model(
        with_hits,
        assistant.load_answerer,
        ["context", "question"],
        "answer string",
        keep,
    ).drop("status")
