"""Predefined queries: each takes a session and a folder of input tables and runs one operator over a whole table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from artloom.llm.decontamination import find_contamination
from artloom.llm.embedding_dedup import find_embedding_duplicates
from artloom.llm.jaccard_join import jaccard_join
from artloom.llm.language_id import identify_languages, train_language_filters
from artloom.llm.language_model import score_documents, train_language_model
from artloom.llm.packing import tokenize_into_pieces, pack_pieces
from artloom.llm.pii import find_pii, train_pii_model
from artloom.llm.pii_candidates import KINDS
from artloom.llm.pii_examples import generate_synthetic_examples
from artloom.llm.token_alignment import (
    align_tokens,
    count_links,
    compute_link_agreement,
)
from artloom.llm.token_files import read_token_files, write_token_files
from artloom.llm.token_pairs import TokenizerPair
from artloom.llm.tokenization import tokenizer_file
from artloom.llm.toxicity import score_toxicity, train_toxicity_model
from artloom.llm.url_filter import filter_urls, create_rules_df
from artloom.sources.scratch import new_scratch_path
from artloom.sources.tables import materialize, ensure_parallelism

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
}

TOKENIZER, END_ID = "word_bpe_49k.json", 1
ALIGNED_TOKENIZERS = ("byte_bpe_50k.json", "piece_bpe_32k.model")
SEQUENCE_TOKENS = 4096

# URL filter rules for the pages table, as (action, host, path).
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def read_corpus_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{folder}/{table_name}.parquet"
    )


def held_out(num_folds: int, fold: int) -> Column:
    """Return a boolean column marking rows whose ``doc_id`` hashes to ``fold``, the fold held out from training."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents as token files, read them back, and return each document's offset, length and checksum."""
    corpus_path = new_scratch_path(spark, "token-files")
    write_token_files(
        read_corpus_table(spark, folder, "documents"),
        corpus_path,
        tokenizer_file(TOKENIZER),
        END_ID,
    )
    return read_token_files(spark, corpus_path).selectExpr(
        "doc_id",
        "start",
        "length(token_ids) DIV 4 AS n_tokens",
        "crc32(token_ids) AS ids_crc32",
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Find near-duplicate documents with a Jaccard similarity of at least 0.9 over three-word shingles."""
    return jaccard_join(
        read_corpus_table(spark, folder, "documents"), width=3, threshold=0.9
    )


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find embeddings with the same label and a cosine similarity of at least 0.98."""
    return find_embedding_duplicates(
        read_corpus_table(spark, folder, "embeddings"), threshold=0.98
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Train language identification on two thirds of the documents and predict the language of every document."""
    docs = read_corpus_table(spark, folder, "documents")
    is_held_out = held_out(3, 1)
    filters = train_language_filters(docs.filter(~is_held_out))
    return identify_languages(ensure_parallelism(docs, "doc_id"), filters).select(
        "doc_id", is_held_out, "lang_pred", "score"
    )


def pack_documents(docs: DataFrame) -> DataFrame:
    """Tokenize the documents into pieces and return each piece's position in the packed training sequences."""
    pieces = tokenize_into_pieces(
        docs, tokenizer_file(TOKENIZER), END_ID, SEQUENCE_TOKENS, with_ids=False
    )
    return pack_pieces(pieces, SEQUENCE_TOKENS)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    return pack_documents(read_corpus_table(spark, folder, "documents"))


def document_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Train a trigram model on six sevenths of the documents and score every document."""
    docs = read_corpus_table(spark, folder, "documents")
    is_held_out = held_out(7, 2)
    model = train_language_model(
        docs.filter(~is_held_out), new_scratch_path(spark, "language-model")
    )
    train_tokens = F.lit(model.train_tokens).cast("bigint").alias("train_tokens")
    scores = score_documents(docs, model)
    return scores.select(
        "doc_id",
        is_held_out,
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each document's benchmark contamination, with a count and digest of the matching items."""
    docs, benchmark = (
        read_corpus_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return find_contamination(ensure_parallelism(docs, "doc_id"), benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page based on ``URL_RULES`` and the page's aliases."""
    return filter_urls(
        read_corpus_table(spark, folder, "pages"), create_rules_df(spark, URL_RULES)
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train a toxicity model on four fifths of the labels and score every document."""
    docs, labels = (
        read_corpus_table(spark, folder, name) for name in ("documents", "labels")
    )
    is_held_out = held_out(5, 0)
    model = train_toxicity_model(docs, labels.filter(~is_held_out))
    return score_toxicity(ensure_parallelism(docs, "doc_id"), model).select(
        "doc_id", is_held_out, "score", "predicted", "worst_window"
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Detect PII in each document and return span counts, a digest of rule-validated spans, and a list of all spans."""

    def serialize_spans(spans: str) -> str:
        return f"array_join(transform({spans}, one -> concat_ws(':', one.kind, one.start, one.end)), ',')"

    docs = read_corpus_table(spark, folder, "documents")
    return find_pii(
        ensure_parallelism(docs, "doc_id"),
        train_pii_model(generate_synthetic_examples(docs)),
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, one -> one.by_rule AND one.kind = '{kind}'))) AS n_{kind}"
            for kind in KINDS
        ),
        f"sha2({serialize_spans('filter(spans, one -> one.by_rule)')}, 256) AS base_sha256",
        f"{serialize_spans('spans')} AS spans",
        "bigint(size(filter(spans, one -> NOT one.by_rule))) AS n_added",
    )


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Align each document's tokens across two vocabularies and compare its links with corpus-wide link counts."""
    docs = ensure_parallelism(read_corpus_table(spark, folder, "documents"), "doc_id")
    aligned = align_tokens(
        docs, TokenizerPair.from_files(*map(tokenizer_file, ALIGNED_TOKENIZERS))
    )
    digest = "if(n_groups > 0, sha2(groups, 256), '') AS groups_sha256"
    aligned = materialize(
        aligned.selectExpr("* EXCEPT (groups)", digest), "token-links"
    )
    return compute_link_agreement(aligned, count_links(aligned)).select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )
