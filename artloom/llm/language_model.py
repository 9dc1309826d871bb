"""Train a word-level trigram language model on a full corpus and score documents with it.

Text is split on ASCII whitespace, A-Z is lowercased, and one end token is appended per document. Tokens are identified
by 64-bit hashes. The model grows with the corpus, so each of its components is partitioned:

- Trigrams are shuffled by context into memory-mapped tries (``ngram_trie``), one per shard.
- Contexts that end in a very frequent token are salted across several shards. That token's bigrams are aggregated
  across those shards and partitioned by predicted token into *stripes*, which are also memory-mapped files.
- Tables joined at scoring time hold the token counts and the cross-shard n-grams (*strays*), where a rare token follows
  a salted one. Their cardinality per context is unbounded, so Spark aggregates them outside the context's shard.

Partitioning affects only the rounding of the stored values.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from artloom.llm.arrays import (
    accumulate_counts,
    count_unique,
    group_indices_by_label,
    to_list_array,
    lengths_to_offsets,
    lengths_to_row_indices,
    sum_rows,
    runs,
)
from artloom.llm.ngram_trie import (
    Level,
    KneserNeySmoothing,
    TrigramTrie,
    continuation_counts,
)
from artloom.llm.store import create_folder, map_arrays, write_arrays
from artloom.llm.texts import NON_SPACE, Words, iter_text_chunks
from artloom.llm.trigrams import (
    ELSEWHERE,
    END,
    FIRST_LOCAL_ID,
    MAX_FREQUENT_TOKENS,
    ID_BITS,
    ID_MASK,
    KEPT_ELSEWHERE,
    KINDS_ELSEWHERE,
    EMPTY_TRIGRAMS,
    BATCH_TOKENS,
    SALTS_PER_SHARD,
    Trigrams,
    Vocabulary,
    merge_trigram_counts,
    encode_trigram_keys,
)
from artloom.operators.skew import skew_join
from artloom.operators.tasks import (
    slice_batches,
    map_batches,
    map_ordered_groups,
    iter_records,
    task_count,
)
from artloom.sources.paths import qualify_path
from artloom.sources.tables import materialize, ensure_parallelism, write_table

MAX_BUFFERED_KEYS = 1 << 20
LOOKUP_TOKENS = 1 << 20
SCORED_BYTES_PER_TASK = 8 << 20
NUM_STRIPES = 4

_VOCABULARY_FILE = "vocabulary.arrow"
_SALTED_FILE = "salted.arrow"
_COUNTS_SCHEMA = "trigrams binary, rare binary, counts binary"
_DOC_PART_SCHEMA = "doc_id bigint, text_hash bigint, is_first boolean, n_tokens bigint"
_LOOKUP_RESULT_SCHEMA = """n_known bigint, log_counts double, gain double,
    others array<struct<token: bigint, previous: int, earlier: bigint, lift: float, bigram_lift: float>>"""


@dataclass(frozen=True)
class LanguageModel:
    """Handle to a trained model, identified by its folder path."""

    folder: str

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LanguageModel":
        return cls(qualify_path(spark, folder))

    def vocabulary(self) -> Vocabulary:
        return Vocabulary(**map_arrays(self.folder, _VOCABULARY_FILE))

    def trie(self, shard: int) -> TrigramTrie:
        return TrigramTrie.from_arrays(
            map_arrays(self.folder, f"trie-{shard:08d}.arrow")
        )

    def stripe(self, stripe_id: int) -> tuple[Level, int]:
        """Return a stripe's discounted bigram counts, as log10 fractions of its total count, and that total."""
        arrays = map_arrays(self.folder, f"stripe-{stripe_id:08d}.arrow")
        return Level.from_arrays(arrays), arrays["seen"][0]

    @property
    def train_tokens(self) -> int:
        return int(self.vocabulary().totals[0])

    @property
    def distinct_tokens(self) -> int:
        return int(self.vocabulary().totals[1])

    @property
    def shards(self) -> int:
        return int(self.vocabulary().totals[2])


def train_language_model(
    docs: DataFrame,
    folder: str,
    smoothing: KneserNeySmoothing = KneserNeySmoothing(),
    shard_tokens: int = 1 << 20,
    frequent_tokens: int = MAX_FREQUENT_TOKENS,
) -> LanguageModel:
    """Count all tokens and trigrams in the ``text`` column and write the model to a new ``folder``.

    Each task builds one trie at a time from about ``shard_tokens`` tokens. Up to ``frequent_tokens`` tokens are
    shuffled as compact ids and the rest as hashes; neither setting affects what the model learns. Null or blank text
    yields only the end token, texts are never truncated, and duplicate rows are counted each time. Empty input
    produces an empty model. Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = ensure_parallelism(docs.select("text"))
    model = LanguageModel(create_folder(spark, folder))
    counts = (
        map_batches(texts, _count_tokens, "token bigint, n bigint")
        .groupBy("token")
        .agg(F.sum("n").alias("n"))
    )
    vocabulary = Vocabulary.of(
        write_table(counts, model.folder, "tokens"), shard_tokens, frequent_tokens
    )
    write_arrays(model.folder, _VOCABULARY_FILE, vars(vocabulary))

    discounted_count = F.when(
        F.col("n") >= smoothing.least_count, F.col("n") - float(smoothing.discount)
    )
    cross_shard = _find_cross_shard_ngrams(
        texts if vocabulary.salted else texts.limit(0), model
    )
    cross_shard = materialize(
        cross_shard.groupBy(*cross_shard.columns).agg(F.count("*").alias("n")),
        "stray-trigrams",
    )
    bigrams = (
        cross_shard.groupBy("token", "previous")
        .agg(F.count("*").alias("n"))
        .withColumn("kept", discounted_count)
    )
    trigrams = cross_shard.withColumn("kept", discounted_count).filter(
        "kept IS NOT NULL"
    )
    partial_counts = _build_tries(
        texts, write_table(trigrams, model.folder, "stray_trigrams"), model, smoothing
    )
    _build_stripes(
        partial_counts,
        write_table(bigrams, model.folder, "stray_bigrams"),
        model,
        smoothing,
    )
    return model


def score_documents(
    docs: DataFrame, model: LanguageModel, volume_shards: int = 128
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` for each row.

    ``score`` is the model's log10 probability of the full ``text``. ``base_score`` is the log10 probability under the
    add-one unigram backoff model, and ``n_known`` counts the tokens seen in training. A document's trigrams are
    shuffled by volume (a group of up to ``volume_shards`` tries), and each task memory-maps one volume at a time. The
    number of tasks scales with the input size.

    Null or blank text yields only the end token, and texts are never truncated. There is one output row per input row,
    including duplicates and null ids, so empty input returns no rows. Other columns are ignored.
    """
    num_volumes = math.ceil(model.shards / volume_shards)

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = model.vocabulary()
        return chain.from_iterable(
            _build_lookup_requests(chunk, vocabulary, num_volumes)
            for chunk in iter_text_chunks(batches)
        )

    def run_lookups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _Scorer(model, volume_shards)
        for batch in batches:
            for start, length in zip(
                *runs(
                    lengths_to_offsets(batch["size"].to_numpy())[:-1] // LOOKUP_TOKENS
                )
            ):
                yield scorer.answers(batch.slice(start, length))

    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    texts = ensure_parallelism(docs, "doc_id").withColumn(
        "text_hash", F.xxhash64("doc_id", "text")
    )
    requests = map_batches(
        texts,
        build_requests,
        f"{_DOC_PART_SCHEMA}, volume bigint, size bigint, trigrams binary, rare binary",
    )
    num_tasks = max(
        task_count(docs),
        (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0)
        // SCORED_BYTES_PER_TASK,
    )
    # Assign each volume a contiguous range of partitions so that a task loads only one volume, or a few sequentially.
    partition_id = F.expr(
        f"int((volume * {num_tasks} + pmod(text_hash + size, {num_tasks})) DIV {num_volumes})"
    )
    partitioned = requests.repartitionById(
        num_tasks, partition_id
    ).sortWithinPartitions("volume")
    return _aggregate_scores(
        materialize(
            map_batches(
                partitioned, run_lookups, f"{_DOC_PART_SCHEMA}, {_LOOKUP_RESULT_SCHEMA}"
            ),
            "trigram-answers",
        ),
        model,
    )


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of all tokens and the offsets that delimit each text."""
    words = Words.of(texts, NON_SPACE)
    tokens = np.insert(words.hashes().view(np.int64), words.offsets[1:], END)
    return tokens, words.offsets + np.arange(len(words.offsets))


def _iter_trigram_batches(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[Trigrams]:
    return chain.from_iterable(
        vocabulary.portions(_hash_tokens(chunk["text"])[0])
        for chunk in iter_text_chunks(batches)
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunk_counts = (
        count_unique(_hash_tokens(chunk["text"])[0])
        for chunk in iter_text_chunks(batches)
    )
    return (
        pa.record_batch(list(counts), names=["token", "n"])
        for counts in accumulate_counts(chunk_counts, MAX_BUFFERED_KEYS)
    )


def _find_cross_shard_ngrams(texts: DataFrame, model: LanguageModel) -> DataFrame:
    def extract_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = model.vocabulary()
        for trigrams in _iter_trigram_batches(batches, vocabulary):
            keys = trigrams.keys[vocabulary.are_strays(trigrams.keys)]
            token, earlier = (
                vocabulary.hashes(keys >> shift & ID_MASK, trigrams.rare)
                for shift in (0, ID_BITS)
            )
            yield pa.record_batch(
                {
                    "token": token,
                    "previous": np.int32(keys >> 2 * ID_BITS),
                    "earlier": earlier,
                }
            )

    return map_batches(
        texts, extract_ngrams, "token bigint, previous int, earlier bigint"
    )


def _build_tries(
    texts: DataFrame,
    cross_shard_trigrams: DataFrame,
    model: LanguageModel,
    smoothing: KneserNeySmoothing,
) -> DataFrame:
    """Write one trie per shard and return each shard's partial continuation counts by ``stripe``."""

    def partition_by_shard(
        batch_counts: Iterator[Trigrams], vocabulary: Vocabulary
    ) -> Iterator[pa.RecordBatch]:
        for merged_counts in merge_trigram_counts(batch_counts, MAX_BUFFERED_KEYS):
            shards, _, columns = merged_counts.messages(
                vocabulary.shards(merged_counts)
            )
            yield pa.record_batch({"shard": shards, **columns})

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def count_batch(keys: np.ndarray, rare: np.ndarray, _: None) -> Trigrams:
            keys, counts = count_unique(
                np.where(vocabulary.are_strays(keys), keys & ~ID_MASK | ELSEWHERE, keys)
            )
            return Trigrams(keys, rare, counts)

        vocabulary = model.vocabulary()
        return partition_by_shard(
            starmap(count_batch, _iter_trigram_batches(batches, vocabulary)), vocabulary
        )

    def summarize_cross_shard_trigrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        def count_batch(batch: pa.RecordBatch) -> Trigrams:
            earlier, previous, counts = (
                batch[name].to_numpy().astype("i8")
                for name in ("earlier", "previous", "n")
            )
            earlier, rare = vocabulary.ids(earlier)
            keys = [
                encode_trigram_keys(earlier, previous, sentinel)
                for sentinel in (KEPT_ELSEWHERE, KINDS_ELSEWHERE)
            ]
            return Trigrams(
                np.concatenate(keys), rare, np.append(counts, np.ones_like(counts))
            )

        vocabulary = model.vocabulary()
        return partition_by_shard(
            map(count_batch, slice_batches(batches, BATCH_TOKENS)), vocabulary
        )

    def build_trie(records: Iterator[tuple]) -> Iterator[tuple]:
        shard, *_ = next(records)
        (trigram_counts,) = merge_trigram_counts(
            Trigrams.unpacked(*payload) for _, *payload in records
        )
        bigram_keys, bigram_counts = continuation_counts(trigram_counts.keys)
        is_salted = bigram_keys >> ID_BITS < model.vocabulary().salted
        trie = TrigramTrie.estimate(
            (bigram_keys[~is_salted], bigram_counts[~is_salted]),
            trigram_counts,
            smoothing,
        )
        write_arrays(model.folder, f"trie-{shard:08d}.arrow", trie.arrays())
        salted_counts = EMPTY_TRIGRAMS._replace(
            keys=bigram_keys[is_salted], counts=bigram_counts[is_salted]
        )
        stripes, _, columns = salted_counts.messages(
            _compute_stripe_ids(salted_counts.keys)
        )
        return zip(
            stripes.tolist(), *(column.to_pylist() for column in columns.values())
        )

    shard_counts = map_batches(texts, count_trigrams, f"shard bigint, {_COUNTS_SCHEMA}")
    shard_counts = shard_counts.union(
        map_batches(
            cross_shard_trigrams, summarize_cross_shard_trigrams, shard_counts.schema
        )
    )
    partial_counts = _build_per_file(
        shard_counts, model.shards, build_trie, f"stripe bigint, {_COUNTS_SCHEMA}"
    )
    return materialize(partial_counts.drop("shard"), "continuation-counts")


def _build_stripes(
    partial_counts: DataFrame,
    cross_shard_bigrams: DataFrame,
    model: LanguageModel,
    smoothing: KneserNeySmoothing,
) -> None:
    """Sum continuation counts across shards before discounting and pruning. Each trigram is in only one shard."""

    def build_stripe(records: Iterator[tuple]) -> Iterator[tuple]:
        stripe, *_ = next(records)
        ((bigram_keys, _, counts),) = merge_trigram_counts(
            Trigrams.unpacked(*payload) for _, *payload in records
        )
        discounted = smoothing.kept(counts)
        total_count = counts.sum(keepdims=True)
        next_tokens = bigram_keys[discounted > 0] & ID_MASK
        level = Level.build(
            np.zeros_like(next_tokens),
            next_tokens,
            np.log10(discounted[discounted > 0] / total_count),
            1,
        )
        write_arrays(
            model.folder,
            f"stripe-{stripe:08d}.arrow",
            level.arrays() | {"seen": total_count},
        )
        yield stripe // NUM_STRIPES, int(total_count[0]), float(discounted.sum())

    num_salted = model.vocabulary().salted
    sums = _build_per_file(
        partial_counts,
        num_salted * NUM_STRIPES,
        build_stripe,
        "previous int, n bigint, kept double",
    )
    sums = (
        sums.unionByName(cross_shard_bigrams, allowMissingColumns=True)
        .groupBy("previous")
        .sum("n", "kept")
    )
    _, raw_totals, discounted_totals = (
        column.to_numpy() for column in sums.toArrow().sort_by("previous").columns
    )
    totals = raw_totals + smoothing.strength
    write_arrays(
        model.folder,
        _SALTED_FILE,
        {"totals": totals, "backoffs": 1 - discounted_totals / totals},
    )


def _build_per_file(
    counts: DataFrame, num_files: int, build_file: Callable, output_schema: str
) -> DataFrame:
    """Group ``counts`` by file id (the first column) and stream each group through ``build_file``.

    Each group starts with a placeholder row holding only the id, so files with no counts are still written.
    """
    key, *payload_cols = counts.columns
    rows = counts.unionByName(
        counts.sparkSession.range(num_files).toDF(key), allowMissingColumns=True
    )
    rows = rows.selectExpr(
        "*", f"{key} AS number", "trigrams IS NOT NULL AS has_counts"
    )
    return map_ordered_groups(
        rows,
        [key],
        ["has_counts"],
        build_file,
        ["number", *payload_cols],
        output_schema,
        least_tasks=num_files // 4,
    )


def _compute_stripe_ids(bigram_keys: np.ndarray) -> np.ndarray:
    return (bigram_keys >> ID_BITS) * NUM_STRIPES + (
        bigram_keys & ID_MASK
    ) % NUM_STRIPES


def _build_lookup_requests(
    chunk: pa.RecordBatch, vocabulary: Vocabulary, num_volumes: int
) -> Iterator[pa.RecordBatch]:
    """Build one row of trigrams per text and volume, splitting texts that span multiple token batches."""
    tokens, offsets = _hash_tokens(chunk["text"])
    text_indices = lengths_to_row_indices(np.diff(offsets))
    last_row = -1
    for start, trigrams in zip(
        range(0, len(tokens), BATCH_TOKENS), vocabulary.portions(tokens)
    ):
        volume_ids = (
            vocabulary.shards(trigrams) * num_volumes // vocabulary.totals[2]
            if num_volumes > 1
            else 0
        )
        group_keys, sizes, columns = trigrams.messages(
            text_indices[start : start + BATCH_TOKENS] * num_volumes + volume_ids
        )
        rows = group_keys // num_volumes
        part = {name: chunk[name].take(rows) for name in ("doc_id", "text_hash")}
        part |= {
            "is_first": np.diff(rows, prepend=last_row) > 0,
            "n_tokens": sizes,
            "volume": group_keys % num_volumes,
        }
        num_rare_tokens = pc.binary_length(columns["rare"]).to_numpy() // 8
        yield pa.record_batch(
            part | {"size": np.maximum(sizes, num_rare_tokens)} | columns
        )
        last_row = rows[-1]


class _Scorer:
    """Look up trigrams in the model files, one volume at a time.

    A token's probability is ``weight * (lift + unigram)``, where the weight is the product of both backoff weights and
    the lift is the contribution of the stored n-grams. Unigram counts for rare tokens require a table join, so their
    scores are finalized in ``_aggregate_scores``.
    """

    def __init__(self, model: LanguageModel, volume_shards: int):
        self._vocabulary = model.vocabulary()
        self._salted = map_arrays(model.folder, _SALTED_FILE)
        self._trie = lru_cache(volume_shards)(model.trie)
        self._stripe = lru_cache(SALTS_PER_SHARD * NUM_STRIPES * volume_shards)(
            model.stripe
        )

    def answers(self, requests: pa.RecordBatch) -> pa.RecordBatch:
        keys, rare, _ = Trigrams.pooled(
            list(
                starmap(Trigrams.unpacked, iter_records(requests, ["trigrams", "rare"]))
            )
        )
        keys, inverse = np.unique(keys, return_inverse=True)
        trigrams = Trigrams(keys, rare)
        offsets = lengths_to_offsets(requests["n_tokens"].to_numpy())
        log_weights, lifts = self._look_up(trigrams)
        is_rare = keys & ID_MASK >= FIRST_LOCAL_ID
        counts = np.ones(len(keys))
        counts[~is_rare] += self._vocabulary.counts[keys[~is_rare] & ID_MASK]
        gains = log_weights + np.log10(
            1 + ~is_rare * lifts * (self._vocabulary.totals[:2].sum() + 1) / counts
        )
        is_rare_token = is_rare[inverse]
        rare_counts = sum_rows(is_rare_token, offsets)
        columns = {
            "n_known": np.diff(offsets) - rare_counts,
            "log_counts": np.add.reduceat(np.log10(counts)[inverse], offsets[:-1]),
            "gain": np.add.reduceat(gains[inverse], offsets[:-1]),
            "others": to_list_array(
                self._others(trigrams, lifts, inverse[is_rare_token]),
                lengths_to_offsets(rare_counts),
            ),
        }
        return pa.record_batch(
            {name: requests[name] for name in requests.schema.names[:4]} | columns
        )

    def _look_up(self, trigrams: Trigrams) -> tuple[np.ndarray, np.ndarray]:
        """Return the log10 weight and lift for each sorted key. Cross-shard lifts are per unit of discounted count."""
        vocabulary = self._vocabulary
        results = np.empty((4, len(trigrams.keys)))
        keys = np.where(
            vocabulary.are_strays(trigrams.keys),
            trigrams.keys & ~ID_MASK | KINDS_ELSEWHERE,
            trigrams.keys,
        )
        for shard, indices in group_indices_by_label(vocabulary.shards(trigrams)):
            results[:, indices] = self._trie(shard).look_up(
                Trigrams(keys[indices], trigrams.rare), vocabulary.salted
            )
        bigram_backoffs, bigram_masses, trigram_backoffs, trigram_masses = results

        salted_slice = slice(
            np.searchsorted(trigrams.keys, vocabulary.salted << 2 * ID_BITS)
        )
        previous = keys[salted_slice] >> 2 * ID_BITS
        bigram_keys, inverse = np.unique(
            previous << ID_BITS | keys[salted_slice] & ID_MASK, return_inverse=True
        )
        discounted = np.empty(len(bigram_keys))
        for stripe, indices in group_indices_by_label(_compute_stripe_ids(bigram_keys)):
            level, total_count = self._stripe(stripe)
            discounted[indices] = total_count * level.powers(
                level.find(np.zeros_like(indices), bigram_keys[indices] & ID_MASK), 0
            )
        bigram_backoffs[salted_slice] = self._salted["backoffs"][previous]
        bigram_masses[salted_slice] = (
            discounted[inverse] / self._salted["totals"][previous]
        )
        lifts = (trigram_masses / trigram_backoffs + bigram_masses) / bigram_backoffs
        return np.log10(bigram_backoffs * trigram_backoffs), lifts

    def _others(
        self, trigrams: Trigrams, lifts: np.ndarray, rare_indices: np.ndarray
    ) -> pa.Array:
        """Return rare tokens and their lifts. Cross-shard entries have context and lifts per unit of discounted count."""
        keys = trigrams.keys[rare_indices]
        lifts = lifts[rare_indices].astype(np.float32)
        is_cross_shard = self._vocabulary.are_strays(keys)
        previous = keys >> 2 * ID_BITS
        bigram_lifts = np.zeros(len(keys), np.float32)
        salted_ids = previous[is_cross_shard]
        bigram_lifts[is_cross_shard] = 1 / (
            self._salted["totals"][salted_ids] * self._salted["backoffs"][salted_ids]
        )
        fields = {
            "token": self._vocabulary.hashes(keys & ID_MASK, trigrams.rare),
            "previous": np.where(is_cross_shard, previous, -1).astype(np.int32),
            "earlier": self._vocabulary.hashes(keys >> ID_BITS & ID_MASK, trigrams.rare)
            * (is_cross_shard & (lifts > 0)),
            "lift": lifts,
            "bigram_lift": bigram_lifts,
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _aggregate_scores(lookup_results: DataFrame, model: LanguageModel) -> DataFrame:
    """Score rare tokens by joining the model's tables, then sum the partial scores for each document."""

    def read_model_table(name: str, schema: str) -> DataFrame:
        return (
            lookup_results.sparkSession.read.schema(f"token bigint, {schema}")
            .parquet(f"{model.folder}/{name}")
            .dropna()
        )

    unigram_total = model.train_tokens + model.distinct_tokens + 1
    lookup_results, key_cols = lookup_results.withColumn(
        "row_id", F.coalesce("doc_id", F.lit(0))
    ), ["row_id", "text_hash"]
    bigrams = read_model_table(
        "stray_bigrams", "previous int, kept double"
    ).withColumnRenamed("kept", "bigram_kept")
    trigrams = read_model_table(
        "stray_trigrams", "previous int, earlier bigint, kept double"
    )
    known_tokens = lookup_results.select(*key_cols, F.inline("others")).join(
        read_model_table("tokens", "n bigint"), "token"
    )
    known_tokens = known_tokens.join(bigrams, ["token", "previous"], "left").join(
        trigrams, ["token", "previous", "earlier"], "left"
    )
    lift_expr = "if(previous < 0, lift, lift * coalesce(kept, 0) + bigram_lift * coalesce(bigram_kept, 0))"
    score_exprs = (
        "1L AS n_known",
        "log10(n + 1) AS log_counts",
        f"log10(1 + {lift_expr} * {unigram_total} / (n + 1)) AS gain",
    )
    partial_scores = lookup_results.drop("others").unionByName(
        known_tokens.selectExpr(*key_cols, *score_exprs), allowMissingColumns=True
    )
    doc_totals = partial_scores.groupBy(*key_cols).agg(
        *(
            F.expr(f"sum({name}) DIV count_if(is_first) AS {name}")
            for name in ("n_tokens", "n_known")
        ),
        *(
            F.expr(f"sum({name}) / count_if(is_first) AS {name}")
            for name in ("log_counts", "gain")
        ),
    )
    base_score = F.col("log_counts") - F.col("n_tokens") * math.log10(unigram_total)
    score = base_score + F.col("gain")
    return skew_join(
        lookup_results.filter("is_first").select("doc_id", *key_cols),
        doc_totals,
        key_cols,
    ).select(
        "doc_id",
        "n_tokens",
        "n_known",
        base_score.alias("base_score"),
        score.alias("score"),
        F.pow(10.0, -score / F.col("n_tokens")).alias("perplexity"),
    )
