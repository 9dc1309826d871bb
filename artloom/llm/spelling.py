"""Group rare spelling variants under their likely canonical form, using a variable-length gram index."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from artloom.llm.arrays import to_list_array
from artloom.llm.texts import map_text_column
from artloom.llm.variable_grams import CHUNK_BYTES, GramDictionary, build_dictionary
from artloom.operators.skew import prepare_build_side, skew_join
from artloom.operators.tasks import task_count
from artloom.sources.tables import materialize

LETTER_PATTERN = r"[A-Za-zÀ-ÿ]"
MAX_POSTING_LIST_WORDS = 2048


def extract_words(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each run of at least ``min_length`` letters in ``text``, with A-Z lowercased.

    Null or empty text produces no rows, and long text is not truncated. Other columns are ignored.
    """
    matches = F.regexp_extract_all(
        "text", F.lit(f"{LETTER_PATTERN}{{{min_length},}}+"), 0
    )
    runs = docs.select("doc_id", F.explode_outer(matches).alias("run"))
    uppercase = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    lowercased = f"if(octet_length(run) = length(run), lower(run), translate(run, '{uppercase}', '{uppercase.lower()}'))"
    return runs.filter("run IS NOT NULL").selectExpr("doc_id", f"{lowercased} AS word")


def group_spelling_variants(
    occurrences: DataFrame,
    min_length: int = 7,
    min_count: int = 2,
    ratio: float = 10,
    max_edits: int = 1,
) -> DataFrame:
    """Return one row per distinct ``word`` with at least ``min_length`` code points and ``min_count`` occurrences.

    ``n`` is the word's count, and ``n_near`` is the number of other such words within Levenshtein distance
    ``max_edits``. ``form`` is the most frequent of those if its count (``form_n``) is at least ``ratio`` times ``n``,
    and null otherwise; ties go to the first word in code point order. Following ``form`` transitively leads to
    ``root``, the canonical word of the group.

    Null words are ignored, duplicate rows are all counted, and long words are not truncated. Empty input produces no
    rows. Other columns are ignored.
    """
    if ratio <= 1:
        raise ValueError(
            "A form must be more frequent than its variant, so the ratio must be above 1."
        )
    counts = (
        occurrences.filter(F.length("word") >= min_length)
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )
    words = materialize(
        counts.filter(F.col("n") >= min_count).repartition(task_count(counts), "word"),
        "words",
    )
    edges = find_similar_word_pairs(words, max_edits).selectExpr(
        "stack(2, a, b, n_b, b, a, n_a) AS (word, other, other_n)"
    )
    neighbour_stats = edges.groupBy("word").agg(
        F.count("*").alias("n_near"), F.expr("min((-other_n AS lack, other)) AS best")
    )
    has_form = -F.col("best.lack") >= ratio * F.col("n")
    forms = words.join(neighbour_stats, "word", "left").select(
        "word",
        F.when(has_form, F.col("best.other")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(has_form, -F.col("best.lack")).alias("form_n"),
    )
    forms = materialize(forms, "word-forms")
    with_roots = skew_join(
        forms, _resolve_roots(forms).toDF("form", "root"), "form", "left"
    )
    return with_roots.selectExpr(
        "word", "form", "coalesce(root, form, word) AS root", "n", "n_near", "form_n"
    )


def find_similar_word_pairs(
    words: DataFrame,
    max_edits: int = 1,
    dictionary: GramDictionary | None = None,
    max_list_size: int = MAX_POSTING_LIST_WORDS,
) -> DataFrame:
    """Return each pair ``a``, ``b`` of distinct ``word`` values within ``max_edits`` edits once, with their ``n``.

    Each word has an upper bound k on the number of its grams the edits can affect. Any match must therefore be in the
    posting list of one of its k + 1 rarest grams, so only those lists are joined, by an equi-join on gram and length.
    Bit signatures replace the longer lists: the join keeps a pair only if neither word is missing more of the other's
    grams than the bound allows, then verifies the edit distance. Lists of over ``max_list_size`` words are salted to
    spread them across tasks. The result is exact: non-matching pairs are never materialized and no match is missed.
    """
    texts = words.selectExpr("word AS text", "n")
    broadcast_dictionary = words.sparkSession.sparkContext.broadcast(
        dictionary or build_dictionary(texts)
    )

    def decompose(batch: pa.Array) -> list:
        grams = broadcast_dictionary.value.decompose(batch, max_edits)
        return [
            grams.affected.astype("i4"),
            grams.signatures,
            to_list_array(grams.rarest, grams.offsets),
        ]

    schema = "affected int, signature bigint, rarest array<bigint>"
    indexed = materialize(
        map_text_column(texts, decompose, schema, ["text", "n"], CHUNK_BYTES),
        "word-grams",
    )
    postings = indexed.selectExpr("* EXCEPT (rarest)", "explode(rarest) AS gram")
    # Each word is matched against words of equal or greater length, so it probes one posting list per length.
    index_df = postings.selectExpr(
        "* EXCEPT (gram)", "xxhash64(gram, length(text)) AS list"
    )
    probe_keys = ", ".join(
        f"xxhash64(gram, length(text) + {length_diff})"
        for length_diff in range(max_edits + 1)
    )
    probe_df = postings.selectExpr(
        "* EXCEPT (gram)", f"explode(array({probe_keys})) AS list"
    )

    skewed_keys = prepare_build_side(
        index_df.groupBy("list")
        .agg(F.ceil(F.count("*") / max_list_size).alias("parts"))
        .filter("parts > 1")
    )
    index_df, probe_df = (
        skew_join(side, skewed_keys, "list", "left").fillna(1, "parts")
        for side in (index_df, probe_df)
    )
    index_df = index_df.selectExpr(
        "* EXCEPT (list, parts)", "list ^ pmod(xxhash64(text), parts) AS list"
    )
    probe_df = probe_df.withColumn("part", F.expr("explode(sequence(0L, parts - 1))"))
    probe_df = probe_df.selectExpr(
        "* EXCEPT (list, parts, part)", "list ^ part AS list"
    )
    join_condition = F.expr(
        f"""
        a.list = b.list
        AND bit_count(a.signature & ~b.signature) <= a.affected AND bit_count(b.signature & ~a.signature) <= b.affected
        AND (a.text < b.text OR length(a.text) < length(b.text)) AND levenshtein(a.text, b.text, {max_edits}) > 0"""
    )
    pairs = probe_df.alias("a").join(index_df.alias("b"), join_condition)
    return pairs.selectExpr(
        "a.text AS a", "b.text AS b", "a.n AS n_a", "b.n AS n_b"
    ).distinct()


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Return ``word`` and ``root`` for words that both have a form and are the form of another word.

    Pointer jumping doubles the distance followed on each pass. Counts grow geometrically along a chain of forms, so
    chains are short.
    """
    edges = forms.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    internal_nodes = edges.join(
        edges.selectExpr("root AS word").distinct(), "word", "left_semi"
    )
    roots = materialize(internal_nodes.withColumn("moved", F.lit(True)), "word-roots")
    while not roots.filter("moved").isEmpty():
        next_hops = skew_join(
            roots, roots.selectExpr("word AS root", "root AS next"), "root", "left"
        )
        roots = materialize(
            next_hops.selectExpr(
                "word", "coalesce(next, root) AS root", "next IS NOT NULL moved"
            ),
            "word-roots",
        )
    return roots.drop("moved")
