import pyarrow.parquet as pq

import corpus_pipeline
from artloom.llm.queries import SCHEMAS, read_corpus_table
from tests.compare import assert_rows, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.samples import edited, prose, with_conflicting_columns
from tests.llm.test_toxicity import insulting
from tests.odd_tables import to_arrow


def write_tables(folder, **tables) -> str:
    for name in ("documents", "labels", "benchmark"):
        pq.write_table(
            to_arrow(SCHEMAS[name], tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def test_each_stage_drops_only_expected_rows(spark, table, tmp_path):
    benchmark_text = prose(900, 30)
    clean_docs = [(doc_id, prose(doc_id, 150), "ka") for doc_id in range(120)]
    clean_docs += [(None, prose(901, 40), "ka"), (200, prose(902, 40), None)]
    clean_docs += [(201, f"{prose(903, 30_000)} {benchmark_text}", "ka")]
    dropped_by_stage = {
        "toxicity": [
            (doc_id, insulting(doc_id, 100), "ka") for doc_id in range(300, 360)
        ],
        "language": [
            (400, None, None),
            (401, "", "ka"),
            (402, "1 2 3", "ka"),
            (403, prose(1, 50, "ре"), None),
        ],
        "near_duplicates": [
            clean_docs[0],
            (500, clean_docs[1][1].upper(), "ka"),
            (501, edited(clean_docs[2][1], 1, 2), "ka"),
        ],
        "decontamination": [(600, f"{prose(904, 100)} {benchmark_text}", "ka")],
    }
    remaining_rows = [
        (*doc, None, None)
        for docs in (clean_docs, *dropped_by_stage.values())
        for doc in docs
    ]
    labels = [
        (doc_id, None, int(doc_id >= 300)) for doc_id in (*range(120), *range(300, 350))
    ]
    folder = write_tables(
        tmp_path,
        documents=remaining_rows,
        labels=labels,
        benchmark=[(1, benchmark_text)],
    )

    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df = with_conflicting_columns(
            table(SCHEMAS["documents"], remaining_rows),
            "score",
            "contaminated",
            "component_id",
        )
        for doc in dropped_by_stage[name]:
            remaining_rows.remove((*doc, None, None))
        assert_rows(stage(spark, input_df, folder), remaining_rows)
    packed_df = corpus_pipeline.run(spark, folder).drop("sequence_id", "offset")
    assert_rows(packed_df, brute_force.pieces([doc[:2] for doc in clean_docs], 4096))


def test_language_filter_without_labels_keeps_texts_containing_letters(spark, tmp_path):
    folder = write_tables(
        tmp_path, documents=[(1, "word", None, None, None), (2, "42", None, None, None)]
    )
    filtered_df = corpus_pipeline.drop_unknown_languages(
        spark, read_corpus_table(spark, folder, "documents"), folder
    )
    assert collect_sorted_rows(filtered_df, "doc_id") == [(1,)]


def test_downstream_stages_handle_unfiltered_edge_case_rows(spark, table, tmp_path):
    folder = write_tables(tmp_path, benchmark=[(1, prose(1, 20))])
    clean_text = prose(2, 20)
    benchmark_text = prose(1, 20)
    docs = [
        (1, None),
        (2, ""),
        (2, ""),
        (None, None),
        (3, clean_text),
        (4, benchmark_text),
        (3, clean_text),
        (4, benchmark_text),
    ]
    rows = [(*doc, None, None, None) for doc in docs]
    input_df = with_conflicting_columns(
        table(SCHEMAS["documents"], rows), "length", "offset", "n_hit", "grp"
    )
    assert_rows(corpus_pipeline.drop_duplicates(spark, input_df, folder), rows[:6])
    assert_rows(
        corpus_pipeline.drop_contaminated(spark, input_df, folder),
        [row for row in rows if row[0] != 4],
    )
    packed_df = corpus_pipeline.pack(spark, input_df, folder)
    assert_rows(packed_df.drop("sequence_id", "offset"), brute_force.pieces(docs, 4096))


def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path)).isEmpty()
