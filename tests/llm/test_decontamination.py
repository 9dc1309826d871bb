import random

import numpy as np
import pytest

from artloom.llm import store
from artloom.llm.decontamination import find_contamination
from tests.compare import assert_rows
from tests.inspection import get_plan
from tests.llm import brute_force
from tests.llm.samples import (
    DOCS_SCHEMA,
    EDGE_CASE_DOCS,
    prose,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id bigint, text string"


@pytest.mark.parametrize("table_bytes", [4 << 20, 3000])
def test_contamination_matches_brute_force(table, table_bytes):
    rng = random.Random(0)
    items = [
        (length, prose(length, length)) for length in (1, 2, 3, 7, 12, 13, 14, 40, 100)
    ]
    items += [
        (200, items[-1][1]),
        (200, "again " * 13),
        (None, "Two, words!"),
        (201, None),
        (202, "?!"),
        items[4],
    ]
    items += [
        (203, "x" * 9000),
        (204, " ".join(EDGE_CASE_DOCS[-1][1].split()[-15:])),
        (205, "a b " * 6 + "a a"),
    ]
    docs = [(doc_id, " ".join(rng.choices("ab", k=3000))) for doc_id in range(-5, 0)]
    for doc_id in range(200):
        excerpt = rng.choice(items[:9])[1].split()[rng.randrange(2) :][
            : rng.randrange(10, 30)
        ]
        docs.append(
            (
                doc_id,
                f"{prose(doc_id, doc_id % 3 * doc_id, 'lo')} {'-'.join(excerpt).upper()}",
            )
        )
    item_words = items[5][1].split()
    docs += [
        (300, " ".join(item_words[:6])),
        (301, " ".join(item_words[6:])),
        *EDGE_CASE_DOCS,
        docs[9],
        (None, docs[9][1]),
    ]

    input_df = with_conflicting_columns(table(DOCS_SCHEMA, docs), "n_hit", "item_id")
    result_df = find_contamination(
        input_df,
        table(ITEMS_SCHEMA, items),
        keep=["doc_id", "n_hit"],
        table_bytes=table_bytes,
    )
    assert_rows(
        result_df.drop("hit_spans", "contaminated"),
        brute_force.compute_contamination(docs, items),
    )
    assert "Exchange" not in get_plan(result_df)


def test_hit_spans_and_contamination_threshold(table):
    docs = [
        (1, "so " * 38 + "red fox"),
        (2, "red fox " + "so " * 39),
        (3, "red fox red fox so red fox"),
        (4, ""),
    ]
    result_df = find_contamination(
        table(DOCS_SCHEMA, docs), table(ITEMS_SCHEMA, [(1, "red fox")])
    )
    assert_rows(
        result_df.select("doc_id", "hit_spans.start", "hit_spans.end", "contaminated"),
        [
            (1, [38], [40], True),
            (2, [0], [2], False),
            (3, [0, 5], [4, 7], True),
            (4, [], [], False),
        ],
    )


@pytest.mark.parametrize("items", [[], [(1, "...")]])
def test_empty_tables(table, items):
    assert_rows(
        find_contamination(
            table(DOCS_SCHEMA, [(1, "a b")]), table(ITEMS_SCHEMA, items)
        ),
        [(1, 2, 0, [], [], False)],
    )
    assert find_contamination(
        table(DOCS_SCHEMA, []), table(ITEMS_SCHEMA, items)
    ).isEmpty()


def test_arrays_within_worker_cache_limit_are_loaded_once(tmp_path, monkeypatch):
    def fake_map_arrays(*path_parts: str) -> dict:
        loaded_names.append(path_parts[1])
        return {"values": np.zeros(100, np.uint8)}

    loaded_names = []
    monkeypatch.setattr(store, "map_arrays", fake_map_arrays)
    monkeypatch.setattr(store, "KEPT_BYTES", 250)
    for name in "abcabcabc":
        store.get_cached_arrays(f"file:{tmp_path}", name)
    assert "".join(loaded_names) == "abccc"
