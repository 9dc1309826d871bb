import math
import textwrap
from collections import Counter
from pathlib import Path

import pytest

from artloom.llm.license_templates import TEMPLATES
from artloom.llm.licenses import scan_licenses
from tests.compare import assert_rows
from tests.llm.samples import prose, with_conflicting_columns

FILES_SCHEMA = "doc_id bigint, path string, text string"
LICENSE_FILES_DIR = Path(__file__).parent / "license_files"


def longest_wording(name: str) -> str:
    return textwrap.fill(
        max((text for license_id, text in TEMPLATES if license_id == name), key=len), 60
    )


def test_files_use_own_header_or_inherit_nearest_license_file(table):
    # The notices and the copyright holder are fictitious.
    bsd_header = textwrap.indent(
        f"Copyright Nobody\nAll rights reserved.\n\n{longest_wording('BSD-3-Clause')}",
        "# ",
    )
    cases = [
        (
            "a/LICENSE",
            f"Copyright Nobody\n\n{longest_wording('MIT')}",
            "MIT",
            "license_file",
            "a/LICENSE",
        ),
        ("a/main.py", prose(1, 50), "MIT", "inherited", "a/LICENSE"),
        ("/a//deep/er/null.py", None, "MIT", "inherited", "a/LICENSE"),
        ("a/license.py", "", "MIT", "inherited", "a/LICENSE"),
        (
            "a/own.py",
            f"{bsd_header}\n\n{prose(2, 50)}",
            "BSD-3-Clause",
            "header",
            "a/own.py",
        ),
        (
            "a/gnu/COPYING",
            longest_wording("GPL-2.0"),
            "GPL-2.0",
            "license_file",
            "a/gnu/COPYING",
        ),
        (
            "a/gnu/licence.md",
            longest_wording("GPL-2.0"),
            "GPL-2.0",
            "license_file",
            "a/gnu/licence.md",
        ),
        ("a/gnu/x/y.c", prose(3, 50), "GPL-2.0", "inherited", "a/gnu/COPYING"),
        (
            "a/vendor/LICENSE.txt",
            "Ask us first.",
            "NOASSERTION",
            "license_file",
            "a/vendor/LICENSE.txt",
        ),
        (
            "a/vendor/z.c",
            prose(4, 50),
            "NOASSERTION",
            "inherited",
            "a/vendor/LICENSE.txt",
        ),
        (
            "ab/free.txt",
            "The license of the pilot was under the seat.",
            None,
            None,
            None,
        ),
        (
            "long.txt",
            f"{prose(5, 200_000)}\nLicensed under CC BY-NC 4.0.",
            "CC-BY-NC-4.0",
            "header",
            "long.txt",
        ),
        (None, "// SPDX-License-Identifier: GPL-3.0", "GPL-3.0", "header", None),
        (None, prose(6, 5), None, None, None),
    ]
    cases.append(cases[1])
    files_df = with_conflicting_columns(
        table(FILES_SCHEMA, [(None, *case[:2]) for case in cases]),
        "license",
        "directory",
    )
    result_df = scan_licenses(files_df, keep=["directory", "license"]).drop("score")
    assert_rows(result_df, [("clash", path, *expected) for path, _, *expected in cases])


def test_score_is_tfidf_cosine_similarity(table):
    texts = ["use it it freely today", "use caution", "today only"]
    template = "use it freely"
    doc_freqs = Counter(word for text in texts for word in set(text.split()))

    def compute_tfidf(text: str) -> dict[str, float]:
        counts = Counter(text.split())
        weights = {
            word: (1 + math.log(n)) * (1 + math.log(4 / (1 + doc_freqs[word])))
            for word, n in counts.items()
        }
        return {
            word: weight / math.hypot(*weights.values())
            for word, weight in weights.items()
        }

    cosine = sum(
        weight * compute_tfidf(texts[0])[word]
        for word, weight in compute_tfidf(template).items()
    )
    result_df = scan_licenses(
        table(FILES_SCHEMA, [(i, "f", text) for i, text in enumerate(texts)]),
        [("Free", template)],
    )
    assert [row.score for row in result_df.orderBy("doc_id").collect()] == [
        pytest.approx(cosine),
        None,
        None,
    ]


def test_detects_full_licenses_and_notices_at_any_position(table):
    # The text around the licenses and notices is synthetic, and the Acme License is fictitious.
    lgpl_notice = (
        "# This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser\n"
        "# General Public License as published by the Free Software Foundation; either version 2.1 of the License,\n"
        "# or (at your option) any later version."
    )
    cases = [
        ("LGPL-2.1", f"{prose(0, 40)}\n{lgpl_notice}\n{prose(1, 40)}"),
        ("MIT", f"{prose(1, 10)} Released under the MIT License. {prose(2, 10)}"),
        ("CC-BY-4.0", f"{prose(3, 30)} Licensed under CC\nBY 4.0. {prose(4, 30)}"),
        ("CC-BY-NC-4.0", f"{prose(5, 30)} Licensed under CC BY-NC 4.0."),
        (None, f"{prose(6, 30)} Released under the Acme License. {prose(7, 30)}"),
        (None, f"{prose(8, 30)} was released under the license of {prose(9, 30)}"),
    ]
    full_licenses = [
        (path.stem, path.read_text()) for path in sorted(LICENSE_FILES_DIR.iterdir())
    ]
    full_licenses += [(name, longest_wording(name)) for name in dict(TEMPLATES)]
    for seed, (name, full_text) in enumerate(full_licenses):
        compact = "\n".join(
            line
            for line in ["All rights reserved.", *full_text.splitlines()]
            if line.strip()
        )
        commented = f"{prose(seed, 400)}\n/*\n{textwrap.indent(compact, ' * ')}\n */\n{prose(-seed, 400, 'lo')}"
        cases += [
            (name, full_text),
            (name, compact),
            (name, commented),
            (name, commented.replace("\n", " ")),
        ]
    result_df = scan_licenses(
        table(FILES_SCHEMA, [(i, "f", text) for i, (_, text) in enumerate(cases)])
    )
    assert [row.license for row in result_df.orderBy("doc_id").collect()] == [
        name for name, _ in cases
    ]


def test_inline_notice_score_uses_best_sliding_window(table):
    template = "use it and share it as you like it"
    notices = [
        template,
        "use it and share it as we like it",
        "share it it and use it as you",
        "use it",
        "and share as",
    ]
    texts = [
        f"{prose(seed, 7 * seed)} {notice} {prose(seed, 60, 'lo')}"
        for seed, notice in enumerate(notices * 2)
    ]
    texts += [
        prose(seed, 300, language)
        for seed in range(20, 60)
        for language in ("ka", "lo")
    ]
    doc_freqs = Counter(word for text in texts for word in set(text.split()))

    def compute_tfidf(words: list[str]) -> Counter:
        idf = {
            word: 1 + math.log((1 + len(texts)) / (1 + doc_freqs[word]))
            for word in words
        }
        weights = {
            word: (1 + math.log(n)) * idf[word] for word, n in Counter(words).items()
        }
        return Counter(
            {
                word: weight / math.hypot(*weights.values())
                for word, weight in weights.items()
            }
        )

    def score_best_window(words: list[str], template_words: list[str]) -> float:
        windows = (
            compute_tfidf(words[start : start + len(template_words)])
            for start in range(len(words))
        )
        template_vector = compute_tfidf(template_words)
        return max(
            sum(weight * template_vector[word] for word, weight in window.items())
            for window in windows
        )

    expected = [score_best_window(text.split(), template.split()) for text in texts]
    result_df = scan_licenses(
        table(FILES_SCHEMA, [(i, "f", text) for i, text in enumerate(texts)]),
        [("Free", template)],
    )
    scores = [row.score for row in result_df.orderBy("doc_id").collect()]
    assert scores == [
        pytest.approx(cosine) if cosine >= 0.8 else None for cosine in expected
    ]
    assert any(0.8 <= cosine < 0.99 for cosine in expected)


def test_restricted_or_unknown_license_is_not_misclassified_as_similar_license(table):
    cases = {
        "Licensed under CC BY-NC-SA 4.0.": "CC-BY-NC-SA-4.0",
        "Licensed under CC BY-ND 4.0.": "CC-BY-ND-4.0",
        "Licensed under CC BY-NC-ND 4.0.": "CC-BY-NC-ND-4.0",
        "Licensed under CC BY-NC-ND 3.0.\nAll rights reserved.": "NOASSERTION",
        "This work is licensed under a Creative Commons Attribution-NoDerivs 4.0 International License.": "NOASSERTION",
        "This work is licensed under the Eclipse Public License 2.0.": "NOASSERTION",
        "SPDX-License-Identifier: CC-BY-NC-SA-4.0": "CC-BY-NC-SA-4.0",
        "/* SPDX-License-Identifier: GPL-2.0-or-later */": "GPL-2.0",
        "SPDX-License-Identifier: EPL-2.0": "NOASSERTION",
        "SPDX-License-Identifier: MIT AND SSPL-1.0": "NOASSERTION",
        "All rights reserved.\nUse of this source code is governed by the LICENSE file.": "MIT",
    }
    files = [
        (doc_id, f"a/{doc_id}.c", f"{text}\n\n{prose(doc_id, 30)}")
        for doc_id, text in enumerate(cases)
    ]
    files += [
        (None, "a/LICENSE", longest_wording("MIT")),
        *((None, "b/plain", prose(n, 30)) for n in range(200)),
    ]
    assert_rows(
        scan_licenses(table(FILES_SCHEMA, files)).select("doc_id", "license").dropna(),
        enumerate(cases.values()),
    )


def test_detects_common_license_filenames(table):
    mit, gpl, lgpl = map(longest_wording, ("MIT", "GPL-3.0", "LGPL-3.0"))
    common_names = [
        "LICENSE-2.0.txt",
        "LICENSE.MIT",
        "MIT-LICENSE",
        "mit-license.md",
        "COPYING3",
        "LICENSE.apache2",
    ]
    folders = [
        *(({name: mit}, "MIT") for name in common_names),
        ({"COPYING": gpl, "COPYING.LESSER": lgpl}, "LGPL-3.0"),
    ]
    folders += [
        ({name: mit}, None)
        for name in ("license.py", "check_license.sh", "driving-licence.txt")
    ]
    files = [
        (None, f"{n}/{name}", text)
        for n, (contents, _) in enumerate(folders)
        for name, text in contents.items()
    ]
    result_df = scan_licenses(
        table(
            FILES_SCHEMA, files + [(n, f"{n}/main.c", "") for n in range(len(folders))]
        )
    )
    assert_rows(
        result_df.filter("doc_id >= 0").select("doc_id", "license"),
        enumerate(name for _, name in folders),
    )


def test_empty_table(table):
    assert scan_licenses(table(FILES_SCHEMA, [])).isEmpty()
