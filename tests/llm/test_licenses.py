import random
import re

import pytest

from tablesmith.llm.licenses import compile_template, scan_licenses
from tests.llm.corpora import documents, prose
from tests.support import assert_rows, collect_rows

# A source file header and two license files. The copyright holder is fictitious.
BSD_HEADER = """
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice,
 *    this list of conditions and the following disclaimer.
 * -  Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
 *    following disclaimer in the documentation and/or other materials provided with the distribution.
 * 3. Neither the name of Kalo Rentu Ltd. nor the names of its contributors may be used to endorse or promote
 *    products derived from this software without specific prior written permission.
 *
 * THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
 * INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
 * DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
 * SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
 * SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
 * WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
 * OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
MIT_TEXT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
ISC_TEXT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND KALO RENTU LTD. DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL KALO RENTU LTD. BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""


def test_labels_license_notices_and_full_texts(spark):
    cases = [
        ("Released under the MIT License.", "mit"),
        (
            "Licensed under the Apache License, Version 2.0. All rights reserved.",
            "all-rights-reserved,apache-2",
        ),
        (
            "This work is licensed under the GNU General Public License, version 3.",
            "gpl-3",
        ),
        (
            "GNU Lesser General Public License as published by the Free Software Foundation; version 2.1",
            "lgpl-2.1",
        ),
        ("Licensed under CC BY-NC 4.0.", "cc-by-nc"),
        ("Licensed under CC BY 4.0.", "cc-by"),
        (BSD_HEADER, "bsd-3-clause"),
        (BSD_HEADER.replace("are permitted", "are not permitted"), ""),
        (BSD_HEADER.replace("Ltd.", "very " * 12), ""),
        ("They studied at MIT and lost their license.", ""),
    ]
    result_df = scan_licenses(
        documents(spark, [(n, text) for n, (text, _) in enumerate(cases)])
    )
    assert_rows(
        result_df.selectExpr("doc_id", "labels", "score > 0 AND score <= 1"),
        [(n, labels, bool(labels)) for n, (_, labels) in enumerate(cases)],
    )


def test_full_text_match_requires_disclaimer_directly_after_conditions(spark):
    bsd_2_clause = re.sub(r"3\. Neither.*permission\.", "", BSD_HEADER, flags=re.DOTALL)
    texts, cases = {
        "mit": MIT_TEXT,
        "isc": ISC_TEXT,
        "bsd-2-clause": bsd_2_clause,
        "bsd-3-clause": BSD_HEADER,
    }, []
    for label, text in texts.items():
        # Synthetic truncated and modified variants of each license.
        disclaimer_start = re.search("TH(E|IS) SOFTWARE IS PROVIDED", text).start()
        modified_text = f"{text[:disclaimer_start]} The Software shall be used for Good, not Evil. {text[disclaimer_start:]}"
        cases += [
            (text, label),
            (text[:disclaimer_start], ""),
            (text[:-60], ""),
            (modified_text, ""),
        ]
    result_df = scan_licenses(
        documents(spark, [(n, text) for n, (text, _) in enumerate(cases)])
    )
    assert_rows(
        result_df.select("doc_id", "labels"),
        [(n, labels) for n, (_, labels) in enumerate(cases)],
    )


def test_matches_base_phrases_in_edge_case_rows(spark):
    long_text = prose(random.Random(10), 100_000)
    rows = [
        (1, "cc by nc, CC-BY-NC;under the\nMIT license"),
        (2, f"{long_text} cc by nc"),
        (3, "cc by"),
    ]
    rows += [(4, "nc écc by nc"), (5, None), (6, ""), (6, ""), (None, "cc_by_nc")]
    assert_rows(
        scan_licenses(documents(spark, rows)).drop("labels", "score", "matches"),
        [
            (1, 10, 3, 0, 6, "cc-by-nc,mit"),
            (2, 100_003, 1, 100_000, 100_000, "cc-by-nc"),
            (3, 2, 0, None, None, ""),
            (4, 4, 0, None, None, ""),
            *((doc_id, 0, 0, None, None, "") for doc_id in (5, 6, 6)),
            (None, 3, 1, 0, 0, "cc-by-nc"),
        ],
    )
    assert_rows(scan_licenses(documents(spark, [])), [])


def test_automaton_matches_equivalent_regex(spark):
    template = "(a | b c) [c [a] b] <gap:1-2> (a a | [b] c)"
    pattern = r"(a|bc)(ca?b)?.{1,2}(aa|b?c)"
    rng = random.Random(11)
    texts = ["".join(rng.choices("abcd", k=rng.randint(0, 14))) for _ in range(300)]
    result_df = scan_licenses(
        documents(spark, enumerate(map(" ".join, texts))), [("x", template)], []
    )
    for n, matches in collect_rows(result_df.select("doc_id", "matches")):
        spans = [
            (a, b)
            for b in range(len(texts[n]) + 1)
            for a in range(b)
            if re.fullmatch(pattern, texts[n][a:b])
        ]
        maximal_spans = [
            (a, b) for a, b in spans if sum(c <= a and b <= d for c, d in spans) == 1
        ]
        assert [
            (match["first_word"], match["end_word"]) for match in matches
        ] == maximal_spans


@pytest.mark.parametrize(
    "template", ["a [b", "a b)", "(a | b]", "<holder:1-2> a", "[a]", ""]
)
def test_rejects_malformed_template(template):
    with pytest.raises(ValueError, match="template"):
        compile_template(template)
