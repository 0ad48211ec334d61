"""Known licences in changed spelling. Names in copyright lines are made up."""

import re
import textwrap

from strata.llm.known_licences import KNOWN_LICENCES
from strata.llm.licences import with_licences


def test_variants_of_known_texts(documents):
    texts = dict(reversed(KNOWN_LICENCES))
    mit, zlib = texts["MIT"], texts["Zlib"]
    rows = [
        (1, mit), (2, "Copyright (c) 2020 Ann Example\n\n" + mit.upper().replace(",", " ,")), (3, zlib.replace("acknowledgment", "acknowledgement").replace("\n", "  ")),
        (4, "Some text.\n * Licensed under the Apache Licence, version 2.0\nMore text. Released under the MIT License."), (5, mit + " And one more word."),
        (6, None), (7, ""), (8, "© 2021 Bo Example"), (1, mit), (None, "Released under the MIT licence"), (9, "word " * 100_000),
    ]
    got = {r.doc_id: (r.licence, r.notices) for r in with_licences(documents(rows)).collect()}
    assert got[1][0] == got[2][0] == "MIT" and got[3][0] == "Zlib"
    assert got[4] == (None, ["Apache-2.0"]) and got[5][0] is None
    assert got[6] == got[7] == got[8] == got[9] == (None, [])
    assert got[None] == ("MIT", ["MIT"])


def wrapped(text, width):
    """The text with its paragraphs wrapped anew; copyright notices keep lines of their own."""
    notice = re.compile(r"(?i)\W*(copyright (\(c\)|\[yyyy)|all rights reserved)")
    out = []
    for paragraph in re.split(r"\n\s*\n", text):
        lines = paragraph.split("\n")
        kept = [x for x in lines if notice.match(x)]
        out.append("\n".join([*kept, textwrap.fill(" ".join(x.strip() for x in lines if x not in kept), width, break_long_words=False, break_on_hyphens=False)]))
    return "\n\n".join(out)


def test_licences_in_other_wraps(documents):
    rows, names = [], {}
    for name, text in KNOWN_LICENCES:
        if len(text) > 600:
            for new in (text, *(wrapped(text, width) for width in (60, 72, 79, 80))):
                names[len(rows)] = name
                rows.append((len(rows), new))
    got = {r.doc_id: r.licence for r in with_licences(documents(rows)).collect()}
    assert {(i, names[i], got[i]) for i in names if got[i] != names[i]} == set()
    assert {"MIT", "ISC", "Zlib", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-3.0-only", "LGPL-2.1-only", "MPL-2.0", "CC0-1.0"} <= set(names.values())


def test_common_headings_and_notices(documents):
    texts = dict(reversed(KNOWN_LICENCES))
    heads = ["The MIT License (MIT)\n\n", "MIT License\n\nCopyright (c) 2020 Ann Example\n\n", "Copyright Ann Example and contributors\n\n",
             "The MIT License\n\nCopyright (c) 2020 Ann Example\nand Bo Example, https://example.org\n\n", "# MIT License\n\n(c) Ann Example\n\n"]
    rows = [(i, head + texts["MIT"]) for i, head in enumerate(heads)] + [(10, heads[1] + "Something else."), (11, "A title\n\n" + texts["MIT"]), (12, "ISC License\n\nCopyright Ann Example\n\n" + texts["ISC"])]
    got = {r.doc_id: r.licence for r in with_licences(documents(rows)).collect()}
    assert got == dict.fromkeys(range(len(heads)), "MIT") | {10: None, 11: None, 12: "ISC"}


def test_bsd_with_another_holder(documents):
    text = dict(reversed(KNOWN_LICENCES))["BSD-3-Clause"]
    other = text.replace("the University", "Example Ltd").replace("THE REGENTS AND CONTRIBUTORS", "THE COPYRIGHT HOLDERS AND CONTRIBUTORS")
    assert other != text
    assert [r.licence for r in with_licences(documents([(1, "Copyright 2020 Ann Example\n" + other)])).collect()] == ["BSD-3-Clause"]


def test_empty_table_and_clashing_columns(documents):
    docs = documents([]).withColumnRenamed("lang", "licence").withColumnRenamed("source", "digest")
    assert with_licences(docs).columns == ["doc_id", "text", "digest", "n_chars", "licence", "notices"]
    assert with_licences(docs).count() == 0
