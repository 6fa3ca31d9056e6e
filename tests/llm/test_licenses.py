import textwrap

from cartload.llm.licenses import SENTENCES, find_licenses, license_report


def test_stated_licenses_are_found(spark, tables):
    rows = license_report(spark, tables).join(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text"), "doc_id")
    stated = {
        "Released under the MIT License.": "MIT",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "All rights reserved.": "All-rights-reserved",
    }
    rows = rows.collect()
    assert any(r["licenses"] for r in rows)
    for r in rows:
        assert sorted(r["licenses"]) == sorted(name for line, name in stated.items() if line in (r["text"] or ""))


def test_sequences_and_odd_rows(spark, no_documents):
    def text(*names: str, join: str = "\n") -> str:
        return join.join(SENTENCES[n] for n in names)

    mit = text("mit-grant", "mit-notice", "mit-warranty")
    wrapped = mit.replace(" of ", "\nof ").replace("THE SOFTWARE", "\nTHE  SOFTWARE")
    cases = [
        (None, [], 0), ("", [], 0), ("no word of it", [], 0), (wrapped, ["MIT"], 0), (mit + "\n" + mit, ["MIT"], 0),
        ("Some code\n" + text("bsd-grant", "bsd-source", "bsd-binary", "bsd-names", join=" ") + "\nthe end", ["BSD-3-Clause"], 0),
        (text("bsd-grant", "bsd-source", "bsd-binary", "released-mit"), ["BSD-2-Clause", "MIT"], 0),
        (text("gpl-3-later", "gpl-warranty"), ["GPL-3.0-or-later"], 0), (text("apache-2-header"), ["Apache-2.0"], 0),
        ("This licence is my own. " * 2, [], 2), (text("mit-notice"), [], 0), ("word. " * 60_000 + text("cc0"), ["CC0-1.0"], 0),
    ]
    docs = spark.createDataFrame([(i, c[0], "n") for i, c in enumerate(cases)], "doc_id int, text string, name string")
    found = sorted(find_licenses(docs).collect(), key=lambda r: r["doc_id"])
    assert [(sorted(r["licenses"]), r["n_unknown"]) for r in found] == [(c[1], c[2]) for c in cases]
    assert find_licenses(no_documents).count() == 0


def test_headers_in_source_comments(spark):
    apache = [SENTENCES["apache-2-header"] + " " + SENTENCES["apache-2-at"], "", "    http://www.apache.org/licenses/LICENSE-2.0", "",
              SENTENCES["apache-2-warranty"] + " " + SENTENCES["apache-2-details"]]
    headers = {
        "MIT": [SENTENCES["mit-grant"], "", SENTENCES["mit-notice"], "", SENTENCES["mit-warranty"]],
        "Apache-2.0": apache,
        "BSD-3-Clause": [SENTENCES["bsd-grant"], "", *(f"{i}. {SENTENCES[n]}" for i, n in enumerate(["bsd-source", "bsd-binary", "bsd-names"], 1))],
        "GPL-3.0-or-later": [SENTENCES["gpl-3-later"], "", SENTENCES["gpl-warranty"] + "  " + SENTENCES["gpl-details"]],
        "LGPL-2.1-or-later": [SENTENCES["lgpl-2.1-later"], "", SENTENCES["lgpl-warranty"] + " " + SENTENCES["lgpl-details"]],
        "AGPL-3.0-or-later": [SENTENCES["agpl-3-later"], SENTENCES["agpl-copy"]],
        "ISC": [SENTENCES["isc-grant"]],
        "Unlicense": [SENTENCES["unlicense"]],
    }
    rows = []
    for name, parts in headers.items():
        for width in (50, 63, 76):
            lines = ["Copyright (c) 2020 Some Body", *(line for part in parts for line in textwrap.wrap(part, width) or [""])]
            for first, mark, last in [("/*", " * ", " */"), ("/**", "* ", "*/"), ("x", " * ", "y"), ("#!x", "# ", ""), ("", "// ", "x = 1"), ("", "", "")]:
                rows.append((name, "\n".join([first, *((mark + line).rstrip() for line in lines), last])))
    found = find_licenses(spark.createDataFrame(rows, "name string, text string")).collect()
    assert [(r["name"], r["text"]) for r in found if r["licenses"] != [r["name"]] or r["n_unknown"]] == []


def test_short_notices(spark):
    notices = {
        "// SPDX-License-Identifier: MIT\nint main() {}": ["MIT"],
        "# SPDX-License-Identifier: GPL-2.0-or-later": ["GPL-2.0-or-later"],
        "This project is licensed under the MIT License - see the [LICENSE](LICENSE) file for details.": ["MIT"],
        "This project is licensed under the MIT License - see the LICENSE file for details.": ["MIT"],
        "Read on. Licensed under the Apache License 2.0.": ["Apache-2.0"],
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": ["CC-BY-SA-4.0"],
        "Copyright (c) 2020, Some Body. All rights reserved.\n\n" + " ".join(
            SENTENCES[n] for n in ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")
        ): ["BSD-3-Clause"],
        "Copyright 2020. All rights reserved.": ["All-rights-reserved"],
    }
    docs = spark.createDataFrame([(t, "mine", 7) for t in notices], "text string, license_entries string, Licenses int")
    found = find_licenses(docs).collect()
    assert {r["text"]: r["licenses"] for r in found} == notices
    assert {r["license_entries"] for r in found} == {"mine"}
