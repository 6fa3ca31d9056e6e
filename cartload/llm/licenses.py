"""Licence scans by recognising sentences.

Comment marks at line starts are taken off, as licences often stand in source
code. Texts are cut into sentences, each sentence is normalised and looked up in a
table of sentences known from licences. What remains of a document is the
sequence of its known sentences' names. Ordered rules then read that sequence:
each names a licence and the sentences it consists of. A rule takes what it
matches out of the sequence, so a later, more general rule cannot claim it
again. "All rights reserved" only counts where no licence is found, as it often
stands beside the copyright line of one. All of it is column expressions in one pass over the texts, without a
shuffle.

Defined results: null and empty texts have no licence. A sentence that speaks
of a licence but is not in the table is counted in ``n_unknown``. A licence
found repeatedly is listed once. Columns that have the names of new ones are
replaced; all others are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartload.llm.rows import unused_name

# Names and texts of known licence sentences, without case, punctuation and white space differences.
SENTENCES = {
    "released-mit": "Released under the MIT License.",
    "licensed-mit": "Licensed under the MIT License.",
    "terms-mit": "This project is licensed under the terms of the MIT license.",
    "mit-grant": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and '
    'associated documentation files (the "Software"), to deal in the Software without restriction, including without '
    "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
    "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial "
    "portions of the Software.",
    "mit-warranty": 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT '
    "NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.",
    "licensed-apache-2": "Licensed under the Apache License, Version 2.0.",
    "apache-2-copy": "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "apache-2-copy-https": "You may obtain a copy of the License at https://www.apache.org/licenses/LICENSE-2.0",
    "apache-2-warranty": 'Unless required by applicable law or agreed to in writing, software distributed under the License is '
    'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    "apache-2-details": "See the License for the specific language governing permissions and limitations under the License.",
    "apache-2-at": "You may obtain a copy of the License at",
    "apache-2-url": "http://www.apache.org/licenses/LICENSE-2.0",
    "apache-2-url-https": "https://www.apache.org/licenses/LICENSE-2.0",
    "apache-2-header": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
    "compliance with the License.",
    "licensed-gpl-3": "This work is licensed under the GNU General Public License, version 3.",
    "licensed-gpl-2": "This work is licensed under the GNU General Public License, version 2.",
    "gpl-3-later": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
    "General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
    "option) any later version.",
    "gpl-2-later": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
    "General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
    "option) any later version.",
    "gpl-warranty": "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without "
    "even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.",
    "gpl-details": "See the GNU General Public License for more details.",
    "gpl-copy": "You should have received a copy of the GNU General Public License along with this program.",
    "licensed-lgpl-3": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "licensed-lgpl-2.1": "This work is licensed under the GNU Lesser General Public License, version 2.1.",
    "lgpl-3-later": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
    "Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at "
    "your option) any later version.",
    "lgpl-3-later-library": "This library is free software: you can redistribute it and/or modify it under the terms of the "
    "GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at "
    "your option) any later version.",
    "lgpl-2.1-later": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
    "Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at "
    "your option) any later version.",
    "lgpl-warranty": "This library is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even "
    "the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.",
    "lgpl-details": "See the GNU Lesser General Public License for more details.",
    "lgpl-copy": "You should have received a copy of the GNU Lesser General Public License along with this program.",
    "licensed-agpl-3": "This work is licensed under the GNU Affero General Public License, version 3.",
    "agpl-3-later": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
    "Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at "
    "your option) any later version.",
    "agpl-details": "See the GNU Affero General Public License for more details.",
    "agpl-copy": "You should have received a copy of the GNU Affero General Public License along with this program.",
    "licensed-isc": "Licensed under the ISC License.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
    "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "isc-grant-and": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is "
    "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "released-unlicense": "Released under the Unlicense.",
    "unlicense": "This is free and unencumbered software released into the public domain.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
    "that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
    "the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
    "promote products derived from this software without specific prior written permission.",
    "mpl-2": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "cc-by": "Licensed under CC BY 4.0.",
    "cc-by-sa": "Licensed under CC BY-SA 4.0.",
    "cc-by-nc": "Licensed under CC BY-NC 4.0.",
    "cc-by-nd": "Licensed under CC BY-ND 4.0.",
    "cc0": "To the extent possible under law, the author has waived all copyright and related or neighboring rights to "
    "this work.",
    "all-rights": "All rights reserved.",
}
# Licences and the sentences that stand for them, the most specific first.
RULES = (
    ("MIT", ("mit-grant", "mit-notice", "mit-warranty")),
    ("MIT", ("mit-grant", "mit-notice")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("GPL-3.0-or-later", ("gpl-3-later", "gpl-warranty")),
    ("GPL-2.0-or-later", ("gpl-2-later", "gpl-warranty")),
    ("GPL-3.0-or-later", ("gpl-3-later",)),
    ("GPL-2.0-or-later", ("gpl-2-later",)),
    ("MIT", ("released-mit",)),
    ("MIT", ("licensed-mit",)),
    ("MIT", ("terms-mit",)),
    ("Apache-2.0", ("licensed-apache-2",)),
    ("Apache-2.0", ("apache-2-header",)),
    ("GPL-3.0-only", ("licensed-gpl-3",)),
    ("GPL-2.0-only", ("licensed-gpl-2",)),
    ("LGPL-3.0-or-later", ("lgpl-3-later",)),
    ("LGPL-3.0-or-later", ("lgpl-3-later-library",)),
    ("LGPL-2.1-or-later", ("lgpl-2.1-later",)),
    ("LGPL-3.0-only", ("licensed-lgpl-3",)),
    ("LGPL-2.1-only", ("licensed-lgpl-2.1",)),
    ("AGPL-3.0-or-later", ("agpl-3-later",)),
    ("AGPL-3.0-only", ("licensed-agpl-3",)),
    ("ISC", ("isc-grant",)),
    ("ISC", ("isc-grant-and",)),
    ("ISC", ("licensed-isc",)),
    ("Unlicense", ("unlicense",)),
    ("Unlicense", ("released-unlicense",)),
    ("MPL-2.0", ("mpl-2",)),
    ("CC-BY-4.0", ("cc-by",)),
    ("CC-BY-SA-4.0", ("cc-by-sa",)),
    ("CC-BY-NC-4.0", ("cc-by-nc",)),
    ("CC-BY-ND-4.0", ("cc-by-nd",)),
    ("CC0-1.0", ("cc0",)),
    ("All-rights-reserved", ("all-rights",)),
)
# Short notices that name a licence, for the names that licences go by.
NOTICES = (
    "Licensed under the {}.", "Released under the {}.", "Distributed under the {}.", "Available under the {}.",
    "This project is licensed under the {}.", "This work is licensed under a {}.", "This work is licensed under the {}.",
    "This software is licensed under the {}.",
    "This project is licensed under the {} - see the LICENSE file for details.",
    "This project is licensed under the {} - see the LICENSE.md file for details.",
    "This project is licensed under the {} - see the [LICENSE](LICENSE) file for details.",
    "This project is licensed under the {} - see the [LICENSE.md](LICENSE.md) file for details.",
)
LICENSE_NAMES = {
    "MIT License": "MIT",
    "Apache License 2.0": "Apache-2.0",
    "Apache License, Version 2.0": "Apache-2.0",
    "Apache 2.0 License": "Apache-2.0",
    "BSD 3-Clause License": "BSD-3-Clause",
    "BSD 2-Clause License": "BSD-2-Clause",
    "GNU General Public License v3.0": "GPL-3.0-only",
    "GNU General Public License v2.0": "GPL-2.0-only",
    "GNU Lesser General Public License v3.0": "LGPL-3.0-only",
    "GNU Affero General Public License v3.0": "AGPL-3.0-only",
    "Mozilla Public License 2.0": "MPL-2.0",
    "ISC License": "ISC",
    "Creative Commons Attribution 4.0 International License": "CC-BY-4.0",
    "Creative Commons Attribution-ShareAlike 4.0 International License": "CC-BY-SA-4.0",
    "Creative Commons Attribution-NonCommercial 4.0 International License": "CC-BY-NC-4.0",
    "Creative Commons Attribution-NoDerivatives 4.0 International License": "CC-BY-ND-4.0",
}
ALL_RIGHTS = "All-rights-reserved"


def _named_licenses() -> dict[str, str]:
    """Sentences that name a licence or its SPDX identifier, under names that tell the licence."""
    named = {f"SPDX-License-Identifier: {name}": name for name, _ in RULES if name != ALL_RIGHTS}
    named |= {notice.format(name): spdx for name, spdx in LICENSE_NAMES.items() for notice in NOTICES}
    return {sentence: f"names-{spdx}" for sentence, spdx in named.items()}


# A star at the very start of a line is a list item, unless the text has block comments.
_COMMENT_MARK = r"(?m)^(?:[ \t]+\*+(?!\S)|[ \t]*(?:/\*+|//+|#+|;+|%+|<!--|--(?=\s)))"
_BLOCK_COMMENT_MARK = r"(?m)^[ \t]*(?:\*+(?!\S)|/\*+|//+|#+|;+|%+|<!--|--(?=\s))"
# A sentence ends after its mark, after a colon before a capital, and at a line break before a capital or a list item.
# An SPDX line is a sentence. A line that ends in one of these words goes on in the next, whatever that starts with.
_GOES_ON = (
    r"\b(?:the|an?|of|to|and|or|in|by|under|with|this|the (?:MIT|Apache|GNU|ISC|Mozilla)|Free|Free Software|"
    r"Lesser|Affero|General|Public|Source|Source Code)"
)
_SENTENCE_END = (
    r"(?<=[.!?])\s+(?!\d)|(?<=:)\s+(?=[A-Z][a-z])|\n\s*(?=\d+[.)]\s|[*-]\s)|\n\s*\n"
    rf"|\n(?<!{_GOES_ON}[ \t\r]{{0,2}}\n)\s*(?=[A-Z][a-z])"
    r"|\n(?<=SPDX-License-Identifier:[^\n]{1,60}\n)"
)


def normalised(sentence: F.Column) -> F.Column:
    """A sentence in lower case, with one space for everything but letters, digits and inner points."""
    return F.trim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}.]+|\.(?!\p{N})", " "))


def _squeezed(text: F.Column) -> F.Column:
    return F.regexp_replace(text, " {2,}", " ")


def find_licenses(
    docs: DataFrame,
    text: str = "text",
    sentences: dict[str, str] = SENTENCES,
    rules: tuple[tuple[str, tuple[str, ...]], ...] = RULES,
) -> DataFrame:
    """Every row with its licences, the known licence sentences in order, and how many are unknown."""
    spark, work = docs.sparkSession, unused_name(docs, "license_entries")
    notices = {} if sentences is not SENTENCES else _named_licenses()
    if notices:
        rules = (*rules, *((name.removeprefix("names-"), (name,)) for name in sorted(set(notices.values()))))
    lines = spark.createDataFrame(
        [*((name, sentence) for sentence, name in notices.items()), *sentences.items()], "name string, sentence string"
    )
    known = {r["key"]: r["name"] for r in lines.select("name", _squeezed(normalised(F.col("sentence"))).alias("key")).collect()}
    table = F.create_map(*(F.lit(x) for item in known.items() for x in item))
    plain = F.coalesce(F.col(text), F.lit(""))
    plain = F.when(plain.contains("/*"), F.regexp_replace(plain, _BLOCK_COMMENT_MARK, "")).otherwise(
        F.regexp_replace(plain, _COMMENT_MARK, "")
    )
    # Only sentences with one of these words can be in the table or count as unknown.
    spoken = F.filter(
        F.split(plain, _SENTENCE_END),
        lambda s: s.rlike(r"(?i)licen[sc]e|permission|warrant|redistribut|copyright|rights|distributed|subject to|unencumbered"),
    )
    keys = F.transform(spoken, lambda s: _squeezed(normalised(s)))
    entries = F.transform(keys, lambda k: F.struct(k.alias("key"), F.try_element_at(table, k).alias("name")))
    ordered = F.array(*(
        F.struct(F.lit(name).alias("license"), F.lit("".join(f"<{s}>" for s in parts)).alias("parts"))
        for name, parts in rules
    ))
    start = F.struct(F.array_join(F.transform("license_sentences", lambda s: F.concat(F.lit("<"), s, F.lit(">"))), "").alias("rest"),
                     F.array().cast("array<string>").alias("found"))
    read = F.aggregate(
        ordered,
        start,
        lambda acc, rule: F.when(
            F.contains(acc["rest"], rule["parts"]),
            F.struct(
                F.replace(acc["rest"], rule["parts"], F.lit("|")).alias("rest"),
                F.array_union(acc["found"], F.array(rule["license"])).alias("found"),
            ),
        ).otherwise(acc),
        lambda acc: F.when(F.size(acc["found"]) > 1, F.array_remove(acc["found"], ALL_RIGHTS)).otherwise(acc["found"]),
    )
    unnamed = F.filter(F.col(work), lambda e: e["name"].isNull() & e["key"].rlike("licen[sc]e"))
    return (
        docs.drop("license_sentences", "n_unknown", "licenses")
        .withColumn(work, entries)
        .withColumn("license_sentences", F.filter(F.transform(work, lambda e: e["name"]), lambda n: n.isNotNull()))
        .withColumn("n_unknown", F.size(unnamed))
        .withColumn("licenses", F.when(F.size("license_sentences") > 0, read).otherwise(F.array().cast("array<string>")))
        .drop(work)
    )


def license_report(spark: SparkSession, tables: str) -> DataFrame:
    """Licences that the documents state, with the sentences that say so."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return find_licenses(docs).select("doc_id", "licenses", "license_sentences", "n_unknown")
