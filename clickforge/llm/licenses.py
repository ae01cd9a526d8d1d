"""Licence detection by sentence rules.

Texts are cut into sentences and normalised to lower-case words. Known licence sentences
get an identifier for each part between colons and the like, all others none. A licence is found where a document's identifiers hold
one of its rules: identifiers that follow each other in order, with nothing known between.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickforge.llm.common import table, text_key

# Identifier of each known sentence, and the sentence.
SENTENCES = {
    "apache-line": "Licensed under the Apache License, Version 2.0",
    "apache-line-the": "Licensed under the Apache License, Version 2.0 (the \"License\")",
    "apache-comply": "you may not use this file except in compliance with the License",
    "apache-copy": "You may obtain a copy of the License at",
    "mit-line": "Released under the MIT License",
    "mit-line-licensed": "Licensed under the MIT License",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
                 "and associated documentation files (the \"Software\"), to deal in the Software without restriction, "
                 "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
                 "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
                 "subject to the following conditions:",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or "
                  "substantial portions of the Software",
    "gpl3-line": "This work is licensed under the GNU General Public License, version 3",
    "gpl-free": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation, either version 3 of the License, "
                "or (at your option) any later version",
    "cc-by-nc-line": "Licensed under CC BY-NC 4.0",
    "cc-by-line": "Licensed under CC BY 4.0",
    "cc-by-sa-line": "Licensed under CC BY-SA 4.0",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted "
                 "provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions "
                  "and the following disclaimer",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions "
                  "and the following disclaimer in the documentation and/or other materials provided with the distribution",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
                 "promote products derived from this software without specific prior written permission",
    "gpl2-free": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
                 "General Public License as published by the Free Software Foundation; either version 2 of the License, "
                 "or (at your option) any later version",
    "gpl2-only": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
                 "General Public License version 2 as published by the Free Software Foundation",
    "lgpl21-free": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
                   "Lesser General Public License as published by the Free Software Foundation; either version 2.1 of "
                   "the License, or (at your option) any later version",
    "agpl3-free": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                  "Affero General Public License as published by the Free Software Foundation, either version 3 of the "
                  "License, or (at your option) any later version",
    "mpl2-subject": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
                 "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "isc-grant-and": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is "
                     "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "0bsd-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
                  "hereby granted",
    "unlicense-free": "This is free and unencumbered software released into the public domain",
    "cc0-dedicated": "To the extent possible under law, the author(s) have dedicated all copyright and related and "
                     "neighboring rights to this software to the public domain worldwide",
    "boost-line": "Distributed under the Boost Software License, Version 1.0",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial "
                  "applications, and to alter it and redistribute it freely, subject to the following restrictions:",
}
# (licence, ordered identifiers). Where rules overlap, the longest one counts.
RULES = (
    ("Apache-2.0", ("apache-line",)), ("Apache-2.0", ("apache-line-the",)),
    ("Apache-2.0", ("apache-line-the", "apache-comply")),
    ("MIT", ("mit-line",)), ("MIT", ("mit-line-licensed",)), ("MIT", ("mit-grant", "mit-notice")),
    ("GPL-3.0-only", ("gpl3-line",)), ("GPL-3.0-or-later", ("gpl-free",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-line",)), ("CC-BY-4.0", ("cc-by-line",)), ("CC-BY-SA-4.0", ("cc-by-sa-line",)),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("GPL-2.0-or-later", ("gpl2-free",)), ("GPL-2.0-only", ("gpl2-only",)), ("LGPL-2.1-or-later", ("lgpl21-free",)),
    ("AGPL-3.0-or-later", ("agpl3-free",)), ("MPL-2.0", ("mpl2-subject",)), ("ISC", ("isc-grant",)), ("ISC", ("isc-grant-and",)),
    ("0BSD", ("0bsd-grant",)), ("Unlicense", ("unlicense-free",)), ("CC0-1.0", ("cc0-dedicated",)),
    ("BSL-1.0", ("boost-line",)), ("Zlib", ("zlib-grant",)),
)
# Every licence can also be named by a tag.
TAG = "SPDX-License-Identifier"
SENTENCES |= {f"tag-{name}": f"{TAG}: {name}" for name, _ in RULES}
RULES += tuple((name, (f"tag-{name}",)) for name in dict.fromkeys(name for name, _ in RULES))
_BLANK = r"[\s#/*;%!<>|'\-]*"  # spaces and comment signs, as lines start with


def normalised(sentence: Column) -> Column:
    """Lower-case words with single spaces; marks, comment signs and line ends are gone."""
    return F.trim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " "))


def find_licenses(docs: DataFrame, sentences: dict[str, str] | None = None, rules=RULES) -> DataFrame:
    """(doc_id, license, first_sentence, n_sentences): licences found in (doc_id, text).

    Sentences end at a full stop, colon, semicolon, exclamation or question mark before a
    space, at an empty line, or at the end of a line that holds a licence tag or that a capital letter follows. Comment
    signs at the start of a line count as spaces. Null and empty texts have no licence. Rows
    that repeat id and text are one document.
    """
    spark = docs.sparkSession
    sentences = sentences or SENTENCES
    # Both tables come from the constants above, which bounds what is collected and broadcast.
    pieces = (spark.createDataFrame(list(sentences.items()), "sid string, sentence string")
              .select("sid", F.posexplode(F.split("sentence", r"[.;:!?]\s+|[.:]$")).alias("n", "part"))
              .select("sid", "n", normalised(F.col("part")).alias("words")).where("words != ''").orderBy("sid", "n").collect())
    numbers: dict[str, int] = {}  # each part of a sentence has its own; equal parts share one
    parts: dict[str, list[int]] = {}
    for r in pieces:
        parts.setdefault(r.sid, []).append(numbers.setdefault(r.words, len(numbers)))
    known = spark.createDataFrame(list(numbers.items()), "words string, part int")
    cut = F.split("text", r"[.;:!?]+(?:\s+|$)|\n" + _BLANK + r"\n|\n(?=" + _BLANK + r"\p{Lu})|\n(?<=" + TAG + r":[^\n]{1,40}\n)")
    # A line may also wrap before a capital: each sentence is tried with the next one, too.
    tried = F.get(F.transform(F.array(F.transform(cut, normalised)), lambda c: F.transform(
        c, lambda x, i: F.when(x != "", F.array(x, F.trim(F.concat(x, F.lit(" "), F.get(c, i + 1))))))), F.lit(0))
    found = (docs.select("doc_id", text_key().alias("text_key"), F.posexplode(tried).alias("pos", "pair"))
             .select("doc_id", "text_key", "pos", F.explode("pair").alias("words"))
             .join(F.broadcast(known), "words").select("doc_id", "text_key", "pos", "part").distinct())
    chain = F.array_sort(F.collect_list(F.struct("pos", "part")))
    chains = found.groupBy("doc_id", "text_key").agg(chain.alias("chain"))
    wanted = spark.createDataFrame([(n, lic, [part for sid in ids for part in parts[sid]])
                                    for n, (lic, ids) in enumerate(rules) if all(sid in parts for sid in ids)],
                                   "rule int, license string, ids array<int>")
    starts = F.filter(F.sequence(F.lit(1), F.size("chain")), lambda i: F.slice("chain.part", i, F.size("ids")) == F.col("ids"))
    hits = (chains.join(F.broadcast(wanted), F.arrays_overlap("chain.part", "ids"))
            .select("doc_id", "text_key", "chain", "license", F.size("ids").alias("n"), F.explode(starts).alias("at")))
    covered = F.exists("hits", lambda o: (o.n > F.col("h.n")) & (o["at"] <= F.col("h.at"))
                       & (o["at"] + o.n >= F.col("h.at") + F.col("h.n")))
    return (hits.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct(
                "license", "n", "at", F.get("chain.pos", F.col("at") - 1).alias("pos"))).alias("hits"))
            .withColumn("h", F.explode("hits")).where(~covered)
            .select("doc_id", F.col("h.license").alias("license"), F.col("h.pos").alias("first_sentence"),
                    F.col("h.n").alias("n_sentences")))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents."""
    return find_licenses(table(spark, folder, "documents"))
