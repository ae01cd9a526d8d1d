"""Each licence is found by its notice, as files wrap it, and not by one that differs in a word."""

from __future__ import annotations

from clickforge.llm import licenses

GNU = """This {what} is free software{a} you can redistribute it and/or
modify it under the terms of the GNU {kind}General Public
License as published by the Free Software Foundation{b} either
version {version} of the License, or (at your option) any later version."""
FEE = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted"""
# licence: (notice, words in it, words that make it another text)
NOTICES = {
    "GPL-2.0-or-later": (GNU.format(what="program", a=";", b=";", kind="", version="2"), "version 2", "version 5"),
    "GPL-2.0-only": ("This program is free software; you can redistribute it and/or modify it\nunder the terms of the GNU General Public License "
                     "version 2 as\npublished by the Free Software Foundation.", "version 2", "version 5"),
    "LGPL-2.1-or-later": (GNU.format(what="library", a=";", b=";", kind="Lesser ", version="2.1"), "2.1", "2.2"),
    "AGPL-3.0-or-later": (GNU.format(what="program", a=":", b=",", kind="Affero ", version="3"), "Affero", "Other"),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not "
                "distributed with this\nfile, You can obtain one at http://mozilla.org/MPL/2.0/.", "v. 2.0", "v. 1.0"),
    "ISC": (FEE + ", provided that the above\ncopyright notice and this permission notice appear in all copies.", "all copies", "no copies"),
    "0BSD": (FEE + ".", "without fee", "without tea"),
    "Unlicense": ("This is free and unencumbered software released into the public domain.", "public", "private"),
    "CC0-1.0": ("To the extent possible under law, the author(s) have dedicated all copyright\nand related and neighboring rights to this "
                "software to the public domain worldwide.", "all copyright", "no copyright"),
    "BSL-1.0": ("Distributed under the Boost Software License, Version 1.0.\n(See accompanying file LICENSE_1_0.txt)", "1.0.", "1.1."),
    "Zlib": ("Permission is granted to anyone to use this software for any purpose,\nincluding commercial applications, and to alter it and "
             "redistribute it\nfreely, subject to the following restrictions:\n\n1. The origin", "anyone", "nobody"),
}


def find(spark, texts):
    found = licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    return sorted((r.doc_id, r.license) for r in found)


def test_notices_and_near_misses(spark):
    comments = ["\n".join(f"# {line}".rstrip() for line in notice.split("\n")) for notice, _, _ in NOTICES.values()]
    assert find(spark, [n for n, _, _ in NOTICES.values()]) == find(spark, comments) == list(enumerate(NOTICES))
    assert all(old in notice for notice, old, _ in NOTICES.values())
    assert find(spark, [notice.replace(old, new) for notice, old, new in NOTICES.values()]) == []


def test_tags(spark):
    names = list(dict.fromkeys(name for name, _ in licenses.RULES))
    assert find(spark, [f"/* {licenses.TAG}: {name} */\n#include <a.h>\nint a;" for name in names]) == list(enumerate(names))
    assert find(spark, [f"{licenses.TAG}: Other-1.0\n", "MIT", "x" * 100_000 + f"\n\n// {licenses.TAG}: MIT\nint a;", None, ""]) == [(2, "MIT")]
