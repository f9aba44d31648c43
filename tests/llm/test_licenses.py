"""Licence notices are recognised by their sentences, and other talk of licences is not."""

from __future__ import annotations

from deskpulse.llm.licenses import find_licenses
from tests.llm.rows import DOCS, odd_documents

NOTICES = {
    "Released under the MIT License.": (["MIT"], True),
    "Intro.\nLicensed under the Apache License, Version 2.0.\nMore text": (["Apache-2.0"], True),
    "This work is licensed under the GNU General Public License, version 3.": (["GPL-3.0"], False),
    "Licensed under CC BY-NC 4.0. Released under the MIT license!": (["CC-BY-NC-4.0", "MIT"], False),
    "Licensed under CC-BY 4.0": (["CC-BY-4.0"], True),
    "My driving licence was released under the bed.": ([], None),
    "Not licensed under CC BY 4.0 at all": ([], None),
    "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.": ([], None),
}


def test_notices(spark):
    docs = spark.createDataFrame([(text, "theirs") for text in NOTICES], "text string, licenses string")
    for row in find_licenses(docs, "text").collect():
        assert (row.licenses, row.permissive) == NOTICES[row.text], row.text


def test_rules_need_their_sentences_in_order(spark):
    grant = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
             'documentation files (the "Software"), to deal in the Software without restriction. ')
    notice = ("The above copyright notice and this permission notice shall be included in all copies or substantial portions of the "
              "Software. ")
    docs = spark.createDataFrame([(1, grant + notice), (2, notice + grant), (3, grant + "Licensed under CC BY 4.0. " + notice)], "id int, text string")
    assert {r.id: r.licenses for r in find_licenses(docs, "text").collect()} == {1: ["MIT"], 2: [], 3: ["CC-BY-4.0"]}


def test_odd_rows(spark):
    rows = odd_documents()
    found = find_licenses(spark.createDataFrame(rows, DOCS), "text").collect()
    assert len(found) == len(rows) and all(r.licenses == [] and r.permissive is None for r in found)
    assert find_licenses(spark.createDataFrame([], DOCS), "text").collect() == []


MIT = """MIT License

Copyright (c) 2020 A. Writer
Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
"""
APACHE = """# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
#
#     http://www.apache.org/licenses/LICENSE-2.0
"""
GNU = """    This program is free software{0} you can redistribute it and/or modify
    it under the terms of the GNU {1}General Public License as published by
    the Free Software Foundation{2} either version 3 of the License, or
    (at your option) any later version.

    This program is distributed in the hope that it will be useful,
    but WITHOUT ANY WARRANTY; without even the implied warranty of
    MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
    GNU {1}General Public License for more details.

    You should have received a copy of the GNU {1}General Public License
    along with this program.  If not, see <https://www.gnu.org/licenses/>.
"""
BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions
are met:
1. Redistributions of source code must retain the above copyright
   notice, this list of conditions and the following disclaimer.
"""


def test_published_texts_with_wrapped_lines(spark):
    texts = [
        (MIT, ["MIT"]), (APACHE, ["Apache-2.0"]), (BSD, ["BSD"]), (GNU.format(":", "", ","), ["GPL-3.0"]), (GNU.format(";", "", ";"), ["GPL-3.0"]),
        (GNU.format(":", "Lesser ", ","), ["LGPL-3.0"]), (GNU.format(":", "Affero ", ","), ["AGPL-3.0"]),
        ("GNU LESSER GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n\n Copyright (C) 2007", ["LGPL-3.0"]),
        ("A title\nLicensed under CC BY 4.0\nMore text", ["CC-BY-4.0"]), ("This text is not\nlicensed under CC BY 4.0.", []),
    ]
    texts += [(text.replace("\n", "\r\n"), names) for text, names in texts]
    found = find_licenses(spark.createDataFrame(texts, "text string, expected array<string>"), "text").collect()
    assert [(r.text, r.licenses) for r in found] == texts


ZLIB = """This software is provided 'as-is', without any express or implied
warranty. In no event will the authors be held liable for any damages
arising from the use of this software.

Permission is granted to anyone to use this software for any purpose,
including commercial applications, and to alter it and redistribute it
freely, subject to the following restrictions:
"""


def test_common_notices_with_versions(spark):
    texts = [
        ("This project is licensed under the MIT License.", ["MIT"]),
        ("// SPDX-License-Identifier: MIT\nimport os", ["MIT"]),
        ("/* SPDX-License-Identifier: GPL-2.0-or-later */", ["GPL-2.0"]),
        ("# SPDX-License-Identifier: BSD-3-Clause\n", ["BSD"]),
        (GNU.format(";", "", ";").replace("version 3", "version 2"), ["GPL-2.0"]),
        ("Licensed under the GNU GPL version 2. Released under the GNU Lesser General Public License 2.1.", ["GPL-2.0", "LGPL-2.1"]),
        ("CC0 1.0 Universal\n\nStatement of Purpose", ["CC0-1.0"]),
        ("Distributed under the Boost Software License, Version 1.0. (See accompanying file)", ["BSL-1.0"]),
        ("Boost Software License - Version 1.0 - August 17th, 2003\n\nText", ["BSL-1.0"]),
        ("This is free and unencumbered software released into the public domain.\n\nAnyone", ["Unlicense"]),
        (ZLIB, ["Zlib"]), (ZLIB.split("\n\n")[0], []),
        ("Eclipse Public License - v 2.0\n\n THE ACCOMPANYING PROGRAM", ["EPL-2.0"]),
        ("This program and the accompanying materials are made\navailable under the terms of the Eclipse Public License 2.0\n"
         "which is available at https://www.eclipse.org/legal/epl-2.0/\n", ["EPL-2.0"]),
        ("The meeting room is available under the stairs.", []), ("It is not licensed under the MIT License.", []),
    ]
    found = find_licenses(spark.createDataFrame(texts, "text string, expected array<string>"), "text").collect()
    assert [(r.text, r.licenses) for r in found] == texts


def test_notices_without_the_word_licence(spark):
    texts = [
        ("Released under the GPL 3.0.", ["GPL-3.0"], ["gpl-named"]), ("It rains.\nDistributed under MIT\n", ["MIT"], ["mit-named"]),
        ("This software is provided 'as is', without any express or implied warranty.", [], ["zlib-warranty"]),
    ]
    found = find_licenses(spark.createDataFrame(texts, "text string, licences array<string>, sentences array<string>"), "text").collect()
    assert [(r.text, r.licenses, r.license_sentences) for r in found] == texts


def test_spdx_lines_that_join_licences(spark):
    texts = [
        ("// SPDX-License-Identifier: MIT OR Apache-2.0\nimport os", ["Apache-2.0", "MIT"]),
        ("/* SPDX-License-Identifier: (GPL-2.0-or-later WITH Classpath-exception-2.0) AND BSD-3-Clause */", ["BSD", "GPL-2.0"]),
        ("# SPDX-License-Identifier: NotKnown OR " + "NotKnownEither OR " * 6 + "Zlib\nand more or less text", ["Zlib"]),
        ("SPDX-License-Identifier: ISC\nNot under MIT or Zlib and so on", ["ISC"]),
    ]
    found = find_licenses(spark.createDataFrame(texts, "text string, expected array<string>"), "text").collect()
    assert [(r.text, r.licenses) for r in found] == texts
