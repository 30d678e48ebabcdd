"""Licence notices must be found however they are wrapped, and only there."""

import textwrap

import pytest

from nightload.llm import licences

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation
files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge,
publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so,
subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."""
GPL = """                    GNU GENERAL PUBLIC LICENSE
                       Version 3, 29 June 2007

 Everyone is permitted to copy and distribute verbatim copies of this license document, but changing it is not allowed."""
LESSER = """This library is free software; you can redistribute it and/or
modify it under the terms of the GNU Lesser General Public
License as published by the Free Software Foundation; either
version 2.1 of the License, or (at your option) any later version."""
APACHE = """                                 Apache License
                           Version 2.0, January 2004
                        http://www.apache.org/licenses/

   TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION"""
BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions
are met:
3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission."""


@pytest.fixture(scope="module")
def found(spark):
    comment = "\n".join(f" * {line}" for line in textwrap.wrap(MIT.split("\n\n")[0], 50))
    texts = {
        1: f"MIT License\n\nCopyright (c) 2020 Made Up\n\n{MIT}",
        2: f"/*\n * Copyright 2020 Made Up. All rights reserved.\n{comment}\n */\nint main() {{}}",
        3: "Some words before it. " + " ".join(MIT.split()) + " And some after it.",
        4: GPL,
        5: LESSER,
        6: APACHE,
        7: BSD,
        8: "\n".join(["All rights reserved."] * 3000),
        9: "The library is free to all. You may use the software of this house without a licence.\nPermission\nto use\nthe",
        10: None,
        11: "",
        12: "all rights reserved " * 200,
    }
    rows = [*texts.items(), (4, GPL), (None, GPL), (None, LESSER)]
    result = {}
    for r in licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        result.setdefault(r.doc_id, []).append((r.line, r.licence))
    return {k: sorted(v) for k, v in result.items()}


def test_full_texts_however_wrapped(found):
    assert found[1] == [(4, "MIT")]
    assert found[2] == [(1, "all rights reserved"), (2, "MIT")]
    assert found[3] == [(0, "MIT")]
    assert found[4] == [(0, "GPL-3.0")]
    assert found[5] == [(0, "LGPL-2.1")]
    assert found[6] == [(0, "Apache-2.0")]
    assert found[7] == [(0, "BSD"), (3, "BSD-3-Clause")]


def test_repeated_notices_count_each_and_long_lines_by_their_distinct_pairs(found):
    assert found[8] == [(n, "all rights reserved") for n in range(3000)]
    assert found[12] == [(0, "all rights reserved")]


def test_other_texts_match_nothing_and_documents_without_an_id_stay_apart(found):
    assert found.keys() & {9, 10, 11} == set()
    assert found[None] == [(0, "GPL-3.0"), (0, "LGPL-2.1")]


def test_the_query_counts_lines(spark, tmp_path):
    text = "All rights reserved.\nx y z\nAll rights reserved. All rights reserved."
    spark.createDataFrame([(1, text)], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert licences.licensed_documents(spark, str(tmp_path)).collect() == [(1, "all rights reserved", 0, 2, 1.0)]
