"""Licence notices in made-up documents."""

import random

from loadwright.llm.licences import UNKNOWN, licence_notices


def test_families_and_unknown_wording(spark):
    rng = random.Random(6)
    text = lambda n: " ".join("".join(rng.choices("aeinrst", k=5)) for _ in range(n))
    rows = [(i, f"{text(30)}\n{text(20)}", "clash") for i in range(120)]
    notices = {
        200: "Licensed under the Apache License, Version 2.0.",
        201: f"{text(40)} Released under the MIT License. {text(60)}",
        202: "Licensed under CC BY-NC 4.0.",
        203: "© 2020 Someone. All rights reserved.",
        204: "This work is licensed under the GNU General Public License, version 3.",
        205: f"{text(9)} my driving licence {text(9)}",
        206: "A licence to kill and public domain works",
    }
    rows += [(i, f"{text(10)}\n{t}\n{text(10)}", "") for i, t in notices.items()]
    rows += [(300, None, ""), (301, "", ""), (302, "word " * 50_000 + "released under the MIT license", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, passage string")
    got = {r.doc_id: r.family for r in licence_notices(docs).collect()}
    assert got == {
        200: "apache-2.0", 201: "mit", 202: "cc-by-nc", 203: "all-rights-reserved", 204: "gpl", 205: UNKNOWN, 206: UNKNOWN, 302: "mit",
    }
    assert licence_notices(docs.limit(0)).count() == 0


def test_wrapped_notices_and_two_in_one_line(spark):
    rng = random.Random(7)
    text = lambda n: " ".join("".join(rng.choices("aeinrst", k=5)) for _ in range(n))
    rows = [(i, f"{text(30)}\n{text(20)}") for i in range(120)]
    mit = """Copyright (c) 2020 Someone

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights"""
    bsd = """# Redistribution and use in source and binary forms, with or without
# modification, are permitted provided that the following conditions are met:
#
# 1. Redistributions of source code must retain the above copyright notice"""
    gpl = """/*
 * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version.
 */"""
    both = "The code is released under the MIT License, the documentation is licensed under CC BY 4.0."
    rows += [(200, mit), (201, bsd), (202, gpl), (203, f"{text(20)}\n{both}\n{text(20)}")]
    got = licence_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.line, r.family) for r in got) == [
        (200, 2, "mit"), (201, 0, "bsd"), (202, 2, "gpl"), (203, 1, "cc-by"), (203, 1, "mit"),
    ]


#: Notices in wordings other than the templates', written for this test.
LABELLED = {
    "mit": ["SPDX-License-Identifier: MIT", "This project is MIT licensed", "Distributed under the terms of the MIT license.", "License: MIT", "Code is under the MIT licence, see LICENSE"],
    "apache-2.0": ["SPDX-License-Identifier: Apache-2.0", "Apache License 2.0 applies to all files", "We chose the Apache 2.0 license for it"],
    "gpl": ["License: GPL-3.0", "// SPDX-License-Identifier: GPL-2.0-only", "Free software under the GPLv3"],
    "lgpl": ["SPDX-License-Identifier: LGPL-2.1-or-later", "The library is covered by the GNU Lesser General Public License"],
    "agpl": ["Server code: AGPL-3.0 license", "licensed under the GNU Affero General Public License v3"],
    "isc": ["Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that", "License: ISC"],
    "bsd": ["SPDX-License-Identifier: BSD-3-Clause", "Published under a BSD license"],
    "mpl-2.0": ["SPDX-License-Identifier: MPL-2.0"],
    "epl": ["made available under the Eclipse Public License 2.0"],
    "boost": ["Distributed under the Boost Software License, Version 1.0."],
    "cc-by": ["Text is available under CC BY 4.0", "Photos: licensed under a Creative Commons Attribution 4.0 International License"],
    "cc-by-sa": ["Content is published under CC-BY-SA 4.0", "available under the Creative Commons Attribution-ShareAlike License"],
    "cc-by-nc-sa": ["Slides are licensed under CC BY-NC-SA 4.0"],
    "public-domain": ["SPDX-License-Identifier: CC0-1.0", "The author has dedicated the work to the public domain", "released under CC0"],
    UNKNOWN: [
        "He lost his driving licence in May", "The shop has a license to sell wine", "She took artistic licence with the plot", "A fishing license costs ten euros",
        "Licensing of new drugs takes years", "The board granted an operating license to the station", "Paintings in the public domain hang here",
        "The pilot showed a valid license at the gate", "Our license plate was stolen",
    ],
}


def test_labelled_notices(spark):
    rng = random.Random(8)
    text = lambda n: " ".join("".join(rng.choices("aeinrst", k=5)) for _ in range(n))
    rows = [(i, f"{text(30)}\n{text(20)}") for i in range(1000, 1200)]
    wanted = dict(enumerate((family, notice) for family, notices in LABELLED.items() for notice in notices))
    rows += [(i, f"{text(12)}\n\n{notice}\n\n{text(12)}") for i, (_, notice) in wanted.items()]
    got = {(r.doc_id, r.family) for r in licence_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect() if r.family != UNKNOWN}
    right = {(i, family) for i, (family, _) in wanted.items() if family != UNKNOWN}
    missed, extra = [wanted[i] for i, _ in right - got], [(wanted[i], family) for i, family in got - right]
    assert len(missed) <= 0.1 * len(right) and len(extra) <= 0.05 * len(right), (missed, extra)


def test_many_notices_in_one_text(spark):
    rows = [(i, f"some plain words {i} of text") for i in range(60)]
    rows.append((100, "".join(f"part {i}\nreleased under the MIT License\n\n" + "x " * 60 + "\n" for i in range(3_000))))
    rows.append((101, "all of it under the MIT License\n" * 20_000))
    got = licence_notices(spark.createDataFrame(rows, "doc_id long, text string")).where("family = 'mit'").collect()
    assert sorted(r.line for r in got if r.doc_id == 100) == [4 * i + 1 for i in range(3_000)]
    assert {r.doc_id for r in got} == {100, 101}
