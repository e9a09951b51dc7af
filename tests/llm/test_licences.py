"""Licence notices and the directories that hand them down."""

from pvfleet.llm.licences import scan_licences

SCHEMA = "path string, text string, licence string"


def test_notices_and_inheritance(spark):
    rows = [
        ("a/LICENSE", "The MIT License (MIT)\nPermission is hereby granted, free of charge, to any person obtaining a copy of this software", None),
        ("a/b/c/x.py", "no notice", None),
        ("a/b/COPYING.txt", "GNU General Public License\nVersion 3, 29 June 2007. Licensed under the GNU General Public License, version 3", None),
        ("a/y.py", "code first.\nLicensed under the Apache License, Version 2.0.\nmore", None),
        ("a/z.py", "we discuss how a licence for driving is obtained in many countries", None),
        ("ab/x.py", None, None),
        ("top.txt", "", None),
        (None, "nothing", None),
        ("a/z.py", "a repeated row", None),
    ]
    got = sorted(map(tuple, scan_licences(spark.createDataFrame(rows, SCHEMA)).collect()), key=repr)
    assert [(p, x, f) for p, x, _, f in got] == sorted([
        ("a/LICENSE", "MIT", None), ("a/b/c/x.py", "GPL-3.0", "a/b"), ("a/b/COPYING.txt", "GPL-3.0", None),
        ("a/y.py", "Apache-2.0", None), ("a/z.py", "MIT", "a"), ("a/z.py", "MIT", "a"),
        ("ab/x.py", None, None), ("top.txt", None, None), (None, None, None),
    ], key=repr)


def test_wrapped_notices(spark):
    mpl = (
        "/* This Source Code Form is subject to the terms of the Mozilla Public\n"
        " * License, v. 2.0. If a copy of the MPL was not distributed with this\n"
        " * file, You can obtain one at https://mozilla.org/MPL/2.0/. */\nint x;"
    )
    gpl = (
        "# Copyright (C) 2020 Somebody\r\n#\r\n# This program is free software: you can redistribute it and/or modify\r\n"
        "# it under the terms of the GNU General Public License as published by\r\n"
        "# the Free Software Foundation, either version {} of the License, or\r\n# (at your option) any later version.\r\n#\r\nx = 1"
    )
    title = "                    GNU {}GENERAL PUBLIC LICENSE\n\n                       Version {}\n\n Copyright (C) 2007 Free Software Foundation, Inc.\n"
    rows = [
        ("m.c", mpl, None), ("three.py", gpl.format(3), None), ("two.py", gpl.format(2), None),
        ("g/COPYING", title.format("", "3, 29 June 2007"), None), ("g/x", "text", None),
        ("g/l/COPYING", title.format("LESSER ", "3, 29 June 2007"), None), ("g/l/x", "text", None),
        ("g/two/COPYING", title.format("", "2, June 1991"), None), ("g/two/x", "text", None),
    ]
    got = {r.path: r.licence for r in scan_licences(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {
        "m.c": "MPL-2.0", "three.py": "GPL-3.0", "two.py": "GPL-2.0", "g/COPYING": "GPL-3.0", "g/x": "GPL-3.0",
        "g/l/COPYING": "LGPL-3.0", "g/l/x": "LGPL-3.0", "g/two/COPYING": "GPL-2.0", "g/two/x": "GPL-2.0",
    }


def test_licence_at_the_root_and_empty_table(spark):
    rows = [("LICENSE", "Released under the MIT License.", None), ("x/y/z", "text", None)]
    got = {r.path: (r.licence, r.from_folder) for r in scan_licences(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {"LICENSE": ("MIT", None), "x/y/z": ("MIT", "")}
    assert scan_licences(spark.createDataFrame([], SCHEMA)).collect() == []
