"""Licences found in notices and inherited from the nearest folder, on made-up files."""

from importlib import resources

from cohortlens.llm.license_scan import scan_licenses


def test_own_notice_then_nearest_folder(spark):
    files = [("a/LICENSE", "Licensed under the Apache License, Version 2.0."), ("a/x.py", "code"), ("a/b/y.py", None),
             ("a/b/c/LICENSE", "Released under the MIT License."), ("a/b/c/z.py", ""), ("d/u.py", "driving licence"),
             ("a/b/c/own.py", "text\n# Licensed under the Apache License, Version 2.0\nmore"), (None, "x"), ("top.py", "x")]
    found = {r.path: (r.license, r.inherited) for r in scan_licenses(
        spark.createDataFrame(files * 2, "path string, text string")).collect()}
    assert found == {
        "a/LICENSE": ("Apache-2.0", False), "a/x.py": ("Apache-2.0", True), "a/b/y.py": ("Apache-2.0", True),
        "a/b/c/LICENSE": ("MIT", False), "a/b/c/z.py": ("MIT", True), "d/u.py": (None, False),
        "a/b/c/own.py": ("Apache-2.0", False), "top.py": (None, False)}


HEADER = """/*
 * Copyright (C) 2020 The authors
 *
 * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version {} of the License, or
 * (at your option) any later version.
 */
int main() {{ return 0; }}
"""


def test_every_kind_of_notice(spark):
    prose = "Some lines of prose stand here.\n{}\nand others follow it"
    notices = {
        "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.", "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
        "MIT": "Released under the MIT License.", "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
        "CC-BY-4.0": "Licensed under CC BY 4.0.", "MPL-2.0": "Distributed under the Mozilla Public License 2.0", "LGPL-2.1": "License: LGPLv2.1",
        "GPL-2.0": "// SPDX-License-Identifier: GPL-2.0-only"}
    files = [(f"{license}/line", prose.format(line)) for license, line in notices.items()]
    files += [("GPL-2.0/header", HEADER.format("2")), ("GPL-3.0/header", HEADER.format("3"))]
    texts = resources.files("cohortlens.llm").joinpath("license_texts")
    for text in texts.iterdir():
        files.append((f"{text.name.removesuffix('.txt')}/whole", f"Copyright 2020 The authors\n\n{text.read_text()}"))
    grant = texts.joinpath("MIT.txt").read_text().split("\n\n")[1]
    files += [("MIT/grant", f"A readme.\n\n{grant}\n\nMore of it."), ("None/prose", prose.format("Ask for permission to park; a license costs 5."))]
    for copies in (1, 300):  # what other files hold doesn't change a file's licence
        more = [(f"GPL-3.0/{i}", prose.format(notices["GPL-3.0"])) for i in range(copies)]
        found = scan_licenses(spark.createDataFrame(files + more, "path string, text string")).collect()
        assert {r.path: str(r.license) for r in found} == {path: path.split("/")[0] for path, _ in files + more}
