"""Templates for common licences and notices, using their published text."""

from typing import NamedTuple


class Template(NamedTuple):
    """One variant of a licence's text."""

    license: str
    """The SPDX identifier, if the licence has one."""
    terms: str
    """The licence category, one of ``TERMS``."""
    text: str
    required: str = ""
    """The name and version a match must include, if needed to distinguish similar licences."""


TERMS = ("public_domain", "permissive", "copyleft", "non_commercial", "proprietary")
"""Licence categories, from least to most restrictive."""

# Each entry is (identifier, terms, aliases used in licence notices).
_NAMES = (
    ("MIT", "permissive", ["MIT License"]),
    ("ISC", "permissive", ["ISC License"]),
    ("BSD-2-Clause", "permissive", ["BSD 2-Clause License"]),
    ("BSD-3-Clause", "permissive", ["BSD 3-Clause License"]),
    ("Apache-2.0", "permissive", ["Apache License, Version 2.0", "Apache 2.0"]),
    ("MPL-2.0", "copyleft", ["Mozilla Public License 2.0"]),
    (
        "GPL-2.0",
        "copyleft",
        ["GNU General Public License, version 2", "GPL 2.0", "GPLv2"],
    ),
    (
        "GPL-3.0",
        "copyleft",
        ["GNU General Public License, version 3", "GPL 3.0", "GPLv3"],
    ),
    ("LGPL-2.1", "copyleft", ["GNU Lesser General Public License, version 2.1"]),
    ("LGPL-3.0", "copyleft", ["GNU Lesser General Public License, version 3"]),
    ("AGPL-3.0", "copyleft", ["GNU Affero General Public License, version 3"]),
    ("CC0-1.0", "public_domain", ["CC0"]),
    ("CC-BY-4.0", "permissive", ["CC BY 4.0", "Creative Commons Attribution 4.0"]),
    (
        "CC-BY-SA-4.0",
        "copyleft",
        ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0"],
    ),
    (
        "CC-BY-NC-4.0",
        "non_commercial",
        ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0"],
    ),
    (
        "CC-BY-NC-SA-4.0",
        "non_commercial",
        [
            "CC BY-NC-SA 4.0",
            "Creative Commons Attribution-NonCommercial-ShareAlike 4.0",
        ],
    ),
    (
        "CC-BY-ND-4.0",
        "proprietary",
        ["CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0"],
    ),
    (
        "CC-BY-NC-ND-4.0",
        "proprietary",
        [
            "CC BY-NC-ND 4.0",
            "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0",
        ],
    ),
)

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose
with or without fee is hereby granted, provided that the above copyright notice and this permission
notice appear in all copies."""

_BSD_TWO_CLAUSES = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met: Redistributions of
source code must retain the above copyright notice, this list of conditions and the following
disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""

_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at"""

_GPL_HEADER = """This program is free software: you can redistribute it and/or modify it under the
terms of the GNU {} Public License as published by the Free Software Foundation, either version {}
of the License, or (at your option) any later version."""

_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v.
2.0. If a copy of the MPL was not distributed with this file, You can obtain one at"""

_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is
free to copy, modify, publish, use, compile, sell, or distribute this software, either in source
code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
means."""


def _notices() -> list[Template]:
    """Build one-line notice templates that require the full licence name, except "version"."""
    return [
        Template(
            identifier,
            terms,
            f"{verb} under {'the ' * ('License' in name)}{name}",
            name.lower().replace("version", ""),
        )
        for identifier, terms, names in _NAMES
        for name in names
        for verb in ("Licensed", "Released")
    ]


COMMON_LICENSES = (
    Template("MIT", "permissive", _MIT_GRANT),
    Template("ISC", "permissive", _ISC_GRANT),
    Template("BSD-2-Clause", "permissive", _BSD_TWO_CLAUSES),
    Template("BSD-3-Clause", "permissive", f"{_BSD_TWO_CLAUSES} {_BSD_THIRD_CLAUSE}"),
    Template("Apache-2.0", "permissive", _APACHE_HEADER, "Apache 2"),
    Template("GPL-2.0", "copyleft", _GPL_HEADER.format("General", 2), "GNU 2"),
    Template("GPL-3.0", "copyleft", _GPL_HEADER.format("General", 3), "GNU 3"),
    Template(
        "LGPL-2.1", "copyleft", _GPL_HEADER.format("Lesser General", 2.1), "Lesser 2.1"
    ),
    Template(
        "LGPL-3.0", "copyleft", _GPL_HEADER.format("Lesser General", 3), "Lesser 3"
    ),
    Template(
        "AGPL-3.0", "copyleft", _GPL_HEADER.format("Affero General", 3), "Affero 3"
    ),
    Template("MPL-2.0", "copyleft", _MPL_HEADER, "Mozilla 2"),
    Template("Unlicense", "public_domain", _UNLICENSE),
    Template(
        "All-Rights-Reserved",
        "proprietary",
        "All rights reserved.",
        "all rights reserved",
    ),
    *_notices(),
)
