"""Templates for common license texts and notices.

The markup follows the SPDX matching guidelines. ``<<beginOptional>> ... <<endOptional>>`` marks an optional region and
can be nested. ``<<var;name="...";words="1-8">>`` matches that many arbitrary words, and
``<<var;name="...";match="this|that one">>`` matches one of the listed alternatives. Case and punctuation are ignored.
"""

from typing import NamedTuple


class Template(NamedTuple):
    """A text pattern that identifies the license ``label``."""

    name: str
    label: str
    markup: str


# Name-only mentions of four license families.
MENTIONS = (
    Template("gpl mention", "gpl", "GNU General Public License"),
    Template("apache mention", "apache", "Apache License"),
    Template("cc-by mention", "cc-by", "CC BY"),
    Template("mit mention", "mit", "MIT License"),
)

_HOLDER = '<<var;name="holder";words="1-10">>'
_SOFTWARE = '<<var;name="subject";match="software|materials">>'
_VERSION = '<<beginOptional>><<var;name="version";match="version|v">><<endOptional>>'

_MIT = f"""
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
<<beginOptional>>or<<endOptional>> associated documentation files (the "{_SOFTWARE}"), to deal in the {_SOFTWARE}
without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the {_SOFTWARE}, and to permit persons to whom the {_SOFTWARE}
<<var;name="verb";match="is|are">> furnished to do so, subject to the following conditions: The above copyright notice
and this permission notice <<beginOptional>>(including the next paragraph)<<endOptional>> shall be included in all
copies or substantial portions of the {_SOFTWARE}.
<<beginOptional>>THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL
{_HOLDER} BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.<<endOptional>>
"""
_ISC = """
Permission to use, copy, modify, and<<beginOptional>>/or<<endOptional>> distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
"""
_BULLET = '<<var;name="bullet";words="0-1">>'
_BSD_CONDITIONS = f"""
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: {_BULLET} Redistributions of source code must retain the above copyright notice, this list
of conditions and the following disclaimer. {_BULLET} Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.
"""
_BSD_ENDORSEMENT = f"""
{_BULLET} Neither the name of {_HOLDER} nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = f'THIS SOFTWARE IS PROVIDED BY {_HOLDER} "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES'
_APACHE = f"""
<<beginOptional>>Licensed under the<<endOptional>> Apache License, {_VERSION} 2.0
<<beginOptional>>(the "License"); you may not use this file except in compliance with the License.
<<beginOptional>>You may obtain a copy of the License at <<var;name="address";words="1-12">> Unless required by
applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.<<endOptional>><<endOptional>>
"""
_GNU = """
<<beginOptional>>is free software: you can redistribute it and/or modify it under the terms of the<<endOptional>>
GNU {} General Public License <<beginOptional>>as published by the Free Software Foundation,<<endOptional>>
<<beginOptional>>either<<endOptional>> <<var;name="version";match="version {number}|v{number}">>
<<beginOptional>>of the License, or (at your option) any later version.<<endOptional>>
"""
_GNU_VARIANTS = (
    ("gpl-2.0", "", "2"),
    ("gpl-3.0", "", "3"),
    ("lgpl-2.1", "Lesser", "2.1"),
    ("lgpl-3.0", "Lesser", "3"),
    ("agpl-3.0", "Affero", "3"),
)
_ATTRIBUTION = '<<var;name="family";match="CC BY|Creative Commons Attribution">>'
_NC = '<<var;name="term";match="NC|NonCommercial|Non-Commercial">>'
_ND = '<<var;name="term";match="ND|NoDerivatives|NoDerivs">>'
_SA = '<<var;name="term";match="SA|ShareAlike|Share-Alike">>'
_CC_TERMS = {"nc": _NC, "nd": _ND, "sa": _SA, "nc-nd": _NC + _ND, "nc-sa": _NC + _SA}

DEFAULT_TEMPLATES = (
    *MENTIONS,
    Template("mit text", "mit", _MIT),
    Template("isc text", "isc", _ISC),
    Template("bsd-2-clause text", "bsd-2-clause", _BSD_CONDITIONS + _BSD_DISCLAIMER),
    Template(
        "bsd-3-clause text",
        "bsd-3-clause",
        _BSD_CONDITIONS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER,
    ),
    Template("apache-2.0 notice", "apache-2.0", _APACHE),
    Template("mpl-2.0 notice", "mpl-2.0", f"Mozilla Public License, {_VERSION} 2.0"),
    *(
        Template(f"{label} notice", label, _GNU.format(kind, number=number))
        for label, kind, number in _GNU_VARIANTS
    ),
    Template("cc-by notice", "cc-by", "Creative Commons Attribution"),
    *(
        Template(f"cc-by-{terms} notice", f"cc-by-{terms}", _ATTRIBUTION + tags)
        for terms, tags in _CC_TERMS.items()
    ),
    Template(
        "cc0-1.0 notice", "cc0-1.0", "CC0 1.0 <<beginOptional>>Universal<<endOptional>>"
    ),
    Template(
        "unlicense text",
        "unlicense",
        "free and unencumbered software released into the public domain",
    ),
    Template("reserved rights", "all-rights-reserved", "All rights reserved"),
)
